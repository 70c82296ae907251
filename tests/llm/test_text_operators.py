"""Text operators on small made-up rows, odd ones included, against plain versions.

All texts, addresses and numbers here are invented for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from claimrisk.llm import chat, components, decontamination, language, ledger, lines, mixing, pii, quality, sharding, simhash

DOCS = "doc_id long, text string"


def words(seed: int, n: int, letters: str = "abcdefghij") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 8))) for _ in range(n))


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_components_match_plain_union_find(spark):
    r = random.Random(1)
    links = [(r.randrange(60), r.randrange(60)) for _ in range(45)] + [(100, i) for i in range(101, 140)] + [(None, 1), (5, 5)]
    root = {n: n for pair in links if None not in pair and pair[0] != pair[1] for n in pair}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert rows(got, "node", "root") == sorted(((n, find(n)) for n in root), key=str)


def test_near_duplicates_match_all_pairs(spark):
    texts = [words(i, 60) for i in range(12)]
    texts += [t + " end" for t in texts[:6]] + [texts[0], None, "", " \n", "one", "one two"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")], DOCS + ", component_id string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    marks = [simhash.simhash(None if t is None else t.encode()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(marks):
            group[i] = min(group[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 2)
    assert [got[i].component_id for i in range(len(texts))] == group
    assert got[19].fingerprint == 0
    kept = simhash.drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == set(group) and kept.columns == docs.columns
    with pytest.raises(ValueError):
        simhash.near_duplicates(docs, max_distance=3)


def test_groups_do_not_depend_on_missing_or_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, text, words: docs.withColumn("fingerprint", F.col(text).cast("long")))
    # 0, 3 and 15 form a chain through a row without an id; 1 << 40 - 1 only repeats the id 7.
    docs = [(7, "0"), (None, "3"), (9, "15"), (7, str((1 << 40) - 1)), (None, str(0b10101 << 50))]
    got = simhash.near_duplicates(spark.createDataFrame(docs, DOCS))
    assert rows(got, "fingerprint", "component_id") == sorted(
        [(0, 7), (3, 7), (15, 7), ((1 << 40) - 1, 7), (0b10101 << 50, None)], key=str
    )
    far = [(7, "0"), (7, str(0b1111 << 20)), (5, str(0b11111 << 20))]
    got = simhash.near_duplicates(spark.createDataFrame(far, DOCS))
    assert rows(got, "fingerprint", "component_id") == sorted([(0, 7), (0b1111 << 20, 5), (0b11111 << 20, 5)], key=str)


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c = (words(i, 60) for i in range(3))
    docs = spark.createDataFrame([(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (1, c), (3, c)], DOCS)
    assert rows(simhash.drop_near_duplicates(docs), "doc_id", "text") == sorted([(1, a), (None, b), (1, c)], key=str)


def test_shards_are_even_and_gapless(spark):
    r = random.Random(2)
    data = [(i if i % 50 else None, r.choice([1, 5, 400]), "old") for i in range(900)] + [(7, 5, "old")] * 30
    df = spark.createDataFrame(data, "id long, size long, shard string")
    got = sharding.assign_shards(df, "id", "size", shards=5, range_rows=40).collect()
    assert len(got) == len(data)
    total = sum(x[1] for x in data)
    for s in range(5):
        mine = [x for x in got if x.shard == s]
        assert sorted(x.slot for x in mine) == list(range(len(mine)))
        assert abs(sum(x.size for x in mine) - total / 5) <= 800
    assert sharding.assign_shards(df.limit(0), "id", "size").count() == 0


def test_language_of_held_out_texts(spark):
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "äöüßmnop"}
    data = [(i, words(i, 40, a), lang) for k, (lang, a) in enumerate(alphabets.items()) for i in range(k * 1000, k * 1000 + 40)]
    filters = language.fit_language_filters(spark.createDataFrame(data + [(9, None, "aa"), (10, "x", None)], DOCS + ", lang string"))
    new = [(i, words(i + 500, 30, a), lang) for i, (lang, a) in enumerate(alphabets.items())]
    new += [(10, None, "und"), (11, "12 !?", "und"), (12, "", "und")]
    got = language.identify_language(spark.createDataFrame(new, DOCS + ", score string"), filters)
    assert rows(got, "doc_id", "lang_pred") == sorted(((i, lang) for i, _, lang in new), key=str)
    assert all(0 <= r.score <= 1 for r in got.collect())
    none = language.fit_language_filters(spark.createDataFrame([], DOCS + ", lang string"))
    assert {r.lang_pred for r in language.identify_language(spark.createDataFrame(new[:1], DOCS + ", l string"), none).collect()} == {"und"}


def test_language_of_very_many_ngrams_does_not_claim_other_texts(spark):
    rng = random.Random(3)

    def made_up(i):  # characters of a large script, some much more frequent, or words of a small vocabulary
        if i % 2:
            return "".join(chr(0x4E00 + min(3000, int(rng.paretovariate(0.5)))) for _ in range(300)), "many"
        return " ".join(rng.choice("the claim was paid after review of every line".split()) for _ in range(40)), "few"

    rows = [(i, *made_up(i)) for i in range(200)]
    filters = language.fit_language_filters(spark.createDataFrame(rows, DOCS + ", lang string"), slots=1 << 12)
    assert filters.false_positive.max() < 0.1
    assert all(language.guess(text, filters)[0] == lang for _, text, lang in rows)
    assert language.least_use([(1, 100), (5, 10)], 35) == 1.75 and language.least_use([(1, 3)], 3) == 0


def test_quality_separates_held_out_documents(spark):
    def made(i):
        text = words(i, 80)
        return (text if i % 4 else re.sub(" ", "### ", text.upper())), int(i % 4 > 0)

    fitted = spark.createDataFrame([(i, *made(i)) for i in range(200)] + [(200, None, 1), (201, "x", None)], "doc_id long, text string, quality int")
    model = quality.fit_quality(fitted)
    new = spark.createDataFrame([(i, *made(i), 9) for i in range(300, 360)] + [(1, None, 0, 9)], DOCS + ", label int, score int")
    got = quality.score_quality(new, model).collect()
    assert all(r.predicted == r.label for r in got if r.text)
    assert all(0 <= r.score <= 1 for r in got)
    alone = quality.fit_quality(fitted.where("quality = 1"))
    assert len({r.score for r in quality.score_quality(new, alone).collect()}) == 1


def test_quality_learns_from_labels_in_a_table_of_their_own(spark):
    # Made-up documents and labels, some of which have no counterpart or come twice.
    docs = spark.createDataFrame([(i, words(i, 40) + " ###" * (i % 3)) for i in range(120)] + [(7, "twice"), (None, "x")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(20, 140)] + [(30, 0), (31, None), (7, 1)], "doc_id long, quality int")
    alone, joined = quality.fit_quality(docs, labels=labels), quality.fit_quality(docs.join(labels, "doc_id"))
    assert alone.weights == pytest.approx(joined.weights, rel=1e-6) and alone.cut == pytest.approx(joined.cut, rel=1e-6)


@pytest.mark.parametrize("bad", [1, 2, 3, 4])
def test_quality_is_learnt_from_every_labelled_document(spark, bad):
    # Made-up documents, of which a single one is bad.
    ids = spark.range(60_000).select(F.col("id").alias("doc_id"), (F.col("id") != bad).cast("int").alias("quality"))
    model = quality.fit_quality(ids.withColumn("text", F.when(F.col("quality") == 0, "| | a b | |").otherwise("some words of a text.")))
    assert any(model.weights)


def test_ledger_measures_like_a_plain_count(spark):
    repeated = "a b c d e f g h " * 3 + words(3, 30)
    texts = [None, "", "é #x |\n#x\n#x\n \n ", repeated, words(4, 300), words(5, 200).upper()]
    got = {r.doc_id: r for r in ledger.apply_policy(ledger.rule_ledger(spark.createDataFrame(list(enumerate(texts)), DOCS))).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(found[k : k + 8]) for k in range(len(found) - 7)]
        hit = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)}
        whole = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars) == (len(found), sum(map(len, found)))
        assert (got[i].n_repeat_words, got[i].n_dup_lines) == (len(hit), len(whole) - len(set(whole)))
        assert got[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    assert [got[i].kept for i in range(6)] == [False, False, False, False, True, False]
    effect = {r.rule: r for r in ledger.ablation(ledger.rule_ledger(spark.createDataFrame(list(enumerate(texts)), DOCS))).collect()}
    assert effect["few_words"].fails == 3 and effect["repeated_passages"].removed_by_it_alone == 1


def test_personal_data_matches_plain_patterns(spark):
    texts = [
        "a@b.c_x@y.z é😀 1.2.3.4.5 1.2.3.400 001.2.3.4, 4111 1111 1111 1111, +1 (415) 555-2671",
        "x" * 3000 + "@" + "9" * 3000,
        "+12345678+12345678 4111-1111-1111-1111- @a.b a@b a@b.c.",
        "",
        None,
    ]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.sure] for r in pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}

    def luhn(digits):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m)

    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    for i, text in enumerate(texts):
        want = [(k, m.start(), m.end()) for k, (p, ok) in enumerate(checks) for m in re.finditer(p, text or "") if ok(m.group())]
        assert got[i] == want
    assert pii.find_personal_data(spark.createDataFrame([], DOCS)).count() == 0


def test_personal_data_of_texts_with_very_many_matches(spark):
    """Time must not grow with the square of the matches."""
    numbers = 40_000  # made up, like the addresses
    texts = ["+1 415 555 2671; 415-555-2671 ab@cd.ef, " * numbers, "call 415-555-2671, write to ab@cd.ef"]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS))
    got = {r.doc_id: r for r in found.select("doc_id", F.size("sure").alias("sure"), F.size("spans").alias("spans"), F.element_at("sure", -1).alias("last")).collect()}
    assert got[0].sure == 2 * numbers and got[1].sure == 1
    at = texts[0].rindex("+")
    assert (got[0].last.start, got[0].last.end) == (at, at + 15)
    assert got[0].spans in (2 * numbers, 3 * numbers)


def test_looser_spans_stay_apart_from_sure_ones(spark):
    r = random.Random(4)
    span = "struct<kind:int,start:int,end:int,sure:boolean,digits:int,votes:int>"

    def drawn(sure):
        return [(0, at, at + r.randint(1, 9), sure, 0, 0) for at in r.choices(range(120), k=r.randrange(9))]

    cases = [(i, drawn(True), drawn(False)) for i in range(200)]
    df = spark.createDataFrame(cases, f"i int, sure array<{span}>, loose array<{span}>")
    got = {row.i: sorted((s.start, s.end) for s in row.apart) for row in df.select("i", pii._apart(F.col("sure"), F.col("loose")).alias("apart")).collect()}
    for i, sure, loose in cases:
        assert got[i] == sorted((s, e) for _, s, e, *_ in loose if all(o[2] <= s or o[1] >= e for o in sure))


def test_reliability_prefers_agreeing_labelers():
    chance = pii.estimate_reliability({0b1111: 50, 0b0111: 30, 0b0000: 60, 0b1000: 20})
    assert chance[0b1111] > 0.9 > 0.1 > chance[0b0000]


def test_leaks_are_found_also_reworded(spark):
    items = [(i, words(1000 + i, 30, "abcdefghijklmnop")) for i in range(5)] + [(8, None), (9, " ")]
    changed = items[1][1].split()
    changed[::7] = ["other"] * len(changed[::7])
    docs = [(i, words(i, 200, "abcdefghijklmnop")) for i in range(60)]
    docs += [(100, docs[0][1] + " " + items[0][1] + ". " + docs[1][1]), (101, docs[2][1] + " " + " ".join(changed)), (102, None), (103, "")]
    got = decontamination.contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert rows(got, "doc_id", "item_id") == [(100, 0), (101, 1)]
    assert decontamination.contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_texts_without_the_words_of_any_item_are_not_searched(monkeypatch):
    given = [decontamination.plain(words(n, 40)).split() for n in (1, 2)]
    items = [decontamination._Item(n, w, w[-5:], frozenset(w), len(w) - len(set(w))) for n, w in enumerate(given)]
    latent = decontamination.np.random.default_rng(1).standard_normal((decontamination.TERMS, 8)).astype("float32")
    ready = items, decontamination.item_vectors(items, latent), decontamination.least_words(items), latent
    assert [leak[0] for leak in decontamination.find_leaks(words(3, 90) + " " + words(2, 40), *ready)] == [1]
    monkeypatch.setattr(decontamination, "passages", None)
    assert decontamination.find_leaks(words(3, 90), *ready) == []


def test_documents_with_leaks_go_even_without_an_id(spark):
    items = [(0, words(1000, 30, "abcdefghijklmnop"))]
    docs = [(i % 20, words(i, 200, "abcdefghijklmnop")) for i in range(40)]
    leaky = [(None, docs[0][1] + " " + items[0][1]), (3, items[0][1] + " " + docs[1][1])]
    docs += [(None, None), (None, "")]
    kept = decontamination.drop_contaminated(spark.createDataFrame(docs + leaky, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert rows(kept, "doc_id", "text") == sorted(docs, key=str)


def test_leaks_that_a_third_of_the_documents_contain(spark):
    items = [(i, words(2000 + i, 30, "abcdefghijklmnop")) for i in range(3)]
    docs = [(i, words(i, 100, "abcdefghijklmnop") + (" " + items[0][1] + " " if i % 3 == 0 else " ") + words(-i, 70, "abcdefghijklmnop")) for i in range(90)]
    got = decontamination.contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert rows(got, "doc_id", "item_id") == sorted(((i, 0) for i in range(0, 90, 3)), key=str)


def test_short_items_are_found_among_other_words(spark):
    r = random.Random(6)
    known = words(5, 1500, "abcdefghijklmnop").split()

    def drawn(n):
        return " ".join(known[int(len(known) * r.random() ** 3)] for _ in range(n))

    items = [(i, drawn(4 + i % 5)) for i in range(40)]
    docs = [(i, f"{drawn(90 + i)} {text} {drawn(90)}") for i, text in items] + [(i, drawn(200)) for i in range(100, 1100)]
    got = decontamination.contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(i, i) for i, _ in items} <= set(rows(got, "doc_id", "item_id"))


def test_passages_are_sums_over_words():
    r = random.Random(4)
    weights = decontamination.np.eye(50)
    for n in (1, 2, 3, 5, 16, 17, 31, 32, 33, 48, 49, 100):
        terms = decontamination.np.array([r.randrange(50) for _ in range(n)])
        for size, sums in decontamination.passages(terms, weights, 1):
            half = max(1, size // 2)
            starts = range(0, n if size == 1 else max(1, n - half), half)
            assert sums.tolist() == [weights[terms[at : at + size]].sum(axis=0).tolist() for at in starts]


def test_common_words_is_the_longest_common_subsequence():
    r = random.Random(3)
    for _ in range(50):
        a, b = ([r.choice([b"x", b"y", b"z"]) for _ in range(r.randint(1, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert decontamination.common_words(a, b) == best[-1][-1]


def test_similar_lines_share_a_group(spark):
    line = [words(i, 25) for i in range(8)]
    docs = [(1, "\n".join(line[:4])), (2, line[0] + " tail\n\n" + line[5]), (3, "  " + line[1] + "\nshort\nshort"), (4, None), (5, "")]
    df = spark.createDataFrame(docs, DOCS)
    got = {(r.doc_id, r.line): r for r in lines.line_groups(df).collect()}
    assert len(got) == 4 + 2 + 3
    assert {k for k, r in got.items() if not r.kept} == {(2, 0), (3, 0), (3, 2)}
    assert got[2, 0].group_id == got[1, 0].group_id and got[3, 0].group_id == got[1, 1].group_id
    left = dict(rows(lines.drop_repeated_lines(df), "doc_id", "text"))
    assert left == {1: docs[0][1], 2: "\n" + line[5], 3: "short", 4: None, 5: ""}


def test_lines_that_share_boilerplate_meet_their_copies(spark):
    shared, data = words(1, 60), []
    for i in range(300):
        own = words(4000 + i, 30)
        data += [(2 * i, f"{shared} {own}"), (2 * i + 1, f"{shared} {own} {words(-i - 1, 2)}")]
    group = dict(rows(lines.line_groups(spark.createDataFrame(data, DOCS)), "doc_id", "group_id"))
    assert [i for i in range(300) if group[2 * i] != group[2 * i + 1]] == []
    assert len(set(group.values())) == 300


def test_lines_of_any_letters_meet_their_copies(spark):
    data = [(2 * i + k, words(5000 + i, 25, "abcdfghijk") + " tail" [: 4 * k]) for i in range(20) for k in (0, 1)]
    group = dict(rows(lines.line_groups(spark.createDataFrame(data, DOCS)), "doc_id", "group_id"))
    assert all(group[2 * i] == group[2 * i + 1] for i in range(20)) and len(set(group.values())) == 20


def test_snapshots_give_way_to_longer_conversations(spark):
    said = [("user", "hi"), ("assistant", "hello <|end|>"), ("user", "more"), ("assistant", "sure")]
    logged = {1: said[:2], 2: said, 3: said, 4: said[:1] + [("assistant", "other")], 5: [("user", str(i)) for i in range(600)]}
    turns = [(c, i, role, text, "x") for c, all_said in logged.items() for i, (role, text) in enumerate(all_said)]
    turns += [(2, 0, "user", "hi", "x"), (6, None, None, None, "x"), (None, 0, "user", "lost", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, part string")
    got = {(r.conv_id, r.part): r for r in chat.format_chats(df).collect()}
    assert set(got) == {(2, 0), (4, 0), (5, 0), (5, 1), (5, 2), (6, -1)}
    assert got[2, 0].text.startswith("<|user|>\nhi<|end|>\n<|assistant|>\nhello < |end|><|end|>\n") and got[2, 0].n_turns == 4
    assert sum(r.n_turns for (c, _), r in got.items() if c == 5) == 600


def test_shortages_go_to_siblings_first(spark):
    leaves = [("a", "x", 10.0), ("a", "y", 1000.0), ("b", "x", 1000.0), ("b", "y", 1000.0)]
    shared = mixing.share_budget(spark.createDataFrame(leaves, "k string, l string, capacity double"), ["k", "l"], {}, 400)
    assert {(r.k, r.l): round(r.target, 6) for r in shared.collect()} == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 100, ("b", "y"): 100}


def test_mix_meets_targets(spark):
    docs = [(i, "en" if i % 10 else "de", f"s{i % 3}", 10 + i % 7, 1) for i in range(900)] + [(950, None, None, 5, 1), (951, "en", "s1", 0, 1)]
    df = spark.createDataFrame(docs, "doc_id long, lang string, source string, tokens long, epoch int")
    got = mixing.mix_sources(df, ("lang", "source"), {"lang": {"en": 0.5, "de": 0.5}}, budget_share=0.3, max_epochs=4).collect()
    total = 0.3 * sum(d[3] for d in docs)
    by = {lang: sum(r.tokens for r in got if r.lang == lang) for lang in ("en", "de")}
    assert abs(by["en"] - by["de"]) <= 3 * 17 and sum(by.values()) <= total
    assert len({(r.doc_id, r.epoch) for r in got}) == len(got) and max(r.epoch for r in got) < 4
    assert mixing.mix_sources(df.limit(0), ("lang", "source"), {}).count() == 0
