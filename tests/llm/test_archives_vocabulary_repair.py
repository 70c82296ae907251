"""Archives are read back whole; word differences and repairs equal plain computations on small rows."""

from __future__ import annotations

import hashlib
import io
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimrisk.llm import divergence, repair, warc
from claimrisk.session import checkpoint_dir, new_run_folder

# ----- archives -----

PAGES = "page_id long, url string, html string, record_id string"


def test_pages_survive_an_archive_and_copies_become_revisits(spark):
    # Made-up pages: copies, a short one twice, a line break in an address, nulls, a repeated row and a long one.
    long, copy = "<p>ä€</p>" * 400_000, "<html>" + "same words " * 20
    rows = [(9, "http://a/1", copy, "x"), (3, "http://a/2", copy, "x"), (5, None, copy, None), (5, None, copy, None)]
    rows += [(1, "http://b", "short", "x"), (2, "http://b\r\nWARC-Type: metadata", "short", "x"), (7, "", None, "x"), (8, "u", "", "x")]
    rows += [(None, "u", copy, "x"), (10, "u", long, "x")] + [(n, f"http://c/{n}", f"<p>page {n}</p>" * 9, "x") for n in range(20, 220)]
    archives = warc.write_archives(spark.createDataFrame(rows, PAGES), new_run_folder(checkpoint_dir(spark), "archives"))
    got = warc.read_archives(archives)
    plain = {i: (h or "").encode() for i, _, h, _ in rows}
    assert got.count() == len(rows) == archives.agg(F.sum("records")).first()[0]
    for r in got.collect():
        page = int(r.record_id) if r.record_id else None
        assert r.payload_bytes == len(plain[page]) and r.payload_digest == hashlib.sha256(plain[page]).hexdigest()
        revisit = page in (9, 5, None)
        assert (r.record_type, r.refers_to) == (("revisit", "3") if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == plain[page]
    assert warc.read_archives(archives, payloads=False).where("payload is not null").isEmpty()
    nothing = warc.write_archives(spark.createDataFrame([], PAGES), new_run_folder(checkpoint_dir(spark), "archives"))
    assert warc.read_archives(nothing).isEmpty()


def test_archive_starts_with_its_dictionary_and_damage_is_found():
    pages = [f"<html><body>page {n} of a made-up site</body></html>".encode() * 3 for n in range(300)]
    records = [warc.record_bytes(str(n), "http://a", p, hashlib.sha256(p).hexdigest(), None) for n, p in enumerate(pages)]
    file = io.BytesIO()
    assert warc.write_archive(file, iter(records)) == 300
    data = file.getvalue()
    assert data[:4] == bytes.fromhex("5d2a4d18")
    assert list(warc.read_archive(io.BytesIO(data))) == records
    assert [warc.parse_record(r)[3] for r in records] == pages
    with pytest.raises(warc.ArchiveError):
        list(warc.read_archive(io.BytesIO(data[:-3])))
    for wrong in (records[0][:-1], records[0].replace(b"page 0", b"page 1"), records[0][3:], records[0].replace(b"WARC-Type", b"X")):
        with pytest.raises(warc.ArchiveError):
            warc.parse_record(wrong)


# ----- words of sources -----


def _plain_divergence(rows, least):
    found = [(lang or "", source or "", [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]) for text, lang, source in rows]
    seen, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, words in found:
        seen[lang].update(set(words))
        counts[lang, source].update(words)
    out = set()
    for lang in {g[0] for g in counts}:
        kept = [w for w, n in seen[lang].items() if n >= least]
        of = {s: c for (own, s), c in counts.items() if own == lang}

        def p(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}

        whole = p(sum(of.values(), Counter()))
        for source, count in of.items():
            own = p(count)
            pairs = [(-sum(abs(own[w] - q) for w, q in p(other).items()), s.encode()) for s, other in of.items() if s != source]
            words = [(whole[w] - own[w], w.encode()) for w in kept if count[w] and own[w] > whole[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(words)[:50])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def test_source_differences_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 40)  # several transducers, passes and cells
    monkeypatch.setattr(divergence, "PASS_TERMS", 60)
    draw = random.Random(5)
    words = ["".join(draw.choices("abéßZ中", k=draw.randint(1, 4))) for _ in range(150)]
    rows = [(draw.choice(" -9_").join(draw.choices(words, k=30)), draw.choice(["x", "y", None]), draw.choice(["s1", "s2", "é", None])) for _ in range(300)]
    rows += [(None, "x", "s9"), ("12 34", "x", "s8"), ("lone", "z", "s1"), ("", "z", "s2")] + rows[:5]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, place int")
    got = [tuple(r) for r in divergence.source_divergence(docs, least_documents=10).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain_divergence(rows, 10)
    assert divergence.source_divergence(docs.limit(0)).isEmpty()


def test_sources_are_paired_alike_in_every_cell():
    # Rows of a cell arrive in any order.
    rows = [("x", s, n, 30, 2, [{"at": 0, "n": n}]) for s, n in (("b", 9), ("c", 1), ("a", 20))]
    cell = pd.DataFrame(rows, columns=["lang", "source", "total", "lang_total", "kept", "counts"])
    pairs = [divergence._compare(("x", 0), c).dropna(subset="other")[["source", "other", "value"]].values.tolist() for c in (cell, cell[::-1])]
    assert pairs[0] == pairs[1] and [p[:2] for p in pairs[0]] == [["a", "b"], ["a", "c"], ["b", "c"]]


def test_transducer_gives_places_and_shares_endings():
    words = sorted({"".join(w).encode() for n in range(1, 4) for w in product("abc", repeat=n)} | {b"walking", b"talking"})
    built = divergence.Transducer.of(words)
    assert built.places(words).tolist() == list(range(len(words)))
    assert built.places([b"", b"abca", b"walk", b"d", "é".encode()]).tolist() == [-1] * 5
    assert len(built.final) < 15
    assert divergence.Transducer.of([]).places([b"a"]).tolist() == [-1]


def test_long_text_is_cut_between_terms(monkeypatch):
    monkeypatch.setattr(divergence, "STRETCH", 7)
    text = b"Some words, and a very-long-lasting one: " * 5
    assert [w for part in divergence.terms(text) for w in part] == re.findall(rb"[a-z]+", text.lower())


# ----- conversations -----


def _plain_repair(turns):
    """Cheapest audit and repaired lines, by trying every edit of every turn."""
    seen, faults = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    best = None
    todo = [(0, 0, "", "", [])]  # cost, turns used, audit, roles and lines
    while todo:
        cost, i, audit, roles, lines = todo.pop()
        if cost > 3 * len(turns) or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        if i == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            best = min(best or (cost, audit, lines), (cost, audit, lines))
        if audit[-3:] != "III":
            todo += [(cost + 2, i, audit + "I", roles + r[0], [*lines, r + ":"]) for r in ("user", "assistant")]
        if i < len(turns):
            (role, text), fault = turns[i], faults[i]
            todo.append((cost + 3, i + 1, audit + "D", roles, lines))
            if fault in ("", "truncated"):
                more = cost + (fault == "truncated")
                todo.append((more, i + 1, audit + "K", roles + (role[:1] or "-"), [*lines, f"{role}:{text}"]))
                todo += [(more + 2, i + 1, audit + "R", roles + r[0], [*lines, f"{r}:{text}"]) for r in ("user", "assistant")]
    return best, faults


def test_repairs_equal_trying_all_edits(spark):
    # Made-up turns with every fault.
    draw = random.Random(3)
    convs = {n: [(draw.choice(["user", "assistant", "system", "tool"]), draw.choice(["Hi.", "So", " ", "Yes!", "No? \n"])) for _ in range(draw.randint(1, 5))] for n in range(60)}
    rows = [(n, t, role, text, "x") for n, turns in convs.items() for t, (role, text) in enumerate(turns)]
    known = spark.createDataFrame([(n,) for n in range(61)], "conv_id long")
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string")
    got = {r.conv_id: r for r in repair.repair_conversations(turns, known).collect()}
    assert len(got) == 61 and tuple(got[60])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for n, own in convs.items():
        (cost, audit, lines), faults = _plain_repair(own)
        r = got[n]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()), own
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(own, own[1:], strict=False))
    assert repair.repair_conversations(turns.limit(0)).isEmpty()


def test_odd_turns_have_defined_results(spark):
    rows = [(None, 1, "user", "A."), (None, 2, "assistant", "B."), (1, 5, None, None), (1, None, "user", "Hello."), (1, 9, "assistant", "Yes.")]
    rows += [(2, 1, "user", "Same."), (2, 1, "user", "Same."), (2, 4, "assistant", "Far. " * 100_000)]
    got = {r.conv_id: r for r in repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.audit) for k, r in got.items()} == {None: (0, 0, 0, "KK"), 1: (3, 1, 0, "KDK"), 2: (2, 0, 1, "KDK")}


def test_long_conversations_are_followed_piece_by_piece(monkeypatch):
    draw = random.Random(1)
    marks = ["".join(draw.choices("048c26ae1", k=n)) for n in (0, 1, 7, 300, 41, 1000)]
    whole = repair.edit_lists(marks)
    monkeypatch.setattr(repair, "PIECE", 16)
    monkeypatch.setattr(repair, "RANKED", 40)
    assert repair.edit_lists(marks) == whole
