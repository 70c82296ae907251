"""Personal data in documents: sure matches, and likely ones judged by weak labelers.

The sure matches follow fixed patterns. Looser patterns propose further spans. Several
labelers vote on every span, expectation-maximisation estimates how reliable each is
without any labelled data, and a naive Bayes classifier trained on its verdicts decides
which of the looser spans to add.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.session import ensure_checkpoint_dir
from claimrisk.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
#: Patterns of the sure matches. Quantifiers are possessive and starts are bound to the
#: start of a run, so that a long run of digits or letters is read once.
_SURE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Patterns that propose further spans.
_LOOSE = {
    "email": r"[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.()-])(?<![0-9+()] )\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-])",
}
#: A text without this has no span of the kind.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Words that announce personal data, and top-level domains, trunk and issuer digits.
_CUES = r"(?i)\b(?:e-?mail|mail|write|contact|phone|call|tel|mobile|fax|card|visa|ip|address|from)\b"
_KNOWN = r"(?i)(?:\b(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$|^\+?\(?(?:1|33|34|44|49|0)|^[3-6][0-9]{3}[ -]?[0-9]{4})"
#: Characters before a span in which cues are looked for.
_CONTEXT = 40
_SPAN = "struct<kind:int,start:int,end:int,sure:boolean,digits:int,votes:int>"


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, by doubling the reach in every pass.

    An array of n values takes about n log n steps; appending to a growing array would copy
    it for every value.
    """
    reaches = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))

    def widen(so_far: Column, reach: Column) -> Column:
        return F.transform(so_far, lambda v, i: F.when(i >= reach, combine(v, F.get(so_far, i - reach))).otherwise(v))

    return F.aggregate(reaches, values, widen)


def _found(text: Column, pattern: str) -> Column:
    """All matches with their place: what lies between matches tells where they start."""
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda before, match: F.struct(F.right(before, F.lit(_CONTEXT)).alias("before"), match.alias("match"), F.length(before).alias("gap")),
    )
    ends = _running(
        F.transform(pieces, lambda p: p["gap"] + F.coalesce(F.length(p["match"]), F.lit(0))),
        lambda length, before: length + before,
    )
    spans = F.zip_with(
        pieces,
        ends,
        lambda p, end: F.struct((end - F.length(p["match"])).alias("start"), end.alias("end"), p["match"].alias("match"), p["before"].alias("before")),
    )
    return F.filter(spans, lambda s: s["match"].isNotNull())


def _apart(sure: Column, loose: Column) -> Column:
    """The looser spans that no sure one overlaps.

    In order of start, a span is apart if no sure one before it ends beyond its start and
    no sure one after it starts before its end.
    """
    spans = F.array_sort(F.transform(F.concat(sure, loose), lambda s: F.struct(s["start"].alias("start"), s.alias("span"))))
    spans = F.transform(spans, lambda s: s["span"])
    reached = _running(F.transform(spans, lambda s: F.when(s["sure"], s["end"]).otherwise(0)), F.greatest)
    far = 2**31 - 1
    following = F.reverse(_running(F.reverse(F.transform(spans, lambda s: F.when(s["sure"], s["start"]).otherwise(far))), F.least))
    judged = F.zip_with(
        spans,
        F.arrays_zip(reached.alias("reached"), following.alias("following")),
        lambda s, near: F.struct(s.alias("span"), (~s["sure"] & (near["reached"] <= s["start"]) & (near["following"] >= s["end"])).alias("apart")),
    )
    return F.transform(F.filter(judged, lambda j: j["apart"]), lambda j: j["span"])


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _spans(text: Column, kind: str, pattern: str, sure: bool) -> Column:
    """The valid matches of a pattern with the votes of the labelers, a bit for each yes."""

    def judged(s: Column) -> Column:
        votes = [F.lit(sure), s["match"].rlike(_KNOWN), s["before"].rlike(_CUES), ~s["before"].rlike(r"[^ \t\n]\z")]
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.lit(sure).alias("sure"),
            F.least(F.length(F.regexp_replace(s["match"], "[^0-9]", "")), F.lit(20)).alias("digits"),
            sum((v.cast("int") * (1 << i) for i, v in enumerate(votes)), F.lit(0)).alias("votes"),
        )

    return F.transform(F.filter(_found(text, pattern), lambda s: _valid(kind, s["match"]) if sure else F.lit(True)), judged).cast(
        f"array<{_SPAN}>"
    )


def _candidates(text: Column) -> Column:
    none = F.array().cast(f"array<{_SPAN}>")
    has_digit = text.rlike("[0-9]")
    found = [
        F.when((F.lit(True) if k == "email" else has_digit) & F.contains(text, F.lit(_NEEDS[k])), _spans(text, k, p, True)).otherwise(none)
        for k, p in _SURE.items()
    ]
    sure = F.concat(*found)
    loose = F.concat(
        F.when(text.rlike(r"[(\[]at[)\]]"), _spans(text, "email", _LOOSE["email"], False)).otherwise(none),
        F.when(has_digit, _spans(text, "phone", _LOOSE["phone"], False)).otherwise(none),
    )
    return F.struct(sure.alias("sure"), loose.alias("loose"))


def estimate_reliability(patterns: dict[int, int], labelers: int = 4, rounds: int = 30) -> dict[int, float]:
    """Chance that spans with given votes are personal data, by expectation-maximisation.

    ``patterns`` counts the spans of each combination of votes, a bit for each labeler.
    The labelers' rates of true and false alarms start from the majority's verdict.
    """
    chance = {v: (0.1 + v.bit_count()) / (0.2 + labelers) for v in patterns}
    for _ in range(rounds):
        real = sum(n * chance[v] for v, n in patterns.items())
        unreal = sum(patterns.values()) - real
        hit = [(1 + sum(n * chance[v] for v, n in patterns.items() if v >> i & 1)) / (2 + real) for i in range(labelers)]
        alarm = [(1 + sum(n * (1 - chance[v]) for v, n in patterns.items() if v >> i & 1)) / (2 + unreal) for i in range(labelers)]
        for v in patterns:
            odds = math.log((1 + real) / (1 + unreal))
            for i in range(labelers):
                yes = v >> i & 1
                odds += math.log(hit[i] / alarm[i]) if yes else math.log((1 - hit[i]) / (1 - alarm[i]))
            chance[v] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return chance


def train_classifier(counts: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int]]:
    """Which ``(kind, digits, votes)`` to accept, from counts of spans with these features.

    Naive Bayes over kind and digits, trained on the verdicts that the labelers share, and
    added to those verdicts.
    """
    patterns: dict[int, int] = defaultdict(int)
    for _, _, votes, n in counts:
        patterns[votes] += n
    chance = estimate_reliability(patterns)
    real: dict[tuple, float] = defaultdict(float)
    every: dict[tuple, float] = defaultdict(float)
    for kind, digits, votes, n in counts:
        real[kind, digits] += n * chance[votes]
        every[kind, digits] += n
    share = (1 + sum(real.values())) / (2 + sum(every.values()))
    accepted = []
    for kind, digits, votes, _ in counts:
        shape = (share + real[kind, digits]) / (1 + every[kind, digits])
        odds = math.log(shape / (1 - shape + 1e-9)) - math.log(share / (1 - share)) + math.log((chance[votes] + 1e-9) / (1 - chance[votes] + 1e-9))
        if odds > 0:
            accepted.append((kind, digits, votes))
    return accepted


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Add up the personal data of each document.

    Returns the id, ``sure`` and ``spans``, arrays of ``kind`` (a place in KINDS), ``start`` and
    ``end`` in code points, in order of kind and start. ``spans`` has the sure ones and those
    looser ones that the classifier accepts and that no sure one overlaps.

    Null and empty texts have no spans. Each of several equal rows has its own result.
    Other columns are ignored. An empty table gives an empty result. What the driver
    collects is one count for each combination of kind, digits and votes, at most 1,344.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = docs.select(F.col(id_col), _candidates(F.coalesce(F.col(text), F.lit(""))).alias("c")).select(id_col, "c.*").checkpoint()
    counts = (
        found.select(F.explode(F.concat("sure", "loose")).alias("s"))
        .groupBy("s.kind", "s.digits", "s.votes")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    accepted = [F.lit(k * 10_000 + d * 100 + v) for k, d, v in train_classifier([tuple(r) for r in counts.collect()])]

    def added(s: Column) -> Column:
        key = s["kind"] * 10_000 + s["digits"] * 100 + s["votes"]
        return key.isin(*accepted) if accepted else F.lit(False)

    def places(spans: Column) -> Column:
        return F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))

    more = F.filter("loose", added)
    more = F.when(F.size(more) > 0, _apart(F.col("sure"), more)).otherwise(more)
    return found.select(id_col, places(F.col("sure")).alias("sure"), places(F.concat("sure", more)).alias("spans"))


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(table_path(tables_dir, "documents")))
    kinds = F.transform("sure", lambda s: s["kind"])
    counts = [(F.size("sure") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("sure"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
