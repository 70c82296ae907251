"""Distances between distributions and running sums, against plain counts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from claimrisk.operators.distribution import largest_gap
from claimrisk.operators.ranking import running_total


def test_largest_gap_equals_brute_force(spark):
    rng = random.Random(5)
    # Few distinct values, so that many are equal within and between the sets.
    base = [(lob, rng.randrange(12) / 10) for lob in "ab" for _ in range(70)]
    rows = [(lob, day, rng.randrange(day, 14) / 10) for lob in "ab" for day in range(4) for _ in range(1 + 9 * day)]
    rows += [("a", 9, v) for lob, v in base if lob == "a"] + [("b", 8, 5.0)]
    got = largest_gap(
        spark.createDataFrame(rows, "lob string, day int, v double"), spark.createDataFrame(base, "lob string, v double"),
        "v", baseline_of="lob", by=("day", "lob"),
    )
    want = {}
    for lob, day in {r[:2] for r in rows}:
        own, other = [v for a, d, v in rows if (a, d) == (lob, day)], [v for a, v in base if a == lob]
        gap = max(abs(sum(v <= s for v in own) / len(own) - sum(v <= s for v in other) / len(other)) for s in own + other)
        want[day, lob] = (len(own), len(other), pytest.approx(gap))
    assert {(r.day, r.lob): (r.rows, r.baseline_rows, r.gap) for r in got.collect()} == want
    assert want[9, "a"][2] == 0 and want[8, "b"][2] == 1


def test_running_total_of_a_large_group_and_a_missing_key(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 3 > 0, F.lit("x")).alias("g"), "id", (F.col("id") % 7).alias("n"))
    got = running_total(rows, ["g"], F.col("id").asc(), "n", total_col="t").collect()
    assert len(got) == 1000
    for group in ("x", None):
        total = 0
        for r in sorted((r for r in got if r.g == group), key=lambda r: r.id):
            total += r.n
            assert r.t == total
