"""Exact ranks, tiles, coverage, split and binning against brute force and worked examples."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from claimrisk.operators.binning import monotonic_bins
from claimrisk.operators.ranking import exact_rank
from claimrisk.operators.split import stratified_split


def _scored_rows(n, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["A", "B", "C"])
        score = None if rnd.random() < 0.1 else rnd.choice([0.1, 0.2, 0.3, rnd.random()])
        rows.append((g, i, rnd.randint(1, 3), score))
    return rows


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_exact_rank_matches_brute_force(spark, parts):
    rows = _scored_rows(500)
    df = spark.createDataFrame(rows, "g string, k long, s int, score double")
    order = [F.desc_nulls_last("score"), F.asc("k"), F.asc("s")]
    got = {(r["g"], r["k"], r["s"]): r["rank"] for r in exact_rank(df, ["g"], order, num_partitions=parts).collect()}
    want = {}
    for g in "ABC":
        members = [r for r in rows if r[0] == g]
        members.sort(key=lambda r: (r[3] is None, -(r[3] or 0), r[1], r[2]))
        for i, r in enumerate(members):
            want[(r[0], r[1], r[2])] = i
    assert got == want


@pytest.mark.parametrize("parts", [1, 5])
def test_split_quota_and_partition_independence(spark, parts):
    rows = [("L", 7000000000000 + i, i % 3, 1 if i < 30 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "lob string, hc_claim_id long, seq int, error int").repartition(parts)
    out = stratified_split(df, seed=42).collect()
    test = [r for r in out if r["part"] == "test"]
    assert len(test) == 20 and sum(r["error"] for r in test) == 6
    assert len(out) == 100
    # Each class fills its quota in md5 order of 'seed:claim:seq'.
    errs = sorted((r for r in rows if r[3] == 1), key=lambda r: hashlib.md5(f"42:{r[1]}:{r[2]}".encode()).hexdigest())
    assert {(r[1], r[2]) for r in errs[:6]} == {(r["hc_claim_id"], r["seq"]) for r in test if r["error"] == 1}


def test_monotonic_bins_example(spark):
    rows = [("L", v, 1 if v > 30 else 0) for v in range(1, 61)]
    df = spark.createDataFrame(rows, "lob string, revenue_code int, error int")
    bins = monotonic_bins(df).orderBy("bin").collect()
    assert [r["event_rate"] for r in bins] == [0.0, 0.5, 1.0]
    assert [r["count"] for r in bins] == [20, 20, 20]
    assert bins[0]["lower"] is None and bins[-1]["upper"] is None
    assert (bins[0]["upper"], bins[1]["upper"]) == (20.0, 40.0)
