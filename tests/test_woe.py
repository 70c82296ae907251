"""Weight of evidence: worked examples, laws, and encoding of missing and unseen values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimrisk.operators.woe import encode, fit_woe, information_value


def _fit(spark, rows):
    df = spark.createDataFrame(rows, "lob string, f string, error int")
    return {r["category"]: r for r in fit_woe(df, ["f"]).collect()}


def test_three_of_four_against_one_of_four(spark):
    rows = [("L", "A", e) for e in (1, 1, 1, 0)] + [("L", "B", e) for e in (1, 0, 0, 0)]
    s = _fit(spark, rows)
    assert s["A"]["woe"] == pytest.approx(1.098612, abs=1e-6)
    assert s["B"]["woe"] == pytest.approx(-1.098612, abs=1e-6)
    assert s["A"]["information_value"] == pytest.approx(1.098612, abs=1e-6)
    assert s["A"]["count"] == 4 and s["A"]["event"] == 3 and s["A"]["non_event"] == 1


def test_zero_share_gives_zero_woe(spark):
    rows = [("L", "A", 1), ("L", "A", 1)] + [("L", "B", e) for e in (1, 1, 0, 0, 0, 0)]
    s = _fit(spark, rows)
    assert s["A"]["woe"] == 0.0
    assert s["B"]["woe"] == pytest.approx(-0.693147, abs=1e-6)
    assert s["B"]["information_value"] == pytest.approx(0.346574, abs=1e-6)


def test_null_is_category_na_and_laws_hold(spark):
    rows = [("L", None, 1), ("L", "A", 0), ("L", "A", 1), ("L", "B", 0), ("M", "A", 0), ("M", "A", 0)]
    df = spark.createDataFrame(rows, "lob string, f string, error int")
    stats = fit_woe(df, ["f"])
    cats = {(r["lob"], r["category"]) for r in stats.collect()}
    assert ("L", "NA") in cats
    sums = stats.groupBy("lob").agg(F.sum("event_distribution").alias("p"), F.sum("non_event_distribution").alias("q")).collect()
    for r in sums:
        assert r["p"] in (pytest.approx(1.0), 0.0)
        assert r["q"] in (pytest.approx(1.0), 0.0)
    assert all(r["information_value"] >= 0 for r in stats.collect())


def test_missing_and_unseen_values_encode_as_zero(spark):
    train = spark.createDataFrame([("L", "A", 1), ("L", "A", 0), ("L", "B", 0)], "lob string, f string, error int")
    stats = fit_woe(train, ["f"])
    rows = spark.createDataFrame([("L", "A"), ("L", None), ("L", "new"), ("M", "A")], "lob string, f string")
    out = {(r["lob"], r["f"]): r["f_stats"] for r in encode(rows, stats, ["f"]).collect()}
    assert out[("L", "A")]["count"] == 2
    for key in [("L", None), ("L", "new"), ("M", "A")]:
        assert all(v == 0 for v in out[key].asDict().values())


def test_single_field_encoding(spark):
    train = spark.createDataFrame([("L", "A", 1), ("L", "B", 0)], "lob string, f string, error int")
    stats = fit_woe(train, ["f"])
    rows = spark.createDataFrame([("L", "A"), ("L", None)], "lob string, f string")
    got = sorted((r["f"] or "", r["f_woe"]) for r in encode(rows, stats, ["f"], fields=["woe"]).collect())
    assert got[0] == ("", 0.0)
    assert got[1][1] == 0.0  # one class per category: a zero share gives zero weight


def test_information_value_ranks_ties_by_name(spark):
    rows = [("L", "A", 1), ("L", "B", 0)]
    df = spark.createDataFrame(rows, "lob string, f string, error int").withColumn("g", F.col("f"))
    ranked = {r["variable_name"]: r["rank"] for r in information_value(fit_woe(df, ["f", "g"])).collect()}
    assert ranked == {"f": 1, "g": 2}
    assert math.isfinite(1.0)
