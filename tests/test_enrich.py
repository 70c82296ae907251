"""Lookups: exact text, null matching null, defaults and repeated map rows."""

from __future__ import annotations

from claimrisk.operators.enrich import MAPS_BY_NAME, lookup


def _lines(spark, codes):
    return spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "hc_claim_id long, drg_code string")


def test_null_code_matches_null_map_code(spark):
    lines = spark.createDataFrame([(1, None)], "hc_claim_id long, idcd_id string")
    icd = spark.createDataFrame([(None, "unknown"), ("A1", "x")], "icd_cm_codes string, abs string")
    out = lookup(lines, icd, MAPS_BY_NAME["icd"]).collect()
    assert [r["icd_map"] for r in out] == ["unknown"]


def test_drg_default_and_icd_without_default(spark):
    drg = spark.createDataFrame([("100", "Group A")], "codes string, description string")
    out = lookup(_lines(spark, ["999"]), drg, MAPS_BY_NAME["drg"]).collect()
    assert out[0]["drg_map"] == "Others"
    lines = spark.createDataFrame([(1, "Z9")], "hc_claim_id long, idcd_id string")
    icd = spark.createDataFrame([("A1", "x")], "icd_cm_codes string, abs string")
    assert lookup(lines, icd, MAPS_BY_NAME["icd"]).collect()[0]["icd_map"] is None


def test_case_and_blanks_count(spark):
    drg = spark.createDataFrame([("A12", "Group A")], "codes string, description string")
    out = lookup(_lines(spark, ["a12", "A12 ", "A12"]), drg, MAPS_BY_NAME["drg"]).orderBy("hc_claim_id").collect()
    assert [r["drg_map"] for r in out] == ["Others", "Others", "Group A"]


def test_repeated_map_rows_multiply_unless_deduplicated(spark):
    lines = spark.createDataFrame([(1, "a")], "hc_claim_id long, tos string")
    tos = spark.createDataFrame([("a", "x", "g"), ("a", "x", "g"), ("a", "y", "g")], "tos string, tos_desc string, tos_group string")
    spec = MAPS_BY_NAME["tos"]
    assert lookup(lines, tos, spec).count() == 3
    assert lookup(lines, tos, spec, carry=spec.carried_in_scoring, distinct_map=True).count() == 2


def test_lookup_is_a_broadcast_join(spark):
    lines = spark.createDataFrame([(1, "a")], "hc_claim_id long, tos string")
    tos = spark.createDataFrame([("a", "x", "g")], "tos string, tos_desc string, tos_group string")
    plan = lookup(lines, tos, MAPS_BY_NAME["tos"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
