"""Hand-written edge cases of the scalar expressions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimrisk.functions.columns import age_group, error_label, exact_lob, risk_category, tile


def test_error_label_edge_cases(spark):
    amounts = [0.01, 0.0, -5.0, -1.0, float("nan"), None]
    df = spark.createDataFrame([(a,) for a in amounts], "a double")
    got = [r[0] for r in df.select(error_label("a")).collect()]
    assert got == [1, 0, 0, 0, 0, 0]


def test_error_label_reads_numeric_text_and_rejects_other_text(spark):
    df = spark.createDataFrame([("1.5",)], "a string")
    assert df.select(error_label(F.col("a").cast("double"))).first()[0] == 1
    bad = spark.createDataFrame([("x",)], "a string")
    with pytest.raises(Exception):
        bad.select(error_label(F.col("a").cast("double"))).collect()


def test_age_bands_are_right_closed_with_odd_labels(spark):
    ages = [0.0, 0.5, 10.0, 10.5, 30.0, 100.0, 101.0, None, -3.0, float("nan"), 60.0, 60.5]
    df = spark.createDataFrame([(a,) for a in ages], "a double")
    got = [r[0] for r in df.select(age_group("a")).collect()]
    assert got == [
        "nan",
        "Children",
        "Children",
        "Adolescent",
        "Teenage",
        "Senior-Citizen",
        "nan",
        "nan",
        "nan",
        "nan",
        "Older-Adults",
        "Senior-Citizen",
    ]


def _tiles(spark, n, q):
    df = spark.range(n).select(F.col("id").alias("r"), F.lit(n).alias("n"))
    return [r[0] for r in df.select(tile("r", "n", q)).orderBy("r").collect()] if n else []


def test_tile_sizes_for_twelve_rows_in_ten_tiles(spark):
    tiles = _tiles(spark, 12, 10)
    sizes = [tiles.count(t) for t in range(1, 11)]
    assert sizes == [2, 1, 1, 1, 1, 1, 1, 1, 1, 2]


def test_tiles_for_five_rows(spark):
    assert _tiles(spark, 5, 10) == [1, 3, 5, 8, 10]


def test_single_row_is_tile_one(spark):
    assert _tiles(spark, 1, 9) == [1]


@pytest.mark.parametrize("n", [2, 3, 7, 11, 100, 1001])
def test_tile_formula_matches_exact_ceiling(spark, n):
    q = 9
    got = _tiles(spark, n, q)
    want = [max(1, math.ceil(r * q / (n - 1))) for r in range(n)]
    assert got == want


def test_high_risk_count_law(spark):
    for n in (2, 10, 11, 57):
        tiles = _tiles(spark, n, 10)
        assert sum(1 for t in tiles if t <= 3) == (3 * (n - 1)) // 10 + 1


def test_risk_category_and_exact_lob(spark):
    df = spark.createDataFrame([(1, "Commercial"), (3, "medicare"), (4, None), (None, "Medicare ")], "t int, lob string")
    rows = df.select(risk_category("t"), exact_lob("lob")).collect()
    assert [r[0] for r in rows] == ["High Risk", "High Risk", "Low Risk", None]
    assert [r[1] for r in rows] == [True, False, False, False]
