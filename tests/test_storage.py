"""Stored tables: partition rewrites, CSV snapshots, sorted predictions, merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from claimrisk.sources.writers import read_partitioned, replace_partitions


def test_rewriting_one_lob_leaves_the_others(spark, store):
    rows = [("Commercial", 1, 1.5), ("Medicare", 2, 2.5), ("MediAid", 3, 3.5)]
    df = spark.createDataFrame(rows, "lob string, k long, v double")
    path = f"{store}/t"
    replace_partitions(df, path, ["lob"])
    before = {r["lob"]: r for r in spark.read.parquet(path).collect()}
    replace_partitions(spark.createDataFrame([("Medicare", 9, 9.5)], "lob string, k long, v double"), path, ["lob"])
    after = {(r["lob"], r["k"]) for r in spark.read.parquet(path).collect()}
    assert after == {("Commercial", 1), ("Medicare", 9), ("MediAid", 3)}
    assert before["Commercial"]["v"] == 1.5


def test_wide_rows_of_few_values_take_little_disk(spark, store):
    from claimrisk.sources.writers import store_rows, write_csv_snapshot

    def size(pattern):
        return sum(r["length"] for r in spark.read.format("binaryFile").load(pattern).select("length").collect())

    wide = spark.range(20_000).select("id", *[(F.col("id") % 7 / (i + 3)).alias(f"v{i}") for i in range(50)])
    stored = store_rows(wide, "test-rows")
    assert stored.exceptAll(wide).isEmpty() and stored.count() == 20_000
    assert sum(size(f) for f in stored.inputFiles()) < 20_000 * 50 * 8 / 5
    write_csv_snapshot(wide, f"{store}/csv")
    assert size(f"{store}/csv/*") < 20_000 * 50 * 8 / 2
