"""Preparation of LOBs with few lines or none."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimrisk.plans.prepare import prepare
from claimrisk.sources.tables import MAP_TABLES, read_history, table_path


def test_small_lobs_are_prepared_and_absent_ones_left_out(spark, small_tables, store):
    history = read_history(spark, small_tables).dropDuplicates(["hc_claim_id", "seq", "lob"])
    some = {lob: history.where(F.col("lob") == lob).orderBy("hc_claim_id", "seq") for lob in ("MediAid", "Commercial", "Medicare")}
    few = some["MediAid"].limit(8).union(some["Commercial"].limit(40))

    def tables(name, rows):
        folder = f"{store}/{name}"
        rows.write.parquet(table_path(folder, "claim_history"))
        for t in MAP_TABLES:
            spark.read.parquet(table_path(small_tables, t)).write.parquet(table_path(folder, t))
        return folder

    def lobs(folder):
        return {r[0] for r in prepare(spark, folder, store=f"{store}/out").select("lob").distinct().collect()}

    assert lobs(tables("all", few.union(some["Medicare"].limit(20)))) == {"MediAid", "Commercial", "Medicare"}
    assert lobs(tables("part", few)) == {"MediAid", "Commercial"}
