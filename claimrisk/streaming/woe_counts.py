"""Streaming upkeep of per-LOB category and error counts over current claim lines.

When a later version of a line arrives, its old version's contribution is retracted and the new
one added. Each micro-batch stores the versions it brought and the signed count changes that
follow from them, in folders of its own number. A batch that is repeated after a stop replaces
its folders, so nothing is lost or counted twice. The current counts are the sum of all changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk import config
from claimrisk.functions.columns import age_group, as_category, error_label
from claimrisk.operators.current import latest_per_key
from claimrisk.session import store_root
from claimrisk.sources.schemas import CLAIM_HISTORY
from claimrisk.sources.writers import path_exists
from claimrisk.streaming.sources import run_until_caught_up, stream_table

VARIABLES: tuple[str, ...] = config.RAW_FEATURES
_CHANGES = "lob string, variable_name string, category string, d_count long, d_event long"
_VERSIONS = "hc_claim_id long, seq int, lob string, loaded_at timestamp_ntz, error int, " + ", ".join(f"{v} string" for v in VARIABLES)


def line_versions(history: DataFrame) -> DataFrame:
    """Key, loading time, label and categories of each history row."""
    categories = [as_category(age_group("mem_age") if v == "age_group" else F.col(v)).alias(v) for v in VARIABLES]
    return history.select(*config.LINE_KEY, "loaded_at", error_label("adj_int_amt").alias("error"), *categories)


def count_changes(new: DataFrame, replaced: DataFrame) -> DataFrame:
    """Signed (count, event) changes per (lob, variable, category) when ``new`` versions replace others."""
    signed = new.withColumn("_sign", F.lit(1)).unionByName(replaced.withColumn("_sign", F.lit(-1)))
    rows = signed.select("lob", "_sign", (F.col("_sign") * F.col("error")).alias("_event"), *VARIABLES)
    long = rows.unpivot(["lob", "_sign", "_event"], list(VARIABLES), "variable_name", "category")
    return long.groupBy("lob", "variable_name", "category").agg(F.sum("_sign").alias("d_count"), F.sum("_event").alias("d_event"))


def merge_versions(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store what one micro-batch changes under ``root``; repeating the call changes nothing."""
    spark = batch.sparkSession
    versions, own = f"{root}/versions", f"{root}/versions/batch={batch_id}"
    arrived = latest_per_key(line_versions(batch), config.LINE_KEY, "loaded_at")
    if batch_id == 0 or not path_exists(spark, versions):
        arrived.write.mode("overwrite").parquet(own)
        new = spark.read.schema(_VERSIONS).parquet(own)
        changes = count_changes(new, new.limit(0))
    else:
        stored = spark.read.schema(f"{_VERSIONS}, batch long").parquet(versions).where(F.col("batch") < batch_id).drop("batch")
        same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in config.LINE_KEY]
        known = latest_per_key(stored, config.LINE_KEY, "loaded_at")
        times = known.select(*config.LINE_KEY, F.col("loaded_at").alias("_known_at"))
        later = F.col("_known_at").isNull() | (F.col("loaded_at") > F.col("_known_at"))
        arrived.alias("a").join(times.alias("b"), same, "left").where(later).select("a.*").write.mode("overwrite").parquet(own)
        new = spark.read.schema(_VERSIONS).parquet(own)
        changes = count_changes(new, known.alias("a").join(new.alias("b"), same, "left_semi"))
    changes.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")


def current_counts(changes: DataFrame) -> DataFrame:
    """Sum the changes; categories left with no current line drop out."""
    return (
        changes.groupBy("lob", "variable_name", "category")
        .agg(F.sum("d_count").cast("long").alias("count"), F.sum("d_event").cast("long").alias("event"))
        .where(F.col("count") > 0)
    )


def stream_woe_counts(
    spark: SparkSession, tables_dir: str, *, store: str | None = None, name: str = "woe_counts", files_per_batch: int | None = None
) -> DataFrame:
    """Run the count stream until caught up and return the current counts."""
    root = f"{store_root(spark, store)}/streams/{name}"
    q = (
        stream_table(spark, tables_dir, "claim_history", CLAIM_HISTORY, files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: merge_versions(batch, batch_id, root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    changes = f"{root}/changes"
    stored = spark.read.schema(_CHANGES).parquet(changes) if path_exists(spark, changes) else spark.createDataFrame([], _CHANGES)
    return current_counts(stored)


def stream_woe_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run on a fresh checkpoint so each call reports the whole input."""
    import uuid

    return stream_woe_counts(spark, tables_dir, name=f"woe_counts-{uuid.uuid4().hex[:12]}")
