"""Streaming row-count audit of the feed per feed day and LOB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk import config
from claimrisk.session import store_root
from claimrisk.sources.schemas import DAILY_FEED
from claimrisk.sources.writers import path_exists
from claimrisk.streaming.sources import run_until_caught_up, stream_table


def with_expected_lobs(counts: DataFrame) -> DataFrame:
    """Add a zero count for every expected LOB missing on a feed day, and the audit status."""
    days = counts.select("feed_date").distinct()
    expected = days.select("feed_date", F.explode(F.array(*[F.lit(l) for l in config.LOBS])).alias("lob"))
    zeros = expected.join(counts.select("feed_date", "lob").where(F.col("lob").isNotNull()), ["feed_date", "lob"], "left_anti")
    full = counts.unionByName(zeros.withColumn("row_count", F.lit(0).cast("long")))
    return full.withColumn(
        "run_status", F.when(F.col("row_count") > config.MIN_ROWS, config.STATUS_PASSED).otherwise(config.STATUS_FAILED).cast("int")
    )


def stream_row_count_audit(spark: SparkSession, tables_dir: str, *, store: str | None = None, name: str = "feed_audit") -> DataFrame:
    """Count feed rows per feed day and LOB value as they stream in; late rows count on their day.

    The running counts (one per day and LOB value, a small state) are rewritten whole after
    each micro-batch, which makes a replayed batch harmless.
    """
    root = store_root(spark, store)
    out, ckpt = f"{root}/streams/{name}/counts", f"{root}/streams/{name}/checkpoint"
    counts = (
        stream_table(spark, tables_dir, "daily_feed", DAILY_FEED)
        .groupBy("feed_date", "lob")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = counts.writeStream.outputMode("complete").option("checkpointLocation", ckpt).foreachBatch(publish).trigger(availableNow=True).start()
    run_until_caught_up(q)
    if not path_exists(spark, out):
        return spark.createDataFrame([], "feed_date date, lob string, row_count bigint, run_status int")
    stored = spark.read.schema("feed_date date, lob string, row_count bigint").parquet(out)
    return with_expected_lobs(stored).select("feed_date", "lob", "row_count", "run_status")


def stream_row_count_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run on a fresh checkpoint so each call reports the whole input."""
    import uuid

    return stream_row_count_audit(spark, tables_dir, name=f"feed_audit-{uuid.uuid4().hex[:12]}")
