"""Streaming intake of the daily feed: keep each feed line's first-received row.

A line (hc_claim_id, seq) may be resent on later days, and rows may arrive in any order. Each
micro-batch is merged into a table partitioned by feed day: a row received earlier than the
stored one replaces it, also in another feed day. Only keys and arrival times of the stored
lines are read to find what changes, and only the feed days that change are written again.

The changed days are stored whole before they replace those of the table, together with the
number of their batch. A batch that was stopped half-way is replayed from there, so a restart
neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimrisk.operators.current import latest_per_key
from claimrisk.session import store_root
from claimrisk.sources.schemas import DAILY_FEED, FEED_COLUMNS
from claimrisk.sources.writers import path_exists, replace_listed_partitions
from claimrisk.streaming.sources import run_until_caught_up, stream_table

LINE = ("hc_claim_id", "seq")
_CHANGES = T.StructType([*DAILY_FEED.fields, T.StructField("batch", T.LongType())])


def read_first_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The intake table; an emptied feed day holds one row without a key, which is left out."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], DAILY_FEED)
    return spark.read.schema(DAILY_FEED).parquet(path).where(F.col("hc_claim_id").isNotNull()).select(*FEED_COLUMNS)


def changed_days(stored: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, days): the feed days that a batch changes, and all rows they hold afterwards."""
    arrived = latest_per_key(batch.select(*FEED_COLUMNS), LINE, "received_at", earliest=True)
    known = stored.select(*LINE, F.col("received_at").alias("_known_at"), F.col("feed_date").alias("_known_day"))
    compared = arrived.join(known, list(LINE), "left")
    news = compared.where(F.col("_known_at").isNull() | (F.col("received_at") < F.col("_known_at"))).checkpoint()
    days = news.select("feed_date").union(news.select("_known_day")).where(F.col("feed_date").isNotNull()).distinct()
    kept = stored.join(days, "feed_date", "left_semi").join(news.select(*LINE), list(LINE), "left_anti")
    return kept.select(*FEED_COLUMNS).unionByName(news.select(*FEED_COLUMNS)), days


def merge_first_arrivals(batch: DataFrame, batch_id: int, root: str) -> None:
    """Merge one micro-batch into the table under ``root``; repeating the call changes nothing.

    ``root`` holds ``table`` and ``changes``, the days that the latest batch changed.
    """
    spark = batch.sparkSession
    table, changes = f"{root}/table", f"{root}/changes"
    prepared = path_exists(spark, f"{changes}/_SUCCESS") and spark.read.schema(_CHANGES).parquet(changes).where(F.col("batch") == batch_id).head(1)
    if not prepared:
        rows, days = changed_days(read_first_arrivals(spark, table), batch)
        # A day that lost all its rows is listed by a row without a key.
        listed = rows.unionByName(days, allowMissingColumns=True)
        listed.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(changes)
    stored = spark.read.schema(_CHANGES).parquet(changes).drop("batch")
    replace_listed_partitions(stored.where(F.col("hc_claim_id").isNotNull()), table, ["feed_date"], stored)


def stream_feed_intake(
    spark: SparkSession, tables_dir: str, *, store: str | None = None, name: str = "feed_intake", files_per_batch: int | None = None
) -> DataFrame:
    """Run the intake stream until it has caught up and return its table."""
    root = f"{store_root(spark, store)}/streams/{name}"
    query = (
        stream_table(spark, tables_dir, "daily_feed", DAILY_FEED, files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: merge_first_arrivals(batch, batch_id, root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return read_first_arrivals(spark, f"{root}/table")


def stream_feed_intake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run on a fresh checkpoint so each call reports the whole input."""
    return stream_feed_intake(spark, tables_dir, name=f"feed_intake-{uuid.uuid4().hex[:12]}")
