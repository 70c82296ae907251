"""Approximate summaries that stay cheap however large or skewed the data grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.operators.current import current_lines, labelled
from claimrisk.sources.tables import read_history

CARDINALITY_COLUMNS = (
    "placeofservice",
    "userid",
    "meme_sex",
    "meme_marital_status",
    "auth_indicator",
    "refferal_indicator",
    "cob_ind",
    "cap_ind",
    "servicing_provider_id",
    "idcd_id",
    "cpt_hcpc",
    "drg_code",
    "tos",
    "pos",
)


def approx_category_cardinality(history: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per LOB and column, a HyperLogLog++ estimate of the distinct non-null values.

    One aggregate holds a fixed-size sketch per (LOB, column); at this precision small
    cardinalities come out exact and large ones within about 1.5%.
    """
    long = history.select("lob", *CARDINALITY_COLUMNS).unpivot(["lob"], list(CARDINALITY_COLUMNS), "column_name", "value")
    return long.groupBy("lob", "column_name").agg(F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"))


def approx_amount_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per LOB, approximate 50th/90th/99th percentiles of overpaid amounts and their exact count."""
    lines = labelled(current_lines(history, ["adj_int_amt"])).where(F.col("error") == 1)
    q = lines.groupBy("lob").agg(
        F.percentile_approx("adj_int_amt", [0.5, 0.9, 0.99], accuracy).alias("_q"), F.count(F.lit(1)).alias("m")
    )
    return q.select("lob", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), F.col("m").cast("long"))


def approx_top_error_providers(history: DataFrame, k: int = 20, buckets: int = 64) -> DataFrame:
    """Per LOB the k servicing providers with the most errors.

    Error counts per provider come from a map-side combined aggregate, so a provider with a
    tenth of all lines moves only as partial sums. The top k are picked in two steps, first
    within hash buckets of providers and then among the bucket winners, so no task ever
    holds all providers of a LOB.
    """
    lines = labelled(current_lines(history, ["servicing_provider_id", "adj_int_amt"]))
    errors = (
        lines.where(F.col("servicing_provider_id").isNotNull())
        .groupBy("lob", "servicing_provider_id")
        .agg(F.sum("error").cast("double").alias("approx_errors"))
    )
    order = [F.desc("approx_errors"), F.asc("servicing_provider_id")]
    bucket = F.pmod(F.xxhash64("servicing_provider_id"), F.lit(buckets))
    local = errors.withColumn("_b", bucket).withColumn("_r", F.row_number().over(Window.partitionBy("lob", "_b").orderBy(*order)))
    winners = local.where(F.col("_r") <= k).drop("_b", "_r")
    ranked = winners.withColumn("rank", F.row_number().over(Window.partitionBy("lob").orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).select("lob", "rank", "servicing_provider_id", "approx_errors")


def approx_category_cardinality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_category_cardinality(read_history(spark, tables_dir))


def approx_amount_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_amount_quantiles(read_history(spark, tables_dir))


def approx_top_error_providers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_error_providers(read_history(spark, tables_dir))
