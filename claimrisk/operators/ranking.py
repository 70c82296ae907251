"""Exact ranks and tiles computed in parallel.

``Window.orderBy`` without a partition runs in one task, and partitioning by LOB uses only
as many tasks as there are LOBs. Instead the rows are range-partitioned on (group, sort
keys), sorted within partitions and numbered locally; one small table of per-partition
counts then gives each partition's offset within its group. The range bounds are sampled,
so the numbered rows are checkpointed before the counts are taken; a recomputation then
cannot move rows between partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.functions.columns import tile
from claimrisk.session import ensure_checkpoint_dir

# Bits of monotonically_increasing_id that hold the row position within a partition.
_POSITION_BITS = 33


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[f"{prefix}{c}"])
    return cond


def exact_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    *,
    rank_col: str = "rank",
    count_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a zero-based rank within each group following ``order`` (which must be total).

    ``order`` lists sort expressions such as ``F.desc_nulls_last("score")`` followed by
    key columns that break ties. With ``count_col`` the group's row count is added too.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    numbered = (
        df.repartitionByRange(n_parts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_rk_part", F.spark_partition_id())
        .withColumn("_rk_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per (partition, group): at most partitions + groups rows.
    blocks = numbered.groupBy("_rk_part", *group_cols).agg(
        F.min("_rk_id").alias("_rk_first"), F.count(F.lit(1)).alias("_rk_n")
    )
    w = Window.partitionBy(*group_cols).orderBy("_rk_part")
    blocks = blocks.withColumn("_rk_offset", F.sum("_rk_n").over(w) - F.col("_rk_n"))
    if count_col:
        blocks = blocks.withColumn("_rk_total", F.sum("_rk_n").over(Window.partitionBy(*group_cols)))
    blocks = blocks.select(
        F.col("_rk_part").alias("_b_rk_part"),
        *[F.col(g).alias(f"_b_{g}") for g in group_cols],
        "_rk_first",
        "_rk_offset",
        *(["_rk_total"] if count_col else []),
    )
    cond = (numbered["_rk_part"] == blocks["_b_rk_part"]) & _null_safe_on(numbered, blocks, group_cols, "_b_")
    joined = numbered.join(F.broadcast(blocks), cond, "inner")
    out = joined.withColumn(rank_col, (F.col("_rk_offset") + F.col("_rk_id") - F.col("_rk_first")).cast("long"))
    if count_col:
        out = out.withColumn(count_col, F.col("_rk_total").cast("long"))
    return out.select(*df.columns, rank_col, *([count_col] if count_col else []))


def with_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    q: int,
    *,
    rank_col: str = "rank",
    tile_col: str = "tile",
) -> DataFrame:
    """Rank within each group and cut the ranks into q tiles, tile 1 holding the top rows."""
    ranked = exact_rank(df, group_cols, order, rank_col=rank_col, count_col="_n_in_group")
    return ranked.withColumn(tile_col, tile(rank_col, "_n_in_group", q)).drop("_n_in_group")


def running_total(df: DataFrame, group_cols: Sequence[str], order: Column, value: str, *, total_col: str) -> DataFrame:
    """Add the sum of ``value`` over each row and those before it in its group.

    ``order`` must be total within a group. A group is summed in ranges, so a large one is
    spread over many tasks; only the sums of the ranges are put together.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = df.repartitionByRange(n_parts, *[F.col(g).asc_nulls_first() for g in group_cols], order)
    placed = ranges.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    sums = placed.groupBy("_range", *group_cols).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("_range").alias("_b_range"),
        *[F.col(g).alias(f"_b_{g}") for g in group_cols],
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy("_range", *group_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.withColumn("_local", F.sum(value).over(within))
    joined = local.join(F.broadcast(sums), (local["_range"] == sums["_b_range"]) & _null_safe_on(local, sums, group_cols, "_b_"))
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(total_col))
