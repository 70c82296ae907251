"""Reproducible stratified split of claim lines into a one-fifth test part and a training part."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.session import ensure_checkpoint_dir
from claimrisk.sources.writers import store_rows

TEST_FRACTION_DENOMINATOR = 5
#: Hex digits of the order key that lines are counted by; 65,536 counts a class at most.
_COUNTED_DIGITS = 4


def split_order_key(seed: int, keys: Sequence[str] = ("hc_claim_id", "seq")) -> F.Column:
    """Lower-case hex md5 of 'seed:key1:key2', the order in which a class fills the test part."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts += [F.lit(":"), F.col(k).cast("string")]
    return F.md5(F.concat(*parts))


def test_quota(lines: DataFrame, *, label: str = "error", by: Sequence[str] = ("lob",)) -> DataFrame:
    """Test rows per (group, class): t = ceil(n/5) shared by largest remainder, ties to class 0 first.

    Works on one row per group and class, computed in exact integers.
    """
    per_class = lines.groupBy(*by, label).agg(F.count(F.lit(1)).alias("_nc"))
    g = Window.partitionBy(*by)
    d = TEST_FRACTION_DENOMINATOR
    q = (
        per_class.withColumn("_n", F.sum("_nc").over(g))
        .withColumn("_t", ((F.col("_n") + (d - 1)) - F.pmod(F.col("_n") + (d - 1), F.lit(d))) / d)
        .withColumn("_t", F.col("_t").cast("long"))
        .withColumn("_num", F.col("_t") * F.col("_nc"))
        .withColumn("_rem", F.pmod(F.col("_num"), F.col("_n")))
        .withColumn("_base", ((F.col("_num") - F.col("_rem")) / F.col("_n")).cast("long"))
        .withColumn("_left", F.col("_t") - F.sum("_base").over(g))
        .withColumn("_order", F.row_number().over(g.orderBy(F.desc("_rem"), F.asc(label))) - 1)
        .withColumn("test_rows", F.col("_base") + F.when(F.col("_order") < F.col("_left"), 1).otherwise(0))
    )
    return q.select(*by, label, F.col("test_rows").cast("long"))


def stratified_split(
    lines: DataFrame,
    *,
    seed: int = 42,
    label: str = "error",
    by: Sequence[str] = ("lob",),
    keys: Sequence[str] = ("hc_claim_id", "seq"),
    part_col: str = "part",
) -> DataFrame:
    """Mark each line 'test' or 'train'; each class fills its quota in md5 order.

    The result depends only on the data and the seed, never on partitioning. ``keys`` must be
    unique within a group. The lines are stored, but not sorted: counts by the first digits of
    the order key show where a class's quota ends, and only the lines there are put in order.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    lines = store_rows(lines, "lines")
    classes = [*by, label]
    placed = lines.withColumn("_place", F.struct(split_order_key(seed, keys).alias("_split_key"), *keys))
    placed = placed.withColumn("_digits", F.coalesce(F.substring("_place._split_key", 1, _COUNTED_DIGITS), F.lit("")))

    def of_class(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Join a small table with a row for each class."""
        named = right.withColumnsRenamed({c: f"_q_{c}" for c in classes})
        same = reduce(and_, [left[c].eqNullSafe(named[f"_q_{c}"]) for c in classes])
        return left.join(F.broadcast(named), same, how).drop(*[f"_q_{c}" for c in classes])

    counts = placed.groupBy(*classes, "_digits").agg(F.count(F.lit(1)).alias("_rows"))
    up_to = F.sum("_rows").over(Window.partitionBy(*classes).orderBy("_digits"))
    reached = of_class(counts.withColumn("_up_to", up_to), test_quota(lines, label=label, by=by), "inner")
    before = F.col("_up_to") - F.col("_rows")
    ends = reached.where((before < F.col("test_rows")) & (F.col("test_rows") <= F.col("_up_to")))
    ends = ends.select(*classes, F.col("_digits").alias("_end"), (F.col("test_rows") - before).alias("_left"))
    near = of_class(placed.select(*classes, "_place", "_digits"), ends, "inner").where(F.col("_digits") == F.col("_end"))
    number = F.row_number().over(Window.partitionBy(*classes).orderBy("_place"))
    last = near.withColumn("_number", number).where(F.col("_number") == F.col("_left"))
    last = last.select(*classes, F.col("_place").alias("_last")).checkpoint(eager=True)

    # A class without test lines has no last one.
    is_test = F.col("_last").isNotNull() & (F.col("_place") <= F.col("_last"))
    return of_class(placed, last, "left").select(*lines.columns, F.when(is_test, "test").otherwise("train").alias(part_col))
