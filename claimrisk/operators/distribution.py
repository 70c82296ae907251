"""How far the distributions of two sets of numbers lie apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.operators.ranking import running_total


def largest_gap(samples: DataFrame, baseline: DataFrame, value: str, *, baseline_of: str, by: Sequence[str]) -> DataFrame:
    """Per group ``by``, the greatest difference between its and its baseline's share of values up to a point.

    Groups that share a value of ``baseline_of``, one of the columns in ``by``, have a baseline in
    common: the rows of ``baseline`` with that value. Returns ``by``, ``rows``, ``baseline_rows``
    and ``gap``, from 0 (the same distribution) to 1 (nothing in common).

    Between two neighbouring values of a group only the baseline's share changes, and it only
    grows, so the difference is greatest at or just before one of the group's own values.
    """
    counts = samples.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    own = running_total(counts, by, F.col(value).asc(), "_n", total_col="_upto")
    points = (
        baseline.groupBy(baseline_of, value)
        .agg(F.count(F.lit(1)).alias("_b"))
        .unionByName(counts.select(baseline_of, value).distinct().withColumn("_b", F.lit(0).cast("long")))
        .groupBy(baseline_of, value)
        .agg(F.sum("_b").alias("_b"))
    )
    base = running_total(points, [baseline_of], F.col(value).asc(), "_b", total_col="_b_upto")
    sizes = F.broadcast(counts.groupBy(*by).agg(F.sum("_n").alias("rows")))  # a row for each group
    base_sizes = F.broadcast(baseline.groupBy(baseline_of).agg(F.count(F.lit(1)).alias("baseline_rows")))
    both = own.join(base, [baseline_of, value]).join(sizes, list(by)).join(base_sizes, baseline_of)
    at = F.abs(F.col("_upto") / F.col("rows") - F.col("_b_upto") / F.col("baseline_rows"))
    before = F.abs((F.col("_upto") - F.col("_n")) / F.col("rows") - (F.col("_b_upto") - F.col("_b")) / F.col("baseline_rows"))
    return both.groupBy(*by, "rows", "baseline_rows").agg(F.max(F.greatest(at, before)).alias("gap"))
