"""A stand-in score used where a query needs a score but not a fitted model.

The score of a line is the error rate of its servicing provider among the current history
lines of the same LOB; it is null when the provider is null or has no history there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def provider_error_rates(labelled_lines: DataFrame) -> DataFrame:
    """(lob, servicing_provider_id, score) over labelled current lines; null providers left out."""
    return (
        labelled_lines.where(F.col("servicing_provider_id").isNotNull())
        .groupBy("lob", "servicing_provider_id")
        .agg(F.avg(F.col("error").cast("double")).alias("score"))
    )


def attach_provider_score(rows: DataFrame, rates: DataFrame, score_col: str = "score") -> DataFrame:
    """Left-join the provider error rate onto rows by (lob, servicing_provider_id)."""
    r = rates.select(
        F.col("lob").alias("_s_lob"),
        F.col("servicing_provider_id").alias("_s_prov"),
        F.col("score").alias(score_col),
    )
    cond = (rows["lob"] == r["_s_lob"]) & (rows["servicing_provider_id"] == r["_s_prov"])
    return rows.join(r, cond, "left").drop("_s_lob", "_s_prov")
