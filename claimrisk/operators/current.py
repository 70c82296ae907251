"""Current versions of repeatedly loaded rows.

A claim line may be loaded several times (exact copies, or a corrected reload with a later
``loaded_at``). Current-state views keep one row per key: the latest version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk import config
from claimrisk.functions.columns import error_label


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str, *, earliest: bool = False) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order_col``.

    A hash-partitioned aggregate of a struct led by the order column; rows that tie on the
    order column are identical copies by the tables' promise, and the struct comparison
    makes the pick deterministic even if they were not. Keys with very many versions are
    combined map-side before the shuffle, so a hot key never lands whole in one task.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in others])
    pick = F.min(packed) if earliest else F.max(packed)
    agg = df.groupBy(*keys).agg(pick.alias("_v"))
    return agg.select(*[F.col(k) for k in keys], *[F.col(f"_v.{c}").alias(c) for c in [order_col, *others]]).select(
        *df.columns
    )


def current_lines(history: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per (hc_claim_id, seq, lob) the history row with the latest loaded_at.

    ``columns`` names the other columns the caller needs; naming them lets the scan read
    only those, since the aggregate packs every carried column.
    """
    if columns is not None:
        keep = [*config.LINE_KEY, "loaded_at", *[c for c in columns if c not in (*config.LINE_KEY, "loaded_at")]]
        history = history.select(*keep)
    return latest_per_key(history, config.LINE_KEY, "loaded_at")


def labelled(lines: DataFrame, amount: str = "adj_int_amt", out: str = "error") -> DataFrame:
    """Add the binary payment-error label."""
    return lines.withColumn(out, error_label(amount))
