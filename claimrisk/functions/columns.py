"""Scalar column expressions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimrisk import config


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def error_label(amount: str | Column = "adj_int_amt") -> Column:
    """1 when the adjusted amount is above 0 and not NaN; 0 for null, NaN, zero or negative.

    Spark orders NaN above every number, so the NaN test is needed.
    """
    a = _col(amount)
    return F.when(~F.isnan(a) & (a > 0), F.lit(1)).otherwise(F.lit(0)).cast("int")


# Age bands, closed on the right: (0,10], (10,20], (20,30], (30,50], (50,60], (60,100].
# The labels are the source system's own, odd ones included.
AGE_BANDS: tuple[tuple[float, str], ...] = (
    (10, "Children"),
    (20, "Adolescent"),
    (30, "Teenage"),
    (50, "Adults"),
    (60, "Older-Adults"),
    (100, "Senior-Citizen"),
)
# Label for ages outside every band (0, negative, above 100, NaN or missing).
AGE_OUTSIDE = "nan"


def age_group(age: str | Column = "mem_age") -> Column:
    """Age band label of a member age; a chain of right-closed bands, not a Bucketizer."""
    a = _col(age)
    expr = None
    lower = 0.0
    for upper, label in AGE_BANDS:
        cond = (a > F.lit(lower)) & (a <= F.lit(float(upper)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        lower = float(upper)
    return expr.otherwise(F.lit(AGE_OUTSIDE))


def exact_lob(lob: str | Column = "lob", lobs: Iterable[str] = config.LOBS) -> Column:
    """True when the LOB equals one of the names exactly (case and blanks count)."""
    return _col(lob).isin(list(lobs)) & _col(lob).isNotNull()


def as_category(value: str | Column, missing: str | None = config.MISSING_CATEGORY) -> Column:
    """A feature value as text; when ``missing`` is given, a null becomes that category."""
    text = _col(value).cast("string")
    return text if missing is None else F.coalesce(text, F.lit(missing))


def int_div(num: Column, den: Column) -> Column:
    """Exact floor division of a non-negative long by a positive long."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def tile(rank: str | Column, n: str | Column, q: int) -> Column:
    """Tile of a zero-based rank among n rows: max(1, ceil(r*q/(n-1))), and 1 when n is 1.

    Computed in integers so rows on a tile edge are placed exactly.
    """
    r, cnt = _col(rank).cast("long"), _col(n).cast("long")
    ceiling = int_div(r * F.lit(q) + cnt - F.lit(2), cnt - F.lit(1))
    return F.when(cnt <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceiling)).cast("int")


def risk_category(tile_col: str | Column, high_tiles: int = config.HIGH_RISK_TILES) -> Column:
    """'High Risk' for the riskiest tiles, 'Low Risk' for the rest, null when untiled."""
    t = _col(tile_col)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t <= high_tiles, F.lit(config.HIGH_RISK))
        .otherwise(F.lit(config.LOW_RISK))
    )


def share(part: str | Column, whole: str | Column) -> Column:
    """part / whole, and 0 when the whole is 0 (a distribution share)."""
    p, w = _col(part).cast("double"), _col(whole).cast("double")
    return F.when(w == 0, F.lit(0.0)).otherwise(p / w)


def ratio(part: str | Column, whole: str | Column) -> Column:
    """part / whole, and null when the whole is 0 or null."""
    p, w = _col(part).cast("double"), _col(whole).cast("double")
    return F.when(w == 0, F.lit(None).cast("double")).otherwise(p / w)


def woe(p: str | Column, q: str | Column) -> Column:
    """Weight of evidence ln(p/q), and 0 when either share is 0 (no smoothing)."""
    pc, qc = _col(p), _col(q)
    return F.when((pc == 0) | (qc == 0), F.lit(0.0)).otherwise(F.ln(pc / qc))


def finite_sum(value: str | Column) -> Column:
    """Sum of the non-null, non-NaN values, 0 when none."""
    v = _col(value)
    return F.coalesce(F.sum(F.when(~F.isnan(v), v)), F.lit(0.0))


def overpaid_sum(amount: str | Column = "adj_int_amt", label: str | Column = "error") -> Column:
    """Sum of adjusted amounts over lines labelled as errors, 0 when none."""
    return F.coalesce(F.sum(F.when(_col(label) == 1, _col(amount))), F.lit(0.0))
