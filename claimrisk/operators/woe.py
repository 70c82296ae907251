"""Weight-of-evidence statistics: fit per LOB and variable, and encode lines with them.

Fitting unpivots the lines so all variables share one aggregation pass. The aggregate is
combined map-side, so a hot category (one provider with a tenth of all lines) only ever
moves as partial counts. Totals and information value are computed on the small
per-category table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk import config
from claimrisk.functions.columns import as_category, share, woe

WOE_COLUMNS: tuple[str, ...] = ("lob", "variable_name", "category", *config.STAT_NAMES)


def category_counts(
    lines: DataFrame,
    features: Sequence[str] = config.FEATURES,
    *,
    label: str = "error",
    by: Sequence[str] = ("lob",),
) -> DataFrame:
    """Rows and events per (by, variable_name, category); a null value is category 'NA'."""
    texts = lines.select(*by, F.col(label).cast("long").alias("_label"), *[as_category(f).alias(f) for f in features])
    long = texts.unpivot([*by, "_label"], list(features), "variable_name", "category")
    return long.groupBy(*by, "variable_name", "category").agg(
        F.count(F.lit(1)).alias("count"), F.sum("_label").alias("event")
    )


def woe_from_counts(counts: DataFrame, *, by: Sequence[str] = ("lob",)) -> DataFrame:
    """The nine statistics of every category from its row and event counts.

    For a category with n rows and e events, in a variable with E events and N non-events:
    event_rate e/n, distributions p = e/E and q = (n-e)/N (0 when E or N is 0),
    woe = ln(p/q) (0 when p or q is 0), information value = sum of (p-q)*woe over the
    variable, repeated on each of its rows.
    """
    keys = [*by, "variable_name"]
    base = counts.withColumn("non_event", F.col("count") - F.col("event"))
    totals = base.groupBy(*keys).agg(F.sum("event").alias("_E"), F.sum("non_event").alias("_N"))
    stats = (
        base.join(totals, keys)
        .withColumn("event_rate", share("event", "count"))
        .withColumn("non_event_rate", share("non_event", "count"))
        .withColumn("event_distribution", share("event", "_E"))
        .withColumn("non_event_distribution", share("non_event", "_N"))
        .withColumn("woe", woe("event_distribution", "non_event_distribution"))
        .withColumn("_iv_part", (F.col("event_distribution") - F.col("non_event_distribution")) * F.col("woe"))
    )
    iv = stats.groupBy(*keys).agg(F.sum("_iv_part").alias("information_value"))
    return stats.join(iv, keys).select(
        *by,
        "variable_name",
        "category",
        F.col("count").cast("long"),
        F.col("event").cast("long"),
        F.col("non_event").cast("long"),
        "event_rate",
        "non_event_rate",
        "event_distribution",
        "non_event_distribution",
        "woe",
        "information_value",
    )


def fit_woe(
    lines: DataFrame,
    features: Sequence[str] = config.FEATURES,
    *,
    label: str = "error",
    by: Sequence[str] = ("lob",),
) -> DataFrame:
    """Weight-of-evidence table: one row per (by, variable_name, category)."""
    return woe_from_counts(category_counts(lines, features, label=label, by=by), by=by)


def information_value(woe_table: DataFrame) -> DataFrame:
    """One row per LOB and variable: its information value, category count and rank in the LOB.

    Rank 1 is the highest information value; ties go to the smaller variable name. The
    ranking window only sees one row per variable, so its groups stay tiny.
    """
    from pyspark.sql import Window

    per_var = woe_table.groupBy("lob", "variable_name").agg(
        F.max("information_value").alias("information_value"), F.count(F.lit(1)).alias("categories")
    )
    w = Window.partitionBy("lob").orderBy(F.desc("information_value"), F.asc("variable_name"))
    return per_var.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "lob", "variable_name", "information_value", F.col("categories").cast("long"), "rank"
    )


def _as_struct(packed: Column, fields: Sequence[str]) -> Column:
    types = dict(config.STAT_FIELDS)
    return F.struct(*[F.get(packed, F.lit(i)).cast(types[n]).alias(n) for i, n in enumerate(fields)])


def encode(
    lines: DataFrame,
    woe_table: DataFrame,
    features: Sequence[str] = config.FEATURES,
    *,
    fields: Sequence[str] | None = None,
    by: Sequence[str] = ("lob",),
    suffix: str = "_stats",
    slice_sizes: dict[str, int] | None = None,
    row_limit: int = 250_000,
    match_missing: bool = False,
) -> DataFrame:
    """Attach each feature's fitted statistics, matching the value as text within the LOB.

    With ``fields`` None each feature F gets a struct column F_stats of all nine statistics;
    with one field name, F gets a plain column F_<field>. A null value or a value with no
    fitted category gets zeros; with ``match_missing`` a null value gets the statistics that
    missing values were fitted with. One left join per feature: slices with a proven row count
    under ``row_limit`` (nine statistics per row keep such a slice near 30 MB) are
    broadcast, larger ones (many providers) are shuffle-joined and left to adaptive
    execution's skew handling. These come first, while rows are still narrow. ``woe_table`` should be materialised
    (stored or checkpointed) because it is sliced once per feature.

    The joins carry the statistics of a category as one array, since Spark compiles only
    stages of few columns, nested ones included. Counts are exact in it up to 2**53.
    """
    if slice_sizes is None:
        slice_sizes = {r["variable_name"]: r["n"] for r in woe_table.groupBy("variable_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    single = None
    if fields is not None and len(fields) == 1:
        single = fields[0]
    use_fields = list(fields) if fields is not None else list(config.STAT_NAMES)
    out = lines
    for f in sorted(features, key=lambda f: slice_sizes.get(f, 0) <= row_limit):
        cat_col = f"_cat_{f}"
        val_col = f"_val_{f}"
        value = F.col(single) if single else F.array(*[F.col(n).cast("double") for n in use_fields])
        slc = woe_table.where(F.col("variable_name") == f).select(
            *[F.col(b).alias(f"_{b}_{f}") for b in by], F.col("category").alias(cat_col), value.alias(val_col)
        )
        if slice_sizes.get(f, 0) <= row_limit:
            slc = F.broadcast(slc)
        cond = None
        for b in by:
            c = out[b] == slc[f"_{b}_{f}"]
            cond = c if cond is None else cond & c
        cond = cond & ((as_category(f) if match_missing else F.col(f).cast("string")) == slc[cat_col])
        out = out.join(slc, cond, "left")
    if single:
        added = {f"{f}_{single}": F.coalesce(F.col(f"_val_{f}"), F.lit(0).cast("double")) for f in features}
    else:
        zeros = F.array(*[F.lit(0.0)] * len(use_fields))
        added = {f"{f}{suffix}": _as_struct(F.coalesce(F.col(f"_val_{f}"), zeros), use_fields) for f in features}
    return out.select(*[c for c in lines.columns if c not in added], *[value.alias(name) for name, value in added.items()])


def flatten_stats(df: DataFrame, features: Sequence[str] = config.FEATURES, suffix: str = "_stats") -> DataFrame:
    """Turn each F_stats struct into columns F_<statistic>, in feature then statistic order."""
    keep = [c for c in df.columns if not any(c == f"{f}{suffix}" for f in features)]
    flat = [F.col(f"{f}{suffix}.{s}").alias(f"{f}_{s}") for f in features for s in config.STAT_NAMES]
    return df.select(*keep, *flat)


def nest_stats(df: DataFrame, features: Sequence[str] = config.FEATURES, suffix: str = "_stats") -> DataFrame:
    """Inverse of flatten_stats: gather F_<statistic> columns back into F_stats structs."""
    flat_names = {f"{f}_{s}" for f in features for s in config.STAT_NAMES}
    keep = [c for c in df.columns if c not in flat_names]
    nested = [
        F.struct(*[F.col(f"{f}_{s}").cast(t).alias(s) for s, t in config.STAT_FIELDS]).alias(f"{f}{suffix}")
        for f in features
    ]
    return df.select(*keep, *nested)


def feature_columns(features: Sequence[str] = config.FEATURES) -> list[str]:
    """Flat feature names F_<statistic> in the order the model sees them."""
    return [f"{f}_{s}" for f in features for s in config.STAT_NAMES]
