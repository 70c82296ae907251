"""Monotonic quantile binning of a numeric feature, per LOB.

Only a histogram of (LOB, value) leaves the claim-sized data: it is built by a map-side
combined aggregate, so hot values cost nothing extra. The feature is a code with a bounded
domain (revenue codes have three digits), so every later step works on histogram-sized
tables: candidate edges for each bin count k, bin counts, and the monotonicity check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.functions.columns import share, woe

MAX_BINS = 20
MIN_BINS = 2


def value_histogram(lines: DataFrame, value: str, *, label: str = "error", by: str = "lob") -> DataFrame:
    """(by, value, rows, events, cumulative rows) over lines with a non-null value."""
    h = (
        lines.where(F.col(value).isNotNull())
        .groupBy(by, F.col(value).cast("double").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("long")).alias("events"))
    )
    w = Window.partitionBy(by).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return h.withColumn("cum", F.sum("rows").over(w)).withColumn("m", F.sum("rows").over(Window.partitionBy(by)))


def monotonic_bins(
    lines: DataFrame,
    value: str = "revenue_code",
    *,
    label: str = "error",
    by: str = "lob",
    max_bins: int = MAX_BINS,
    min_bins: int = MIN_BINS,
) -> DataFrame:
    """The largest k in max_bins..min_bins whose quantile bins have strictly monotonic event rates.

    Edge j of k is the value at 1-based sorted position ceil(j*m/k); bins are right-closed,
    open at both outer ends. k qualifies when edges strictly increase, no bin is empty and
    event rates strictly rise or strictly fall. Without a qualifying k, k = min_bins.
    Output: (by, bin, lower, upper, count, event, event_rate, woe, information_value).
    """
    hist = value_histogram(lines, value, label=label, by=by)
    ks = F.sequence(F.lit(min_bins), F.lit(max_bins))
    groups = hist.select(by, "m").distinct()
    # Candidate edge positions for every k and j.
    pos = (
        groups.withColumn("k", F.explode(ks))
        .withColumn("j", F.explode(F.sequence(F.lit(1), F.col("k") - 1)))
        .withColumn("pos", ((F.col("j") * F.col("m") + F.col("k") - 1) - F.pmod(F.col("j") * F.col("m") + F.col("k") - 1, F.col("k"))) / F.col("k"))
        .withColumn("pos", F.col("pos").cast("long"))
    )
    h = hist.select(F.col(by).alias("_h_by"), "value", (F.col("cum") - F.col("rows")).alias("_lo"), F.col("cum").alias("_hi"))
    edges = pos.join(h, (pos[by] == h["_h_by"]) & (pos["pos"] > h["_lo"]) & (pos["pos"] <= h["_hi"])).select(
        by, "k", "j", F.col("value").alias("edge")
    )
    edge_lists = edges.groupBy(by, "k").agg(F.sort_array(F.collect_list(F.struct("j", "edge"))).alias("_e")).select(
        by, "k", F.transform("_e", lambda s: s["edge"]).alias("edges")
    )
    hv = hist.select(F.col(by).alias("_v_by"), "value", "rows", "events")
    binned = (
        edge_lists.join(hv, edge_lists[by] == hv["_v_by"])
        .withColumn("bin", (F.size(F.filter("edges", lambda e: e < F.col("value"))) + 1).cast("int"))
        .groupBy(by, "k", "bin")
        .agg(F.sum("rows").alias("count"), F.sum("events").alias("event"), F.first("edges").alias("edges"))
    )
    rate = share("event", "count")
    wk = Window.partitionBy(by, "k").orderBy("bin")
    checks = (
        binned.withColumn("event_rate", rate)
        .withColumn("_d", F.signum(F.col("event_rate") - F.lag("event_rate").over(wk)))
        .groupBy(by, "k")
        .agg(
            F.count(F.lit(1)).alias("_bins"),
            F.min("_d").alias("_dmin"),
            F.max("_d").alias("_dmax"),
            F.first("edges").alias("edges"),
        )
        .withColumn(
            "_increasing_edges",
            F.aggregate(
                F.sequence(F.lit(1), F.greatest(F.size("edges") - 1, F.lit(1))),
                F.lit(True),
                lambda acc, i: acc & ((F.size("edges") < 2) | (F.element_at("edges", i) < F.element_at("edges", i + 1))),
            ),
        )
        .withColumn(
            "_ok",
            F.col("_increasing_edges")
            & (F.col("_bins") == F.col("k"))
            & (((F.col("_dmin") == 1) & (F.col("_dmax") == 1)) | ((F.col("_dmin") == -1) & (F.col("_dmax") == -1))),
        )
    )
    chosen = checks.groupBy(by).agg(
        F.coalesce(F.max(F.when(F.col("_ok"), F.col("k"))), F.lit(min_bins)).alias("k")
    )
    sel = chosen.join(edge_lists, [by, "k"])
    grid = sel.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("k")))).select(by, "k", "bin", "edges")
    counts = binned.select(F.col(by).alias("_c_by"), F.col("k").alias("_c_k"), F.col("bin").alias("_c_bin"), "count", "event")
    full = grid.join(
        counts, (grid[by] == counts["_c_by"]) & (grid["k"] == counts["_c_k"]) & (grid["bin"] == counts["_c_bin"]), "left"
    ).select(
        by,
        "k",
        "bin",
        F.when(F.col("bin") > 1, F.element_at("edges", F.col("bin") - 1)).alias("lower"),
        F.when(F.col("bin") < F.col("k"), F.element_at("edges", F.col("bin"))).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("event"), F.lit(0)).cast("long").alias("event"),
    )
    g = Window.partitionBy(by)
    stats = (
        full.withColumn("event_rate", F.when(F.col("count") > 0, F.col("event") / F.col("count")))
        .withColumn("_p", share("event", F.sum("event").over(g)))
        .withColumn("_q", share(F.col("count") - F.col("event"), F.sum(F.col("count") - F.col("event")).over(g)))
        .withColumn("woe", woe("_p", "_q"))
        .withColumn("information_value", F.sum((F.col("_p") - F.col("_q")) * F.col("woe")).over(g))
    )
    return stats.select(
        by, "bin", F.col("lower").cast("double"), F.col("upper").cast("double"), "count", "event", "event_rate", "woe", "information_value"
    )
