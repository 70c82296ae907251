"""How the feed differs from the history the statistics were fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk import config
from claimrisk.functions.columns import age_group, as_category, exact_lob, share
from claimrisk.operators.enrich import enrich_for_scoring
from claimrisk.operators.woe import encode
from claimrisk.plans.history import AGE_GROUP_SQL_EXPR, WOE_TABLE_SQL, encoding_joins_sql, woe_table
from claimrisk.sources.tables import read_feed, read_history, read_maps

FEED_KEY = ("hc_claim_id", "seq", "received_at")


def feed_rows_for_encoding(feed: DataFrame, maps: dict[str, DataFrame]) -> DataFrame:
    """Distinct feed rows of exact LOB names, enriched as scoring does, with the age band."""
    return enrich_for_scoring(feed.where(exact_lob("lob")), maps).withColumn("age_group", age_group("mem_age"))


def encode_feed(feed: DataFrame, history: DataFrame, maps: dict[str, DataFrame]) -> DataFrame:
    """Feed rows with each feature's weight of evidence fitted on history; unseen or null is 0."""
    stats = woe_table(history, maps).checkpoint(eager=True)
    rows = feed_rows_for_encoding(feed, maps)
    enc = encode(rows, stats, fields=["woe"])
    return enc.select("feed_date", "received_at", "hc_claim_id", "seq", "lob", *[f"{f}_woe" for f in config.FEATURES])


def _feed_categories(rows: DataFrame, missing: str | None) -> DataFrame:
    texts = rows.select("lob", *FEED_KEY, *[as_category(f, missing).alias(f) for f in config.FEATURES])
    return texts.unpivot(["lob", *FEED_KEY], list(config.FEATURES), "variable_name", "category")


def unseen_feed_categories(feed: DataFrame, history: DataFrame, maps: dict[str, DataFrame]) -> DataFrame:
    """Per LOB and feature, feed values the fitted statistics never saw, with the feed lines carrying them."""
    stats = woe_table(history, maps).select("lob", "variable_name", "category")
    cats = _feed_categories(feed_rows_for_encoding(feed, maps), None).where(F.col("category").isNotNull())
    unseen = cats.join(stats, ["lob", "variable_name", "category"], "left_anti")
    return unseen.groupBy("lob", "variable_name", "category").agg(
        F.countDistinct(*FEED_KEY).cast("long").alias("feed_lines")
    )


def feed_drift_psi(feed: DataFrame, history: DataFrame, maps: dict[str, DataFrame]) -> DataFrame:
    """Population stability index per LOB and feature between feed and history category shares."""
    stats = woe_table(history, maps)
    hist = stats.select("lob", "variable_name", "category", F.col("count").alias("_h_n"))
    fed = (
        _feed_categories(feed_rows_for_encoding(feed, maps), config.MISSING_CATEGORY)
        .groupBy("lob", "variable_name", "category")
        .agg(F.count(F.lit(1)).alias("_f_n"))
    )
    both = hist.join(fed, ["lob", "variable_name", "category"], "full_outer").fillna(0, ["_h_n", "_f_n"])
    totals = both.groupBy("lob", "variable_name").agg(F.sum("_h_n").alias("_h_t"), F.sum("_f_n").alias("_f_t"))
    shares = both.join(totals, ["lob", "variable_name"]).withColumn("h", share("_h_n", "_h_t")).withColumn("f", share("_f_n", "_f_t"))
    term = F.when((F.col("h") > 0) & (F.col("f") > 0), (F.col("f") - F.col("h")) * F.ln(F.col("f") / F.col("h"))).otherwise(0.0)
    return shares.groupBy("lob", "variable_name").agg(
        F.sum(term).alias("psi"),
        F.count(F.lit(1)).cast("long").alias("categories"),
        F.sum(F.when(F.col("h") == 0, 1).otherwise(0)).cast("long").alias("new_categories"),
    )


def encode_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_feed(read_feed(spark, tables_dir), read_history(spark, tables_dir), read_maps(spark, tables_dir))


def unseen_feed_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unseen_feed_categories(read_feed(spark, tables_dir), read_history(spark, tables_dir), read_maps(spark, tables_dir))


def feed_drift_psi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_drift_psi(read_feed(spark, tables_dir), read_history(spark, tables_dir), read_maps(spark, tables_dir))


DEDUPE_COLUMNS = (
    "feed_date",
    "received_at",
    "hc_claim_id",
    "seq",
    "lob",
    "icd_map",
    "cpt_map",
    "drg_map",
    "tos_map",
    "tos_group",
    "pos_map",
    "pos_setting",
)


def dedupe_enriched(feed: DataFrame, maps: dict[str, DataFrame]) -> DataFrame:
    """All feed rows enriched as scoring does: identical rows collapse after each lookup."""
    rows = feed.select("feed_date", "received_at", "hc_claim_id", "seq", "lob", "idcd_id", "cpt_hcpc", "drg_code", "tos", "pos")
    return enrich_for_scoring(rows, maps).select(*DEDUPE_COLUMNS)


def dedupe_enriched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_enriched(read_feed(spark, tables_dir), read_maps(spark, tables_dir))


# ----- DuckDB statements stating what the feed encodings return -----

_SCORING_MAPS_SQL = """
  i AS (SELECT DISTINCT icd_cm_codes, abs FROM icd_map),
  c AS (SELECT DISTINCT codes, description FROM cpt_map),
  d AS (SELECT DISTINCT codes, description FROM drg_map),
  t AS (SELECT DISTINCT tos, tos_desc, tos_group FROM tos_map),
  p AS (SELECT DISTINCT pos, pos_name, pos_setting FROM pos_map)"""

_SCORING_JOINS_SQL = """
  LEFT JOIN i ON f.idcd_id IS NOT DISTINCT FROM i.icd_cm_codes
  LEFT JOIN c ON f.cpt_hcpc IS NOT DISTINCT FROM c.codes
  LEFT JOIN d ON f.drg_code IS NOT DISTINCT FROM d.codes
  LEFT JOIN t ON f.tos IS NOT DISTINCT FROM t.tos
  LEFT JOIN p ON f.pos IS NOT DISTINCT FROM p.pos"""

DEDUPE_ENRICHED_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM daily_feed),{_SCORING_MAPS_SQL}
SELECT DISTINCT f.feed_date, f.received_at, f.hc_claim_id, f.seq, f.lob, i.abs AS icd_map, c.description AS cpt_map,
  coalesce(d.description, 'Others') AS drg_map, t.tos_desc AS tos_map, t.tos_group, p.pos_name AS pos_map, p.pos_setting
FROM f {_SCORING_JOINS_SQL}
"""

# Feed rows as scoring encodes them: exact LOB names, scoring enrichment, age band.
FEED_ROWS_SQL = f"""
  WITH f AS (SELECT DISTINCT * FROM daily_feed WHERE lob IN ('Commercial', 'Medicare', 'MediAid')),{_SCORING_MAPS_SQL}
  SELECT DISTINCT f.*, {AGE_GROUP_SQL_EXPR.replace('mem_age', 'f.mem_age')} AS age_group, i.abs AS icd_map,
    c.description AS cpt_map, coalesce(d.description, 'Others') AS drg_map, t.tos_desc AS tos_map, t.tos_group,
    p.pos_name AS pos_map, p.pos_setting
  FROM f {_SCORING_JOINS_SQL}
"""

_FEED_FROM, _FEED_VALUES = encoding_joins_sql(FEED_ROWS_SQL, WOE_TABLE_SQL, lambda i, f: f"coalesce(w{i}.woe, 0) AS {f}_woe")
ENCODE_FEED_SQL = f"""
SELECT r.feed_date, r.received_at, r.hc_claim_id, r.seq, r.lob,
  {_FEED_VALUES}
FROM {_FEED_FROM}
"""

_FEED_LONG_SQL = f"""
  UNPIVOT (SELECT lob, hc_claim_id, seq, received_at,
    {", ".join(f"coalesce(CAST({f} AS VARCHAR), chr(0)) AS {f}" for f in config.FEATURES)}
    FROM ({FEED_ROWS_SQL}))
  ON {", ".join(config.FEATURES)} INTO NAME variable_name VALUE category
"""

UNSEEN_FEED_CATEGORIES_SQL = f"""
WITH l AS (SELECT * FROM ({_FEED_LONG_SQL}) WHERE category <> chr(0)),
w AS ({WOE_TABLE_SQL})
SELECT l.lob, l.variable_name, l.category, count(DISTINCT (l.hc_claim_id, l.seq, l.received_at)) AS feed_lines
FROM l WHERE NOT EXISTS (
  SELECT 1 FROM w WHERE w.lob = l.lob AND w.variable_name = l.variable_name AND w.category = l.category)
GROUP BY ALL
"""

FEED_DRIFT_PSI_SQL = f"""
WITH w AS ({WOE_TABLE_SQL}),
h AS (SELECT lob, variable_name, category, count AS hn FROM w),
fl AS (SELECT lob, variable_name, CASE WHEN category = chr(0) THEN 'NA' ELSE category END AS category FROM ({_FEED_LONG_SQL})),
f AS (SELECT lob, variable_name, category, count(*) AS fn FROM fl GROUP BY ALL),
b AS (
  SELECT coalesce(h.lob, f.lob) AS lob, coalesce(h.variable_name, f.variable_name) AS variable_name,
    coalesce(hn, 0) AS hn, coalesce(fn, 0) AS fn
  FROM h FULL OUTER JOIN f ON h.lob = f.lob AND h.variable_name = f.variable_name AND h.category = f.category),
s AS (
  SELECT *, CASE WHEN sum(hn) OVER (PARTITION BY lob, variable_name) = 0 THEN 0 ELSE hn / sum(hn) OVER (PARTITION BY lob, variable_name) END AS hs,
    CASE WHEN sum(fn) OVER (PARTITION BY lob, variable_name) = 0 THEN 0 ELSE fn / sum(fn) OVER (PARTITION BY lob, variable_name) END AS fs
  FROM b)
SELECT lob, variable_name, sum(CASE WHEN hs > 0 AND fs > 0 THEN (fs - hs) * ln(fs / hs) ELSE 0 END) AS psi,
  count(*) AS categories, count(*) FILTER (WHERE hs = 0) AS new_categories
FROM s GROUP BY ALL
"""
