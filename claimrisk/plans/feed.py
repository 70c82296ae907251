"""Reports and ranking over the daily feed, and the stand-in-score ranking of history lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk import config
from claimrisk.functions.columns import exact_lob, risk_category
from claimrisk.operators.coverage import coverage_metrics, coverage_table
from claimrisk.operators.current import current_lines, labelled, latest_per_key
from claimrisk.operators.ranking import exact_rank, with_tiles
from claimrisk.operators.scores import attach_provider_score, provider_error_rates
from claimrisk.operators.split import stratified_split
from claimrisk.sources.schemas import FEED_COLUMNS
from claimrisk.sources.tables import read_feed, read_history

FEED_ORDER_KEYS = ("hc_claim_id", "seq", "received_at")


def scan_feed(feed: DataFrame, lobs: Sequence[str] = config.LOBS) -> DataFrame:
    """Feed rows whose LOB equals one of ``lobs`` exactly; repeats kept."""
    return feed.where(exact_lob("lob", lobs))


def latest_feed_lines(feed: DataFrame) -> DataFrame:
    """One row per feed line (hc_claim_id, seq): its most recently received version."""
    return latest_per_key(feed, ("hc_claim_id", "seq"), "received_at")


def late_feed_rows(feed: DataFrame) -> DataFrame:
    """Distinct feed rows received at or after the midnight ending their feed day, with the delay in hours."""
    midnight = F.date_add("feed_date", 1).cast("timestamp_ntz")
    rows = feed.select("feed_date", "received_at", "hc_claim_id", "seq", "lob").distinct()
    late = rows.where(F.col("received_at") >= midnight)
    micros = F.timestamp_diff("MICROSECOND", midnight, F.col("received_at"))
    return late.withColumn("delay_hours", micros.cast("double") / F.lit(3_600_000_000.0))


def history_provider_rates(history: DataFrame) -> DataFrame:
    """Stand-in score table: provider error rate among current lines of each LOB."""
    lines = labelled(current_lines(history, ["servicing_provider_id", "adj_int_amt"]))
    return provider_error_rates(lines)


def scored_feed_rows(feed: DataFrame, rates: DataFrame, lobs: Sequence[str] = config.LOBS) -> DataFrame:
    """Distinct feed rows with an exact LOB name, each with its stand-in score."""
    rows = feed.where(exact_lob("lob", lobs)).distinct()
    return attach_provider_score(rows, rates)


def feed_order(score: str = "score") -> list:
    return [F.desc_nulls_last(score), *[F.asc_nulls_first(k) for k in FEED_ORDER_KEYS]]


def rank_tiles(feed: DataFrame, rates: DataFrame, q: int = config.SCORE_TILES) -> DataFrame:
    """Per feed day and LOB, exact score ranks cut into q tiles (tile 1 riskiest)."""
    scored = scored_feed_rows(feed, rates).select("feed_date", "received_at", "hc_claim_id", "seq", "lob", "score")
    return with_tiles(scored, ["feed_date", "lob"], feed_order(), q)


def risk_categories(feed: DataFrame, rates: DataFrame, q: int = config.SCORE_TILES) -> DataFrame:
    """Every distinct feed row with its score and risk category; rows of other LOB values get nulls."""
    scored = scored_feed_rows(feed, rates)
    tiled = with_tiles(scored, ["feed_date", "lob"], feed_order(), q)
    ranked = tiled.withColumn("Risk_Category", risk_category("tile")).drop("rank", "tile")
    others = (
        feed.where(~exact_lob("lob"))
        .distinct()
        .withColumn("score", F.lit(None).cast("double"))
        .withColumn("Risk_Category", F.lit(None).cast("string"))
    )
    return ranked.unionByName(others).select(*FEED_COLUMNS, "score", "Risk_Category")


def attach_scores(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Every feed row, repeats kept, paired with each scored row of the same day, claim, line and LOB."""
    scored = scored_feed_rows(feed, rates).select(
        F.col("feed_date").alias("_f_date"),
        F.col("hc_claim_id").alias("_f_claim"),
        F.col("seq").alias("_f_seq"),
        F.col("lob").alias("_f_lob"),
        "score",
    )
    left = feed.select("feed_date", "received_at", "hc_claim_id", "seq", "lob")
    cond = (
        (left["feed_date"] == scored["_f_date"])
        & (left["hc_claim_id"] == scored["_f_claim"])
        & (left["seq"] == scored["_f_seq"])
        & (left["lob"] == scored["_f_lob"])
    )
    return left.join(scored, cond, "left").select("feed_date", "received_at", "hc_claim_id", "seq", "lob", "score")


def scored_history_lines(history: DataFrame) -> DataFrame:
    """Current labelled lines with their stand-in score."""
    lines = labelled(current_lines(history, ["servicing_provider_id", "adj_int_amt"]))
    return attach_provider_score(lines, provider_error_rates(lines))


def score_rank(history: DataFrame) -> DataFrame:
    """Exact zero-based rank of every current line by descending stand-in score within its LOB."""
    scored = scored_history_lines(history).select("lob", "hc_claim_id", "seq", "score")
    order = [F.desc_nulls_last("score"), F.asc("hc_claim_id"), F.asc("seq")]
    return exact_rank(scored, ["lob"], order)


def history_coverage(history: DataFrame) -> DataFrame:
    """Nine-tile error coverage of the stand-in score per LOB."""
    return coverage_table(scored_history_lines(history), score="score", label="error")


def split_lines(history: DataFrame, seed: int = 42) -> DataFrame:
    """Current lines marked 'test' (one fifth, stratified on the label) or 'train'."""
    lines = labelled(current_lines(history, ["adj_int_amt"])).select("lob", "hc_claim_id", "seq", "error")
    return stratified_split(lines, seed=seed)


def approx_risk_cutoff(feed: DataFrame, rates: DataFrame, exact_limit: int = 100_000, accuracy: int = 100_000) -> DataFrame:
    """Per feed day and LOB, the score at rank round(0.3*(n-1)) by descending score.

    Groups with at most ``exact_limit`` rows are ranked exactly inside one task each (their
    size is proven by the count); larger groups use a quantile sketch whose rank error is
    at most n/accuracy, so no group is ever sorted as a whole.
    """
    rows = scored_feed_rows(feed, rates).where(F.col("score").isNotNull()).select(
        "feed_date", "lob", "score", *FEED_ORDER_KEYS
    )
    sizes = rows.groupBy("feed_date", "lob").agg(F.count(F.lit(1)).alias("n"))
    sized = rows.join(sizes, ["feed_date", "lob"])
    small = sized.where(F.col("n") <= exact_limit)
    w = Window.partitionBy("feed_date", "lob").orderBy(*feed_order())
    target = F.floor(F.lit(0.3) * (F.col("n") - 1) + F.lit(0.5))
    exact = (
        small.withColumn("_r", F.row_number().over(w) - 1)
        .where(F.col("_r") == target)
        .select("feed_date", "lob", F.col("score").alias("cutoff"), "n")
    )
    big = sized.where(F.col("n") > exact_limit)
    approx = big.groupBy("feed_date", "lob", "n").agg(
        F.percentile_approx("score", 0.7, accuracy).alias("cutoff")
    ).select("feed_date", "lob", "cutoff", "n")
    return exact.unionByName(approx).select("feed_date", "lob", "cutoff", F.col("n").cast("long"))


# ----- jobs -----


def scan_feed_job(spark: SparkSession, tables_dir: str, lobs: Sequence[str] = config.LOBS) -> DataFrame:
    return scan_feed(read_feed(spark, tables_dir), lobs)


def latest_feed_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_feed_lines(read_feed(spark, tables_dir))


def late_feed_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_feed_rows(read_feed(spark, tables_dir))


def rank_tiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_tiles(read_feed(spark, tables_dir), history_provider_rates(read_history(spark, tables_dir)))


def risk_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk_categories(read_feed(spark, tables_dir), history_provider_rates(read_history(spark, tables_dir)))


def attach_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attach_scores(read_feed(spark, tables_dir), history_provider_rates(read_history(spark, tables_dir)))


def score_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_rank(read_history(spark, tables_dir))


def coverage_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_coverage(read_history(spark, tables_dir))


def coverage_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage_metrics(history_coverage(read_history(spark, tables_dir)))


def stratified_split_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return split_lines(read_history(spark, tables_dir), seed)


def approx_risk_cutoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_risk_cutoff(read_feed(spark, tables_dir), history_provider_rates(read_history(spark, tables_dir)))


# ----- DuckDB statements stating what the feed queries return -----

_EXACT_LOB = "lob IN ('Commercial', 'Medicare', 'MediAid')"

SCAN_FEED_SQL = f"SELECT * FROM daily_feed WHERE {_EXACT_LOB}"

LATE_FEED_ROWS_SQL = """
SELECT DISTINCT feed_date, received_at, hc_claim_id, seq, lob,
  (epoch_us(received_at) - epoch_us(CAST(feed_date + 1 AS TIMESTAMP))) / 3600000000.0 AS delay_hours
FROM daily_feed WHERE received_at >= CAST(feed_date + 1 AS TIMESTAMP)
"""

LATEST_FEED_LINES_SQL = """
SELECT * FROM daily_feed
QUALIFY row_number() OVER (PARTITION BY hc_claim_id, seq ORDER BY received_at DESC) = 1
"""

# Stand-in score: provider error rate among current lines of the LOB.
PROVIDER_RATES_SQL = """
  SELECT lob, servicing_provider_id, avg(CASE WHEN NOT isnan(adj_int_amt) AND adj_int_amt > 0 THEN 1 ELSE 0 END) AS score
  FROM (SELECT * FROM claim_history
        QUALIFY row_number() OVER (PARTITION BY hc_claim_id, seq, lob ORDER BY loaded_at DESC) = 1)
  WHERE servicing_provider_id IS NOT NULL
  GROUP BY lob, servicing_provider_id
"""

SCORED_FEED_SQL = f"""
  SELECT f.*, r.score FROM (SELECT DISTINCT * FROM daily_feed WHERE {_EXACT_LOB}) f
  LEFT JOIN ({PROVIDER_RATES_SQL}) r ON f.lob = r.lob AND f.servicing_provider_id = r.servicing_provider_id
"""

RANK_TILES_SQL = f"""
WITH s AS ({SCORED_FEED_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY feed_date, lob ORDER BY score DESC NULLS LAST, hc_claim_id, seq, received_at) - 1 AS rank,
    count(*) OVER (PARTITION BY feed_date, lob) AS n
  FROM s)
SELECT feed_date, received_at, hc_claim_id, seq, lob, score, rank,
  CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (rank * 10 + n - 2) // (n - 1)) END AS INTEGER) AS tile
FROM r
"""

RISK_CATEGORY_SQL = f"""
WITH t AS ({RANK_TILES_SQL})
SELECT f.*, t.score, CASE WHEN t.tile IS NULL THEN NULL WHEN t.tile <= 3 THEN 'High Risk' ELSE 'Low Risk' END AS Risk_Category
FROM (SELECT DISTINCT * FROM daily_feed) f
LEFT JOIN t ON f.hc_claim_id = t.hc_claim_id AND f.seq = t.seq AND f.received_at = t.received_at AND f.{_EXACT_LOB}
"""

ATTACH_SCORES_SQL = f"""
WITH s AS ({SCORED_FEED_SQL})
SELECT f.feed_date, f.received_at, f.hc_claim_id, f.seq, f.lob, s.score
FROM daily_feed f LEFT JOIN s
  ON f.feed_date = s.feed_date AND f.hc_claim_id = s.hc_claim_id AND f.seq = s.seq AND f.lob = s.lob
"""

_SCORED_LINES_SQL = f"""
  SELECT c.*, r.score FROM (
    SELECT *, CASE WHEN NOT isnan(adj_int_amt) AND adj_int_amt > 0 THEN 1 ELSE 0 END AS error FROM claim_history
    QUALIFY row_number() OVER (PARTITION BY hc_claim_id, seq, lob ORDER BY loaded_at DESC) = 1) c
  LEFT JOIN ({PROVIDER_RATES_SQL}) r ON c.lob = r.lob AND c.servicing_provider_id = r.servicing_provider_id
"""

SCORE_RANK_SQL = f"""
SELECT lob, hc_claim_id, seq, score,
  row_number() OVER (PARTITION BY lob ORDER BY score DESC NULLS LAST, hc_claim_id, seq) - 1 AS rank
FROM ({_SCORED_LINES_SQL})
"""

COVERAGE_TABLE_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY lob ORDER BY score DESC NULLS LAST, hc_claim_id, seq) - 1 AS rk,
    count(*) OVER (PARTITION BY lob) AS n
  FROM ({_SCORED_LINES_SQL})),
t AS (SELECT *, CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (rk * 9 + n - 2) // (n - 1)) END AS tile FROM r),
g AS (SELECT DISTINCT lob, unnest(range(1, 10)) AS Quantile FROM t),
per AS (SELECT lob, tile, count(*) AS c, max(score) AS mx, min(score) AS mn, sum(error) AS e FROM t GROUP BY ALL),
j AS (
  SELECT g.lob, CAST(g.Quantile AS INTEGER) AS Quantile, coalesce(per.c, 0) AS Quantile_count,
    per.mx AS Prediction_probablity_max, per.mn AS Prediction_probablity_min, CAST(coalesce(per.e, 0) AS BIGINT) AS Errors_Coverage
  FROM g LEFT JOIN per ON g.lob = per.lob AND g.Quantile = per.tile)
SELECT *, CASE WHEN sum(Errors_Coverage) OVER (PARTITION BY lob) = 0 THEN NULL
  ELSE 100.0 * sum(Errors_Coverage) OVER (PARTITION BY lob ORDER BY Quantile) / sum(Errors_Coverage) OVER (PARTITION BY lob) END
  AS Error_cum_percent
FROM j
"""

COVERAGE_METRICS_SQL = f"""
SELECT lob, max(CASE WHEN Quantile = 1 THEN Error_cum_percent END) AS Q1_Coverage,
  max(CASE WHEN Quantile = 2 THEN Error_cum_percent END) AS Q2_Coverage,
  max(CASE WHEN Quantile = 3 THEN Error_cum_percent END) AS Q3_Coverage
FROM ({COVERAGE_TABLE_SQL}) GROUP BY lob
"""

STRATIFIED_SPLIT_SQL = """
WITH c AS (
  SELECT lob, hc_claim_id, seq, CASE WHEN NOT isnan(adj_int_amt) AND adj_int_amt > 0 THEN 1 ELSE 0 END AS error
  FROM claim_history
  QUALIFY row_number() OVER (PARTITION BY hc_claim_id, seq, lob ORDER BY loaded_at DESC) = 1),
k AS (SELECT lob, error, count(*) AS nc FROM c GROUP BY ALL),
n AS (SELECT lob, sum(nc) AS n, (sum(nc) + 4) // 5 AS t FROM k GROUP BY lob),
q AS (
  SELECT k.lob, k.error, (n.t * k.nc) // n.n AS base, (n.t * k.nc) % n.n AS rem, n.t FROM k JOIN n USING (lob)),
q2 AS (
  SELECT *, t - sum(base) OVER (PARTITION BY lob) AS leftover,
    row_number() OVER (PARTITION BY lob ORDER BY rem DESC, error) - 1 AS ord FROM q),
quota AS (SELECT lob, error, base + CASE WHEN ord < leftover THEN 1 ELSE 0 END AS test_rows FROM q2),
r AS (
  SELECT c.*, row_number() OVER (PARTITION BY lob, error ORDER BY md5('42:' || hc_claim_id || ':' || seq), hc_claim_id, seq) - 1 AS rk
  FROM c)
SELECT r.lob, r.hc_claim_id, r.seq, r.error, CASE WHEN r.rk < quota.test_rows THEN 'test' ELSE 'train' END AS part
FROM r JOIN quota USING (lob, error)
"""
