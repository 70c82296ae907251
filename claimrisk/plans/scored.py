"""Reports over the scored daily feed, for claim examiners and monitoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk import config
from claimrisk.functions.columns import ratio
from claimrisk.ml.ensemble import LearnerSizes
from claimrisk.operators.distribution import largest_gap
from claimrisk.operators.ranking import exact_rank
from claimrisk.plans.catalog import require_production
from claimrisk.plans.models import production_models_for, risk_tiles, score_daily_feed, score_lines
from claimrisk.session import new_run_folder, store_root
from claimrisk.sources.tables import read_catalog, read_feed, read_maps
from claimrisk.sources.writers import replace_partitions


def _high() -> Column:
    return F.col("Risk_Category") == config.HIGH_RISK


def _provider_lines(scored: DataFrame) -> DataFrame:
    """Distinct scored feed lines with their provider; a line is High Risk if any of its rows is."""
    keys = ("lob", "servicing_provider_id", "feed_date", *config.FEED_ROW_KEY)
    return scored.where(F.col("Risk_Category").isNotNull()).groupBy(*keys).agg(F.max(_high().cast("int")).alias("_high"))


def _provider_shares(scored: DataFrame, *by: str) -> DataFrame:
    counts = F.count("_high").cast("long").alias("feed_lines"), F.sum("_high").cast("long").alias("high_risk_lines")
    return _provider_lines(scored).groupBy(*by).agg(*counts).withColumn("high_risk_share", ratio("high_risk_lines", "feed_lines"))


def high_risk_by_provider(scored: DataFrame) -> DataFrame:
    """Per LOB and servicing provider: distinct scored feed lines, High Risk lines and their share."""
    return _provider_shares(scored, "lob", "servicing_provider_id")


def provider_risk_trend(scored: DataFrame) -> DataFrame:
    """Each provider's High Risk share by feed day, and whether it rises.

    ``daily_trend`` is the least-squares slope of High Risk (1 or 0) over all of the provider's
    lines in the LOB, by day; null if they are of one day. It comes from sums over days, so the
    lines of a large provider are only ever counted.
    """
    provider = Window.partitionBy("lob", "servicing_provider_id")
    days = _provider_shares(scored, "lob", "servicing_provider_id", "feed_date")
    days = days.withColumn("_x", F.datediff("feed_date", F.min("feed_date").over(provider)).cast("double"))

    def total(of: Column) -> Column:
        return F.sum(of.cast("double")).over(provider)

    x, lines, high = F.col("_x"), F.col("feed_lines"), F.col("high_risk_lines")
    spread = total(lines) * total(lines * x * x) - total(lines * x) * total(lines * x)
    slope = (total(lines) * total(high * x) - total(lines * x) * total(high)) / F.nullif(spread, F.lit(0.0))
    return days.withColumn("daily_trend", slope).drop("_x")


def claim_level_risk(scored: DataFrame) -> DataFrame:
    """Scored feed lines rolled up to claims, ranked per feed day and LOB by their riskiest line."""
    rows = scored.where(F.col("Final_Predictions").isNotNull())
    line = F.struct("seq", "received_at")
    per = rows.groupBy("feed_date", "hc_claim_id", "lob").agg(
        F.countDistinct(line).cast("long").alias("lines"),
        F.max("Final_Predictions").alias("max_score"),
        F.countDistinct(F.when(_high(), line)).cast("long").alias("high_risk_lines"),
    )
    ranked = exact_rank(per, ["feed_date", "lob"], [F.desc_nulls_last("max_score"), F.asc("hc_claim_id")], rank_col="_r")
    return ranked.withColumn("claim_rank", (F.col("_r") + 1).cast("long")).drop("_r")


def daily_score_summary(scored: DataFrame, feed: DataFrame) -> DataFrame:
    """Per feed day and LOB value: distinct feed rows, scored rows, mean and top score, High Risk rows."""
    feed_rows = feed.distinct().groupBy("feed_date", "lob").agg(F.count(F.lit(1)).cast("long").alias("feed_rows"))
    s = scored.groupBy("feed_date", "lob").agg(
        F.count("Final_Predictions").cast("long").alias("scored_rows"),
        F.avg("Final_Predictions").alias("mean_score"),
        F.max("Final_Predictions").alias("max_score"),
        F.sum(_high().cast("int")).cast("long").alias("high_risk_rows"),
    )
    cond = (feed_rows["feed_date"] == s["feed_date"]) & feed_rows["lob"].eqNullSafe(s["lob"])
    return feed_rows.join(s, cond, "left").select(
        feed_rows["feed_date"],
        feed_rows["lob"],
        "feed_rows",
        F.coalesce("scored_rows", F.lit(0)).cast("long").alias("scored_rows"),
        "mean_score",
        "max_score",
        F.coalesce("high_risk_rows", F.lit(0)).cast("long").alias("high_risk_rows"),
    )


#: How many features explain a score at most, and how exactly their evidence is compared.
MAX_REASONS = 3
_EVIDENCE_DIGITS = 9


def score_reasons(scored: DataFrame) -> DataFrame:
    """The claim features that speak most for a payment error, up to three for each scored row.

    ``scored`` has every feature F and its weight of evidence, F_woe. The features are chosen
    within each row, so rows stay where they are. Only evidence above 0 counts; ties go by name.
    """

    def reason(feature: str) -> Column:
        evidence = F.col(f"{feature}_woe")
        return F.struct(
            (-F.round(evidence, _EVIDENCE_DIGITS)).alias("order"),
            F.lit(feature).alias("feature"),
            F.col(feature).cast("string").alias("value"),
            evidence.alias("woe"),
        )

    speaking = F.filter(F.array(*map(reason, config.FEATURES)), lambda r: r["order"] < 0)
    best = F.slice(F.array_sort(speaking), 1, MAX_REASONS)
    row = ("feed_date", "received_at", "hc_claim_id", "seq", "lob", "Final_Predictions", "Risk_Category")
    return scored.select(*row, F.posexplode(best).alias("_place", "_reason")).select(
        *row, (F.col("_place") + 1).cast("int").alias("reason_rank"), "_reason.feature", "_reason.value", "_reason.woe"
    )


def score_drift(scored: DataFrame, held_out: DataFrame, versions: dict[str, int]) -> DataFrame:
    """How far each feed day's scores have moved from those that the model gave held-out lines.

    ``held_out`` has a LOB and a score for each held-out row of the model in use, and
    ``versions`` that model's version by LOB. ``score_shift`` is the greatest difference between
    the shares of scores up to any value.
    """
    days = scored.where(F.col("Final_Predictions").isNotNull()).select("feed_date", "lob", F.col("Final_Predictions").alias("score"))
    gaps = largest_gap(days, held_out, "score", baseline_of="lob", by=("feed_date", "lob"))
    means = days.groupBy("feed_date", "lob").agg(F.avg("score").alias("mean_score"))
    base_means = held_out.groupBy("lob").agg(F.avg("score").alias("held_out_mean"))
    version = F.create_map(*[F.lit(x) for pair in versions.items() for x in pair])[F.col("lob")]
    return gaps.join(means, ["feed_date", "lob"]).join(base_means, "lob").select(
        "feed_date",
        "lob",
        version.cast("int").alias("model_version"),
        F.col("rows").cast("long").alias("scored_rows"),
        F.col("baseline_rows").cast("long").alias("held_out_rows"),
        "mean_score",
        "held_out_mean",
        F.col("gap").alias("score_shift"),
    )


def explain_feed_scores(
    spark: SparkSession,
    tables_dir: str,
    *,
    lobs: Sequence[str] = config.LOBS,
    store: str | None = None,
    sizes: LearnerSizes = LearnerSizes(),
    seed: int = 42,
) -> DataFrame:
    """Score the feed and name the reasons, from the statistics kept with each LOB's model."""
    models = production_models_for(spark, tables_dir, lobs, store_root(spark, store), sizes=sizes, seed=seed)
    features = [*config.FEATURES, *[f"{f}_woe" for f in config.FEATURES]]
    return score_reasons(risk_tiles(score_lines(spark, read_feed(spark, tables_dir), read_maps(spark, tables_dir), models, features)))


def feed_score_drift(
    spark: SparkSession,
    tables_dir: str,
    *,
    lobs: Sequence[str] = config.LOBS,
    store: str | None = None,
    sizes: LearnerSizes = LearnerSizes(),
    seed: int = 42,
) -> DataFrame:
    """Score the feed and compare every day with the held-out scores stored beside each LOB's model."""
    models = production_models_for(spark, tables_dir, lobs, store_root(spark, store), sizes=sizes, seed=seed)
    versions = {lob: version for lob, version, _ in require_production(read_catalog(spark, tables_dir), lobs)}
    held_out = spark.read.schema("lob string, score double").parquet(*[f"{folder}/held_out" for folder in models.values()])
    scored = score_lines(spark, read_feed(spark, tables_dir), read_maps(spark, tables_dir), models)
    return score_drift(scored.select("feed_date", "lob", "Final_Predictions").checkpoint(), held_out, versions)


def rerank_late_lines(feed: DataFrame, maps: dict[str, DataFrame], models: dict[str, str], table: str) -> DataFrame:
    """Rank feed days again for which lines arrived late, and show which lines change category.

    A line is late when it is received after its feed day has ended. The others are scored,
    ranked and stored in ``table`` first. Then only the late lines are scored, and only the feed
    days and LOBs that have some are ranked and stored again. Returns every line of these.
    ``models`` has the model folder of each LOB.
    """
    spark, group = feed.sparkSession, ["feed_date", "lob"]
    late = F.col("received_at") >= F.date_add("feed_date", 1).cast("timestamp_ntz")

    first = risk_tiles(score_lines(spark, feed.where(~late), maps, models)).drop("rank", "tile")
    replace_partitions(first, table, group)
    stored = spark.read.schema(first.schema).parquet(table).select(*first.columns)

    arrived = score_lines(spark, feed.where(late), maps, models).checkpoint()
    # A row for each feed day and LOB with late lines.
    before = stored.join(F.broadcast(arrived.select(*group).distinct()), group, "left_semi").withColumnRenamed("Risk_Category", "_first")
    again = risk_tiles(before.unionByName(arrived, allowMissingColumns=True)).drop("rank", "tile").checkpoint()
    replace_partitions(again.drop("_first"), table, group)

    # A line has a row for each of its descriptions. 'High Risk' sorts before 'Low Risk', so the least category counts.
    return again.groupBy("feed_date", "received_at", "hc_claim_id", "seq", "lob").agg(
        F.max("Final_Predictions").alias("Final_Predictions"),
        F.min("_first").alias("first_category"),
        F.min("Risk_Category").alias("Risk_Category"),
    )


def high_risk_by_provider_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_risk_by_provider(score_daily_feed(spark, tables_dir))


def provider_risk_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_risk_trend(score_daily_feed(spark, tables_dir))


def claim_level_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claim_level_risk(score_daily_feed(spark, tables_dir))


def daily_score_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_score_summary(score_daily_feed(spark, tables_dir), read_feed(spark, tables_dir))


def score_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explain_feed_scores(spark, tables_dir)


def score_drift_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_score_drift(spark, tables_dir)


def rerank_late_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = store_root(spark)
    models = production_models_for(spark, tables_dir, config.LOBS, root, sizes=LearnerSizes(), seed=42)
    table = f"{new_run_folder(root, 'reranked_predictions')}/table"
    return rerank_late_lines(read_feed(spark, tables_dir), read_maps(spark, tables_dir), models, table)
