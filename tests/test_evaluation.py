"""Backtests, encodings of missing values, reasons, drift and late lines, with small learners."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimrisk import config
from claimrisk.ml.ensemble import LearnerSizes
from claimrisk.plans import scored
from claimrisk.plans.models import parts_known_at, production_models_for, reviewed_parts, score_daily_feed, score_feed
from claimrisk.session import checkpoint_dir, new_run_folder
from claimrisk.sources.schemas import CLAIM_HISTORY
from claimrisk.sources.tables import read_feed, read_maps

SMALL = LearnerSizes(forest_trees=4, forest_group=4, forest_depth=4, boosting_rounds=3, network_iterations=10)
LOB = "Medicare"


@pytest.fixture(scope="module")
def options(spark):
    """One store for all tests, so that a model fitted once is used again."""
    return {"lobs": [LOB], "sizes": SMALL, "store": new_run_folder(checkpoint_dir(spark), "evaluation-tests")}


def _history(spark, *rows):
    """Made-up claim lines: (claim, day loaded, adjusted amount)."""
    keys = [(c, 1, LOB, dt.date(2025, 1, 1), dt.datetime(2025, 1, day), amount) for c, day, amount in rows]
    schema = "hc_claim_id long, seq int, lob string, service_date date, loaded_at timestamp_ntz, adj_int_amt double"
    return spark.createDataFrame([], CLAIM_HISTORY).unionByName(spark.createDataFrame(keys, schema), allowMissingColumns=True)


def test_parts_known_at_a_cutoff(spark):
    rows = _history(spark, (1, 1, 0.0), (1, 3, 5.0), (1, 9, 0.0), (2, 5, 7.0), (2, 9, 0.0), (2, 9, 0.0), (3, 4, None))
    parts = parts_known_at(dt.datetime(2025, 1, 5))(rows).collect()
    assert sorted((r.hc_claim_id, r.part, r.error) for r in parts) == [(1, "train", 1), (2, "test", 0), (3, "train", 0)]


def test_reviewed_lines_are_learnt_from(spark):
    rows = _history(spark, (1, 1, 0.0), (2, 1, None), (3, 1, float("nan")), (4, 1, None), (4, 2, 3.0))
    parts = {r.hc_claim_id: (r.part, r.error) for r in reviewed_parts(rows).collect()}
    assert parts == {1: ("train", 0), 2: ("test", 0), 3: ("test", 0), 4: ("train", 1)}


def test_reasons_are_the_strongest_evidence_with_ties_by_name(spark):
    # Made-up evidence: two features tie within rounding, one is against an error, the others are unseen.
    woes = {"userid": 0.5, "cpt_map": 0.5 + 1e-12, "tos_map": 2.0, "meme_sex": 0.1, "cob_ind": -3.0}
    row = spark.range(1).select(
        F.current_date().alias("feed_date"), F.localtimestamp().alias("received_at"), F.lit(1).alias("hc_claim_id"), F.lit(1).alias("seq"),
        F.lit(LOB).alias("lob"), F.lit(0.5).alias("Final_Predictions"), F.lit("High Risk").alias("Risk_Category"),
        *[F.lit(f"{f} value").alias(f) for f in config.FEATURES], *[F.lit(woes.get(f, 0.0)).alias(f"{f}_woe") for f in config.FEATURES],
    )
    got = [(r.reason_rank, r.feature, r.value) for r in scored.score_reasons(row).collect()]
    assert got == [(1, "tos_map", "tos_map value"), (2, "cpt_map", "cpt_map value"), (3, "userid", "userid value")]


def test_feed_reports_agree_with_the_scored_feed(spark, small_tables, options):
    feed = score_daily_feed(spark, small_tables, **options).where(F.col("Final_Predictions").isNotNull())
    keys = ["feed_date", "received_at", "hc_claim_id", "seq", "lob"]

    reasons = scored.explain_feed_scores(spark, small_tables, **options).checkpoint()
    assert reasons.where("woe <= 0 or reason_rank > 3").isEmpty() and not reasons.isEmpty()
    of_rows = [*keys, "Final_Predictions", "Risk_Category"]
    assert reasons.select(*of_rows).distinct().exceptAll(feed.select(*of_rows).distinct()).isEmpty()

    drift = scored.feed_score_drift(spark, small_tables, **options).collect()
    counts = {r.feed_date: r["count"] for r in feed.groupBy("feed_date").count().collect()}
    assert {r.feed_date: r.scored_rows for r in drift} == counts
    assert len({(r.held_out_rows, r.held_out_mean) for r in drift}) == 1
    assert all(abs(r.mean_score - r.held_out_mean) - 1e-9 <= r.score_shift <= 1 for r in drift)


def test_late_lines_lead_to_the_ranks_of_the_whole_day(spark, small_tables, options):
    models = production_models_for(spark, small_tables, [LOB], options["store"], sizes=SMALL, seed=42)
    maps = read_maps(spark, small_tables)
    # Every third line of odd days is made late.
    late = (F.dayofmonth("feed_date") % 2 == 1) & (F.col("hc_claim_id") % 3 == 0)
    received = F.col("feed_date").cast("timestamp_ntz") + F.when(late, F.expr("interval 24 hours")).otherwise(F.expr("interval 23 hours"))
    feed = read_feed(spark, small_tables).withColumn("received_at", received).checkpoint()
    got = scored.rerank_late_lines(feed, maps, models, f"{options['store']}/reranked").checkpoint()

    keys = ["feed_date", "received_at", "hc_claim_id", "seq", "lob"]
    days = feed.where((F.col("lob") == LOB) & late).select("feed_date").distinct()
    whole = score_feed(spark, feed, maps, models).where(F.col("lob") == LOB).join(days, "feed_date")
    want = whole.groupBy(*keys).agg(F.max("Final_Predictions"), F.min("Risk_Category")).checkpoint()
    result = got.select(*keys, "Final_Predictions", "Risk_Category")
    assert not got.isEmpty() and result.exceptAll(want).isEmpty() and want.exceptAll(result).isEmpty()
    assert got.where(late != F.col("first_category").isNull()).isEmpty()
