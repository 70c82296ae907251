"""The ensemble: vote is the members' mean, probabilities are in range, a reloaded model scores the same.

Learner sizes are kept small here so the suite stays quick; the production sizes are the
library's defaults.
"""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from claimrisk.ml.ensemble import LearnerSizes, draw_fit_rows, fit_members
from claimrisk.operators.woe import feature_columns
from claimrisk.plans.models import MAP_COLUMNS, fit_lobs, held_out_votes, score_daily_feed, score_lines
from claimrisk.sources.tables import read_feed, read_history, read_maps

SMALL = LearnerSizes(forest_trees=10, forest_group=4, forest_depth=5, boosting_rounds=5, network_iterations=20)


@pytest.fixture(scope="module")
def fitted(spark, small_tables, tmp_path_factory):
    from claimrisk.session import checkpoint_dir, new_run_folder

    root = new_run_folder(checkpoint_dir(spark), "model-tests")
    lobs = ["Commercial", "Medicare"]
    return root, fit_lobs(spark, read_history(spark, small_tables), read_maps(spark, small_tables), lobs=lobs, root=root, sizes=SMALL)


def test_vote_is_mean_of_members_and_in_range(spark, small_tables, fitted):
    root, _ = fitted
    votes = held_out_votes(spark, small_tables, lobs=["Commercial", "Medicare"], store=root, sizes=SMALL).collect()
    assert votes
    for r in votes:
        members = (r["p_forest"], r["p_boosting"], r["p_network"])
        assert all(0.0 <= p <= 1.0 for p in members + (r["p_vote"],))
        assert abs(r["p_vote"] - sum(members) / 3) <= 1e-12


def test_reloaded_model_scores_identically(spark, fitted):
    _, fits = fitted
    f = fits[0]
    again = PipelineModel.load(f"{f.model_dir}/pipeline")
    a = f.model.transform(f.test_rows).select("hc_claim_id", "seq", "icd_map", "cpt_map", "drg_map", "tos_map", "pos_map", F.col("p_vote").alias("a"))
    b = again.transform(f.test_rows).select("hc_claim_id", "seq", "icd_map", "cpt_map", "drg_map", "tos_map", "pos_map", F.col("p_vote").alias("b"))
    assert a.exceptAll(b.withColumnRenamed("b", "a")).count() == 0


def test_scoring_flags_top_three_tenths(spark, small_tables, fitted):
    root, _ = fitted
    out = score_daily_feed(spark, small_tables, lobs=["Commercial", "Medicare"], store=root, sizes=SMALL)
    scored = out.where(F.col("Final_Predictions").isNotNull())
    assert scored.where((F.col("Final_Predictions") < 0) | (F.col("Final_Predictions") > 1)).count() == 0
    per = scored.groupBy("feed_date", "lob").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("Risk_Category") == "High Risk").cast("int")).alias("high")
    ).collect()
    for r in per:
        if r["n"] > 1:
            assert r["high"] == (3 * (r["n"] - 1)) // 10 + 1
    # A High Risk row never scores below a Low Risk row of its group.
    lo = scored.groupBy("feed_date", "lob").agg(
        F.min(F.when(F.col("Risk_Category") == "High Risk", F.col("Final_Predictions"))).alias("hmin"),
        F.max(F.when(F.col("Risk_Category") == "Low Risk", F.col("Final_Predictions"))).alias("lmax"),
    )
    assert lo.where(F.col("hmin") < F.col("lmax")).count() == 0
    # Rows of other LOB values keep null score and category.
    assert out.where(~F.col("lob").isin("Commercial", "Medicare") | F.col("lob").isNull()).where(F.col("Risk_Category").isNotNull()).count() == 0


def test_member_fitted_alone_scores_like_the_ensemble_member(spark, fitted):
    _, fits = fitted
    f = fits[0]
    rows = spark.read.parquet(f"{f.model_dir}/fit_rows")
    for member in ("forest", "boosting", "network"):
        alone = fit_members(rows, feature_columns(), members=(member,), sizes=SMALL).transform(f.test_rows).select("p_vote").collect()
        inside = f.model.transform(f.test_rows).select(f"p_{member}").collect()
        assert sorted(r[0] for r in alone) == sorted(r[0] for r in inside)


def test_rows_to_fit_on_are_bounded_and_do_not_depend_on_partitions(spark, fitted):
    _, fits = fitted
    few = LearnerSizes(fit_rows=50)
    keys = ("hc_claim_id", "seq", *MAP_COLUMNS)
    drawn = [draw_fit_rows(r, feature_columns(), keys, few).collect() for r in (fits[0].train_rows, fits[0].train_rows.repartition(5))]
    assert len(drawn[0]) == 50 and drawn[0] == drawn[1]


def test_only_narrow_rows_are_stored_for_training(spark, small_tables, store, monkeypatch):
    from claimrisk.plans import models

    widths = []
    monkeypatch.setattr(models, "store_rows", lambda rows, name: widths.append(len(rows.columns)) or rows.checkpoint())
    fit_lobs(spark, read_history(spark, small_tables), read_maps(spark, small_tables), lobs=["Medicare"], root=store, sizes=SMALL, members=("boosting",))
    assert widths and max(widths) < len(feature_columns()) / 5


def test_only_narrow_rows_are_stored_for_scoring(spark, small_tables, fitted, monkeypatch):
    widths, frame = [], type(spark.range(0))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a, **b: widths.append(len(self.columns)) or checkpoint(self, *a, **b))
    scored = score_lines(spark, read_feed(spark, small_tables), read_maps(spark, small_tables), {f.lob: f.model_dir for f in fitted[1]})
    assert widths and max(widths) < len(feature_columns()) / 5
    assert scored.where(F.col("Final_Predictions").between(0, 1)).count() == scored.count() > 0


def test_feed_population_tiles_unscored_rows_too(spark):
    from claimrisk.plans.models import risk_tiles

    # Made-up day: 100 feed rows, 20 of them scored.
    import datetime as dt

    day = dt.date(2026, 1, 5)
    rows = []
    for i in range(100):
        score = (100 - i) / 100.0 if i < 20 else None
        rows.append((day, dt.datetime(2026, 1, 5, 1), i, 1, "Commercial" if i < 20 else "Other", score))
    schema = "feed_date date, received_at timestamp_ntz, hc_claim_id long, seq int, lob string, Final_Predictions double"
    df = spark.createDataFrame(rows, schema)
    for c in ("icd_map", "cpt_map", "drg_map", "tos_map", "pos_map", "tos_group", "pos_setting"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    by_lob = risk_tiles(df.where(F.col("Final_Predictions").isNotNull()))
    assert by_lob.where(F.col("Risk_Category") == "High Risk").count() == 6
    whole = risk_tiles(df, ("feed_date",))
    high = whole.where(F.col("Risk_Category") == "High Risk")
    assert high.count() == 30
    assert high.where(F.col("Final_Predictions").isNull()).count() == 10
