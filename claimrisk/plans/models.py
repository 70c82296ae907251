"""Training, evaluation and scoring with the per-LOB soft-voting ensemble.

Training splits each LOB's current lines (stratified, reproducible), enriches both parts,
fits the statistics and the members on the training part only, and measures how many
errors the nine score tiles of the held-out part catch. Scoring routes every feed line to
its LOB's highest Production model, encodes it with the statistics saved beside that
model, and flags the top three score tenths of each feed day and LOB.

A fitted model is stored under a fingerprint of its training rows and learner sizes, so a
model fitted once is loaded, not refitted, by every later job that needs it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimrisk import config
from claimrisk.functions.columns import age_group, exact_lob, risk_category
from claimrisk.ml.ensemble import LearnerSizes, draw_fit_rows, fit_members
from claimrisk.operators.coverage import coverage_metrics, coverage_table
from claimrisk.operators.current import current_lines, labelled, latest_per_key
from claimrisk.operators.enrich import enrich_for_scoring, enrich_for_training
from claimrisk.operators.ranking import exact_rank, with_tiles
from claimrisk.operators.split import stratified_split
from claimrisk.operators.woe import category_counts, encode, feature_columns, flatten_stats, woe_from_counts
from claimrisk.plans.catalog import require_production
from claimrisk.plans.prepare import WOE_SCHEMA
from claimrisk.session import ensure_checkpoint_dir, new_run_folder, store_root
from claimrisk.sources.schemas import FEED_COLUMNS
from claimrisk.sources.tables import read_catalog, read_feed, read_history, read_maps, table_path
from claimrisk.sources.writers import path_exists, store_rows, write_csv_snapshot, write_sorted

MAP_COLUMNS = ("icd_map", "cpt_map", "drg_map", "tos_map", "pos_map")
MEMBERS = ("forest", "boosting", "network")
#: The learners take hundreds of small passes over the rows they learn from, so these lie in few tasks.
FIT_ROWS_PER_TASK = 20_000
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("current_stage", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("creation_time", T.TimestampNTZType()),
        T.StructField("tables_dir", T.StringType()),
    ]
)
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("lob", T.StringType()),
        T.StructField("Q1_Coverage", T.DoubleType()),
        T.StructField("Q2_Coverage", T.DoubleType()),
        T.StructField("Q3_Coverage", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)


@dataclass
class FittedLob:
    """A LOB's fitted model, the statistics it was trained with, and its encoded rows."""

    lob: str
    model_dir: str
    model: PipelineModel
    stats: DataFrame
    train_rows: DataFrame
    test_rows: DataFrame


# Loaded models per (application, model folder). Loading a forest through PySpark builds
# one Python wrapper per tree, which is slow for 1,000 trees; a model folder never
# changes once written, so each is loaded once per process.
_LOADED: dict[tuple[str, str], PipelineModel] = {}


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """The PipelineModel saved in ``model_dir``, loaded once per application."""
    key = (spark.sparkContext.applicationId, model_dir)
    if key not in _LOADED:
        _LOADED[key] = PipelineModel.load(f"{model_dir}/pipeline")
    return _LOADED[key]


def _remember(spark: SparkSession, model_dir: str, model: PipelineModel) -> None:
    _LOADED[(spark.sparkContext.applicationId, model_dir)] = model


def _fingerprint(parts: dict) -> str:
    return hashlib.sha1(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:20]


#: What training needs of a history row beside its key and loading time.
_CARRIED = (*[f for f in config.RAW_FEATURES if f != "age_group"], "mem_age", "adj_int_amt", "idcd_id", "cpt_hcpc", "drg_code", "tos", "pos")

#: Turns the history into labelled lines, one row each, whose ``part`` is 'train' or 'test'.
Split = Callable[[DataFrame], DataFrame]


def stratified_parts(seed: int) -> Split:
    """Current lines, a fifth of them held out, with the same error rate in both parts."""
    return lambda history: stratified_split(labelled(current_lines(history, _CARRIED)), seed=seed)


def parts_known_at(cutoff: dt.datetime) -> Split:
    """Train on the lines loaded before ``cutoff``, as they were known then; test on those first loaded later."""

    def split(history: DataFrame) -> DataFrame:
        known = F.col("loaded_at") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
        # The greatest version of a line is its last one from before the cutoff, if it has any.
        versions = history.select(*config.LINE_KEY, *_CARRIED, F.struct(known.alias("known"), "loaded_at").alias("version"))
        lines = labelled(latest_per_key(versions, config.LINE_KEY, "version"))
        return lines.withColumn("part", F.when(F.col("version.known"), "train").otherwise("test")).drop("version")

    return split


def reviewed_parts(history: DataFrame) -> DataFrame:
    """Train on the current lines that have a review result; the unreviewed ones are the test part."""
    lines = labelled(current_lines(history, _CARRIED))
    unreviewed = F.col("adj_int_amt").isNull() | F.isnan("adj_int_amt")
    return lines.withColumn("part", F.when(unreviewed, "test").otherwise("train"))


def training_parts(
    history: DataFrame, maps: dict[str, DataFrame], *, split: Split, in_sample: bool, missing_as: str = "zero"
) -> tuple[DataFrame, DataFrame, Callable[[DataFrame], DataFrame]]:
    """(rows with part, statistics, encoder) for all LOBs in ``history``; rows and statistics are stored.

    Splitting before the lookups keeps every multiplied copy of a line on one side.
    Statistics are fitted on the training part, or on every line when ``in_sample``.
    The encoder adds the features to any of the rows. Encoded rows are many times as wide, so
    they are made where they are used and not stored. Unseen values are encoded as zeros, and so
    are missing ones unless ``missing_as`` is 'evidence', which gives them the statistics of
    their own category.
    """
    if missing_as not in ("zero", "evidence"):
        raise ValueError(f"missing_as must be 'zero' or 'evidence', not {missing_as!r}")
    lines = enrich_for_training(split(history), maps)
    enriched = store_rows(lines.select(*config.LINE_KEY, "error", "part", *config.FEATURES), "enriched")
    fit_rows = enriched if in_sample else enriched.where(F.col("part") == "train")
    # The statistics read the counts several times, and would count all rows each time.
    stats = woe_from_counts(category_counts(fit_rows).checkpoint(eager=True)).checkpoint(eager=True)
    categories = {r["variable_name"]: r["n"] for r in stats.groupBy("variable_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return enriched, stats, lambda rows: flatten_stats(encode(rows, stats, match_missing=missing_as == "evidence", slice_sizes=categories))


def _data_fingerprints(rows: DataFrame) -> dict[str, tuple[int, int]]:
    """Row count and hash of each LOB's rows, from which its statistics and features follow."""
    # A hash passes over nulls, so where they are counts too.
    cols = ["hc_claim_id", "seq", "error", *config.FEATURES, *[F.col(f).isNull() for f in config.FEATURES]]
    found = rows.groupBy("lob").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cols) % 1_000_000_007).alias("h"))
    return {r["lob"]: (int(r["n"]), int(r["h"] or 0)) for r in found.collect()}


def fit_lobs(
    spark: SparkSession,
    history: DataFrame,
    maps: dict[str, DataFrame],
    *,
    lobs: Sequence[str],
    root: str,
    sizes: LearnerSizes,
    members: Sequence[str] = MEMBERS,
    seed: int = 42,
    in_sample: bool = False,
    parallel_lobs: int = 3,
    load: bool = True,
    split: Split | None = None,
    missing_as: str = "zero",
) -> list[FittedLob]:
    """Fit (or load an identical earlier fit of) one pipeline per LOB.

    ``split`` says which lines to learn from and which to hold out; by default a stratified
    fifth is held out. ``missing_as`` is explained at ``training_parts``.
    With ``load=False`` an earlier fit is only located, not read back; its ``model`` is None.
    """
    ensure_checkpoint_dir(spark)
    history = history.where(F.col("lob").isin(list(lobs)))
    every, stats, with_features = training_parts(history, maps, split=split or stratified_parts(seed), in_sample=in_sample, missing_as=missing_as)
    learnt_from = every if in_sample else every.where(F.col("part") == "train")
    known = _data_fingerprints(learnt_from)
    encoded = with_features(every)
    same = {"sizes": sizes.as_dict(), "members": list(members), "seed": seed, "in_sample": in_sample, "missing_as": missing_as}

    def fit_one(lob: str) -> FittedLob:
        train = learnt_from.where(F.col("lob") == lob)
        n, h = known.get(lob, (0, 0))
        key = _fingerprint({"n": n, "h": h, **same})
        model_dir = f"{root}/models/{lob}/version-{key}"
        if path_exists(spark, f"{model_dir}/_SUCCESS_MODEL"):
            model = load_model(spark, model_dir) if load else None
        else:
            # Stored before fitting: each of the many small jobs then reads a file, not the whole plan above.
            drawn = draw_fit_rows(train, feature_columns(), ("hc_claim_id", "seq", *MAP_COLUMNS), sizes, add_features=with_features)
            drawn.write.mode("overwrite").parquet(f"{model_dir}/fit_rows")
            fit_rows = spark.read.parquet(f"{model_dir}/fit_rows").coalesce(-(-sizes.fit_rows // FIT_ROWS_PER_TASK))
            model = fit_members(fit_rows, feature_columns(), members=members, sizes=sizes)
            _remember(spark, model_dir, model)
            save_model(model, stats.where(F.col("lob") == lob), model_dir, {"sizes": sizes.as_dict(), "members": list(members)})
        saved_stats = spark.read.schema(WOE_SCHEMA).parquet(f"{model_dir}/woe")
        rows = encoded.where(F.col("lob") == lob)
        held_out = rows.where(F.col("part") == "test")
        return FittedLob(lob, model_dir, model, saved_stats, rows if in_sample else rows.where(F.col("part") == "train"), held_out)

    with ThreadPoolExecutor(max_workers=max(1, min(len(lobs), parallel_lobs))) as pool:
        return list(pool.map(fit_one, lobs))


def save_model(model: PipelineModel, stats: DataFrame, folder: str, about: dict) -> None:
    """Save a fitted model, its statistics and its feature order; the marker is written last."""
    model.write().overwrite().save(f"{folder}/pipeline")
    stats.write.mode("overwrite").parquet(f"{folder}/woe")
    meta = json.dumps({"features": model.stages[0].getInputCols(), **about})
    stats.sparkSession.createDataFrame([(meta,)], "meta string").write.mode("overwrite").text(f"{folder}/_SUCCESS_MODEL")


def load_fitted(spark: SparkSession, model_dir: str) -> tuple[PipelineModel, DataFrame]:
    """A saved model and the statistics saved beside it."""
    return load_model(spark, model_dir), spark.read.schema(WOE_SCHEMA).parquet(f"{model_dir}/woe")


def held_out_scores(fitted: Sequence[FittedLob]) -> DataFrame:
    """Held-out lines with their features and probabilities, stored, as ranking reads its rows several times."""
    scored = reduce(DataFrame.unionByName, [f.model.transform(f.test_rows) for f in fitted])
    chances = [c for c in scored.columns if c.startswith("p_")]
    return store_rows(scored.select("lob", "hc_claim_id", "seq", "error", *config.FEATURES, *chances), "held_out")


HELD_OUT_TIES = ("hc_claim_id", "seq", *MAP_COLUMNS)


def held_out_coverage(scored: DataFrame, score: str) -> DataFrame:
    return coverage_table(scored, score=score, label="error", tie_keys=HELD_OUT_TIES, q=config.EVAL_TILES)


def _register(spark: SparkSession, root: str, lob: str, version: int, stage: str, model_dir: str, run_id: str, tables_dir: str) -> None:
    row = [(lob, version, stage, model_dir, run_id, dt.datetime.now(), tables_dir)]
    spark.createDataFrame(row, INDEX_SCHEMA).write.mode("append").parquet(f"{root}/model_index")


def model_index(spark: SparkSession, root: str) -> DataFrame:
    """Models this store holds, as in the catalog; ``source`` is the model's folder.

    ``tables_dir`` says which tables a model was fitted on, as one store may serve several.
    """
    path = f"{root}/model_index"
    if path_exists(spark, path):
        return spark.read.schema(INDEX_SCHEMA).parquet(path)
    return spark.createDataFrame([], INDEX_SCHEMA)


def _next_versions(spark: SparkSession, root: str, catalog: DataFrame | None, lobs: Sequence[str]) -> dict[str, int]:
    known = model_index(spark, root).select("name", "version")
    if catalog is not None:
        known = known.unionByName(catalog.select("name", "version"))
    top = {r["name"]: r["v"] for r in known.where(F.col("name").isin(list(lobs))).groupBy("name").agg(F.max("version").alias("v")).collect()}
    return {lob: int(top.get(lob) or 0) + 1 for lob in lobs}


def train_ensemble(
    spark: SparkSession,
    tables_dir: str,
    *,
    lobs: Sequence[str] = config.LOBS,
    store: str | None = None,
    sizes: LearnerSizes = LearnerSizes(),
    seed: int = 42,
    in_sample: bool = False,
    record: bool = True,
) -> DataFrame:
    """Fit each LOB's ensemble and return the nine-tile coverage of its held-out part.

    Also saves each model with its statistics and feature order, registers it as Staging,
    writes the training rows as a CSV snapshot and records Q1-Q3 coverage per LOB.
    """
    root = store_root(spark, store)
    history = read_history(spark, tables_dir)
    maps = read_maps(spark, tables_dir)
    fitted = fit_lobs(spark, history, maps, lobs=lobs, root=root, sizes=sizes, seed=seed, in_sample=in_sample)
    cov = held_out_coverage(held_out_scores(fitted), "p_vote").checkpoint(eager=True)
    if record:
        run_id = f"train-{uuid.uuid4().hex[:12]}"
        # Without a catalog table, versions start at 1.
        catalog = read_catalog(spark, tables_dir) if path_exists(spark, table_path(tables_dir, "model_versions")) else None
        versions = _next_versions(spark, root, catalog, lobs)
        snap_root = new_run_folder(root, "training_snapshots")
        for f in fitted:
            _register(spark, root, f.lob, versions[f.lob], "Staging", f.model_dir, run_id, tables_dir)
        metrics = coverage_metrics(cov).select(
            F.lit(run_id).alias("run_id"), "lob", "Q1_Coverage", "Q2_Coverage", "Q3_Coverage",
            F.localtimestamp().alias("recorded_at"),
        )
        metrics.write.mode("append").parquet(f"{root}/metrics")
        for f in fitted:
            rows = f.train_rows.select("hc_claim_id", "seq", "lob", "error", *feature_columns())
            write_csv_snapshot(rows, f"{snap_root}/lob={f.lob}")
    return cov


def member_coverage(
    spark: SparkSession,
    tables_dir: str,
    member: str,
    *,
    lobs: Sequence[str] = config.LOBS,
    store: str | None = None,
    sizes: LearnerSizes = LearnerSizes(),
    seed: int = 42,
) -> DataFrame:
    """Fit one member alone and return its held-out Q1-Q3 coverage per LOB; the member is saved."""
    root = store_root(spark, store)
    history, maps = read_history(spark, tables_dir), read_maps(spark, tables_dir)
    fitted = fit_lobs(spark, history, maps, lobs=lobs, root=root, sizes=sizes, members=(member,), seed=seed)
    scored = held_out_scores(fitted)
    cov = held_out_coverage(scored, f"p_{member}")
    per = cov.groupBy("lob").agg(F.sum("Quantile_count").alias("test_rows"), F.sum("Errors_Coverage").alias("test_errors"))
    return per.join(coverage_metrics(cov), "lob").select(
        "lob", F.col("test_rows").cast("long"), F.col("test_errors").cast("long"), "Q1_Coverage", "Q2_Coverage", "Q3_Coverage"
    )


def held_out_votes(spark: SparkSession, tables_dir: str, *, lobs=config.LOBS, store=None, sizes=LearnerSizes(), seed=42) -> DataFrame:
    """Each held-out row's member probabilities and their mean."""
    root = store_root(spark, store)
    fitted = fit_lobs(spark, read_history(spark, tables_dir), read_maps(spark, tables_dir), lobs=lobs, root=root, sizes=sizes, seed=seed)
    return held_out_scores(fitted).select("lob", "hc_claim_id", "seq", "p_forest", "p_boosting", "p_network", "p_vote")


def lift_table(spark: SparkSession, tables_dir: str, *, lobs=config.LOBS, store=None, sizes=LearnerSizes(), seed=42) -> DataFrame:
    """Held-out rows with actual label, ensemble probability and exact rank per LOB."""
    root = store_root(spark, store)
    fitted = fit_lobs(spark, read_history(spark, tables_dir), read_maps(spark, tables_dir), lobs=lobs, root=root, sizes=sizes, seed=seed)
    scored = held_out_scores(fitted).select(
        "lob", "hc_claim_id", "seq", *MAP_COLUMNS, F.col("error").cast("int").alias("Actuals"), F.col("p_vote").alias("Prob_for_Error")
    )
    order = [F.desc_nulls_last("Prob_for_Error"), *[F.asc_nulls_first(k) for k in HELD_OUT_TIES]]
    ranked = exact_rank(scored, ["lob"], order)
    return ranked.select("lob", "hc_claim_id", "seq", "Actuals", "Prob_for_Error", "rank")


# ----- scoring -----


def encode_feed_rows(feed: DataFrame, maps: dict[str, DataFrame], stats: DataFrame, lobs: Sequence[str] = config.LOBS) -> DataFrame:
    """Distinct feed rows of exact LOB names, enriched as scoring does, with flat encoded features.

    Unseen and null categories encode as zeros, so a value never seen in history cannot
    fail the job.
    """
    return flatten_stats(encode(enriched_feed_rows(feed, maps, lobs), stats))


def enriched_feed_rows(feed: DataFrame, maps: dict[str, DataFrame], lobs: Sequence[str]) -> DataFrame:
    """Distinct feed rows of exact LOB names with every feature, before encoding."""
    return enrich_for_scoring(feed.where(exact_lob("lob", lobs)), maps).withColumn("age_group", age_group("mem_age"))


def score_rows(encoded: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Apply each LOB's model to its rows; Final_Predictions is the ensemble probability."""
    parts = []
    for lob, model in models.items():
        parts.append(model.transform(encoded.where(F.col("lob") == lob)).withColumnRenamed("p_vote", "Final_Predictions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


SCORE_TIES = ("hc_claim_id", "seq", "received_at", *MAP_COLUMNS, "tos_group", "pos_setting")


def risk_tiles(scored: DataFrame, group: Sequence[str] = ("feed_date", "lob")) -> DataFrame:
    """Per group, ten exact tiles of descending probability; tiles 1-3 are High Risk."""
    order = [F.desc_nulls_last("Final_Predictions"), *[F.asc_nulls_first(k) for k in SCORE_TIES]]
    # Stored first: ranking reads its rows several times, and would score them each time.
    tiled = with_tiles(store_rows(scored, "scored"), list(group), order, config.SCORE_TILES)
    return tiled.withColumn("Risk_Category", risk_category("tile"))


def production_models_for(
    spark: SparkSession,
    tables_dir: str,
    lobs: Sequence[str],
    root: str,
    *,
    sizes: LearnerSizes,
    seed: int,
    fit_missing: bool = True,
) -> dict[str, str]:
    """Model folder of each LOB's highest Production version; raises when a LOB has none.

    A Production version this store does not hold yet is fitted as train_ensemble fits it
    and registered under that version.
    """
    prod = require_production(read_catalog(spark, tables_dir), lobs)
    index = {
        (r["name"], r["version"]): r["source"]
        for r in model_index(spark, root).where(F.col("name").isin(list(lobs)) & (F.col("tables_dir") == tables_dir)).collect()
    }
    dirs: dict[str, str] = {}
    missing = [(lob, v) for lob, v, _ in prod if (lob, v) not in index]
    if missing and fit_missing:
        fitted = fit_lobs(
            spark,
            read_history(spark, tables_dir),
            read_maps(spark, tables_dir),
            lobs=[m[0] for m in missing],
            root=root,
            sizes=sizes,
            seed=seed,
            load=False,
        )
        run_id = f"deploy-{uuid.uuid4().hex[:12]}"

        def store_held_out(f: FittedLob) -> None:
            """Keep what the scores of later days are compared with."""
            scored = load_model(spark, f.model_dir).transform(f.test_rows)
            scored.select("lob", F.col("p_vote").alias("score")).write.mode("overwrite").parquet(f"{f.model_dir}/held_out")

        with ThreadPoolExecutor(max_workers=len(fitted)) as pool:
            list(pool.map(store_held_out, fitted))
        for f, (lob, v) in zip(fitted, missing):
            _register(spark, root, lob, v, "Production", f.model_dir, run_id, tables_dir)
            index[(lob, v)] = f.model_dir
    for lob, v, _ in prod:
        if (lob, v) not in index:
            raise LookupError(f"Production model {lob} v{v} is not in the model store")
        dirs[lob] = index[(lob, v)]
    return dirs


def score_lines(
    spark: SparkSession, feed: DataFrame, maps: dict[str, DataFrame], model_dirs: dict[str, str], extra: Sequence[str] = ()
) -> DataFrame:
    """Every distinct feed row of the models' LOBs and surviving map combination with its probability.

    ``extra`` names further columns to keep: features or their encoded statistics.
    """
    ensure_checkpoint_dir(spark)
    loaded = {lob: load_fitted(spark, d) for lob, d in model_dirs.items()}
    stats = reduce(DataFrame.unionByName, [s for _, s in loaded.values()])
    # Each model reads its LOB's rows. Encoded ones are many times as wide, so they aren't stored.
    enriched = store_rows(enriched_feed_rows(feed, maps, list(model_dirs)), "enriched_feed")
    encoded = flatten_stats(encode(enriched, stats.checkpoint(eager=True)))
    scored = score_rows(encoded, {lob: m for lob, (m, _) in loaded.items()})
    keep = [*FEED_COLUMNS, *MAP_COLUMNS, "tos_group", "pos_setting"]
    return scored.select(*keep, *[c for c in extra if c not in keep], "Final_Predictions")


def score_feed(
    spark: SparkSession,
    feed: DataFrame,
    maps: dict[str, DataFrame],
    model_dirs: dict[str, str],
    population: str = "lob",
) -> DataFrame:
    """Every distinct feed row and surviving map combination with its probability and risk category.

    ``population="lob"`` tiles the scored rows of each feed day and LOB, leaving rows of
    other LOB values without a category. ``population="feed"`` tiles each feed day as a
    whole, unscored rows included (they rank last), as the system this replaces did.
    """
    scored = score_lines(spark, feed, maps, model_dirs)
    others = feed.where(~exact_lob("lob", list(model_dirs))).distinct().withColumn("Final_Predictions", F.lit(None).cast("double"))
    if population == "feed":
        every = scored.unionByName(others, allowMissingColumns=True)
        return risk_tiles(every, ("feed_date",)).select(*FEED_COLUMNS, "Final_Predictions", "Risk_Category")
    if population != "lob":
        raise ValueError(f"population must be 'lob' or 'feed', not {population!r}")
    tiled = risk_tiles(scored).select(*FEED_COLUMNS, "Final_Predictions", "Risk_Category")
    return tiled.unionByName(others.withColumn("Risk_Category", F.lit(None).cast("string")))


def score_daily_feed(
    spark: SparkSession,
    tables_dir: str,
    *,
    lobs: Sequence[str] = config.LOBS,
    store: str | None = None,
    sizes: LearnerSizes = LearnerSizes(),
    seed: int = 42,
    num_files: int = 8,
    population: str = "lob",
) -> DataFrame:
    """Score the feed with each LOB's Production model and replace the stored predictions.

    Predictions are written highest score first across ``num_files`` files; the stored
    result is returned.
    """
    root = store_root(spark, store)
    dirs = production_models_for(spark, tables_dir, lobs, root, sizes=sizes, seed=seed)
    result = score_feed(spark, read_feed(spark, tables_dir), read_maps(spark, tables_dir), dirs, population)
    path = f"{root}/predictions/latest"
    order = [F.desc_nulls_last("Final_Predictions"), *[F.asc_nulls_first(k) for k in ("hc_claim_id", "seq", "received_at")]]
    write_sorted(result, path, order, num_files)
    return spark.read.parquet(path)


def train_ensemble_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_ensemble(spark, tables_dir)


def train_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_coverage(spark, tables_dir, "forest")


def train_boosting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_coverage(spark, tables_dir, "boosting")


def train_network_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_coverage(spark, tables_dir, "network")


def soft_vote_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return held_out_votes(spark, tables_dir)


def lift_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lift_table(spark, tables_dir)


def score_daily_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_daily_feed(spark, tables_dir)
