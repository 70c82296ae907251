"""Preparation: label, enrich and weight-of-evidence encode each LOB's claim history.

One entry point serves all LOBs. The run goes through four audited stages per LOB:

* Load: read the history with its declared schema and check its row count;
* Cleanse: read the five code maps (any unreadable map fails the stage);
* Transform: fit the statistics on the enriched current lines and stage them;
* Intake: encode the lines with the staged statistics and publish both tables,
  replacing only this run's LOBs.

Every stage appends a status row (1 passed, 3 failed) to the audit log. Rerunning with the
same run id resumes each LOB from its first stage not passed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimrisk import config
from claimrisk.operators.enrich import map_row_counts
from claimrisk.operators.woe import encode, fit_woe
from claimrisk.plans.history import enriched_lines
from claimrisk.plans.workflow import resume_points
from claimrisk.session import ensure_checkpoint_dir, new_run_folder, store_root
from claimrisk.sources.tables import MapReadError, read_history, read_maps, read_stopped_run
from claimrisk.sources.writers import append_audit, log_again, path_exists, read_audit, read_partitioned, replace_partitions, store_rows

WOE_SCHEMA = T.StructType(
    [T.StructField("lob", T.StringType()), T.StructField("variable_name", T.StringType()), T.StructField("category", T.StringType())]
    + [T.StructField(n, t) for n, t in config.STAT_FIELDS]
)
TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("hc_claim_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("lob", T.StringType()),
        T.StructField("error", T.IntegerType()),
    ]
    + [T.StructField(f"{f}_stats", config.STATS_TYPE) for f in config.FEATURES]
)


@dataclass(frozen=True)
class Layout:
    """Where preparation keeps its tables under one store root."""

    root: str

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def woe(self) -> str:
        return f"{self.root}/tables/woe"

    @property
    def training_set(self) -> str:
        return f"{self.root}/tables/training_set"

    def staged_woe(self, run_id: str) -> str:
        return f"{self.root}/staging/{run_id}/woe"


def status(row_count: int) -> int:
    """Audit status of a data check: 1 with more than ten rows, else 3."""
    return config.STATUS_PASSED if row_count > config.MIN_ROWS else config.STATUS_FAILED


def workflow_id(run_id: str, lob: str) -> str:
    return f"{run_id}:{lob}"


def encode_training_rows(lines: DataFrame, stats: DataFrame) -> DataFrame:
    """Training rows: key, label and one struct of nine statistics per feature (zeros when missing)."""
    enc = encode(lines, stats)
    return enc.select("hc_claim_id", "seq", "lob", F.col("error").cast("int"), *[f"{f}_stats" for f in config.FEATURES])


def prepare(
    spark: SparkSession,
    tables_dir: str,
    *,
    lobs: Sequence[str] = config.LOBS,
    store: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run (or resume) preparation for ``lobs`` and return their stored training rows.

    A LOB with ten rows or fewer is prepared too; its audit status says that it is small. A
    LOB without rows is left out, also if the store has rows of an earlier run.
    """
    layout = Layout(store_root(spark, store))
    run_id = run_id or f"prepare-{uuid.uuid4().hex[:12]}"
    ids = {lob: workflow_id(run_id, lob) for lob in lobs}
    log = read_audit(spark, layout.audit).where(F.col("workflow_id").isin(list(ids.values())))
    found = {r["workflow_id"]: r["resume_stage"] for r in resume_points(log).collect()}
    resume = {lob: found.get(w, config.STAGES[0]) for lob, w in ids.items()}
    return _run_stages(spark, tables_dir, layout, run_id, ids, resume)


def resume_run(spark: SparkSession, tables_dir: str, log: DataFrame, *, store: str | None = None) -> DataFrame:
    """Finish a stopped preparation run, given its audit rows, and return its LOB's training rows.

    Of several runs in ``log`` the one logged last counts. Its rows are copied to the store's
    audit log, unless they are there, and rows of the stages still to do follow under the same
    ``workflow_id``. What passed stages made is used if the store has it, else made again without
    logging. ``workflow_id`` and ``resume_stage`` are added to the rows. An empty log, a run whose
    stages have all passed and a LOB without claims give no rows.
    """
    layout = Layout(store_root(spark, store))
    nothing = spark.createDataFrame([], _with_run(spark.createDataFrame([], TRAINING_SCHEMA), "", "").schema)
    last = log.agg(F.max(F.struct("trigger_date_time", "workflow_id")).alias("of")).select("of.workflow_id").first()[0]
    if last is None:
        return nothing
    given = log.where(F.col("workflow_id") == last)
    stored = read_audit(spark, layout.audit).where(F.col("workflow_id") == last)
    if stored.isEmpty():
        log_again(given, layout.audit)
        stored = given
    lob = given.agg(F.min("lob")).first()[0]
    point = resume_points(stored).first()
    stage = point["resume_stage"] if point else config.STAGES[0]
    if stage is None:
        return nothing
    return _with_run(_run_stages(spark, tables_dir, layout, last, {lob: last}, {lob: stage}), last, stage)


def _with_run(rows: DataFrame, workflow: str, stage: str) -> DataFrame:
    return rows.select(F.lit(workflow).alias("workflow_id"), F.lit(stage).alias("resume_stage"), "*")


def _run_stages(
    spark: SparkSession, tables_dir: str, layout: Layout, run_id: str, ids: dict[str, str], resume: dict[str, str | None]
) -> DataFrame:
    """Run each LOB's stages from ``resume[lob]`` on (none if that is None) and log them under ``ids[lob]``."""
    ensure_checkpoint_dir(spark)
    lobs = list(ids)
    order = {s: i for i, s in enumerate(config.STAGES)}

    def needs(stage: str) -> list[str]:
        return [lob for lob in lobs if lob not in absent and resume[lob] is not None and order[resume[lob]] <= order[stage]]

    def record(stage: str, rows: dict[str, tuple[int, int | None, str | None]]) -> None:
        if rows:
            append_audit(spark, layout.audit, [(ids[lob], lob, stage, *row) for lob, row in rows.items()])

    absent: set[str] = set()

    # Load: the history's rows per requested LOB, repeats included.
    history = read_history(spark, tables_dir)
    if todo := needs("Load"):
        found = history.where(F.col("lob").isin(todo)).groupBy("lob").agg(F.count(F.lit(1)).alias("n")).collect()
        counts = dict.fromkeys(todo, 0) | {r["lob"]: r["n"] for r in found}
        record("Load", {lob: (status(n), n, None) for lob, n in counts.items()})
        absent |= {lob for lob, n in counts.items() if not n}

    # Cleanse: all five maps or none.
    todo = needs("Cleanse")
    try:
        maps = read_maps(spark, tables_dir)
    except MapReadError as exc:
        record("Cleanse", {lob: (config.STATUS_FAILED, None, str(exc)) for lob in todo})
        raise
    record("Cleanse", {lob: (config.STATUS_PASSED, None, None) for lob in todo})

    # Transform: fit the statistics on enriched current lines and stage them. Statistics of an
    # earlier pass that are no longer there are fitted again.
    todo, folder = needs("Transform"), layout.staged_woe(run_id)
    lost = [lob for lob in needs("Intake") if lob not in todo and not path_exists(spark, f"{folder}/lob={lob}")]
    if work := needs("Intake"):
        # Both stages read the enriched lines, so these are stored once.
        lines = enriched_lines(history.where(F.col("lob").isin(work)), maps, map_sizes=map_row_counts(maps))
        lines = store_rows(lines.select(*config.LINE_KEY, "error", *config.FEATURES), "enriched")
    if fit := todo + lost:
        replace_partitions(fit_woe(lines.where(F.col("lob").isin(fit))), folder, ["lob"])
        found = lines.where(F.col("lob").isin(fit)).groupBy("lob").agg(F.count(F.lit(1)).alias("n")).collect()
        counts = dict.fromkeys(fit, 0) | {r["lob"]: r["n"] for r in found}
        record("Transform", {lob: (status(counts[lob]), counts[lob], None) for lob in todo})
        absent |= {lob for lob, n in counts.items() if not n}

    # Intake: encode with the staged statistics and publish both tables for these LOBs only.
    if todo := needs("Intake"):
        # A checkpointed input keeps the fifteen encoding joins from carrying the filters'
        # constraints, which otherwise make planning costly.
        staged = read_partitioned(spark, folder, WOE_SCHEMA, ["lob"]).where(F.col("lob").isin(todo)).checkpoint()
        replace_partitions(encode_training_rows(lines.where(F.col("lob").isin(todo)), staged), layout.training_set, ["lob"])
        replace_partitions(staged, layout.woe, ["lob"])
        record("Intake", {lob: (config.STATUS_PASSED, None, None) for lob in todo})

    present = [lob for lob in lobs if lob not in absent]
    if not present or not path_exists(spark, layout.training_set):
        return spark.createDataFrame([], TRAINING_SCHEMA)
    return read_partitioned(spark, layout.training_set, TRAINING_SCHEMA, ["lob"]).where(F.col("lob").isin(present))


def stored_woe(spark: SparkSession, store: str | None = None) -> DataFrame:
    """The published statistics of every prepared LOB."""
    return read_partitioned(spark, Layout(store_root(spark, store)).woe, WOE_SCHEMA, ["lob"])


def prepare_training_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(spark, tables_dir)


def prepare_training_set_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish the run in ``stopped_run``, in a store of its own."""
    return resume_run(spark, tables_dir, read_stopped_run(spark, tables_dir), store=new_run_folder(store_root(spark), "resumed"))
