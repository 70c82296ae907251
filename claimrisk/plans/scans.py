"""Audited scans of the history and the code maps, and the per-LOB row-count audit."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk import config
from claimrisk.plans.history import woe_table
from claimrisk.plans.maps import long_code_maps
from claimrisk.plans.prepare import Layout, status
from claimrisk.session import store_root
from claimrisk.sources.tables import MapReadError, read_history, read_maps
from claimrisk.sources.writers import append_audit


def scan_history(spark: SparkSession, tables_dir: str, *, store: str | None = None, workflow_id: str | None = None) -> DataFrame:
    """Every history row as loaded, with a Load audit row per LOB (1 above ten rows, else 3)."""
    history = read_history(spark, tables_dir)
    wf = workflow_id or f"scan-{uuid.uuid4().hex[:12]}"
    counts = {r["lob"]: r["n"] for r in history.groupBy("lob").agg(F.count(F.lit(1)).alias("n")).collect()}
    lobs = sorted(set(config.LOBS) | {k for k in counts if k is not None})
    append_audit(
        spark, Layout(store_root(spark, store)).audit, [(wf, lob, "Load", status(int(counts.get(lob, 0))), int(counts.get(lob, 0)), None) for lob in lobs]
    )
    return history


def scan_code_maps(spark: SparkSession, tables_dir: str, *, store: str | None = None, workflow_id: str | None = None) -> DataFrame:
    """All five maps as one long table; an unreadable map fails the read and logs Cleanse status 3."""
    wf = workflow_id or f"scan-{uuid.uuid4().hex[:12]}"
    try:
        maps = read_maps(spark, tables_dir)
    except MapReadError as exc:
        append_audit(
            spark, Layout(store_root(spark, store)).audit, [(wf, lob, "Cleanse", config.STATUS_FAILED, None, str(exc)) for lob in config.LOBS]
        )
        raise
    return long_code_maps(maps)


def row_count_audit(
    spark: SparkSession, tables_dir: str, *, lobs: Sequence[str] = config.LOBS, store: str | None = None
) -> DataFrame:
    """Load and Transform row counts per LOB with their audit status, appended to the status log.

    Transform counts the prepared training rows, which equal the fitted count summed over
    any one variable, so the check needs only the statistics.
    """
    history = read_history(spark, tables_dir)
    loaded = {r["lob"]: r["n"] for r in history.where(F.col("lob").isin(list(lobs))).groupBy("lob").agg(F.count(F.lit(1)).alias("n")).collect()}
    stats = woe_table(history.where(F.col("lob").isin(list(lobs))), read_maps(spark, tables_dir))
    encoded = {
        r["lob"]: r["n"]
        for r in stats.where(F.col("variable_name") == config.FEATURES[0]).groupBy("lob").agg(F.sum("count").alias("n")).collect()
    }
    wf = f"audit-{uuid.uuid4().hex[:12]}"
    rows = []
    for lob in lobs:
        for stage, counts in (("Load", loaded), ("Transform", encoded)):
            n = int(counts.get(lob, 0) or 0)
            rows.append((f"{wf}:{lob}", lob, stage, status(n), n, None))
    logged = append_audit(spark, Layout(store_root(spark, store)).audit, rows)
    return logged.select(
        "lob", "process_name", F.col("row_count").cast("long"), F.col("run_status").cast("int"), F.col("trigger_date_time").cast("timestamp")
    )


def scan_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_history(spark, tables_dir)


def scan_code_maps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_code_maps(spark, tables_dir)


def row_count_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_count_audit(spark, tables_dir)


# ----- DuckDB statement stating what the history scan returns -----

SCAN_HISTORY_SQL = "SELECT * FROM claim_history"
