"""Resume points, reruns, model choice and audited preparation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from claimrisk.plans.prepare import Layout, prepare, resume_run
from claimrisk.sources.schemas import WORKFLOW_RUNS
from claimrisk.sources.writers import read_audit


def _t(h):
    return dt.datetime(2026, 1, 1, h)


def test_prepare_audits_each_stage_and_resumes(spark, small_tables, store):
    rows = prepare(spark, small_tables, store=store, run_id="run-1")
    log = read_audit(spark, Layout(store).audit)
    stages = {(r["lob"], r["process_name"]): r["run_status"] for r in log.collect()}
    for lob in ("Commercial", "Medicare", "MediAid"):
        for stage in ("Load", "Cleanse", "Transform", "Intake"):
            assert (lob, stage) in stages
    # Nothing is pending, so the same run does no work and logs nothing new.
    n = log.count()
    again = prepare(spark, small_tables, store=store, run_id="run-1")
    assert read_audit(spark, Layout(store).audit).count() == n
    assert again.count() == rows.count()
    # Law: rows per LOB equal the fitted count summed over one variable.
    woe = spark.read.parquet(Layout(store).woe).where(F.col("variable_name") == "userid").groupBy("lob").agg(F.sum("count").alias("n"))
    per = {r["lob"]: r["n"] for r in woe.collect()}
    assert per == {r["lob"]: r["count"] for r in rows.groupBy("lob").count().collect()}


@pytest.mark.parametrize("passed", range(5))
def test_run_stopped_after_any_stage_gives_the_rows_of_an_unbroken_one(spark, small_tables, store, passed):
    stages = ("Load", "Cleanse", "Transform", "Intake")
    log = [("w9", "Medicare", s, 1, _t(i), 20, None) for i, s in enumerate(stages[:passed])]
    log.append(("w9", "Medicare", stages[min(passed, 3)], 3 if passed < 4 else 1, _t(passed), None, "made up for the test"))
    log.append(("w8", "MediAid", "Load", 3, _t(0), None, None))
    stopped = spark.createDataFrame(log, WORKFLOW_RUNS)
    got = resume_run(spark, small_tables, stopped.union(stopped), store=store)
    if passed == 4:
        assert got.isEmpty()
        return
    assert {tuple(r) for r in got.select("workflow_id", "resume_stage").distinct().collect()} == {("w9", stages[passed])}
    whole = prepare(spark, small_tables, lobs=["Medicare"], store=f"{store}/unbroken")
    rows = got.drop("workflow_id", "resume_stage")
    assert rows.count() == whole.count() and rows.exceptAll(whole).isEmpty()
    logged = read_audit(spark, Layout(store).audit)
    assert logged.where(F.col("trigger_date_time") < _t(23)).count() == len(log) - 1
    new = logged.where(F.col("trigger_date_time") > _t(23))
    assert sorted(r[0] for r in new.select("process_name").collect()) == sorted(stages[passed:])
    # The run has passed now: resuming again does nothing.
    assert resume_run(spark, small_tables, stopped, store=store).isEmpty()
    assert read_audit(spark, Layout(store).audit).count() == logged.count()
