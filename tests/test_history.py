"""Reports over the claim history, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from claimrisk.plans.history import duplicate_history_lines

HISTORY = "hc_claim_id long, seq int, lob string, loaded_at timestamp_ntz, adj_int_amt double, remark string"


def test_repeated_lines_are_compared_after_moving_their_rows_once(spark):
    def row(claim, day, amount, remark="a"):
        return (claim, 1, "Medicare", dt.datetime(2026, 1, day), amount, remark)

    nan = float("nan")
    rows = [row(1, 1, 5.0), row(1, 1, 5.0), row(1, 2, 5.0), row(2, 1, None), row(2, 2, 0.0), row(3, 1, nan), row(3, 2, 7.0), row(4, 1, 1.0)]
    rows += [row(5, 1, None), row(5, 1, None), row(5, 1, None, "b"), row(6, 1, nan), row(6, 2, nan), row(7, 1, 0.0), row(7, 1, -0.0)]
    found = duplicate_history_lines(spark.createDataFrame(rows, HISTORY))
    got = {r.hc_claim_id: (r.loaded_rows, r.versions, r.last_loaded_at.day, r.amount_changed, r.exact_repeats) for r in found.collect()}
    assert got == {
        1: (3, 2, 2, False, 1),
        2: (2, 2, 2, True, 0),
        3: (2, 2, 2, True, 0),
        5: (3, 1, 1, False, 1),
        6: (2, 2, 2, False, 0),
        7: (2, 1, 1, False, 1),
    }
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange ") == 1 and "Expand" not in plan
