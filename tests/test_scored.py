"""Reports over scored feed lines, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from claimrisk.plans.scored import high_risk_by_provider, provider_risk_trend

SCORED = "lob string, servicing_provider_id string, feed_date date, hc_claim_id long, seq int, received_at timestamp_ntz, Risk_Category string"


def test_trend_is_the_slope_over_lines(spark):
    def line(provider, day, claim, risk):
        return ("Medicare", provider, dt.date(2026, 1, day), claim, 1, dt.datetime(2026, 1, day), risk)

    rows = [line("p", 1, 1, "Low Risk"), line("p", 1, 2, "Low Risk"), line("p", 3, 3, "High Risk"), line("p", 3, 4, "High Risk")]
    # A line with several descriptions is High Risk if one row is; a provider may be missing or have one day only.
    rows += [line("p", 3, 4, "Low Risk"), line(None, 2, 5, "Low Risk"), line(None, 2, 5, "High Risk"), line("p", 9, 6, None)]
    scored = spark.createDataFrame(rows, SCORED)
    got = {(r.servicing_provider_id, r.feed_date.day): tuple(r)[3:] for r in provider_risk_trend(scored).collect()}
    assert got == {("p", 1): (2, 0, 0.0, pytest.approx(0.5)), ("p", 3): (2, 2, 1.0, pytest.approx(0.5)), (None, 2): (1, 1, 1.0, None)}
    assert {tuple(r) for r in high_risk_by_provider(scored).collect()} == {("Medicare", "p", 4, 2, 0.5), ("Medicare", None, 1, 1, 1.0)}
