"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from claimrisk.plans import approx, feed
from claimrisk.plans.history import CURRENT_LINES_SQL
from tests.compare import duck


def test_cardinality_within_five_percent_and_exact_when_small(spark, small_tables):
    got = {(r["lob"], r["column_name"]): r["approx_distinct"] for r in approx.approx_category_cardinality_job(spark, small_tables).collect()}
    con = duck(small_tables)
    for col in approx.CARDINALITY_COLUMNS:
        for lob, exact in con.execute(f"SELECT lob, count(DISTINCT {col}) FROM claim_history GROUP BY lob").fetchall():
            est = got[(lob, col)]
            if exact <= 10:
                assert est == exact, (lob, col, est, exact)
            else:
                assert abs(est - exact) <= 0.05 * exact, (lob, col, est, exact)


def test_amount_quantiles_within_rank_bounds(spark, small_tables):
    con = duck(small_tables)
    for r in approx.approx_amount_quantiles_job(spark, small_tables).collect():
        vals = [v for (v,) in con.execute(
            f"SELECT adj_int_amt FROM ({CURRENT_LINES_SQL}) WHERE lob = ? AND error = 1 ORDER BY adj_int_amt", [r["lob"]]
        ).fetchall()]
        m = len(vals)
        assert r["m"] == m
        for f, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = vals[max(1, math.floor((f - 0.01) * m)) - 1]
            hi = vals[min(m, math.ceil((f + 0.01) * m)) - 1]
            assert lo <= got <= hi


def test_risk_cutoff_is_a_score_near_the_target_rank(spark, small_tables):
    con = duck(small_tables)
    ranked = con.execute(f"""
        SELECT feed_date, lob, score,
          row_number() OVER (PARTITION BY feed_date, lob ORDER BY score DESC, hc_claim_id, seq, received_at) - 1 AS r,
          count(*) OVER (PARTITION BY feed_date, lob) AS n
        FROM ({feed.SCORED_FEED_SQL}) WHERE score IS NOT NULL""").fetchall()
    groups = {}
    for d, lob, s, r, n in ranked:
        groups.setdefault((d, lob), []).append((r, s, n))
    out = {(r["feed_date"], r["lob"]): r for r in feed.approx_risk_cutoff_job(spark, small_tables).collect()}
    assert set(out) == set(groups)
    for key, rows in groups.items():
        n = rows[0][2]
        assert out[key]["n"] == n
        target = round(0.3 * (n - 1) + 1e-9)
        best = min(abs(r - 0.3 * (n - 1)) for r, _, _ in rows)
        ok = {s for r, s, _ in rows if abs(r - 0.3 * (n - 1)) <= max(0.01 * n, best)}
        assert out[key]["cutoff"] in ok, (key, target)


def test_top_error_providers(spark, small_tables):
    con = duck(small_tables)
    got = approx.approx_top_error_providers_job(spark, small_tables).collect()
    exact = {}
    for lob, prov, e in con.execute(f"""
        SELECT lob, servicing_provider_id, sum(error) FROM ({CURRENT_LINES_SQL})
        WHERE servicing_provider_id IS NOT NULL GROUP BY ALL""").fetchall():
        exact.setdefault(lob, {})[prov] = e
    for lob, counts in exact.items():
        rows = sorted((r for r in got if r["lob"] == lob), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(20, len(counts)) + 1))
        total = sum(counts.values())
        twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
        for r in rows:
            assert abs(r["approx_errors"] - counts[r["servicing_provider_id"]]) <= 0.001 * total
            assert counts[r["servicing_provider_id"]] >= twentieth - 0.002 * total
