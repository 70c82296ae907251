"""Monotonic revenue-code bins against a direct Python computation of the same rule."""

from __future__ import annotations

import math

import pytest

from claimrisk.plans.history import CURRENT_LINES_SQL, monotonic_bins_job
from tests.compare import duck


def _brute_force(values_errors):
    vals = sorted(values_errors)
    m = len(vals)
    xs = [v for v, _ in vals]

    def bins_for(k):
        edges = [xs[math.ceil(j * m / k) - 1] for j in range(1, k)]
        counts = [[0, 0] for _ in range(k)]
        for v, e in vals:
            b = sum(1 for x in edges if x < v)
            counts[b][0] += 1
            counts[b][1] += e
        return edges, counts

    def qualifies(edges, counts):
        if any(a >= b for a, b in zip(edges, edges[1:])) or any(c[0] == 0 for c in counts):
            return False
        rates = [c[1] / c[0] for c in counts]
        up = all(a < b for a, b in zip(rates, rates[1:]))
        down = all(a > b for a, b in zip(rates, rates[1:]))
        return up or down

    for k in range(20, 1, -1):
        edges, counts = bins_for(k)
        if qualifies(edges, counts):
            return edges, counts
    return bins_for(2)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_bins_match_direct_computation(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    con = duck(tables_dir)
    got = {}
    for r in monotonic_bins_job(spark, tables_dir).collect():
        got.setdefault(r["lob"], {})[r["bin"]] = r
    lobs = [lob for (lob,) in con.execute("SELECT DISTINCT lob FROM claim_history").fetchall()]
    for lob in lobs:
        rows = con.execute(
            f"SELECT CAST(revenue_code AS DOUBLE), error FROM ({CURRENT_LINES_SQL}) WHERE lob = ? AND revenue_code IS NOT NULL", [lob]
        ).fetchall()
        if not rows:
            continue
        edges, counts = _brute_force(rows)
        mine = got[lob]
        assert sorted(mine) == list(range(1, len(counts) + 1))
        for b, (n, e) in enumerate(counts, start=1):
            assert (mine[b]["count"], mine[b]["event"]) == (n, e)
            assert mine[b]["lower"] == (edges[b - 2] if b > 1 else None)
            assert mine[b]["upper"] == (edges[b - 1] if b < len(counts) else None)
