"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "claim_history",
    "daily_feed",
    "workflow_runs",
    "model_versions",
    "icd_map",
    "cpt_map",
    "drg_map",
    "tos_map",
    "pos_map",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, tuple) or isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _row_key(r, digits):
    return tuple(_norm(v, digits) for v in r)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(v.asDict(recursive=True) if hasattr(v, "asDict") else v for v in r))
    return out


def same_rows(spark_df, con, sql: str, *, digits: int = 9, columns=None) -> tuple[bool, str]:
    """Compare as multisets after rounding doubles to ``digits`` significant digits."""
    cols = columns or spark_df.columns
    got = Counter(_row_key(r, digits) for r in spark_rows(spark_df, cols))
    rel = con.sql(sql)
    want_rows = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()
    want = Counter(_row_key(r, digits) for r in want_rows)
    if got == want:
        return True, ""
    extra = list((got - want).elements())[:5]
    missing = list((want - got).elements())[:5]
    return False, f"spark rows {sum(got.values())} vs duckdb {sum(want.values())}; only in spark {extra}; only in duckdb {missing}"
