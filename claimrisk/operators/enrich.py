"""Code-map lookups that attach descriptions to claim lines.

Every lookup is a left outer equi-join on the code compared as exact text, with a null
code matching a null map code. Map tables are bounded in size (a few thousand codes), so
they are broadcast after a row-count check; a map over the bound is shuffle-joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk import config
from claimrisk.functions.columns import age_group

# Largest map (rows) that is broadcast to every task: a code, a description and at most
# two carried columns stay within a few tens of megabytes at this bound.
BROADCAST_ROW_LIMIT = 250_000


@dataclass(frozen=True)
class CodeMap:
    """How one code map describes one claim code column."""

    name: str  # short name: icd, cpt, drg, tos, pos
    table: str  # map table name
    code: str  # code column in the map
    description: str  # description column in the map
    detail: str | None  # the map's extra column, if any
    claim_code: str  # code column on the claim line
    output: str  # name of the attached description
    default: str | None = None  # description given to unmatched lines
    carried_in_scoring: tuple[str, ...] = ()  # extra map columns scoring carries along


CODE_MAPS: tuple[CodeMap, ...] = (
    CodeMap("icd", "icd_map", "icd_cm_codes", "abs", None, "idcd_id", "icd_map"),
    CodeMap("cpt", "cpt_map", "codes", "description", "category", "cpt_hcpc", "cpt_map"),
    CodeMap("drg", "drg_map", "codes", "description", "relative_weight", "drg_code", "drg_map", config.DRG_DEFAULT),
    CodeMap("tos", "tos_map", "tos", "tos_desc", "tos_group", "tos", "tos_map", None, ("tos_group",)),
    CodeMap("pos", "pos_map", "pos", "pos_name", "pos_setting", "pos", "pos_map", None, ("pos_setting",)),
)
MAPS_BY_NAME: dict[str, CodeMap] = {m.name: m for m in CODE_MAPS}


def bounded_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """Broadcast hint only after proving the table has at most ``row_limit`` rows.

    ``rows`` is a row count (or upper bound) already known to the caller; without it the
    rows are counted, stopping after ``row_limit + 1``.
    """
    n = rows if rows is not None else df.limit(row_limit + 1).count()
    return F.broadcast(df) if n <= row_limit else df


def map_row_counts(maps: dict[str, DataFrame]) -> dict[str, int]:
    """Row count of every map, in one job (one row per map comes back)."""
    parts = [maps[spec.table].select(F.lit(spec.table).alias("t")) for spec in CODE_MAPS]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionAll(p)
    return {r["t"]: r["n"] for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}


def lookup(
    lines: DataFrame,
    map_df: DataFrame,
    spec: CodeMap,
    *,
    carry: tuple[str, ...] = (),
    distinct_map: bool = False,
    row_limit: int = BROADCAST_ROW_LIMIT,
    map_rows: int | None = None,
) -> DataFrame:
    """Attach ``spec.output`` (and ``carry`` columns) to every line; repeated codes multiply lines.

    With ``distinct_map`` the map is first reduced to its distinct (code, carried columns)
    rows, which is what dropping identical rows after the join amounts to.
    """
    code_alias = f"_code_{spec.name}"
    m = map_df.select(
        F.col(spec.code).alias(code_alias),
        F.col(spec.description).alias(spec.output),
        *[F.col(c) for c in carry],
    )
    if distinct_map:
        m = m.distinct()
    # Distinct or projected rows are never more than the map's rows.
    m = bounded_broadcast(m, row_limit, map_rows)
    out = lines.join(m, lines[spec.claim_code].eqNullSafe(m[code_alias]), "left").drop(code_alias)
    if spec.default is not None:
        out = out.withColumn(spec.output, F.coalesce(F.col(spec.output), F.lit(spec.default)))
    return out


def enrich_for_training(lines: DataFrame, maps: dict[str, DataFrame], sizes: dict[str, int] | None = None) -> DataFrame:
    """Preparation enrichment: age band plus all five descriptions; every repeated map row multiplies."""
    sizes = sizes if sizes is not None else map_row_counts(maps)
    out = lines.withColumn("age_group", age_group("mem_age"))
    for spec in CODE_MAPS:
        out = lookup(out, maps[spec.table], spec, map_rows=sizes.get(spec.table))
    return out


def enrich_for_scoring(feed_rows: DataFrame, maps: dict[str, DataFrame], sizes: dict[str, int] | None = None) -> DataFrame:
    """Scoring enrichment: identical rows collapse after each lookup.

    Equivalent formulation used here: distinct input rows joined to distinct map rows over
    the carried columns (type and place of service carry all their columns) give rows that
    are already distinct, so no whole-row distinct is needed after each join.
    """
    sizes = sizes if sizes is not None else map_row_counts(maps)
    out = feed_rows.distinct()
    for spec in CODE_MAPS:
        out = lookup(out, maps[spec.table], spec, carry=spec.carried_in_scoring, distinct_map=True, map_rows=sizes.get(spec.table))
    return out
