"""Reading and checking the five code maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.operators.enrich import CODE_MAPS
from claimrisk.sources.tables import read_maps


def long_code_maps(maps: dict[str, DataFrame]) -> DataFrame:
    """All map rows as (map_name, code, description, detail); repeats and nulls kept."""
    parts = []
    for spec in CODE_MAPS:
        m = maps[spec.table]
        detail = F.col(spec.detail) if spec.detail else F.lit(None).cast("string")
        parts.append(
            m.select(
                F.lit(spec.name).alias("map_name"),
                F.col(spec.code).alias("code"),
                F.col(spec.description).alias("description"),
                detail.alias("detail"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def map_code_conflicts(maps: dict[str, DataFrame]) -> DataFrame:
    """Codes listed more than once in a map: rows, distinct whole rows and distinct descriptions.

    Null counts as one value; wrapping a value in a struct keeps null countable.
    """
    parts = []
    for spec in CODE_MAPS:
        m = maps[spec.table]
        per = m.groupBy(F.col(spec.code).alias("code")).agg(
            F.count(F.lit(1)).alias("map_rows"),
            F.countDistinct(F.struct(*[F.col(c) for c in m.columns])).alias("distinct_rows"),
            F.countDistinct(F.struct(F.col(spec.description))).alias("distinct_descriptions"),
        )
        parts.append(
            per.where(F.col("map_rows") > 1).select(
                F.lit(spec.name).alias("map_name"),
                "code",
                F.col("map_rows").cast("long"),
                F.col("distinct_rows").cast("long"),
                F.col("distinct_descriptions").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def map_code_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return map_code_conflicts(read_maps(spark, tables_dir))


# ----- DuckDB statements stating what the map queries return -----

SCAN_CODE_MAPS_SQL = """
SELECT 'icd' AS map_name, icd_cm_codes AS code, abs AS description, CAST(NULL AS VARCHAR) AS detail FROM icd_map
UNION ALL SELECT 'cpt', codes, description, category FROM cpt_map
UNION ALL SELECT 'drg', codes, description, relative_weight FROM drg_map
UNION ALL SELECT 'tos', tos, tos_desc, tos_group FROM tos_map
UNION ALL SELECT 'pos', pos, pos_name, pos_setting FROM pos_map
"""


def _conflicts(name: str, table: str, code: str, desc: str) -> str:
    return f"""SELECT '{name}' AS map_name, m.{code} AS code, count(*) AS map_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} x WHERE x.{code} IS NOT DISTINCT FROM m.{code})) AS distinct_rows,
  count(DISTINCT coalesce({desc}, '<null>')) AS distinct_descriptions
FROM {table} m GROUP BY m.{code} HAVING count(*) > 1"""


MAP_CODE_CONFLICTS_SQL = "\nUNION ALL\n".join(
    [
        _conflicts("icd", "icd_map", "icd_cm_codes", "abs"),
        _conflicts("cpt", "cpt_map", "codes", "description"),
        _conflicts("drg", "drg_map", "codes", "description"),
        _conflicts("tos", "tos_map", "tos", "tos_desc"),
        _conflicts("pos", "pos_map", "pos", "pos_name"),
    ]
)
