"""Which types of service carry the most evidence of payment error, per LOB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.operators.current import current_lines, labelled
from claimrisk.operators.enrich import MAPS_BY_NAME, lookup
from claimrisk.operators.woe import fit_woe
from claimrisk.sources.tables import read_history, read_table

# DuckDB statement computing the same table over views claim_history and tos_map.
WOE_BY_SERVICE_TYPE_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY hc_claim_id, seq, lob ORDER BY loaded_at DESC) AS rn
    FROM claim_history) WHERE rn = 1),
lines AS (
  SELECT c.lob, coalesce(m.tos_desc, 'NA') AS cat,
         CASE WHEN NOT isnan(c.adj_int_amt) AND c.adj_int_amt > 0 THEN 1 ELSE 0 END AS error
  FROM cur c LEFT JOIN tos_map m ON c.tos IS NOT DISTINCT FROM m.tos),
cats AS (SELECT lob, cat, count(*) AS n, sum(error) AS e FROM lines GROUP BY lob, cat),
tot AS (SELECT lob, sum(e) AS ee, sum(n - e) AS nn FROM cats GROUP BY lob),
s AS (
  SELECT c.lob, c.cat, c.n, c.e,
         CASE WHEN t.ee = 0 THEN 0 ELSE c.e / t.ee END AS p,
         CASE WHEN t.nn = 0 THEN 0 ELSE (c.n - c.e) / t.nn END AS q
  FROM cats c JOIN tot t USING (lob)),
w AS (SELECT *, CASE WHEN p = 0 OR q = 0 THEN 0 ELSE ln(p / q) END AS woe FROM s)
SELECT lob, cat AS tos_map_value, n AS "Count", e AS "Event", woe AS "WOE",
       sum((p - q) * woe) OVER (PARTITION BY lob) AS "Information_Value"
FROM w
"""


def woe_by_service_type(history: DataFrame, tos_map: DataFrame) -> DataFrame:
    """Per LOB and type-of-service description: lines, errors, WOE and the variable's IV.

    Current lines are looked up in the type-of-service map (repeated map rows multiply
    lines); an unmatched line is category 'NA'.
    """
    lines = labelled(current_lines(history, ["tos", "adj_int_amt"]))
    enriched = lookup(lines, tos_map, MAPS_BY_NAME["tos"])
    stats = fit_woe(enriched, ["tos_map"])
    return stats.select(
        "lob",
        F.col("category").alias("tos_map_value"),
        F.col("count").alias("Count"),
        F.col("event").alias("Event"),
        F.col("woe").alias("WOE"),
        F.col("information_value").alias("Information_Value"),
    )


def woe_by_service_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return woe_by_service_type(read_history(spark, tables_dir), read_table(spark, tables_dir, "tos_map"))
