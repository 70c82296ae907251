"""Readers for the claim tables.

Every reader declares its schema and checks the files against it before reading, so a
file whose columns do not fit fails at once instead of yielding nulls later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimrisk.sources import schemas

# Widenings accepted when a file stores a narrower type than declared.
_WIDENS = {
    (T.IntegerType(), T.LongType()),
    (T.ShortType(), T.IntegerType()),
    (T.ShortType(), T.LongType()),
    (T.FloatType(), T.DoubleType()),
    (T.IntegerType(), T.DoubleType()),
    (T.LongType(), T.DoubleType()),
}


class SchemaMismatch(ValueError):
    """A table's files do not fit its declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with a compatible type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = by_name.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType and (got, field.dataType) not in _WIDENS:
            problems.append(f"column {field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType, what: str | None = None) -> DataFrame:
    """Read Parquet files with a declared schema after checking the files' own schema."""
    check_schema(spark.read.parquet(path).schema, schema, what or path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table (see schemas.TABLES) from a folder of Parquet tables."""
    return read_parquet(spark, table_path(tables_dir, name), schemas.TABLES[name], name)


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "claim_history")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_feed")


def read_workflow_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workflow_runs")


def read_stopped_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stopped_run")


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_versions")


MAP_TABLES: tuple[str, ...] = ("icd_map", "cpt_map", "drg_map", "tos_map", "pos_map")


class MapReadError(RuntimeError):
    """At least one code map could not be read; the whole read fails."""


def read_maps(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Read all five code maps; any unreadable map fails the whole read."""
    maps, failures = {}, []
    for name in MAP_TABLES:
        try:
            maps[name] = read_table(spark, tables_dir, name)
        except Exception as exc:  # any reader error fails the set
            failures.append(f"{name}: {exc}")
    if failures:
        raise MapReadError("; ".join(failures))
    return maps
