"""Writers: partition-replacing table writes, CSV snapshots, sorted predictions and audit rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimrisk.session import new_run_folder, store_root
from claimrisk.sources.schemas import AUDIT


def store_rows(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder beside the checkpoints and read it back.

    As a checkpoint, this computes the rows once. Parquet keeps repeated values once for each
    column chunk, so wide rows of few different values take a fraction of a checkpoint's disk.
    """
    path = new_run_folder(store_root(df.sparkSession), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Dynamic partition overwrite leaves every other partition (another LOB, another day)
    untouched; the default static mode would delete them.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_listed_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], listed: DataFrame) -> None:
    """As replace_partitions, and also empty those partitions in ``listed`` that ``df`` has no row of.

    An overwrite leaves a partition without new rows as it was. An emptied one therefore gets
    one row whose other columns are all null; readers leave out rows without a key.
    """
    cols = list(partition_cols)
    emptied = listed.select(*cols).distinct().join(df.select(*cols).distinct(), cols, "left_anti")
    replace_partitions(df.unionByName(emptied, allowMissingColumns=True), path, cols)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str]) -> DataFrame:
    """Read a partitioned table back with its declared column types and order.

    Partition values come back through the path; casting restores their declared types.
    """
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def write_sorted(df: DataFrame, path: str, order: Sequence[Column], num_files: int | None = None) -> None:
    """Replace ``path`` with ``df`` in ``order`` across many files.

    A global sort range-partitions the rows, so part files in name order hold the rows in
    sort order; no file holds everything.
    """
    if num_files:
        ordered = df.repartitionByRange(num_files, *order).sortWithinPartitions(*order)
    else:
        ordered = df.orderBy(*order)
    ordered.write.mode("overwrite").parquet(path)


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """Write rows as gzipped CSV with a header into a new folder (fails if the folder exists)."""
    df.write.mode("errorifexists").option("header", True).option("compression", "gzip").csv(path)


def read_csv_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV snapshot by its header, checking the header names against the schema."""
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)


def audit_rows(
    spark: SparkSession,
    rows: Sequence[tuple[str, str, str, int, int | None, str | None]],
    when: dt.datetime | None = None,
) -> DataFrame:
    """Status rows (workflow_id, lob, process_name, run_status, row_count, message) stamped now."""
    stamp = when or dt.datetime.now()
    data = [(w, lob, p, s, stamp, c, m) for (w, lob, p, s, c, m) in rows]
    return spark.createDataFrame(data, AUDIT)


def append_audit(spark: SparkSession, audit_path: str, rows) -> DataFrame:
    """Append status rows to the audit log and return them."""
    df = audit_rows(spark, rows)
    df.write.mode("append").parquet(audit_path)
    return df


def log_again(rows: DataFrame, audit_path: str) -> None:
    """Append status rows that were logged elsewhere, as they are, repeats dropped."""
    rows.select(*AUDIT.fieldNames()).distinct().write.mode("append").parquet(audit_path)


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """The audit log, or an empty frame when nothing was logged yet."""
    if path_exists(spark, audit_path):
        return spark.read.schema(AUDIT).parquet(audit_path)
    return spark.createDataFrame([], AUDIT)
