"""Shards of near-equal size, cut at sampled splitters of a key."""

from __future__ import annotations

import bisect
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.session import ensure_checkpoint_dir
from claimrisk.sources.tables import table_path

SHARDS = 24
RANGES_PER_SHARD = 8
SAMPLES_PER_RANGE = 50
#: A range with more rows is divided again; one task numbers the rows of one range.
RANGE_ROWS = 2_000_000
#: Bytes that every document takes besides its text.
ROW_BYTES = 8


def text_bytes(text: str = "text"):
    """Stored size of a document: UTF-8 bytes of the text (null: none) and its row overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _range_of(key: str, splitters: list):
    """Number of the key's range; nulls go to the first one."""
    bounds = np.array(splitters)

    @F.pandas_udf("int")
    def of(keys: pd.Series) -> pd.Series:
        found = np.zeros(len(keys), np.int32)
        known = keys.notna().to_numpy()
        if len(bounds):
            found[known] = np.searchsorted(bounds, keys[known].to_numpy(dtype=bounds.dtype), side="right")
        return pd.Series(found)

    return of(F.col(key))


def _sample(rows: DataFrame, key: str, size: str, total: int, wanted: int, seed: int) -> list:
    """About ``wanted`` keys, each drawn with a chance in proportion to its row's size."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(F.col(key).isNotNull() & (draw < F.col(size) * (wanted / total)))
    return sorted(r[0] for r in drawn.select(key).collect())


def _splitters(rows: DataFrame, key: str, size: str, ranges: int, range_rows: int, seed: int):
    """Splitters, and per range its number of rows and bytes, none overfull if keys allow."""
    total = rows.agg(F.sum(size)).first()[0] or 0
    if not total:
        return [], {}
    keys = _sample(rows, key, size, total, ranges * SAMPLES_PER_RANGE, seed)
    splitters = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []
    while True:
        placed = rows.select(key, size, _range_of(key, splitters).alias("_range"))
        loads = {
            r[0]: (r[1], r[2]) for r in placed.groupBy("_range").agg(F.count(F.lit(1)), F.sum(size)).collect()
        }
        full = {k: v for k, v in loads.items() if v[0] > range_rows or v[1] > 3 * total / ranges}
        if not full:
            return splitters, loads
        seed += 1
        rows_full = placed.where(F.col("_range").isin(*full))
        pieces = {k: max(2, -(-2 * n // range_rows), round(2 * b * ranges / total)) for k, (n, b) in full.items()}
        keys = _sample(rows_full, key, size, sum(b for _, b in full.values()), sum(pieces.values()) * SAMPLES_PER_RANGE, seed)
        more = set(splitters)
        for k, group in itertools.groupby(keys, lambda x: bisect.bisect_right(splitters, x)):
            own = list(group)
            more |= {own[len(own) * i // pieces[k]] for i in range(1, pieces[k])}
        if len(more) == len(splitters):  # what is still overfull holds one key or one very large row
            return splitters, loads
        splitters = sorted(more)


def assign_shards(
    rows: DataFrame, key: str, size: str, shards: int = SHARDS, range_rows: int = RANGE_ROWS, seed: int = 0
) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot``, the row's place in its shard from 0.

    Shards are runs of rows in key order whose sizes differ by about one row at most. Keys
    drawn in proportion to size give the splitters of many small ranges, and ranges that
    still hold too much are divided again. Exact totals of the ranges then place every row,
    so a range is the most that one task sorts, and only totals of ranges reach the driver.

    ``size`` is a column of positive numbers. Rows with a null key come first. Rows that
    share a key stay in one range, so pick a key with few repeats, such as an id; equal rows
    get places of their own. An empty table gives an empty result. Columns named ``shard``
    or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    splitters, loads = _splitters(rows, key, size, shards * RANGES_PER_SHARD, range_rows, seed)
    total = sum(b for _, b in loads.values()) or 1
    starts, row_at, byte_at = [], 0, 0
    for k in sorted(loads):
        starts.append((k, row_at, byte_at))
        row_at, byte_at = row_at + loads[k][0], byte_at + loads[k][1]
    offsets = F.broadcast(rows.sparkSession.createDataFrame(starts, "_range int, _rows long, _bytes long"))  # a row for each range

    def placed(part: DataFrame) -> DataFrame:
        order = Window.partitionBy("_range").orderBy(F.col(key).asc_nulls_first(), F.col(size))
        so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        middle = F.col("_bytes") + F.sum(size).over(so_far) - F.col(size) / 2
        return (
            part.withColumn("_range", _range_of(key, splitters))
            .join(offsets, "_range")
            .withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
            .withColumn("_row", F.col("_rows") + F.row_number().over(order) - 1)
        )

    firsts = placed(rows.select(key, size)).groupBy("shard").agg(F.min("_row").alias("_first"))
    first = F.broadcast(rows.sparkSession.createDataFrame(firsts.collect(), "shard int, _first long"))  # a row for each shard
    return (
        placed(rows)
        .join(first, "shard")
        .withColumn("slot", (F.col("_row") - F.col("_first")).cast("long"))
        .select(*rows.columns, "shard", "slot")
    )


def document_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, in shards of near-equal bytes."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    sized = docs.select(
        "doc_id", text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).cast("long").alias("text_crc32")
    ).checkpoint()
    return assign_shards(sized, "doc_id", "size").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
