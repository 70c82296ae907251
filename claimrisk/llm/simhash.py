"""Near-duplicate documents by SimHash fingerprints within a small bit distance."""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.llm.batches import limit_batches
from claimrisk.llm.components import connected_components
from claimrisk.session import ensure_checkpoint_dir, new_run_folder
from claimrisk.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Shingles hashed at once, so that memory doesn't grow with a document's length.
BLOCK = 1 << 16

_hash = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)


def simhash(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set if more than half of the shingle hashes have it."""
    found = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    shingles = map(b" ".join, zip(*(islice(found, i, None) for i in range(words)), strict=False))
    if len(found) < words:
        shingles = iter([b" ".join(found)] if found else [])
    ones, total = np.zeros(64, np.int64), 0
    while (h := np.fromiter(map(_hash, islice(shingles, BLOCK)), np.uint64)).size:
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
        total += h.size
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the long column ``fingerprint``, the text's SimHash as a signed number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", of(F.col(text).cast("binary")))


def ball(radius: int) -> list[int]:
    """Every mask of up to ``radius`` set bits, as signed 64-bit numbers."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns one row per input row: the id, ``fingerprint`` (long) and ``component_id``, the
    smallest id reachable. ``max_distance`` must be even. Two fingerprints within it share a
    variant that lies within half of it from both, so each distinct fingerprint emits all
    such variants and only those that meet on one are compared. A variant gathers at most as
    many fingerprints as its own ball holds (65 for distance 2), whatever the data. All of
    them are within ``max_distance`` of one another, so a chain through them keeps every link.

    Null and blank texts have fingerprint 0 and link like any other. Repeated rows share a
    group. Fingerprints are linked, not ids, so a missing id breaks no chain and a repeated one
    joins no groups. A null id never names a group; a group without ids has a null ``component_id``.
    Other columns are ignored.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    ensure_checkpoint_dir(docs.sparkSession)
    limit_batches(docs.sparkSession)
    marked = fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")), "text", words)
    marked = marked.select("id", "fingerprint").checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))

    masks = F.array(*map(F.lit, ball(max_distance // 2)))
    variants = nodes.select("fingerprint", F.explode(masks).alias("mask")).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "fingerprint"
    )
    met = Window.partitionBy("variant").orderBy("fingerprint")
    links = (
        variants.select(F.col("fingerprint").alias("a"), F.lag("fingerprint").over(met).alias("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(names, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Keep one row of each group: that with the smallest id, or any if none has an id.

    The rows are stored with numbers first, as ids may be missing or repeated.
    """
    folder = new_run_folder(ensure_checkpoint_dir(docs.sparkSession), "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = docs.sparkSession.read.parquet(folder)
    groups = near_duplicates(numbered, "_row", **options).join(numbered.select("_row", F.col(id_col).alias("id")), "_row")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "_row")
    first = groups.groupBy("component_id").agg(F.min(place).alias("first")).select("first._row")
    return numbered.join(first, "_row", "left_semi").select(*docs.columns)


def simhash_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
