"""Repeated and nearly repeated lines across documents, by MinHash."""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm.components import connected_components
from claimrisk.session import ensure_checkpoint_dir, new_run_folder
from claimrisk.sources.tables import table_path

SHINGLE_CHARS = 9
SIMILARITY = 0.8
#: MinHash values of a line, and bands of three of them. Every two values share one band at
#: most, so a pair at the least similarity meets in some band nearly always.
VALUES = 12
BANDS = [(i, (i + 1) % VALUES, (i + 4) % VALUES) for i in range(0, VALUES)][:9]
#: All lines that meet in a band are compared with one another if they are so many at most.
FEW_LINES = 16
#: Up to so many lines to compare are looked up by a broadcast of their hashes (8 bytes each).
BROADCAST_LINES = 2_000_000

_EVERY_SHINGLE = f"(?s)(?=(.{{{SHINGLE_CHARS}}}))"


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _signatures(lines: DataFrame) -> DataFrame:
    """MinHash bands of each distinct line: ``h`` and ``keys``, one number for each band."""
    mixers = [_signed(random.Random(i).getrandbits(64)) for i in range(VALUES)]
    shingles = lines.select("h", F.explode(F.regexp_extract_all("line", F.lit(_EVERY_SHINGLE), F.lit(1))).alias("s"))
    # The hash nearest to a random number, bit by bit, is a fair pick among all hashes.
    picks = [
        F.min(F.shiftrightunsigned(F.col("v").bitwiseXOR(F.lit(m)), 33).cast("int")).alias(f"m{i}") for i, m in enumerate(mixers)
    ]
    mins = shingles.select("h", F.xxhash64("s").alias("v")).groupBy("h").agg(*picks)
    keys = [F.xxhash64(F.lit(b), *(f"m{i}" for i in band)) for b, band in enumerate(BANDS)]
    return mins.select("h", F.array(*keys).alias("keys"))


def _shingle_hashes(line: str) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(_EVERY_SHINGLE), F.lit(1)), lambda s: F.xxhash64(s)))


def _buckets(members: DataFrame) -> DataFrame:
    """Lines ``h`` that share a ``key`` with others, how many they are, and one of them as ``centre``."""
    # Mixed with the key, the smallest hash is another line in each band.
    centre = F.min(F.col("h").bitwiseXOR(F.col("key"))).bitwiseXOR(F.col("key")).alias("centre")
    return members.join(members.groupBy("key").agg(F.count("h").alias("n"), centre).where("n > 1"), "key").checkpoint()


def similar_lines(lines: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the hashes of lines that share SIMILARITY of their shingles.

    ``lines`` has ``h`` and ``line``. Few lines that meet in a band are all compared with one
    another. Many are compared with one of them, another one in each band, so a large group of
    similar lines gives links in proportion to its lines. Those unlike it are split by a further
    MinHash value and compared again, until none are left: lines that share boilerplate
    with many others still meet the few that they resemble.
    """
    members = _buckets(_signatures(lines).select("h", F.explode("keys").alias("key")))
    needed = members.select("h").distinct().checkpoint()
    few = needed.count() <= BROADCAST_LINES
    # Texts travel to the comparisons, not their shingles: those take eight bytes a character.
    texts = lines.join(F.broadcast(needed) if few else needed, "h", "left_semi").groupBy("h").agg(F.max("line").alias("line")).checkpoint()
    common = F.size(F.array_intersect("x", "y"))
    # The hash nearest to a number that the lines of a bucket share.
    further = F.array_min(F.transform("x", lambda v: v.bitwiseXOR(F.xxhash64("key"))))
    links = []
    while not members.isEmpty():
        together = members.where(F.col("n") <= FEW_LINES).groupBy("key").agg(F.collect_list("h").alias("all"))
        each = together.select(F.explode("all").alias("a"), "all").select("a", F.explode(F.filter("all", lambda h: h > F.col("a"))).alias("b"))
        many = members.where((F.col("n") > FEW_LINES) & (F.col("h") != F.col("centre")))
        pairs = each.distinct().withColumn("key", F.lit(None).cast("long")).union(many.select("h", "centre", "key"))
        both = pairs.join(texts.select(F.col("h").alias("a"), F.col("line").alias("of_a")), "a").join(
            texts.select(F.col("h").alias("b"), F.col("line").alias("of_b")), "b"
        )
        both = both.select("a", "b", "key", _shingle_hashes("of_a").alias("x"), _shingle_hashes("of_b").alias("y"))
        alike = common >= SIMILARITY * (F.size("x") + F.size("y") - common)
        judged = both.select("a", "b", alike.alias("alike"), F.when(F.col("key").isNotNull(), F.xxhash64("key", further)).alias("key"))
        judged = judged.where("alike or key is not null").checkpoint()
        links.append(judged.where("alike").select("a", "b"))
        members = _buckets(judged.where("not alike").select(F.col("a").alias("h"), "key"))
    return reduce(DataFrame.union, links) if links else needed.select(F.col("h").alias("a"), F.col("h").alias("b"))


def line_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the lines of all documents that are equal or linked by near-equal ones.

    Returns a row for each line that isn't blank: the id, ``line`` (its number from 0),
    ``group_id`` and ``kept``, true for the group's first line by id and number. Outer white
    space is ignored. Lines shorter than a shingle match only equal ones. Null and blank
    texts have no lines. Of repeated rows one keeps its lines; so do rows without an id
    where no row with one has the line. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = (
        docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
        .withColumn("line", F.btrim("line", F.lit(" \t\r\f\v")))
        .where("line <> ''")
        .withColumn("h", F.xxhash64("line"))
    )
    roots = connected_components(similar_lines(lines.where(F.length("line") >= SHINGLE_CHARS).select("h", "line")))
    placed = lines.select("id", "line_no", "h").join(roots, lines["h"] == roots["node"], "left")
    placed = placed.select("id", "line_no", F.coalesce("root", "h").alias("group_id"), F.monotonically_increasing_id().alias("row")).checkpoint()
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "line_no", "row")
    first = placed.groupBy("group_id").agg(F.min(place).alias("first"))
    return placed.join(first, "group_id").select(
        F.col("id").alias(id_col), F.col("line_no").alias("line"), "group_id", (F.col("row") == F.col("first.row")).alias("kept")
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Take the lines that another one stands for out of every document's text.

    Lines are taken out by row, so of repeated rows the first keeps its text. For that the rows
    are stored with numbers; ids may be missing or repeated.
    """
    folder = new_run_folder(ensure_checkpoint_dir(docs.sparkSession), "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = docs.sparkSession.read.parquet(folder)
    repeated = line_groups(numbered, "_row", text).where(~F.col("kept")).groupBy("_row").agg(F.collect_set("line").alias("_gone"))
    left = F.filter(F.split(text, "\n"), lambda _, i: ~F.coalesce(F.array_contains("_gone", i), F.lit(False)))
    return numbered.join(repeated, "_row", "left").withColumn(text, F.array_join(left, "\n")).select(*docs.columns)


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every line of every document, and whether it is the one to keep."""
    return line_groups(spark.read.parquet(table_path(tables_dir, "documents")))
