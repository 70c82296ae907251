"""Logged conversations made into training text, without snapshots of longer ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.sources.tables import table_path

#: Turns that one row of rendered text covers; a longer conversation takes several rows.
PART_TURNS = 256


def _turns(rows: DataFrame) -> DataFrame:
    """Conversation turns with defined values: turn -1, role ``user`` and no text for nulls."""
    return rows.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
        F.coalesce(F.lower(F.trim("role")), F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def prefixes(turns: DataFrame) -> DataFrame:
    """Of each conversation and turn, hashes of all that was said up to it.

    Returns ``conv_id``, ``turn``, ``size`` (distinct messages so far) and ``a`` and ``b``, which
    are equal for equal beginnings. The hashes of messages are combined by exclusive or, so
    a long conversation is summed in blocks of turns first, not in one task.
    """
    said = turns.select(
        "conv_id", "turn", F.xxhash64("turn", "role", "text").alias("a"), F.xxhash64("text", "role", "turn").alias("b")
    ).distinct()
    block = F.floor(F.col("turn") / PART_TURNS)
    points = said.groupBy("conv_id", block.alias("block"), "turn").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count(F.lit(1)).alias("size")
    )
    totals = points.groupBy("conv_id", "block").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("size").alias("size")
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = totals.select(
        "conv_id",
        "block",
        F.coalesce(F.bit_xor("a").over(earlier), F.lit(0)).alias("a0"),
        F.coalesce(F.bit_xor("b").over(earlier), F.lit(0)).alias("b0"),
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("size0"),
    )
    return (
        points.withColumns({c: F.expr(f"{f}({c})").over(so_far) for c, f in (("a", "bit_xor"), ("b", "bit_xor"), ("size", "sum"))})
        .join(before, ["conv_id", "block"])
        .select(
            "conv_id",
            "turn",
            F.col("a").bitwiseXOR(F.col("a0")).alias("a"),
            F.col("b").bitwiseXOR(F.col("b0")).alias("b"),
            (F.col("size") + F.col("size0")).alias("size"),
        )
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of conversations that no longer one begins with; of equal ones, the smallest id."""
    begun = prefixes(turns)
    ends = begun.groupBy("conv_id").agg(F.max_by(F.struct("a", "b", "size"), "turn").alias("end")).select("conv_id", "end.*")
    whole = ends.select("conv_id", F.col("size").alias("total"))
    longest = (
        begun.join(whole, "conv_id")
        .groupBy("a", "b")
        .agg(
            F.max("total").alias("longest"),
            F.min(F.when(F.col("size") == F.col("total"), F.col("conv_id"))).alias("first"),
        )
    )
    covered = (ends["a"] == longest["a"]) & (ends["b"] == longest["b"]) & (
        (longest["longest"] > ends["size"]) | (longest["first"] < ends["conv_id"])
    )
    return ends.join(longest, covered, "left_anti").select("conv_id")


def _message(m: Column) -> Column:
    safe = F.replace(m["text"], F.lit("<|"), F.lit("< |"))  # so that a text can't end its own turn
    return F.concat(F.lit("<|"), F.replace(m["role"], F.lit("|"), F.lit("")), F.lit("|>\n"), safe, F.lit("<|end|>\n"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Render each conversation that isn't a snapshot of a longer one.

    ``conversations`` has a row for each turn: ``conv_id``, ``turn``, ``role``, ``text``; other
    columns are ignored. Returns ``conv_id``, ``part`` (from 0 for turns from 0), ``n_turns`` and
    ``text``. Turns are in order of their number, those with equal numbers by role and text.

    Repeated rows count once. Rows without a ``conv_id`` belong to no conversation and are
    left out. A null turn number stands before all others, in part -1. Null roles are
    ``user``, null texts empty. An empty table gives an empty result.
    """
    turns = _turns(conversations)
    kept = turns.join(maximal_conversations(turns), "conv_id", "left_semi")
    parts = kept.groupBy("conv_id", F.floor(F.col("turn") / PART_TURNS).alias("part")).agg(
        F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("said")
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("said").alias("n_turns"),
        F.array_join(F.transform("said", _message), "").alias("text"),
    )


def conversation_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training text of every maximal logged conversation."""
    return format_chats(spark.read.parquet(table_path(tables_dir, "conversations")))
