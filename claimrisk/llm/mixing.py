"""Documents drawn from many sources so that their tokens match target weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.session import ensure_checkpoint_dir
from claimrisk.sources.tables import table_path

LEVELS = ("domain", "lang", "source")
#: Target weights of languages; all other siblings share alike.
WEIGHTS = {"lang": {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}}
#: Tokens to draw, as a share of all there are, and how often a document may be drawn.
BUDGET_SHARE = 0.5
MAX_EPOCHS = 4
#: A plan with more leaves than this is joined by a shuffle instead of a broadcast.
BROADCAST_LEAVES = 50_000
#: Bits of a shuffle order that number the slices of a leaf; one task sorts a slice.
_SLICE_BITS = 16


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space, as a measure of tokens (null text: none)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    known = weights.get(level, {})
    if not known:
        return F.lit(1.0)
    table = F.create_map(*(F.lit(x) for value, w in known.items() for x in (value, float(w))))
    return F.coalesce(F.try_element_at(table, F.col(level)), F.lit(min(known.values()) / 2))


def share_budget(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float
) -> DataFrame:
    """Split a token budget down a tree of sources.

    ``leaves`` has the columns ``levels`` (root first) and ``capacity``, the most tokens a
    leaf can give. Adds ``target``. Children share their parent's budget by weight; what a
    child can't give goes to its siblings, and reaches the parent's own siblings only if all
    of the parent's children are used up. A value without a weight counts half of its
    level's smallest one.
    """
    planned = leaves.withColumn("target", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        parent, node = list(levels[:depth]), list(levels[: depth + 1])
        siblings = planned.groupBy(*node).agg(F.sum("capacity").alias("_cap"), F.first("target").alias("_given"))
        siblings = siblings.withColumn("_weight", _weight(level, weights)).where("_weight > 0")
        family = Window.partitionBy(*parent)
        # Children that run dry first come first. The level to which the others are filled
        # is the highest of what would be left for each and all after it.
        order = family.orderBy(F.col("_cap") / F.col("_weight"), level)
        emptied = F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_cap")
        waiting = F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        filled = (
            siblings.withColumn("_level", (F.col("_given") - emptied) / waiting)
            .withColumn("_level", F.max("_level").over(family))
            .select(*node, F.least("_cap", F.col("_level") * F.col("_weight")).alias("_target"))
        )
        planned = planned.join(filled, node).withColumn("target", F.col("_target")).drop("_target")
    return planned


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str] = LEVELS,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    id_col: str = "doc_id",
    tokens: str = "tokens",
    seed: int = 0,
) -> DataFrame:
    """Draw documents until each source has given its share of the budget.

    The budget is ``budget_share`` of all ``tokens`` (a column of numbers from 0). Each leaf
    of the tree gives whole epochs of its documents and then the longest prefix of one more
    epoch, shuffled by ``seed``, that fits into the rest of its target. So a leaf misses its
    target by less than one document. Returns the rows drawn with ``epoch``, from 0; a
    document drawn several times has several rows.

    Null names of a level stand for a source of their own, named by an empty text. Rows
    with equal ids are drawn together, also rows without an id. Documents without tokens
    come with the epochs that reach them. Extra columns stay; ``epoch`` is replaced.

    A leaf may hold most of the corpus: the place where its last epoch ends is found from
    totals of slices of the shuffled order, then inside one slice.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keys = [f"_k{i}" for i in range(len(levels))]
    named = docs.drop("epoch").withColumns({k: F.coalesce(F.col(c).cast("string"), F.lit("")) for k, c in zip(keys, levels, strict=True)})
    thin = named.select(*keys, F.col(id_col).alias("_id"), F.col(tokens).alias("_tokens")).checkpoint()
    by_level = {k: weights[c] for k, c in zip(keys, levels, strict=True) if c in weights}

    sizes = thin.groupBy(*keys).agg(F.sum("_tokens").alias("_all")).where("_all > 0")
    budget = min(budget_share, max_epochs) * (sizes.agg(F.sum("_all")).first()[0] or 0)
    plan = (
        share_budget(sizes.withColumn("capacity", F.col("_all").cast("double") * max_epochs), keys, by_level, budget)
        .withColumn("_full", F.floor(F.col("target") / F.col("_all") + 1e-9).cast("int"))
        .withColumn("_rest", F.greatest(F.lit(0.0), F.col("target") - F.col("_full") * F.col("_all")))
        .select(*keys, "_full", "_rest")
        .checkpoint()
    )
    few = plan.count() <= BROADCAST_LEAVES

    def join_plan(rows: DataFrame, leaves: DataFrame) -> DataFrame:
        place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_full", "_id"), 1)
        return rows.join(F.broadcast(leaves) if few else leaves, keys).withColumn("_place", place)

    slice_of = F.shiftright("_place", 63 - _SLICE_BITS)
    placed = join_plan(thin, plan).withColumn("_slice", slice_of)
    totals = placed.groupBy(*keys, "_slice").agg(F.sum("_tokens").alias("_sum"), F.first("_rest").alias("_rest"))
    until = Window.partitionBy(*keys).orderBy("_slice")
    last = (
        totals.withColumn("_before", F.sum("_sum").over(until) - F.col("_sum"))
        .where((F.col("_before") <= F.col("_rest")) & (F.col("_before") + F.col("_sum") > F.col("_rest")))
        .select(*keys, "_slice", (F.col("_rest") - F.col("_before")).alias("_left"))
    )
    inside = Window.partitionBy(*keys).orderBy("_place")  # equal places are taken or left together
    ends = (
        placed.join(F.broadcast(last) if few else last, [*keys, "_slice"])
        .withColumn("_over", F.sum("_tokens").over(inside) > F.col("_left"))
        .where("_over")
        .groupBy(*keys)
        .agg(F.min("_place").alias("_end"))
    )
    drawn = join_plan(named.withColumn("_id", F.col(id_col)), plan.join(ends, keys, "left").checkpoint())
    epochs = F.col("_full") + F.coalesce((F.col("_place") < F.col("_end")).cast("int"), F.lit(0))
    columns = [c for c in docs.columns if c != "epoch"]
    return drawn.withColumn("_n", epochs).where("_n > 0").select(*columns, F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("epoch"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Add ``domain``, the letters that a source's name starts with, and ``tokens``."""
    return docs.withColumn("domain", F.regexp_extract("source", "^[A-Za-z]*", 0)).withColumn("tokens", word_count())


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to train on, and how often, for half the corpus at the target weights."""
    docs = with_domain(spark.read.parquet(table_path(tables_dir, "documents")))
    return mix_sources(docs.select("doc_id", *LEVELS, "tokens"))
