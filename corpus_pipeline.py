"""Training corpus from raw documents: five stages, each reading what the one before wrote.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``sf_dir`` holds the
tables that stages look things up in. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.llm import decontamination, language, mixing, sharding, simhash
from claimrisk.session import ensure_checkpoint_dir, new_run_folder
from claimrisk.sources.tables import table_path

#: Documents with a less certain language are rejected: mostly junk or mixtures.
LEAST_LANGUAGE_SCORE = 0.3
#: Tokens to keep, as a share of what the stage before kept.
TOKENS_KEPT = 0.8


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is in one of the languages that the corpus is labelled with."""
    judged = language.identify_language(docs.withColumnsRenamed(_set_aside(docs)), language.fit_language_filters(docs))
    kept = judged.where((judged["lang_pred"] != language.UNKNOWN) & (judged["score"] >= LEAST_LANGUAGE_SCORE))
    return kept.drop("lang_pred", "score").withColumnsRenamed({v: k for k, v in _set_aside(docs).items()})


def _set_aside(docs: DataFrame) -> dict[str, str]:
    """Other names for columns that the language stage would replace."""
    return {c: f"_own_{c}" for c in ("lang_pred", "score") if c in docs.columns}


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))).select(*docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw each document at most once, so that languages and sources near their weights."""
    drawn = mixing.mix_sources(mixing.with_domain(docs), budget_share=TOKENS_KEPT, max_epochs=1)
    return drawn.select(*docs.columns)


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in shards of near-equal bytes; adds ``size``, ``shard`` and ``slot``."""
    return sharding.assign_shards(docs.withColumn("size", sharding.text_bytes()), "doc_id", "size")


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_to_weights),
    ("sharding", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored in the shared folder."""
    folder = new_run_folder(ensure_checkpoint_dir(spark), "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
