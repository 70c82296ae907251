"""Language identification with Bloom filters that hold a bit for each language."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm.batches import limit_batches
from claimrisk.sources.tables import table_path

GRAM = 4
SLOTS = 1 << 19
HASHES = 3
#: A filter holds at most one n-gram of a language for so many slots, or it would seem to hold all.
SLOTS_PER_GRAM = 8
#: About so many labelled documents of each language are read to fit the filters.
DOCS_PER_LANGUAGE = 4_000
#: A language contains an n-gram if it uses it at least this often, compared with the
#: language that uses it most.
LEAST_SHARE = 0.25
UNKNOWN = "und"
#: Characters handled at once, so that memory doesn't grow with a document's length.
BLOCK = 1 << 20

_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageFilters:
    """``slots``: of each Bloom filter slot, a bit for each language of ``languages``.

    ``false_positive``: per language, the chance that it seems to contain an unseen n-gram.
    """

    languages: list[str]
    slots: np.ndarray
    false_positive: np.ndarray


def grams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the n-grams of the lower-cased words, in blocks."""
    for start in range(0, len(text), BLOCK):
        words = f" {_NOT_LETTERS.sub(' ', text[start : start + BLOCK].lower()).strip()} "
        points = np.frombuffer(words.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        h = np.zeros(max(0, len(points) - GRAM + 1), np.uint64)
        for i in range(GRAM):
            h = (h ^ points[i : len(points) - GRAM + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        yield h


def slots_of(h: np.ndarray, slots: int) -> list[np.ndarray]:
    """The slots of each n-gram hash: HASHES numbers below ``slots``, a power of two."""
    return [(h >> np.uint64(20 * i)).astype(np.int64) & (slots - 1) for i in range(HASHES)]


def least_use(levels: list[tuple[int, int]], room: int) -> float:
    """How often an n-gram must be used to be among the ``room`` most frequent ones.

    ``levels`` has pairs of a frequency and how many n-grams have it. The fraction of the result is
    the part of the n-grams of that frequency that doesn't fit.
    """
    for n, found in sorted(levels, reverse=True):
        if found > room:
            return n + 1 - room / found
        room -= found
    return 0.0


def fit_language_filters(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    id_col: str = "doc_id",
    docs_per_language: int = DOCS_PER_LANGUAGE,
    slots: int = SLOTS,
) -> LanguageFilters:
    """Learn which languages contain which n-grams.

    Reads whole texts of about ``docs_per_language`` documents of each language, drawn by a
    hash of their ids, so that copies of a text aren't all drawn together. Rows with a null text
    or language are ignored. Up to 63 languages fit into a slot. Of a language with very many
    n-grams, such as one written in thousands of characters, the most frequent ones are kept.
    The driver receives one number for each used slot.
    """
    limit_batches(docs.sparkSession)
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")
    )
    sizes = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if len(languages) > 63:
        raise ValueError(f"{len(languages)} languages; 63 fit into a filter slot")
    if not languages:
        return LanguageFilters([], np.zeros(slots, np.int64), np.zeros(0))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, part in batch.groupby("lang"):
                found, n = np.unique(np.concatenate([h for t in part["text"] for h in grams(t)] or [np.zeros(0, np.uint64)]), return_counts=True)
                yield pd.DataFrame({"lang": languages.index(language), "gram": found.view(np.int64), "n": n})

    counts = (
        known.where(draw < share[F.col("lang")])
        .select("text", "lang")
        .mapInPandas(count, "lang int, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    # How many n-grams each language uses how often: a few numbers for each language.
    levels: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for language, n, found in counts.groupBy("lang", "n").count().collect():
        levels[language].append((n, found))
    if not levels:
        return LanguageFilters(languages, np.zeros(slots, np.int64), np.zeros(len(languages)))

    def of_language(values: dict[int, float]) -> Column:
        return F.create_map(*(F.lit(x) for k, v in values.items() for x in (k, float(v))))[F.col("lang")]

    total = of_language({k: sum(n * found for n, found in v) for k, v in levels.items()})
    least = {k: least_use(v, slots // SLOTS_PER_GRAM) for k, v in levels.items()}
    # Of equally frequent n-grams a hash decides.
    place_of_gram = F.pmod(F.xxhash64("gram"), F.lit(1 << 30)) / float(1 << 30)
    counts = counts.where(F.col("n") + place_of_gram >= of_language(least))
    rates = counts.select("gram", F.struct((F.col("n") / total).alias("rate"), "lang").alias("use"))
    masks = (
        rates.groupBy("gram")
        .agg(F.collect_list("use").alias("uses"), F.max("use.rate").alias("most"))
        .select(
            "gram",
            F.aggregate(
                F.filter("uses", lambda u: u["rate"] >= F.col("most") * LEAST_SHARE),
                F.lit(0).cast("long"),
                lambda mask, u: mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), u["lang"])),
            ).alias("mask"),
        )
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for slot in slots_of(batch["gram"].to_numpy().view(np.uint64), slots):
                yield pd.DataFrame({"slot": slot, "mask": batch["mask"]})

    filled = masks.mapInPandas(place, "slot long, mask long").groupBy("slot").agg(F.bit_or("mask").alias("mask")).toPandas()
    table = np.zeros(slots, np.int64)
    table[filled["slot"]] = filled["mask"]
    used = np.array([np.mean((table >> i) & 1) for i in range(len(languages))])
    return LanguageFilters(languages, table, used**HASHES)


def guess(text: str | None, filters: LanguageFilters) -> tuple[str, float]:
    """The language that contains most n-grams of a text, and its share of all such hits."""
    if not text or not filters.languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    hits, n = np.zeros(len(filters.languages)), 0
    for h in grams(text):
        first, *rest = slots_of(h, len(filters.slots))
        masks = filters.slots[first]
        for slot in rest:
            masks &= filters.slots[slot]
        hits += [np.count_nonzero(masks & (1 << i)) for i in range(len(hits))]
        n += len(h)
    real = np.maximum(0, (hits - n * filters.false_positive) / np.maximum(1e-9, 1 - filters.false_positive))
    best = int(real.argmax())
    return filters.languages[best], float(real[best] / real.sum()) if real.sum() else 0.0


def identify_language(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), replacing columns of these names.

    Null texts and texts without a letter are ``und`` with score 0. A text in which no
    n-gram is known gets the first language with score 0.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # bounded by the number of slots

    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([guess(t, shared.value) for t in texts], columns=["lang_pred", "score"])

    return docs.drop("lang_pred", "score").withColumn("_guess", of(F.col(text))).select("*", "_guess.*").drop("_guess")


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    filters = fit_language_filters(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), filters).drop("text")
