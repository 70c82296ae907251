"""Benchmark passages found in documents, also reworded ones, by latent semantic search."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimrisk.llm.batches import limit_batches
from claimrisk.session import ensure_checkpoint_dir
from claimrisk.sources.tables import table_path

#: Hashed terms, and dimensions of the latent space.
TERMS = 1 << 13
RANK = 96
#: Words of the longest passages, which the latent space is fitted on. An item is compared with
#: passages of the largest power of two that isn't over its length; they start every half of it.
PASSAGE = 32
#: So many matrices are added up in one task while the latent space is fitted, and so many
#: partitions of the documents give one, if there are enough for all cores.
FAN_IN, PARTITIONS_A_MATRIX = 8, 16
#: Bytes of text hashed, and words of it summed or compared, at once.
STRETCH, WORDS = 1 << 20, 1 << 16
#: Benchmark items compared in one pass over the documents.
ITEMS_PER_PASS = 5_000
LEAST_COSINE = 0.36
#: Share of an item's words, and of its answer's, that a document must have in order.
LEAST_COMMON = 0.6

_TO_BLANK = bytes.maketrans(string.punctuation.encode() + b"\t\n\v\f\r", b" " * (len(string.punctuation) + 5))

def plain(text: str | None) -> bytes:
    """Lower-cased text with a blank for each punctuation mark and white space."""
    return (text or "").lower().encode("utf-8", "replace").translate(_TO_BLANK)


def terms_of(text: bytes) -> np.ndarray:
    """The hashed term of each word of a plain text, in order."""
    parts, at = [np.zeros(0, np.int64)], 0
    while at < len(text):
        end = text.find(b" ", at + STRETCH)
        end = len(text) if end < 0 else end
        parts.append(np.fromiter(map(crc32, text[at:end].split()), np.int64))
        at = end
    return np.concatenate(parts) & TERMS - 1


def sums(terms: np.ndarray, weights: np.ndarray, step: int) -> np.ndarray:
    """Sums of the terms' rows of ``weights`` over stretches of ``step`` words."""
    total = weights[terms[::step]]
    for place in range(1, step):
        rows = weights[terms[place::step]]
        total[: len(rows)] += rows
    return total


def passages(terms: np.ndarray, weights: np.ndarray, least: int = PASSAGE) -> Iterator[tuple[int, np.ndarray]]:
    """Sums of the words' rows of ``weights`` over each passage, for each size from ``least`` words to PASSAGE."""
    if least == 1:
        yield 1, weights[terms]
    size = max(2, least)
    halves = sums(terms, weights, size // 2)
    while True:
        whole = halves[:-1] + halves[1:] if len(halves) > 1 else halves
        yield size, whole
        if size >= PASSAGE:
            return
        lone = halves[len(halves) // 2 * 2 :] if len(halves) > 1 else halves[:0]
        size, halves = 2 * size, np.concatenate([whole[::2], lone])


def common_words(item: list[bytes], text: Iterable[bytes]) -> int:
    """Length of the longest common subsequence of words, a bit for each word of the item."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for word in text:
        if met := row & places.get(word, 0):
            row = ((row + met) | (row - met)) & full
    return len(item) - row.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Of each hashed term, the logarithm of how rare it is among all documents, plus 1.

    It is never 0: the words of a passage that very many documents contain must still tell it.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                present = np.zeros(TERMS + 1, bool)
                present[terms_of(plain(text))] = present[TERMS] = True
                seen += present
        yield pd.DataFrame({"term": np.flatnonzero(seen), "n": seen[seen > 0]})

    found = docs.mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(TERMS + 1)
    seen[found["term"]] = found["n"]
    return (np.log((1 + seen[TERMS]) / (1 + seen[:TERMS])) + 1).astype(np.float32)


def fit_latent_space(texts: DataFrame, idf: np.ndarray, seed: int = 0) -> np.ndarray:
    """Randomised singular value decomposition of TF-IDF passages: a row for each term.

    One pass multiplies the passages of all texts by a random matrix and back. Each task returns a
    matrix of TERMS by RANK. These are added up in a tree, and the driver only decomposes their sum
    (the Nystroem method, as passages times their transpose have no negative eigenvalues).
    """
    spark, half = texts.sparkSession, PASSAGE // 2
    partitions = texts.rdd.getNumPartitions()
    left = min(partitions, max(2 * spark.sparkContext.defaultParallelism, partitions // PARTITIONS_A_MATRIX))
    start = np.linalg.qr(np.random.default_rng(seed).standard_normal((TERMS, RANK)))[0]
    # One more term, of no weight, fills up the last passage of a text and parts it from the next text.
    weighted = np.vstack([idf[:, None] * start, np.zeros(RANK)]).astype(np.float32)

    def back(terms: np.ndarray) -> np.ndarray:
        """Transposed passages times passages times the random matrix, without the terms' weights."""
        halves = sums(terms, weighted, half)
        # A half belongs to two passages: with the half before it and with that after it.
        around = np.pad(halves, ((1, 1), (0, 0)))
        both = (2 * halves + around[:-2] + around[2:]).T
        return np.stack([np.bincount(terms, np.repeat(column, half), TERMS + 1)[:TERMS] for column in both], axis=1)

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, held, size = np.zeros((TERMS, RANK)), [], 0
        for terms in (terms_of(plain(text)) for batch in batches for text in batch["text"]):
            for at in range(0, len(terms), WORDS):
                some = terms[at : at + WORDS]
                held.append(np.pad(some, (0, half + -len(some) % half), constant_values=TERMS))
                size += len(held[-1])
                if size >= WORDS:
                    total += back(np.concatenate(held))
                    held, size = [], 0
        if held:
            total += back(np.concatenate(held))
        yield pd.DataFrame({"total": [total.astype(np.float32).tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(TERMS * RANK, np.float32)
        for batch in batches:
            for one in batch["total"]:
                total += np.frombuffer(one, np.float32)
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = texts.coalesce(left).mapInPandas(part, "total binary")
    while left > FAN_IN:
        left = -(-left // FAN_IN)
        parts = parts.repartition(left).mapInPandas(add, "total binary")
    total = np.zeros((TERMS, RANK))
    for row in parts.checkpoint().toLocalIterator():
        total += np.frombuffer(row[0], np.float32).reshape(TERMS, RANK)
    total *= idf[:, None]
    shift = 1e-6 * np.linalg.norm(total) + 1e-12  # keeps the small matrix positive definite
    total += shift * start
    small = start.T @ total
    root = np.linalg.cholesky((small + small.T) / 2 + shift * np.eye(RANK))
    terms, values, _ = np.linalg.svd(np.linalg.solve(root, total.T).T, full_matrices=False)
    kept = values > 1e-3 * values[0]
    # Divided by the singular values, so that common subjects don't make all passages alike.
    return (idf[:, None] * terms[:, kept] / values[kept]).astype(np.float32)


@dataclass(frozen=True)
class _Item:
    item_id: int
    words: list[bytes]
    answer: list[bytes]
    distinct: frozenset[bytes]
    repeats: int


def _items(benchmark: DataFrame, id_col: str) -> Iterator[_Item]:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    for item_id, text, given in benchmark.select(id_col, "text", answer).where(F.col(id_col).isNotNull()).distinct().toLocalIterator():
        words = plain(text).split()
        sentences = [w for w in (plain(t).split() for t in (text or "").rstrip(string.punctuation + " ").split(".")) if w]
        if words:
            distinct = frozenset(words)
            yield _Item(item_id, words, plain(given).split() or sentences[-1], distinct, len(words) - len(distinct))


def item_vectors(items: list[_Item], latent: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each size of passages, the vectors to compare them with and the places of their items.

    Items of over two passages are cut in pieces of two.
    """
    pieces: dict[int, list] = {}
    for n, item in enumerate(items):
        size = min(PASSAGE, 1 << len(item.words).bit_length() - 1)
        for at in range(0, len(item.words), 2 * PASSAGE):
            vector = latent[terms_of(b" ".join(item.words[at : at + 2 * PASSAGE]))].sum(axis=0)
            pieces.setdefault(size, []).append((vector, n))
    return {size: (_unit(np.stack([v for v, _ in found])), np.array([n for _, n in found])) for size, found in pieces.items()}


def least_words(items: list[_Item]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms of the items' distinct words, where each item's start, and how many of them a document needs."""
    starts = np.cumsum([0] + [len(i.distinct) for i in items[:-1]])
    needed = np.array([LEAST_COMMON * len(i.words) - i.repeats for i in items])
    return terms_of(b" ".join(w for i in items for w in i.distinct)), starts, needed


def find_leaks(
    text: str | None, items: list[_Item], vectors: dict[int, tuple[np.ndarray, np.ndarray]], least: tuple, latent: np.ndarray
) -> list[tuple]:
    """``(item_id, cosine, common)`` of the items that a document contains."""
    text = plain(text)
    terms = terms_of(text)
    present = np.zeros(TERMS, np.int64)
    present[terms] = 1
    of_words, starts, needed = least
    possible = np.add.reduceat(present[of_words], starts) >= needed  # whatever the places of the words
    # Most texts lack the words of most items, and of all items of some sizes.
    wanted = {size: (of_items[fits], owners[fits]) for size, (of_items, owners) in vectors.items() if (fits := possible[owners]).any()}
    if not wanted:
        return []
    words: list[bytes] = []
    best: dict[int, tuple] = {}
    # Stretches overlap by a passage, so that none is missed.
    stretches = ((at, terms[at : at + WORDS + PASSAGE]) for at in range(0, len(terms), WORDS))
    for start, passage, sums_of in ((at, *found) for at, some in stretches for found in passages(some, latent, min(vectors))):
        if passage not in wanted:
            continue
        of_items, owners = wanted[passage]
        near = _unit(sums_of) @ of_items.T
        places, pieces = np.nonzero(near >= LEAST_COSINE)
        if not len(places):
            continue
        words = words or text.split()
        longest = max(len(items[n].words) for n in set(owners[pieces].tolist()))
        seen, around = -1, set()
        for place, piece in zip(places.tolist(), pieces.tolist(), strict=True):
            item, at = items[owners[piece]], start + place * max(1, passage // 2)
            size = len(item.words)
            if place != seen:
                seen, around = place, set(words[max(0, at - longest) : at + passage + longest])
            if len(item.distinct & around) < LEAST_COMMON * size - item.repeats:
                continue  # too few of its words, in whatever order
            region = words[max(0, at - size) : at + passage + size]
            common = common_words(item.words, region) / size
            if common < LEAST_COMMON or common_words(item.answer, region) < LEAST_COMMON * len(item.answer):
                continue
            best[item.item_id] = max(best.get(item.item_id, (0.0, 0.0)), (common, float(near[place, piece])))
    return [(k, cosine, common) for k, (common, cosine) in sorted(best.items())]


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, word for word or reworded.

    ``docs`` has ``text``; ``benchmark`` has ``text`` and may have ``answer``, else an item's last
    sentence counts as its answer. Returns the two ids, ``cosine`` and ``common``, the share of
    the item's words that a passage has in the same order.

    Every passage of every document is compared with every item of about its length in a latent
    space of TF-IDF vectors; near ones must have LEAST_COMMON of the item's words, and of its answer's, in
    order. Items go in blocks of ITEMS_PER_PASS, so memory doesn't grow with the benchmark.

    Null and blank texts contain nothing, and null or blank items are in nothing. Repeated
    rows are judged alike. Items without an id are left out. Empty tables give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))
    schema = f"{id_col} {dict(docs.dtypes)[id_col]}, {item_col} {dict(benchmark.dtypes)[item_col]}, cosine double, common double"
    found = docs.sparkSession.createDataFrame([], schema)
    known, latent = _items(benchmark, item_col), None
    while block := list(islice(known, ITEMS_PER_PASS)):
        if latent is None:
            every = texts.select("text").union(benchmark.select(F.col("text").cast("string")))
            latent = fit_latent_space(every, inverse_frequencies(every))
        found = found.union(_search(texts, block, latent, found.schema))
    return found


def _search(texts: DataFrame, items: list[_Item], latent: np.ndarray, schema: StructType) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast((items, item_vectors(items, latent), least_words(items), latent))  # at most ITEMS_PER_PASS items

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, *leak) for doc, text in zip(batch["id"], batch["text"], strict=True) for leak in find_leaks(text, *shared.value)]
            yield pd.DataFrame(rows, columns=schema.names)

    return texts.mapInPandas(search, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that contain no benchmark item.

    Documents are told apart by their text, so missing or repeated ids do no harm.
    """
    digest = F.md5(F.col("text").cast("binary"))
    found = contaminated(docs.select(digest.alias("_digest"), "text"), benchmark, "_digest").select("_digest").distinct()
    return docs.join(found, digest == found["_digest"], "left_anti")


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contaminated(
        spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "benchmark"))
    )
