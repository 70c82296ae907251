"""How far the sources of a language differ in their words.

The kept terms of each language form a minimal acyclic transducer: an automaton that shares
equal beginnings and endings and gives each term its place in the sorted vocabulary. Texts are
streamed through it to count terms by source, and the places break ties between terms.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.llm.batches import limit_batches
from claimrisk.operators.ranking import exact_rank
from claimrisk.session import ensure_checkpoint_dir
from claimrisk.sources.tables import table_path

#: A term is kept if so many documents of its language have it.
LEAST_DOCUMENTS = 30
#: Added to each count, so that terms a source lacks can be compared too.
SMOOTHING = 5
TOP_TERMS = 50
#: Terms of one transducer, and of those that one pass over the texts counts.
BLOCK_TERMS, PASS_TERMS = 50_000, 1_000_000
#: Terms compared in one task, for all sources of a language.
CELL = 1024
#: A longer text is cut between terms, and so many terms are counted before they are sent on.
STRETCH, HELD_TERMS = 1 << 20, 300_000

_BREAK = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
_PLAIN = bytes(32 if _BREAK.match(bytes([b])) else b for b in range(256)).lower()


def terms(text: bytes) -> Iterator[list[bytes]]:
    """Runs of letters and non-ASCII characters, A-Z lower-cased; a list for each stretch of the text."""
    at = 0
    while at < len(text):
        found = _BREAK.search(text, at + STRETCH)
        end = found.start() if found else len(text)
        yield text[at:end].translate(_PLAIN).split()
        at = end


@dataclass(frozen=True)
class Transducer:
    """Edges sorted by state and byte, each with its target and the terms that sort before it."""

    edges: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray
    final: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> Transducer:
        """Build from distinct sorted words; states with equal endings are merged as soon as they are complete."""
        states: dict[tuple, int] = {}
        sizes: list[int] = []
        open_states: list[list] = [[False, []]]  # along the last word: final, edges (byte, target)

        def close(depth: int) -> None:
            while len(open_states) > depth:
                final, edges = open_states.pop()
                key = (final, tuple(edges))
                if key not in states:
                    states[key] = len(sizes)
                    sizes.append(final + sum(sizes[t] for _, t in edges))
                if open_states:
                    open_states[-1][1][-1] = (open_states[-1][1][-1][0], states[key])

        last = b""
        for word in words:
            same = next((i for i, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
            close(same + 1)
            for byte in word[same:]:
                open_states[-1][1].append((byte, -1))
                open_states.append([False, []])
            open_states[-1][0], last = True, word
        close(0)
        rows = []
        for (final, edges), state in states.items():  # in the order of their numbers; the root is the last
            before = int(final)
            for byte, target in edges:
                rows.append((state << 8 | byte, target, before))
                before += sizes[target]
        table = np.array(rows, np.int64).reshape(-1, 3).T.copy()
        return cls(*table, np.array([final for final, _ in states]))

    def places(self, words: list[bytes]) -> np.ndarray:
        """The place of each word among the transducer's terms, or -1. All words advance a byte at a time."""
        found = np.full(len(words), -1)
        if not len(self.edges):
            return found
        raw = np.frombuffer(b"".join(words), np.uint8)
        length = np.fromiter(map(len, words), np.int64, len(words))
        at, live = np.cumsum(length) - length, np.arange(len(words))
        end, state, before = at + length, np.full(len(words), len(self.final) - 1), np.zeros(len(words), np.int64)
        while live.size:
            ended = at[live] == end[live]
            done = live[ended]
            found[done] = np.where(self.final[state[done]], before[done], -1)
            live = live[~ended]
            edge = state[live] << 8 | raw[at[live]]
            i = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            fits = self.edges[i] == edge
            live, i = live[fits], i[fits]
            state[live], at[live] = self.targets[i], at[live] + 1
            before[live] += self.skipped[i]
        return found


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many documents each term is, by language, for the documents of a task."""
    seen: Counter = Counter()

    def rows() -> pd.DataFrame:
        return pd.DataFrame([(lang, term.decode(), n) for (lang, term), n in seen.items()], columns=["lang", "term", "n"])

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            seen.update((lang, term) for term in set().union(*terms(text)))
            if len(seen) > HELD_TERMS:
                yield rows()
                seen.clear()
    yield rows()


def vocabulary(texts: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Each language's kept ``term`` with its ``place`` in UTF-8 order."""
    seen = texts.select("lang", "text").mapInPandas(_document_counts, "lang string, term string, n long")
    kept = seen.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_documents).select("lang", "term")
    return exact_rank(kept, ["lang"], [F.col("term").asc()], rank_col="place").checkpoint()


def _transducers(kept: DataFrame) -> Iterator[dict[str, list[tuple[int, Transducer]]]]:
    """Each language's transducers and the places they start at, for at most about PASS_TERMS terms at once."""

    def build(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        built = Transducer.of([t.encode() for t in block["term"]])
        parts = [a.astype(np.int64).tobytes() for a in (built.edges, built.targets, built.skipped, built.final)]
        return pd.DataFrame([(block["lang"].iloc[0], block["place"].iloc[0], len(block), *parts)])

    blocks = kept.withColumn("block", F.expr(f"place div {BLOCK_TERMS}")).groupBy("lang", "block")
    built = blocks.applyInPandas(build, "lang string, first long, n long, edges binary, targets binary, skipped binary, final binary")
    held, size = defaultdict(list), 0
    for lang, first, n, *parts in built.checkpoint().toLocalIterator():
        held[lang].append((first, Transducer(*(np.frombuffer(p, np.int64) for p in parts))))
        size += n
        if size >= PASS_TERMS:
            yield held
            held, size = defaultdict(list), 0
    if held:
        yield held


def count_terms(texts: DataFrame, kept: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each kept term, by ``lang``, ``source`` and ``place``."""
    schema = "lang string, source string, place long, n long"

    def one_pass(held: dict[str, list[tuple[int, Transducer]]]) -> DataFrame:
        shared = texts.sparkSession.sparkContext.broadcast(dict(held))  # at most PASS_TERMS + BLOCK_TERMS terms

        def placed(lang: str, source: str, seen: Counter) -> pd.DataFrame:
            words, n = list(seen), np.fromiter(seen.values(), np.int64, len(seen))
            parts = []
            for first, transducer in shared.value[lang]:
                place = transducer.places(words)
                parts.append(pd.DataFrame({"lang": lang, "source": source, "place": first + place[place >= 0], "n": n[place >= 0]}))
            return pd.concat(parts)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for (lang, source), group in batch.groupby(["lang", "source"]):
                    if lang not in shared.value:
                        continue
                    seen: Counter = Counter()
                    for text in group["text"]:
                        for found in terms(text):
                            seen.update(found)
                            if len(seen) > HELD_TERMS:
                                yield placed(lang, source, seen)
                                seen.clear()
                    yield placed(lang, source, seen)

        return texts.mapInPandas(count, schema)

    passes = [one_pass(held) for held in _transducers(kept)]
    counted = reduce(DataFrame.union, passes, texts.sparkSession.createDataFrame([], schema))
    return counted.groupBy("lang", "source", "place").agg(F.sum("n").alias("n")).checkpoint()


def share(count: np.ndarray, total: np.ndarray | int, kept: int) -> np.ndarray:
    """Smoothed share of a term in billionths, at least 1: long division, three digits at a time, so it is exact."""
    above, below = count + SMOOTHING, total + SMOOTHING * kept
    digits, rest = above // below, above % below
    for _ in range(3):
        digits, rest = digits * 1000 + rest * 1000 // below, rest * 1000 % below
    return digits + 1


def _compare(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
    """Differences between all sources of a language over the terms of one cell."""
    lang, number = key
    cell = cell.sort_values("source")  # every cell must name a pair of sources in the same order, as their values are added up
    kept, total = int(cell["kept"].iloc[0]), int(cell["lang_total"].iloc[0])
    sources = cell["source"].tolist()
    counts = np.zeros((len(sources), min(CELL, kept - number * CELL)), np.int64)
    for row, found in zip(counts, cell["counts"], strict=True):
        for entry in found if found is not None else ():
            row[entry["at"]] = entry["n"]
    rows: list[tuple] = []
    own = share(counts, cell["total"].to_numpy(np.int64)[:, None], kept) if kept else counts
    for i, source in enumerate(sources):
        apart = np.abs(own[i + 1 :] - own[i]).sum(axis=1)
        rows += [(lang, source, other, None, value) for other, value in zip(sources[i + 1 :], apart.tolist(), strict=True)]
    if kept:
        more = np.where(counts > 0, own - share(counts.sum(axis=0), total, kept), 0)
        for source, over in zip(sources, more, strict=True):
            best = np.argsort(-over, kind="stable")[:TOP_TERMS]
            rows += [(lang, source, None, number * CELL + at, int(over[at])) for at in best.tolist() if over[at] > 0]
    return pd.DataFrame(rows, columns=["lang", "source", "other", "place", "value"]).astype({"place": "Int64"})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Compare the sources of each language by the shares of its kept terms.

    ``docs`` has ``text``, ``lang`` and ``source``; other columns are ignored. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has every other source of
    the language, with the sum of the differences over all kept terms. Part ``term`` has up to
    TOP_TERMS terms that the source uses more than its language does, with the difference. Ranks
    start at 1 with the largest value; ties go by item.

    Nulls count as empty text, so rows without a language or a source form a group of that name.
    Repeated rows count each time. A source whose texts have no terms is still compared; in a
    language without kept terms all values are 0. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    limit_batches(docs.sparkSession)
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    texts = plain.withColumn("text", F.col("text").cast("binary"))
    kept = vocabulary(texts, least_documents)
    counts = count_terms(texts, kept)

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = plain.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"]).checkpoint()
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    langs = langs.join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept")), "lang", "left").fillna(0, ["kept"])
    cells = langs.withColumn("cell", F.explode(F.expr(f"sequence(0L, greatest(0L, (kept - 1) div {CELL}))")))
    entry = F.struct((F.col("place") % CELL).alias("at"), "n")
    packed = counts.groupBy("lang", "source", F.expr(f"place div {CELL}").alias("cell")).agg(F.collect_list(entry).alias("counts"))
    rows = groups.join(cells, "lang").join(packed, ["lang", "source", "cell"], "left")
    schema = "lang string, source string, other string, place long, value long"
    found = rows.groupBy("lang", "cell").applyInPandas(_compare, schema).checkpoint()

    apart = found.where("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    both = apart.union(apart.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "other")
    pairs = both.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", F.row_number().over(order).alias("rank"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    top = found.where("place is not null").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    named = top.join(kept, ["lang", "place"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    return pairs.union(named)


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source of every document language against the others and against its language."""
    return source_divergence(spark.read.parquet(table_path(tables_dir, "documents")))
