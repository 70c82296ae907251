"""Quality rules kept as a ledger: every rule is judged once, policies are applied later."""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.sources.tables import table_path

WINDOW = 8
_SYMBOLS = list(b"#*$%&|<>")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_stops")


def measure(text: bytes | None) -> tuple[int, ...]:
    """The numbers that rules compare, over a whole text, in the order of MEASURES.

    Words are runs of anything but ASCII white space. A repeated word lies in a run of
    WINDOW words that the text has more than once; runs are compared by 64-bit hashes.
    """
    text = text or b""
    words = text.split()
    used = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    starts = len(text) - int(used[128:192].sum())  # bytes that begin a code point
    blank = int(used[9:14].sum() + used[32])
    return (
        len(words),
        starts - blank,
        int(used[_SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        int(used[65:91].sum()),
        int(used[list(b".?!:;|")].sum()),
    )


def repeated_words(words: list[bytes]) -> int:
    runs = len(words) - WINDOW + 1
    if runs < 2:
        return 0
    own = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(runs, np.uint64)
    for i in range(WINDOW):
        mixed = (mixed ^ own[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    repeated = np.zeros(runs, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:runs] += repeated
    edges[WINDOW : WINDOW + runs] -= repeated
    return int(np.count_nonzero(np.cumsum(edges)))


def rules() -> dict[str, Column]:
    """When a document fails each rule. A rule's place is its bit: append new ones at the end."""
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "few_words": F.col("n_words") < 20,
        "repeated_passages": 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
        "many_symbols": F.col("n_symbols") > 0.1 * words,
        "repeated_lines": 2 * F.col("n_dup_lines") > F.greatest("n_lines", F.lit(1)),
        "capitals": F.col("n_capitals") > 0.3 * letters,
        "long_words": F.col("word_chars") > 12 * words,
        "short_words": F.col("word_chars") < 2 * words,
        "no_sentences": F.col("n_stops") * 200 < F.col("n_words"),
    }


#: Which rules remove a document, by version of the policy.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "many_symbols", "capitals"),
    "v2": ("few_words", "repeated_passages", "many_symbols", "capitals", "repeated_lines", "long_words", "short_words"),
}
POLICY = "v2"


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failed``, a long with a bit for every rule of rules() that fails.

    Null texts measure as empty ones. Existing columns of these names are replaced.
    """

    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=MEASURES)

    measured = docs.drop(*MEASURES, "failed").withColumn("_m", of(F.col(text).cast("binary"))).select("*", "_m.*").drop("_m")
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, fails in enumerate(rules().values())]
    return measured.withColumn("failed", reduce(Column.bitwiseOR, bits))


def policy_mask(policy: str) -> int:
    places = {name: i for i, name in enumerate(rules())}
    return reduce(or_, (1 << places[name] for name in POLICIES[policy]), 0)


def apply_policy(ledger: DataFrame, policy: str = POLICY) -> DataFrame:
    """Add ``kept``: whether the document passes all rules of the policy."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0)


def ablation(ledger: DataFrame, policy: str = POLICY) -> DataFrame:
    """What each rule of a policy does: documents it ``fails``, and those that only it removes.

    Counts documents by their failure bits, so at most one row for each pattern of failed
    rules is shuffled. Rules that fail no document have zeros; so has an empty ledger.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    places = [(name, 1 << i) for i, name in enumerate(rules()) if mask >> i & 1]
    each = ledger.sparkSession.createDataFrame(places, "rule string, bit long")
    has = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (
        each.join(F.broadcast(patterns), has, "left")  # at most 2 ** rules patterns
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("fails"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("removed_by_it_alone"),
        )
    )


def document_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document under the current policy."""
    ledger = apply_policy(rule_ledger(spark.read.parquet(table_path(tables_dir, "documents"))))
    base = F.col("failed").bitwiseAND(F.lit(policy_mask("base")).cast("long")) != 0
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base.alias("base_failed"),
        "kept",
        "failed",
    )
