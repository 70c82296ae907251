"""Quality scores learnt from preferences between pairs of labelled documents."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.operators.ranking import exact_rank
from claimrisk.session import ensure_checkpoint_dir
from claimrisk.sources.tables import table_path

#: A score below this means label 0.
CUT = 0.3
#: Steepness of scores around the cut, per standard deviation.
SLOPE = 4.0

FEATURES = (
    "log_words",
    "word_length",
    "distinct_words",
    "capitals",
    "symbols",
    "bars",
    "exclamations",
    "stops",
    "digits",
    "repeated_lines",
)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features; ``cut`` is the raw score that maps to CUT, ``spread`` its scale."""

    weights: tuple[float, ...]
    cut: float
    spread: float


def features(text: bytes | None) -> list[float]:
    """Shares and sizes of a whole text, in the order of FEATURES (null: as if empty)."""
    text = text or b""
    used = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    n, chars = max(1, len(words)), max(1, len(text))

    def per_word(marks: bytes) -> float:
        return math.sqrt(used[list(marks)].sum() / n)

    return [
        math.log1p(len(words)),
        math.log1p(chars / n),
        math.sqrt(len(set(words)) / n),
        math.sqrt(used[65:91].sum() / chars),
        per_word(b"#*$%&<>~^=_{}"),
        per_word(b"|"),
        per_word(b"!"),
        per_word(b".,;?"),
        math.sqrt(used[48:58].sum() / chars),
        1 - len(set(lines)) / len(lines),
    ]


def fit_quality(
    docs: DataFrame, text: str = "text", label: str = "quality", id_col: str = "doc_id", labels: DataFrame | None = None
) -> QualityModel:
    """Bradley-Terry model of which document of a pair is the better one.

    Documents labelled 1 are preferred to those labelled 0 that share a hash bucket with
    them. Logistic loss on the differences of their features gives the weights. The cut is
    the quantile of the fitted documents' scores that splits them as their labels do.
    Every document labelled 0 or 1 counts; other labels and nulls are ignored.
    With labels of one kind only, every document gets the same score.

    Labels may be in a table of their own, ``labels``, by ``id_col``. Texts are then measured where
    they are, and only their few features are moved to their labels.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    known, measured = F.col(label).isin(0, 1), of(F.col(text).cast("binary")).alias("x")
    if labels is None:
        labelled = docs.where(known).select(id_col, label, measured)
    else:
        labelled = docs.select(id_col, measured).join(labels.where(known).select(id_col, label), id_col)
    fitted = labelled.select(F.col(label).alias("label"), F.xxhash64(id_col, F.lit(1)).alias("h"), "x").checkpoint()
    sizes = {r[0]: r[1] for r in fitted.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return QualityModel((0.0,) * len(FEATURES), 0.0, 1.0)

    buckets = max(1, min(sizes.values()) // 4)
    sides = {
        k: fitted.where(F.col("label") == k).select(F.pmod("h", F.lit(buckets)).alias("bucket"), F.col("x").alias(f"x{k}"))
        for k in (0, 1)
    }
    # Each pair counts once from either side, so that the loss is symmetric.
    pairs = sides[1].join(sides[0], "bucket").withColumn("sign", F.explode(F.array(F.lit(1.0), F.lit(-1.0))))
    differences = pairs.select(
        array_to_vector(F.zip_with("x1", "x0", lambda a, b: (a - b) * F.col("sign"))).alias("d"),
        (F.col("sign") > 0).cast("double").alias("won"),
    )
    model = LogisticRegression(labelCol="won", featuresCol="d", fitIntercept=False, regParam=1e-4, maxIter=50).fit(
        differences.checkpoint()
    )
    weights = tuple(map(float, model.coefficients))
    raw = F.aggregate(F.zip_with("x", F.array(*map(F.lit, weights)), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    # The quantile lies between the two scores at the ranks around it.
    at = sizes[0] / (sizes[0] + sizes[1]) * (sizes[0] + sizes[1] - 1)
    scores = fitted.select(raw.alias("s"), "h")
    spread = scores.agg(F.stddev("s")).first()[0]
    around = exact_rank(scores, [], [F.col("s").asc(), F.col("h").asc()]).where(F.col("rank").isin(math.floor(at), math.ceil(at)))
    lower, upper = around.agg(F.min("s"), F.max("s")).first()
    cut = lower + (upper - lower) * (at - math.floor(at))
    return QualityModel(weights, cut, spread or 1.0)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from CUT up, else 0).

    Null texts score as empty ones. Existing columns of these names are replaced.
    """
    weights = np.array(model.weights)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        raw = np.array([weights @ features(t) for t in texts])
        steep = SLOPE * (raw - model.cut) / model.spread + math.log(CUT / (1 - CUT))
        return pd.Series(1 / (1 + np.exp(-np.clip(steep, -500, 500))))

    scored = docs.withColumn("score", of(F.col(text).cast("binary")))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "text"
    )
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "quality")
    model = fit_quality(docs.where(~F.col("held_out")), labels=labels)
    return score_quality(docs, model).drop("text")
