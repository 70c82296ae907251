"""A soft-voting ensemble of a random forest, boosted stumps and a small neural network.

Each member is fitted in tasks on a bounded draw of rows and writes its own probability column; a
small Transformer averages their error probabilities. The assembled feature order is part of the saved pipeline (the VectorAssembler's input columns).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce
from operator import add

from pyspark import StorageLevel, keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from claimrisk.ml.network import fit_network
from claimrisk.ml.stumps import fit_stumps
from claimrisk.ml.trees import fit_trees

MEMBER_PROBABILITY = {"forest": "p_forest", "boosting": "p_boosting", "network": "p_network"}


@dataclass(frozen=True)
class LearnerSizes:
    """Sizes of the three members; the defaults are the production configuration.

    ``fit_rows`` bounds the labelled rows that the members learn from; the statistics that encode
    them always count every row. The forest grows in groups of ``forest_group`` trees, each on
    its own draw of ``forest_group_rows`` of these rows. So neither the time of a fit nor the
    trees held on the driver grow with the data.
    """

    fit_rows: int = 10_000
    forest_trees: int = 1000
    forest_group: int = 100
    forest_group_rows: int = 2_000
    forest_depth: int = 30
    forest_seed: int = 42
    boosting_rounds: int = 1000
    boosting_step: float = 1.0
    hidden_units: int = 5
    network_iterations: int = 200
    network_seed: int = 1
    max_bins: int = 32

    def as_dict(self) -> dict:
        return asdict(self)


class PositiveProbability(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Weighted mean of error probabilities.

    An input is a number, or a vector of class probabilities, of which element 1 counts.
    """

    weights = Param(Params._dummy(), "weights", "weight of each input column", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, outputCol: str | None = None, weights: list[float] | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.getOrDefault(self.weights)
        number = {f.name for f in dataset.schema if isinstance(f.dataType, DoubleType)}
        of = [F.col(c) if c in number else vector_to_array(F.col(c)).getItem(1) for c in self.getInputCols()]
        total = reduce(add, [p * F.lit(w) for p, w in zip(of, weights, strict=True)])
        return dataset.withColumn(self.getOutputCol(), total / F.lit(sum(weights)))


def assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features", handleInvalid="keep")


def draw_fit_rows(
    train: DataFrame,
    feature_cols: Sequence[str],
    keys: Sequence[str],
    sizes: LearnerSizes,
    label: str = "error",
    add_features: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """At most ``sizes.fit_rows`` rows of ``train``: ``draw``, the feature vector and the label.

    Rows are drawn in the order of a hash of their keys, so the same data give the same rows
    however they are partitioned. Each task keeps its first rows, and only these are merged.
    ``add_features`` adds the features to rows that lack them, after the draw.
    """
    drawn = train.withColumn("draw", F.xxhash64(*keys)).orderBy("draw", *keys).limit(sizes.fit_rows)
    return assembler(feature_cols).transform(add_features(drawn) if add_features else drawn).select("draw", *keys, "features", label)


def fit_members(
    rows: DataFrame,
    feature_cols: Sequence[str],
    *,
    label: str = "error",
    members: Sequence[str] = ("forest", "boosting", "network"),
    sizes: LearnerSizes = LearnerSizes(),
) -> PipelineModel:
    """Fit the chosen members on drawn rows, side by side.

    The model assembles the features, and gives one error probability for each member
    (p_forest, p_boosting, p_network) and their mean, ``p_vote``. The members are independent
    of each other, so their jobs share the free cores.
    """
    if unknown := set(members) - set(MEMBER_PROBABILITY):
        raise ValueError(f"unknown members {sorted(unknown)}")
    vectors = rows.select("draw", "features", F.col(label).cast("double").alias(label))
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    share = min(1.0, sizes.forest_group_rows / max(1, vectors.count()))

    def grow() -> list:
        options = {"trees": sizes.forest_trees, "group": sizes.forest_group, "depth": sizes.forest_depth}
        return [fit_trees(vectors, label, share=share, max_bins=sizes.max_bins, seed=sizes.forest_seed, output="_prob_forest", **options)]

    def boost() -> list:
        options = {"rounds": sizes.boosting_rounds, "step": sizes.boosting_step, "max_bins": sizes.max_bins}
        return [fit_stumps(vectors, label, output="_prob_boosting", **options)]

    def train_network() -> list:
        options = {"hidden": sizes.hidden_units, "steps": sizes.network_iterations, "seed": sizes.network_seed}
        return [fit_network(vectors, label, output="_prob_network", **options)]

    jobs = {"boosting": boost, "network": train_network, "forest": grow}
    try:
        with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
            # The longest task first: boosting takes its steps one after another.
            started = {m: pool.submit(jobs[m]) for m in jobs if m in members}
            fitted = {m: job.result() for m, job in started.items()}
    finally:
        vectors.unpersist()
    stages: list = [assembler(feature_cols)]
    for m in members:
        stages += [*fitted[m], PositiveProbability(inputCols=[f"_prob_{m}"], outputCol=MEMBER_PROBABILITY[m], weights=[1.0])]
    ones = [1.0] * len(members)
    return PipelineModel(stages=[*stages, PositiveProbability(inputCols=[MEMBER_PROBABILITY[m] for m in members], outputCol="p_vote", weights=ones)])


def member_model(model: PipelineModel, member: str) -> PipelineModel:
    """The assembler and one member's fitted stages, as a model of their own."""
    ends = [i for i, s in enumerate(model.stages) if isinstance(s, PositiveProbability)]
    last = next(i for i in ends if model.stages[i].getOutputCol() == MEMBER_PROBABILITY[member])
    first = max((i for i in ends if i < last), default=0) + 1
    return PipelineModel(stages=[model.stages[0], *model.stages[first : last + 1]])
