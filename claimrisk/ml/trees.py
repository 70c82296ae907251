"""A random forest grown on a bounded draw of labelled rows.

Trees are independent of each other, so each group of them is grown whole in a task of its own,
on its own draw of the rows. A level of a tree takes about a millisecond there, far less than a
Spark job for each level of all trees. The trees then score any number of rows.
"""

from __future__ import annotations

import base64
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A row above the threshold of its feature goes to node ``low`` + 1, any other row to ``low``. A leaf leads to itself.
NODE = np.dtype([("feature", "<i4"), ("above", "<f8"), ("low", "<i4"), ("chance", "<f8")])
#: Rows scored at a time, and trees that they pass side by side. What they pass is held as bits, 256 bytes for each node and
#: test, so that it stays in a core's cache.
_BLOCK_ROWS = 2_048
_SIDE_BY_SIDE = 10


class BaggedTrees(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Error probability of a feature vector: the mean over all trees of the error rate in its leaf."""

    sizes = Param(Params._dummy(), "sizes", "nodes of each tree", TypeConverters.toListInt)
    nodes = Param(Params._dummy(), "nodes", "nodes of all trees, compressed, as base64 text", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None, sizes: list[int] | None = None, nodes: str | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def trees(self) -> list[np.ndarray]:
        """The nodes of each tree, its root first."""
        nodes = np.frombuffer(zlib.decompress(base64.b64decode(self.getOrDefault(self.nodes))), NODE)
        return np.split(nodes, np.cumsum(self.getOrDefault(self.sizes))[:-1])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tests, paths = tree_paths(self.trees())

        @F.pandas_udf("double")
        def chance(vectors: pd.Series) -> pd.Series:
            if vectors.empty:
                return pd.Series(dtype=float)
            x = np.stack(vectors.to_numpy())
            blocks = [x[i : i + _BLOCK_ROWS] for i in range(0, len(x), _BLOCK_ROWS)]
            return pd.Series(np.concatenate([mean_chances(tests, paths, block) for block in blocks]))

        return dataset.withColumn(self.getOutputCol(), chance(vector_to_array(F.col(self.getInputCol()))))


@dataclass(frozen=True)
class TreePaths:
    """How rows pass through some trees side by side: for each level its inner nodes, their tests and the first node below.

    The roots come first. ``leaves`` are those with an error rate above zero, by rate and tree. ``starts`` says where each tree's
    leaves of one rate begin, and ``chances`` how many such sets each rate has.
    """

    trees: int
    nodes: int
    levels: list[tuple[np.ndarray, np.ndarray, int]]
    leaves: np.ndarray
    starts: np.ndarray
    chances: list[tuple[float, int]]


def tree_paths(trees: list[np.ndarray]) -> tuple[np.ndarray, list[TreePaths]]:
    """The distinct (feature, above) tests of all trees, and the paths through each few of them."""
    nodes = pd.DataFrame(np.concatenate(trees)[["feature", "above"]])
    number = nodes.groupby(["feature", "above"], sort=False).ngroup().to_numpy()
    tests, paths, end = nodes.drop_duplicates().to_records(index=False), [], 0
    for some in (trees[i : i + _SIDE_BY_SIDE] for i in range(0, len(trees), _SIDE_BY_SIDE)):
        sizes = np.array([len(t) for t in some])
        first, tree = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(some)), sizes)
        low, chance = (np.concatenate([t[name] for t in some]) for name in ("low", "chance"))
        low, test = low + first[tree], number[end : end + len(tree)]
        end += len(tree)
        # ``order`` has the nodes of a level of all trees, then those of the next level.
        at, order, levels, start = first, [first], [], 0
        while (inner := np.flatnonzero(low[at] != at)).size:
            levels.append((start + inner, test[at[inner]], start + at.size))
            start += at.size
            at = (low[at[inner], None] + [0, 1]).ravel()
            order.append(at)
        placed = np.concatenate(order)
        leaves = np.flatnonzero((low[placed] == placed) & (chance[placed] > 0))
        leaves = leaves[np.lexsort((tree[placed[leaves]], chance[placed[leaves]]))]
        owners, rates = tree[placed[leaves]], chance[placed[leaves]]
        starts = np.flatnonzero(np.r_[True, (owners[1:] != owners[:-1]) | (rates[1:] != rates[:-1])][: leaves.size])
        paths.append(TreePaths(len(some), len(placed), levels, leaves, starts, list(zip(*np.unique(rates[starts], return_counts=True), strict=True))))
    return tests, paths


def mean_chances(tests: np.ndarray, paths: list[TreePaths], x: np.ndarray) -> np.ndarray:
    """Mean over all trees of the error rate in the leaf that each row of ``x`` falls into.

    A set of rows is held as one bit for each row. So a node parts 64 rows in one operation, and
    every test is made once for all trees.
    """
    words, columns = -(-len(x) // 64), np.ascontiguousarray(x.T)
    passed = np.zeros((len(tests), 8 * words), np.uint8)
    for feature in np.unique(tests["feature"]):
        same = np.flatnonzero(tests["feature"] == feature)
        passed[same, : -(-len(x) // 8)] = np.packbits(columns[feature] > tests["above"][same, None], axis=1)
    passed = passed.view(np.uint64)
    total = np.zeros(len(x))
    held = np.empty((max(path.nodes for path in paths), words), np.uint64)
    for path in paths:
        if not path.leaves.size:
            continue
        rows = held[: path.nodes]
        rows[: path.trees] = ~np.uint64(0)
        for inner, test, below in path.levels:
            here, parts = rows.take(inner, axis=0), rows[below : below + 2 * inner.size].reshape(inner.size, 2, words)
            np.bitwise_and(here, passed.take(test, axis=0), out=parts[:, 1])
            np.bitwise_xor(here, parts[:, 1], out=parts[:, 0])
        alike = np.bitwise_or.reduceat(rows[path.leaves], path.starts, axis=0)
        fallen, start = np.unpackbits(alike.view(np.uint8), axis=1, count=len(x)), 0
        for chance, sets in path.chances:
            total += chance * fallen[start : start + sets].sum(axis=0, dtype=np.uint8)
            start += sets
    return total / sum(path.trees for path in paths)


def leaf_chances(tree: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Error rate in the leaf that each row of ``x`` falls into, for one tree; all rows go down a level at a time."""
    values, first = x.ravel(), np.arange(len(x)) * x.shape[1]
    at, live = np.zeros(len(x), np.int64), np.arange(len(x))
    while live.size:
        node = at[live]
        to = tree["low"][node] + (values[first[live] + tree["feature"][node]] > tree["above"][node])
        at[live] = to
        live = live[to != node]
    return tree["chance"][at]


def grow_tree(bins: np.ndarray, cuts: list[np.ndarray], y: np.ndarray, depth: int, max_bins: int, draw: np.random.Generator) -> np.ndarray:
    """One tree on a bootstrap draw of the rows, grown level by level until its leaves are pure.

    Every node tries the square root of all features, and takes the split that lowers Gini
    impurity the most. ``bins`` gives each row's place among the ``cuts`` of each feature.
    """
    times = draw.poisson(1.0, len(y)).astype(float)
    rows = np.flatnonzero(times)
    if not rows.size:
        rows, times = np.arange(len(y)), np.ones(len(y))
    tried = math.ceil(math.sqrt(bins.shape[1]))
    node, levels, made = np.zeros(rows.size, np.int64), [], 1
    for level in range(depth + 1):
        count, weight = int(node.max()) + 1, times[rows]
        total, errors = np.bincount(node, weight, count), np.bincount(node, weight * y[rows], count)
        nodes = np.zeros(count, NODE)
        nodes["above"], nodes["low"], nodes["chance"] = np.inf, made - count + np.arange(count), errors / total
        levels.append(nodes)
        if level == depth:
            break

        features = draw.random((count, bins.shape[1])).argpartition(tried - 1, axis=1)[:, :tried]
        cells = (node[:, None] * tried + np.arange(tried)) * max_bins + bins[rows[:, None], features[node]]
        shape = (count, tried, max_bins)
        n, e = (np.bincount(cells.ravel(), np.repeat(w, tried), math.prod(shape)).reshape(shape).cumsum(axis=2) for w in (weight, weight * y[rows]))
        n_up, e_up = total[:, None, None] - n, errors[:, None, None] - e
        purity = (e**2 + (n - e) ** 2) / np.maximum(n, 1) + (e_up**2 + (n_up - e_up) ** 2) / np.maximum(n_up, 1)
        purity = np.where((n > 0) & (n_up > 0), purity, 0).reshape(count, -1)
        best = purity.argmax(axis=1)
        split = purity.max(axis=1) > (errors**2 + (total - errors) ** 2) / total + 1e-9
        if not split.any():
            break
        slot, place = np.divmod(best, max_bins)
        feature, order = features[np.arange(count), slot], np.cumsum(split) - 1
        nodes["feature"][split] = feature[split]
        nodes["above"][split] = [cuts[f][p] for f, p in zip(feature[split], place[split], strict=True)]
        nodes["low"][split] = made + 2 * order[split]
        made += 2 * int(split.sum())
        going = split[node]
        rows, node = rows[going], node[going]
        node = 2 * order[node] + (bins[rows, feature[node]] > place[node])
    return np.concatenate(levels)


def fit_trees(
    vectors: DataFrame, label: str, *, trees: int, group: int, share: float, depth: int, max_bins: int, seed: int, output: str
) -> BaggedTrees:
    """Grow ``trees`` trees on ``vectors``: ``draw``, which orders the rows, ``features`` and the label.

    Each ``group`` of trees gets its own ``share`` of the rows. One task reads that share, so the
    caller must have bounded the rows. Only the finished trees come back to the driver.
    """

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        drawn = pd.concat(parts).sort_values("draw", kind="stable")
        number = int(drawn["group"].iloc[0])
        x, y = np.stack(drawn["x"].to_numpy()), drawn["y"].to_numpy(float)
        places = np.linspace(0, 1, max_bins + 1)[1:-1]
        cuts = [np.unique(np.quantile(c, places, method="lower")) for c in x.T]
        bins = np.stack([np.searchsorted(cut, c) for cut, c in zip(cuts, x.T, strict=True)], axis=1)
        mine = range(number * group, min(trees, (number + 1) * group))
        grown = [grow_tree(bins, cuts, y, depth, max_bins, np.random.default_rng([seed, tree])).tobytes() for tree in mine]
        yield pd.DataFrame({"tree": list(mine), "nodes": grown})

    groups = -(-trees // group)
    rows = vectors.select("draw", vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y"))
    rows = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    drawn = rows.where(F.pmod(F.xxhash64("draw", "group"), F.lit(1_000_000)) < int(share * 1_000_000))
    found = sorted(drawn.repartitionById(groups, "group").mapInPandas(grow, "tree int, nodes binary").collect())
    if not found:
        raise ValueError("no labelled rows to learn from")
    nodes = [bytes(f.nodes) for f in found]
    packed = base64.b64encode(zlib.compress(b"".join(nodes))).decode()
    return BaggedTrees(inputCol="features", outputCol=output, sizes=[len(n) // NODE.itemsize for n in nodes], nodes=packed)
