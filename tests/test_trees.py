"""Forest: trees separate the rows they grew on, and Spark gives the scores of the fitted trees."""

from __future__ import annotations

import time

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from claimrisk.ml.trees import NODE, fit_trees, grow_tree, leaf_chances, mean_chances, tree_paths


def made_up_rows(n=600):
    r = np.random.default_rng(3)
    x = np.column_stack([r.integers(0, 5, n), r.integers(0, 9, n), np.ones(n)]).astype(float)
    return x, ((x[:, 0] > 2) ^ (x[:, 1] > 4)).astype(float)


def test_deep_tree_is_pure_and_a_shallow_one_keeps_its_depth():
    x, y = made_up_rows()
    cuts = [np.unique(c) for c in x.T]
    bins = np.stack([np.searchsorted(cut, c) for cut, c in zip(cuts, x.T, strict=True)], axis=1)
    deep, flat, root = (grow_tree(bins, cuts, y, depth, 16, np.random.default_rng(1)) for depth in (30, 1, 0))
    chances = leaf_chances({name: deep[name] for name in NODE.names}, x)
    assert (chances == y).mean() > 0.97
    assert len(flat) == 3 and len(root) == 1 and abs(root["chance"][0] - y.mean()) < 0.1


def test_fitted_trees_do_not_depend_on_partitions(spark):
    x, y = made_up_rows()
    rows = spark.createDataFrame([(i, v.tolist(), float(label)) for i, (v, label) in enumerate(zip(x, y, strict=True))], "draw long, x array<double>, error double")
    rows = rows.withColumn("features", array_to_vector("x"))
    options = dict(trees=25, group=10, share=0.5, depth=30, max_bins=32, seed=1, output="p")
    first, again = (fit_trees(r, "error", **options) for r in (rows.coalesce(1), rows.repartition(5)))
    assert len(first.trees()) == 25 and first.getOrDefault("nodes") == again.getOrDefault("nodes")
    plain = sum(leaf_chances({name: t[name] for name in NODE.names}, x) for t in first.trees()) / 25
    got = [r.p for r in first.transform(rows).orderBy("draw").collect()]
    assert np.allclose(got, plain, atol=1e-12)
    assert first.transform(rows).where((F.col("p") > 0.5) == (F.col("error") == 1)).count() > 570


def test_many_trees_score_rows_as_each_tree_does_and_much_faster():
    r = np.random.default_rng(5)
    x = r.integers(0, 30, (5_001, 20)).astype(float)
    y = (r.random(len(x)) < 0.3).astype(float)
    cuts = [np.unique(c) for c in x.T]
    bins = x[:1500].astype(int)
    # Deep trees have pure leaves, shallow ones have leaves of many different error rates.
    trees = [grow_tree(bins, cuts, y[:1500], depth, 32, np.random.default_rng(n)) for n, depth in enumerate([30] * 60 + [4, 1, 0])]
    plain = [{name: t[name].copy() for name in NODE.names} for t in trees]
    tests, paths = tree_paths(trees)

    def least(score):
        times = []
        for _ in range(3):
            start = time.perf_counter()
            found = score()
            times.append(time.perf_counter() - start)
        return min(times), found

    walk, want = least(lambda: sum(leaf_chances(t, x) for t in plain) / len(plain))
    took, got = least(lambda: mean_chances(tests, paths, x))
    assert np.allclose(got, want, rtol=0, atol=1e-12)
    assert np.array_equal(mean_chances(tests, paths, x[:70]), got[:70])
    assert took < walk / 2


def test_trees_of_any_size_are_passed_side_by_side():
    x, y = made_up_rows()
    cuts = [np.unique(c) for c in x.T]
    bins = np.stack([np.searchsorted(cut, c) for cut, c in zip(cuts, x.T, strict=True)], axis=1)
    trees = [grow_tree(bins, cuts, y, n % 7, 16, np.random.default_rng(n)) for n in range(23)]
    tests, paths = tree_paths(trees)
    assert len(paths) < len(trees) and sum(p.trees for p in paths) == len(trees)
    plain = sum(leaf_chances({name: t[name] for name in NODE.names}, x) for t in trees) / len(trees)
    assert np.allclose(mean_chances(tests, paths, x), plain, rtol=0, atol=1e-12)
    none = [np.array([(0, np.inf, 0, 0.0)], NODE)] * 3
    assert not mean_chances(*tree_paths(none), x).any()
