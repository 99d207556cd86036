"""The forest on small made-up rows, against plain restatements."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ioclake.ml import trees


def frame(spark, values: np.ndarray, labels: np.ndarray):
    names = [f"x{i}" for i in range(values.shape[1])]
    rows = [(i * 7919, int(y), *map(float, v)) for i, (v, y) in enumerate(zip(values, labels))]
    return spark.createDataFrame(rows, "row_key long, label int, " + ", ".join(f"{n} double" for n in names)), names


def impurity(labels: np.ndarray, times: np.ndarray, weight: np.ndarray) -> float:
    """Gini impurity times weight."""
    by_class = np.bincount(labels, times, 3) * weight
    return by_class.sum() - (by_class**2).sum() / by_class.sum() if by_class.sum() else 0.0


def test_every_root_has_the_best_cut(spark):
    random = np.random.default_rng(5)
    values, labels = random.integers(0, 6, (60, 4)), random.integers(0, 3, 60)
    labels[values[:, 2] > 3] = 1
    weight = np.array([1.0, 0.5, 2.0])
    rows, names = frame(spark, values, labels)
    forest = trees.grow(rows, names, weight, trees.Settings(3, trees=12, depth=1, features_per_node=4))
    keys = np.arange(60) * 7919
    for tree in range(12):
        times = trees.drawn_times(keys, tree, 42)

        def after(feature: int, cut: float) -> float:
            left = values[:, feature] <= cut
            if min((times[left] > 0).sum(), (times[~left] > 0).sum()) < 2:
                return np.inf
            return sum(impurity(labels[s], times[s], weight) for s in (left, ~left))

        best = min(after(f, c) for f in range(4) for c in range(5))
        assert after(forest.feature[tree], forest.cut[tree]) == pytest.approx(best)
        assert forest.gain[tree] == pytest.approx(impurity(labels, times, weight) - best)


def test_rows_are_drawn_once_on_average():
    times = trees.drawn_times(np.arange(100_000), 3, 42)
    assert times.mean() == pytest.approx(1, abs=0.02) and (times == 0).mean() == pytest.approx(np.exp(-1), abs=0.01)


def test_equal_rows_are_counted_as_one():
    """Later passes read one row for each run of equal ones, with the draws of all."""
    keys, labels = np.arange(10_000), np.repeat([0, 1, 1], [5_000, 4_990, 10])
    rows = np.repeat(np.array([[7, 1], [7, 2]], np.uint8), [9_990, 10], axis=0)
    start, drawn = trees.combined(keys, labels, rows, range(1, 6, 2), 42)
    assert start.tolist() == [0, 4_000, 5_000, 8_000, 9_990]
    for i, tree in enumerate((1, 3, 5)):
        parts = np.split(trees.drawn_times(keys, tree, 42), start[1:])
        assert drawn[:, i].tolist() == [[part.sum(), (part > 0).sum()] for part in parts]


def test_nodes_draw_on_until_a_feature_varies(spark):
    values = np.zeros((200, 40))
    values[:, 23], values[:100, 7] = np.arange(200) % 2, 1  # 7 says nothing about the label
    labels = (np.arange(200) % 2).astype(int)
    rows, names = frame(spark, values, labels)
    forest = trees.grow(rows, names, np.ones(2), trees.Settings(2, trees=20, features_per_node=1))
    found = rows.select("label", forest.predicted(F.array(*names)).alias("p")).collect()
    assert all(r["label"] == r["p"]["class"] for r in found)
    assert forest.importances(40).argmax() == 23


def test_small_and_pure_nodes_stay_whole(spark):
    rows, names = frame(spark, np.arange(4)[:, None], np.array([0, 0, 1, 1]))
    assert (trees.grow(rows, names, np.ones(2), trees.Settings(2, trees=5)).feature == trees.LEAF).all()
    rows, names = frame(spark, np.arange(50)[:, None], np.ones(50, int))
    forest = trees.grow(rows, names, np.ones(2), trees.Settings(2, trees=5))
    assert len(forest.feature) == 5 and forest.shares(np.zeros((1, 1))).tolist() == [[0, 1]]


def test_leaves_and_depth_are_bounded(spark):
    random = np.random.default_rng(1)
    values, labels = random.random((300, 5)), random.integers(0, 2, 300)
    rows, names = frame(spark, values, labels)
    forest = trees.grow(rows, names, np.ones(2), trees.Settings(2, trees=4, depth=3))
    assert len(forest.feature) <= 4 * 15
    keys = np.arange(300) * 7919
    forest = trees.grow(rows, names, np.ones(2), trees.Settings(2, trees=4))
    for tree, at in enumerate(forest.leaves(values).T):
        drawn = at[trees.drawn_times(keys, tree, 42) > 0]
        assert np.unique(drawn, return_counts=True)[1].min() >= 2


def test_a_forest_depends_on_rows_alone_and_comes_back_from_its_folder(spark, scratch, monkeypatch):
    random = np.random.default_rng(2)
    values, labels = random.random((200, 6)).round(2), random.integers(0, 3, 200)
    rows, names = frame(spark, values, labels)
    settings = trees.Settings(3, trees=6)
    forest = trees.grow(rows, names, np.ones(3), settings)
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 15)
    again = trees.grow(rows.repartition(7, "x1"), names, np.ones(3), settings)
    forest.save(spark, os.path.join(scratch, "forest"))
    for other in (again, trees.Forest.load(spark, os.path.join(scratch, "forest"))):
        assert all(np.array_equal(getattr(forest, k), getattr(other, k)) for k in vars(forest) if k != "roots")


def test_no_rows_make_every_class_as_likely(spark):
    rows, names = frame(spark, np.zeros((0, 2)), np.zeros(0))
    forest = trees.grow(rows, names, np.ones(4), trees.Settings(4, trees=3))
    assert forest.shares(np.zeros((2, 2))).tolist() == [[0.25] * 4] * 2
