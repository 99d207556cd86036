"""A random forest grown level by level from histograms that Spark sums up.

Rows with the same bins and class are combined first, with how often each tree
draws them. Every pass then counts, for each open node of every tree, how the
classes fall into the bins of the features that the node drew. The counts are
summed per tree, each node's best cut is chosen there, and only the chosen cuts
reach the driver. Counts are whole numbers and every draw is a hash of row, tree
and node, so a forest depends neither on partitions nor on the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Cells that a feature's range is counted in to choose its bins, and the most bins of a feature.
CELLS, MOST_BINS = 4_096, 255
#: Rows that one task combines, and the most that become one: their draws then fit 16 bits.
ROWS_PER_TASK, MOST_COMBINED = 50_000, 4_000
#: Combined rows that one task of a pass reads.
COMBINED_PER_TASK = 10_000
#: In place of a node's feature: it has no cut, or has yet to try a feature that varies.
LEAF, DRAW_ON = -1, -2


@dataclass(frozen=True)
class Settings:
    classes: int
    trees: int = 200
    depth: int = 15
    rows_to_split: int = 5
    rows_per_leaf: int = 2
    features_per_node: int = 6
    seed: int = 42

    def may_split(self, counts: np.ndarray) -> np.ndarray:
        """Whether nodes with these class counts and distinct rows are neither too small nor pure."""
        return (counts[:, -1] >= self.rows_to_split) & ((counts[:, :-1] > 0).sum(axis=1) > 1)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Every 64-bit number as another that looks random."""
    with np.errstate(over="ignore"):
        x = numbers.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def drawn_times(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree draws each row: once on average, as drawing all rows with replacement does."""
    uniform = (mixed(keys.view(np.uint64) ^ mixed(np.array([seed << 32 | tree]))) >> np.uint64(11)) / 2**53
    return np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)]), uniform, side="right")


@dataclass
class Forest:
    """Nodes of all trees. The roots come first; a node's right child follows its left one; leaves have feature -1."""

    roots: int
    tree: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    weights: np.ndarray  # nodes x classes

    def with_leaves(self, tree: np.ndarray, weights: np.ndarray) -> Forest:
        """The forest with a new leaf for each row of ``weights``."""
        n = len(tree)
        return Forest(
            self.roots, np.append(self.tree, tree), np.append(self.feature, np.full(n, LEAF)), np.append(self.cut, np.zeros(n)),
            np.append(self.left, np.zeros(n, int)), np.append(self.gain, np.zeros(n)), np.append(self.weights, weights, axis=0),
        )

    def leaves(self, rows: np.ndarray, trees: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The leaf of every row in every tree."""
        at = np.tile(np.arange(self.roots)[trees], (len(rows), 1))
        each = np.arange(len(rows))[:, None]
        while (inner := self.feature[at] >= 0).any():
            right = rows[each, self.feature[at]] > self.cut[at]
            at = np.where(inner, self.left[at] + right, at)
        return at

    def shares(self, rows: np.ndarray) -> np.ndarray:
        """Class probabilities of every row: the mean of its leaves'."""
        of_node = self.weights / self.weights.sum(axis=1, keepdims=True)
        return sum(of_node[at] for at in self.leaves(rows).T) / self.roots

    def importances(self, features: int) -> np.ndarray:
        """Each feature's part of what a tree's cuts gain, as the mean of all trees that have any."""
        inner = self.feature >= 0
        gains = np.zeros((self.roots, features))
        np.add.at(gains, (self.tree[inner], self.feature[inner]), self.gain[inner])
        gains = gains[gains.sum(axis=1) > 0]
        return (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0) if len(gains) else np.zeros(features)

    def predicted(self, features: Column) -> Column:
        """The likeliest class, the smaller of equal ones, and its probability, from an array of features."""

        @F.arrow_udf("struct<class:int,probability:double>")
        def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                best, most = [], []
                for start in range(0, len(batch), 2_000):
                    part = batch.slice(start, 2_000)
                    shares = self.shares(part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1))
                    best.append(shares.argmax(axis=1))
                    most.append(shares.max(axis=1))
                columns = [pa.array(np.concatenate(c) if c else [], k) for c, k in ((best, pa.int32()), (most, pa.float64()))]
                yield pa.StructArray.from_arrays(columns, names=["class", "probability"])

        return compute(features)

    def save(self, spark: SparkSession, path: str) -> None:
        """One row per node, replacing what the folder holds."""
        columns = {name: getattr(self, name) for name in ("tree", "feature", "cut", "left", "gain")}
        nodes = pd.DataFrame({"node": np.arange(len(self.tree)), **columns, "weights": self.weights.tolist()})
        spark.createDataFrame(nodes).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Forest:
        nodes = spark.read.parquet(path).toPandas().sort_values("node")
        columns = (nodes[name].to_numpy() for name in ("tree", "feature", "cut", "left", "gain"))
        return Forest(int(nodes["tree"].max()) + 1, *columns, np.array(nodes["weights"].tolist()))


def feature_cuts(rows: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Where each feature is cut into bins of like size: one bin per value where values are few.

    A feature's range is counted in ``CELLS`` equal cells; cuts lie between those that hold rows.
    """
    ends = rows.agg(*(f(c).alias(f"{f.__name__}{i}") for i, c in enumerate(features) for f in (F.min, F.max))).first()
    low = np.array([ends[f"min{i}"] for i in range(len(features))], float)
    step = np.maximum(np.array([ends[f"max{i}"] for i in range(len(features))], float) - low, 1e-300) / CELLS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, column in enumerate(batch.columns):
                cells = np.minimum((column.to_numpy(zero_copy_only=False) - low[i]) // step[i], CELLS - 1)
                cell, n = np.unique(cells.astype(np.int32), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), i, np.int32)), pa.array(cell), pa.array(n)], names=["feature", "cell", "n"])

    counted = rows.select(*features).mapInArrow(count, "feature int, cell int, n long").groupBy("feature", "cell").agg(F.sum("n").alias("n"))
    cuts = [np.zeros(0)] * len(features)
    for i, cells in counted.toPandas().groupby("feature"):
        cells = cells.sort_values("cell")
        place = cells["cell"].to_numpy()
        between = (place[:-1] + 1 + place[1:]) / 2  # half-way over the empty cells
        part = cells["n"].cumsum().to_numpy()[:-1] * MOST_BINS // cells["n"].sum()
        few = len(between) < MOST_BINS
        cuts[i] = low[i] + step[i] * (between if few else between[np.diff(part, prepend=-1) > 0][: MOST_BINS - 1])
    return cuts


@dataclass
class OpenNodes:
    """Nodes of one tree that look for a cut, and the features that each tries, node by node."""

    nodes: np.ndarray
    tries: np.ndarray  # place in ``nodes``
    features: np.ndarray

    def layout(self, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each node's tries begin, and where each try's bins begin."""
        return np.searchsorted(self.tries, np.arange(len(self.nodes) + 1)), np.append(0, np.cumsum(bins[self.features]))


def draw_features(nodes: np.ndarray, varies: np.ndarray, settings: Settings) -> np.ndarray:
    """Which features each node tries: those of its first draws that may vary, or else the next that does."""
    count = varies.shape[1]
    numbers = mixed(nodes.astype(np.uint64)[:, None] * np.uint64(count) + np.arange(count, dtype=np.uint64))
    turn = np.argsort(np.argsort(mixed(numbers ^ np.uint64(settings.seed)), axis=1), axis=1)
    tried = (turn < settings.features_per_node) & varies
    none = np.flatnonzero(~tried.any(axis=1))
    tried[none, np.where(varies[none], turn[none], count).argmin(axis=1)] = True
    return tried


def combined(keys: np.ndarray, labels: np.ndarray, rows: np.ndarray, trees: range, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal rows start, and per run and tree how many draws fall on it and on how many of its rows."""
    new = np.append(True, (labels[1:] != labels[:-1]) | (rows[1:] != rows[:-1]).any(axis=1))
    new[::MOST_COMBINED] = True
    start = np.flatnonzero(new)
    drawn = np.empty((len(start), len(trees), 2), np.uint16)
    for i, tree in enumerate(trees):
        times = drawn_times(keys, tree, seed)
        drawn[:, i, 0], drawn[:, i, 1] = np.add.reduceat(times, start), np.add.reduceat((times > 0).astype(int), start)
    return start, drawn


def count_bins(rows: np.ndarray, labels: np.ndarray, drawn: np.ndarray, place: np.ndarray, todo: OpenNodes,
               bins: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class counts and distinct rows per bin of each try; the nodes with rows, and their least and largest bin of all features."""
    first, offset = todo.layout(bins)
    tries = np.diff(first)[place]
    row = np.repeat(np.arange(len(rows)), tries)
    try_ = np.arange(len(row)) + np.repeat(first[place] - np.cumsum(tries) + tries, tries)
    cell = offset[try_] + rows[row, todo.features[try_]]
    counts = np.empty((offset[-1], classes + 1), np.int64)
    counts[:, :classes] = np.bincount(cell * classes + labels[row], drawn[row, 0], len(counts) * classes).reshape(-1, classes)
    counts[:, classes] = np.bincount(cell, drawn[row, 1], len(counts))
    order = np.argsort(place, kind="stable")
    held, start = np.unique(place[order], return_index=True)
    return counts, held, np.minimum.reduceat(rows[order], start), np.maximum.reduceat(rows[order], start)


def best_cuts(counts: np.ndarray, varies: np.ndarray, todo: OpenNodes, bins: np.ndarray, weight: np.ndarray,
              settings: Settings) -> dict[str, np.ndarray]:
    """Each node's cut with the purest sides by weight.

    A node is a leaf (feature ``LEAF``) if it is pure or too small, or no cut
    leaves enough rows on both sides. It draws on if no feature it tried varies.
    """
    first, offset = todo.layout(bins)
    sizes = bins[todo.features]
    total = np.add.reduceat(counts, offset[:-1])  # of each try
    sums = np.cumsum(counts, axis=0)
    left = sums - np.repeat(sums[offset[1:] - 1] - total, sizes, axis=0)
    right = np.repeat(total, sizes, axis=0) - left

    def purity(part: np.ndarray) -> np.ndarray:
        weighted = part[:, :-1] * weight
        return (weighted**2).sum(axis=1) / np.maximum(weighted.sum(axis=1), 1e-300)

    enough = np.minimum(left[:, -1], right[:, -1]) >= settings.rows_per_leaf
    score = np.where(enough, purity(left) + purity(right), -1.0)
    node = np.repeat(todo.tries, sizes)
    best = np.maximum.reduceat(score, offset[first[:-1]])
    # The first of equally good cuts; each node has one.
    cell = np.unique(np.where(score == best[node], node, len(first)), return_index=True)[1][: len(todo.nodes)]
    try_ = np.searchsorted(offset, cell, side="right") - 1
    own = total[first[:-1]]
    mixed_enough = settings.may_split(own)
    constant = ~np.logical_or.reduceat(varies[todo.tries, todo.features], first[:-1])
    feature = np.where(mixed_enough & (best >= 0), todo.features[try_], LEAF)
    feature[mixed_enough & constant & varies.any(axis=1)] = DRAW_ON
    return {"node": todo.nodes, "feature": feature, "bin": cell - offset[try_], "gain": best - purity(own), "own": own, "left": left[cell]}


def grow(rows: DataFrame, features: list[str], weights: np.ndarray, settings: Settings) -> Forest:
    """A forest that tells ``label`` (0 to ``classes`` - 1) from the feature columns.

    ``weights`` has each class's weight, ``row_key`` tells rows apart. Features
    hold neither nulls nor NaN. Without rows, every class is as likely. What
    reaches the driver grows with the nodes of the trees, not with the rows.
    """
    parts = max(1, math.ceil(rows.count() / ROWS_PER_TASK))
    cuts = feature_cuts(rows, features)
    bins = np.array([len(c) + 1 for c in cuts])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, label, *columns = batch.columns
            found = np.stack([np.searchsorted(c, x.to_numpy(zero_copy_only=False)) for c, x in zip(cuts, columns)], axis=1)
            yield pa.RecordBatch.from_arrays([key, label, pa.array(map(bytes, found.astype(np.uint8)), pa.binary())], names=["row_key", "label", "bins"])

    table = rows.select("row_key", F.col("label").cast("int"), *features).mapInArrow(binned, "row_key long, label int, bins binary")
    # Few rows are read by several tasks, which share the trees.
    slices = min(settings.trees, math.ceil(rows.sparkSession.sparkContext.defaultParallelism / parts))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column(3).to_numpy()
            for slice_ in np.unique(part).tolist():
                some = batch.filter(pa.array(part == slice_))
                keys, labels = (some.column(i).to_numpy() for i in (0, 1))
                start, drawn = combined(keys, labels, _unpacked(some.column(2), len(features)), range(slice_, settings.trees, slices), settings.seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labels[start]), some.column(2).take(pa.array(start)), pa.array(np.full(len(start), slice_, np.int32)), pa.array(map(bytes, drawn), pa.binary())],
                    names=["label", "bins", "slice", "drawn"],
                )

    table = table.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    # Ranges end within a frequent combination too, so none of them is left to one task.
    order = ["slice", "bins", "label", "row_key"]
    table = table.repartitionByRange(parts * slices, *order).sortWithinPartitions(*order)
    table = table.mapInArrow(combine, "label int, bins binary, slice int, drawn binary").cache()
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(table.count() / COMBINED_PER_TASK))
    few = table.coalesce(tasks)
    n = settings.trees
    nothing = Forest(n, np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0, int), np.zeros(0), np.zeros((0, settings.classes)))
    forest = nothing.with_leaves(np.arange(n), np.ones((n, settings.classes)))
    depth, nodes, varies = np.zeros(n, int), np.arange(n), np.tile(bins > 1, (n, 1))
    try:
        while len(nodes := nodes[(some := varies.any(axis=1))]):
            varies = varies[some]
            found = _pass(few, forest, _open_nodes(forest.tree[nodes], nodes, varies, settings), bins, weights, settings, slices)
            drawing, cut = found["feature"] == DRAW_ON, found["feature"] >= 0
            at, own, left = found["node"], found["own"], found["left"]
            forest.weights[at] = own[:, :-1] * weights
            split, sides = at[cut], np.stack([left[cut], own[cut] - left[cut]], axis=1).reshape(-1, settings.classes + 1)
            children = len(forest.tree) + np.arange(len(sides))
            forest.feature[split], forest.cut[split], forest.gain[split] = (found[k][cut] for k in ("feature", "bin", "gain"))
            forest.left[split] = children[::2]
            forest = forest.with_leaves(np.repeat(forest.tree[split], 2), sides[:, :-1] * weights)
            depth = np.append(depth, np.repeat(depth[split] + 1, 2))
            going = settings.may_split(sides) & (depth[children] < settings.depth)
            nodes = np.append(at[drawing], children[going])
            varies = np.append(found["varies"][drawing], np.repeat(found["varies"][cut], 2, axis=0)[going], axis=0)
    finally:
        table.unpersist()
    inner = np.flatnonzero(forest.feature >= 0)
    forest.cut[inner] = [cuts[forest.feature[i]][int(forest.cut[i])] for i in inner]
    return forest


def _unpacked(bins: pa.Array, features: int) -> np.ndarray:
    return np.frombuffer(b"".join(bins.to_pylist()), np.uint8).reshape(-1, features)


def _open_nodes(tree: np.ndarray, nodes: np.ndarray, varies: np.ndarray, settings: Settings) -> dict[int, OpenNodes]:
    order = np.lexsort((nodes, tree))
    tree, nodes, tried = tree[order], nodes[order], draw_features(nodes, varies, settings)[order]
    trees, start = np.unique(tree, return_index=True)
    return {
        int(t): OpenNodes(part, *np.nonzero(some))
        for t, part, some in zip(trees, np.split(nodes, start[1:]), np.split(tried, start[1:]))
    }


def _pass(table: DataFrame, forest: Forest, todo: dict[int, OpenNodes], bins: np.ndarray, weights: np.ndarray, settings: Settings, slices: int) -> dict[str, np.ndarray]:
    """The best cuts of all open nodes, in the order of trees and nodes."""
    many, classes = len(bins), settings.classes
    # Tasks only need to find the way from the roots; cuts are bins until the forest is grown.
    ways = Forest(forest.roots, None, forest.feature.astype(np.int16), forest.cut.astype(np.uint8), forest.left.astype(np.int32), None, None)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, part = (batch.column(i).to_numpy() for i in (0, 2))
            rows, found = _unpacked(batch.column(1), many), []
            for slice_ in np.unique(part).tolist():
                mine = np.flatnonzero(part == slice_)
                drawn = np.frombuffer(b"".join(batch.column(3).take(pa.array(mine)).to_pylist()), np.uint16).reshape(len(mine), -1, 2)
                for tree in range(slice_, settings.trees, slices):
                    if not (nodes := todo.get(tree)):
                        continue
                    times = drawn[:, tree // slices]
                    some = np.flatnonzero(times[:, 0])
                    leaf = ways.leaves(rows[mine[some]], slice(tree, tree + 1))[:, 0]
                    place = np.minimum(np.searchsorted(nodes.nodes, leaf), len(nodes.nodes) - 1)
                    open_ = nodes.nodes[place] == leaf
                    if not open_.any():
                        continue
                    used = mine[some[open_]]
                    counts, *ends = count_bins(rows[used], labels[used], times[some[open_]], place[open_], nodes, bins, classes)
                    cells = np.flatnonzero(counts)
                    found.append((tree, cells.tobytes(), counts.ravel()[cells].tobytes(), *(x.tobytes() for x in ends)))
            kinds = [pa.int32(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 6, kinds)], names=["tree", "cells", "counts", "held", "low", "high"])

    def choose(parts: pa.Table) -> pa.Table:
        tree = parts["tree"][0].as_py()
        nodes = todo[tree]
        counts = np.zeros((nodes.layout(bins)[1][-1], classes + 1), np.int64)
        low, high = np.full((len(nodes.nodes), many), 255, np.uint8), np.zeros((len(nodes.nodes), many), np.uint8)
        for part in parts.to_pylist():
            counts.ravel()[np.frombuffer(part["cells"], np.int64)] += np.frombuffer(part["counts"], np.int64)
            held = np.frombuffer(part["held"], np.int64)
            low[held] = np.minimum(low[held], np.frombuffer(part["low"], np.uint8).reshape(-1, many))
            high[held] = np.maximum(high[held], np.frombuffer(part["high"], np.uint8).reshape(-1, many))
        found = best_cuts(counts, low < high, nodes, bins, weights, settings) | {"varies": low < high}
        return pa.table({"tree": [tree], **{k: pa.array([np.ascontiguousarray(v).tobytes()], pa.binary()) for k, v in found.items()}})

    kinds = {"node": int, "feature": int, "bin": int, "gain": float, "own": np.int64, "left": np.int64, "varies": bool}
    shapes = {"own": (-1, classes + 1), "left": (-1, classes + 1), "varies": (-1, many)}
    counted = table.mapInArrow(count, "tree int, cells binary, counts binary, held binary, low binary, high binary")
    # A given number of partitions keeps trees with small counts from ending up in one task.
    slots = table.sparkSession.sparkContext.defaultParallelism
    chosen = counted.repartition(min(settings.trees, slots), "tree").groupBy("tree").applyInArrow(
        choose, "tree long, " + ", ".join(f"{k} binary" for k in kinds)
    )
    rows = sorted(chosen.collect(), key=lambda r: r["tree"])
    return {k: np.frombuffer(b"".join(r[k] for r in rows), kind).reshape(shapes.get(k, -1)) for k, kind in kinds.items()}
