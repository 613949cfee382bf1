"""Forests and boosted regression trees, grown level by level for many feature sets at once.

Every feature is cut into at most 32 bins. A pass over the training rows sums
labels by tree, node, feature and bin in each task; these sums are shuffled by
tree and added, and the best split of every node comes back. All trees of a
forest, and the models of all feature sets, share each pass, so that a sweep
over feature sets reads the rows as often as a single fit does.

Rows are kept in blocks of one byte for each feature. The bins are cut at
quantiles of a sample of rows; every row counts in the splits and the leaves.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks get these functions by value: Python workers need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows from which the bins' bounds are read.
SAMPLE_ROWS = 20_000
# Bytes of sums that a pass may send to the driver as they are. Larger ones are shuffled and added first.
DIRECT_BYTES = 1_000_000
# Smallest gain of a split, relative to the sums it is the difference of: less is rounding.
_LEAST_GAIN = 1e-12


@dataclass
class Tree:
    """A binary tree, level by level: a row goes right if its ``feature`` lies above ``bound``.

    A leaf above the last level has an infinite bound, so that its rows keep left
    down to the last level, where ``values`` holds the predictions.
    """

    features: list[np.ndarray]
    bins: list[np.ndarray]
    bounds: list[np.ndarray]
    values: np.ndarray
    gains: np.ndarray

    def leaves(self, x: np.ndarray, cuts: list[np.ndarray], at: np.ndarray | None = None) -> np.ndarray:
        """The last node of every row, or of the rows ``at`` some places.

        ``x`` has a row for each feature, ``cuts`` are the ``bins`` or the ``bounds``.
        """
        at = np.arange(x.shape[1]) if at is None else at
        node = np.zeros(len(at), dtype=np.intp)
        flat = x.ravel()
        for feature, cut in zip(self.features, cuts):
            right = flat.take((feature * x.shape[1]).take(node) + at) > cut.take(node)
            node *= 2
            node += right
        return node


@dataclass
class TreeEnsemble:
    """Fitted trees. They predict by their weighted sum, or without ``weights`` by their mean."""

    trees: list[Tree]
    weights: list[float] | None = None

    def staged(self, x: np.ndarray) -> np.ndarray:
        """Predictions by the first tree, the first two, and so on; ``x`` has a row for each feature."""
        each = np.array([t.values[t.leaves(x, t.bounds)] for t in self.trees])
        if self.weights is None:
            return np.cumsum(each, axis=0) / np.arange(1, len(each) + 1)[:, None]
        return np.cumsum(each * np.array(self.weights)[:, None], axis=0)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predictions by all trees; ``x`` has a row for each feature."""
        return self.staged(x)[-1]

    def prediction(self, features: Sequence[Column]) -> Column:
        """The prediction as a column."""
        return F.element_at(self.staged_predictions(features), -1)

    def staged_predictions(self, features: Sequence[Column]) -> Column:
        """An array of the predictions by the first tree, the first two, and so on."""
        @F.pandas_udf("array<double>")
        def predicted(columns: pd.DataFrame) -> pd.Series:
            return pd.Series(list(self.staged(columns.to_numpy(float).T.copy()).T))
        return predicted(F.struct(*[x.cast("double").alias(f"x{i}") for i, x in enumerate(features)]))

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the gains of all splits, every tree with equal weight."""
        shares = sum(t.gains / t.gains.sum() if t.gains.sum() > 0 else t.gains for t in self.trees)
        return Vectors.dense(shares / shares.sum() if shares.sum() > 0 else shares)


def feature_rows(raw: np.ndarray, columns: Sequence[int], normalize: bool) -> np.ndarray:
    """The chosen rows of ``raw``, each value divided by the sum of absolute values in its column if asked."""
    x = raw[list(columns)]
    if normalize:
        total = np.zeros(x.shape[1])
        for row in x:
            total += np.abs(row)
        x = x / np.where(total == 0, 1.0, total)
    return x


def raw_rows(batch, names: Sequence[str]) -> np.ndarray:
    """Columns of an Arrow batch as the rows of a matrix."""
    return np.array([batch.column(c).to_numpy(zero_copy_only=False) for c in names], dtype=float).reshape(len(names), batch.num_rows)


def _cut(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Bounds between bins: halfway between neighbouring values, at quantiles if there are too many values."""
    values, counts = np.unique(values, return_counts=True)
    middles = values[:-1] + (values[1:] - values[:-1]) / 2
    if len(middles) < max_bins:
        return middles
    # One bound for each share of the rows; after a frequent value, the next values catch up one by one.
    share = counts.sum() / max_bins
    chosen, seen, target = [], 0, share
    for i, count in enumerate(counts.tolist()):
        if i and abs(seen - target) < abs(seen + count - target):
            chosen.append(i - 1)
            target += share
        seen += count
    return middles[chosen[:max_bins - 1]]


def _blocks(rows: DataFrame, names: list[str], sets: dict, normalize: bool, bounds: dict) -> RDD:
    """Blocks of training rows: their place, labels, and for each feature set the bin of every value."""
    def packed(batches):
        place = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(b for b in batches if b.num_rows):
            raw = raw_rows(batch, names)
            bins = []
            for key, columns in sets.items():
                x = feature_rows(raw, columns, normalize)
                bins.append(b"".join(np.searchsorted(b, v).astype(np.uint8).tobytes() for b, v in zip(bounds[key], x)))
            labels = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
            yield pa.RecordBatch.from_arrays(
                [pa.array([place + i]), pa.array([labels.tobytes()], pa.binary()), pa.array([bins], pa.list_(pa.binary()))], ["place", "labels", "bins"])

    def opened(block):
        labels = np.frombuffer(block.labels)
        return block.place, labels, [np.frombuffer(b, np.uint8).reshape(-1, len(labels)) for b in block.bins], None

    blocks = rows.select("label", *names).mapInArrow(packed, "place long, labels binary, bins array<binary>")
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        # Every pass over a small table keeps all cores busy; the blocks, and so the samples, stay the same.
        blocks = blocks.repartition(cores).sortWithinPartitions("place")
    return blocks.rdd.map(opened)


def _tried(seed: int, tree: int, level: int, width: int, n_tried: int) -> np.ndarray:
    """The features tried at each node of a level."""
    if n_tried == width:
        return np.tile(np.arange(width), (2 ** level, 1))
    random = np.random.default_rng([seed, tree, level])
    return np.sort(np.argsort(random.random((2 ** level, width)), axis=1)[:, :n_tried], axis=1)


def _best_splits(sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per node: gain, position of the feature among those tried, bin, and the means left and right of the best split.

    ``sums`` holds rows and labels summed by node, feature and bin.
    """
    left = sums.cumsum(axis=3)[..., :-1]
    total = sums.sum(axis=3, keepdims=True)
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = left[1] ** 2 / left[0] + right[1] ** 2 / right[0]
        gain = parts - total[1] ** 2 / total[0]
        gain = np.where((left[0] > 0) & (right[0] > 0) & (gain > _LEAST_GAIN * parts), gain, 0.0)
        nodes = np.arange(gain.shape[0])
        best = gain.reshape(len(nodes), -1).argmax(axis=1)
        feature, cut = np.divmod(best, gain.shape[2])
        means = [(part[1] / part[0])[nodes, feature, cut] for part in (left, right)]
        return gain[nodes, feature, cut], feature, cut, *means, (total[1] / total[0])[:, 0, 0]


def _grow(blocks: RDD, bounds: Mapping, n_trees: int, seed: int, depth: int, max_bins: int, bootstrap: bool) -> dict:
    """``{(set, tree): Tree}`` of ``n_trees`` trees for every feature set, with one pass over the rows for each level."""
    keys = list(bounds)
    width = [len(bounds[key]) for key in keys]
    n_tried = [-(-w // 3) if bootstrap else w for w in width]
    trees = {(s, t): Tree([], [], [], np.zeros(1), np.zeros(width[s])) for s in range(len(keys)) for t in range(n_trees)}
    live = {x: np.ones(1, dtype=bool) for x in trees}
    n_reducers = min(len(trees), blocks.context.defaultParallelism)
    n_parts = blocks.getNumPartitions()
    for level in range(depth):
        tried = {(s, t): _tried(seed, t, level, width[s], n_tried[s]) for s, t in trees}

        def summed(part, found):
            sums = {(s, t): np.zeros((2, n_tried[s], 2 ** level * max_bins)) for s, t in trees}
            for place, labels, bins, predicted in found:
                for t in range(n_trees):
                    at, drawn = np.arange(len(labels)), None
                    if bootstrap:
                        # Rows that a sample leaves out add nothing.
                        drawn = np.random.default_rng([seed, t, place]).poisson(1.0, len(labels))
                        at = np.flatnonzero(drawn)
                        drawn = drawn[at].astype(float)
                        target = drawn * labels[at]
                    for s in range(len(keys)):
                        if not bootstrap:
                            target = labels if predicted is None else 2 * (labels - predicted[s])
                        node = trees[s, t].leaves(bins[s], trees[s, t].bins, at)
                        first, flat = node * max_bins, bins[s].ravel()
                        for j, total in enumerate(sums[s, t].swapaxes(0, 1)):
                            if n_tried[s] == width[s]:
                                cell = first + (bins[s][j].take(at) if bootstrap else bins[s][j])
                            else:
                                cell = first + flat.take((tried[s, t][:, j] * len(labels)).take(node) + at)
                            total[0] += np.bincount(cell, drawn, minlength=total.shape[1])
                            total[1] += np.bincount(cell, target, minlength=total.shape[1])
            return [(x, (part, total)) for x, total in sums.items()]

        def split(x, parts):
            # In one order, so that rounding doesn't depend on which task ends first.
            total = sum(sums for _, sums in sorted(parts, key=lambda p: p[0]))
            by_node = total.reshape(2, n_tried[x[0]], 2 ** level, max_bins).swapaxes(1, 2)
            return x, _best_splits(np.ascontiguousarray(by_node))

        sums = blocks.mapPartitionsWithIndex(summed)
        if n_parts * n_trees * sum(n_tried) * 2 ** level * max_bins * 16 <= DIRECT_BYTES:
            parts = {x: [] for x in trees}
            for x, part in sums.collect():
                parts[x].append(part)
            found = [split(*x) for x in parts.items()]
        else:
            found = sums.groupByKey(n_reducers).map(lambda x: split(*x)).collect()
        for (s, t), (gain, position, cut, left, right, mean) in found:
            tree, nodes = trees[s, t], np.arange(2 ** level)
            if level == 0:
                tree.values = mean
            splits = live[s, t] & (gain > 0)
            feature = np.where(splits, tried[s, t][nodes, position], 0)
            tree.features.append(feature)
            # No bin lies above 255.
            tree.bins.append(np.where(splits, cut, 255).astype(np.uint8))
            tree.bounds.append(np.array([bounds[keys[s]][f][c] if ok else np.inf for f, c, ok in zip(feature, cut, splits)]))
            np.add.at(tree.gains, feature[splits], gain[splits])
            tree.values = np.where(np.repeat(splits, 2), np.column_stack([left, right]).ravel(), np.repeat(tree.values, 2))
            live[s, t] = np.repeat(splits, 2)
    return {(keys[s], t): tree for (s, t), tree in trees.items()}


def _boosted(blocks: RDD, trees: list[Tree], weight: float) -> RDD:
    """Blocks with the predictions of every feature set moved on by its newest tree."""
    def moved(block):
        place, labels, bins, predicted = block
        steps = [weight * t.values[t.leaves(b, t.bins)] for t, b in zip(trees, bins)]
        if predicted is not None:
            steps = [s + p for s, p in zip(steps, predicted)]
        return place, labels, bins, [s.astype(np.float32) for s in steps]
    return blocks.map(moved)


def fit_ensembles(rows: DataFrame, names: Sequence[str], sets: Mapping[object, Sequence[int]], *, n_trees: int, seed: int, depth: int,
                  max_bins: int, step: float | None = None, normalize: bool = False) -> dict[object, TreeEnsemble]:
    """A forest, or with ``step`` boosted trees, for every feature set over the same training rows.

    ``rows`` holds ``label`` and the columns ``names``; a set lists positions
    in ``names``. With ``normalize`` each row of a set is divided by its sum of
    absolute values. A forest draws its samples by the rows' places, so keep
    these fixed to repeat a fit.
    """
    names = list(names)
    sets = {key: list(columns) for key, columns in sets.items()}
    n_rows = rows.count()
    if not n_rows:
        raise ValueError("there are no training rows to fit trees on")
    sample = rows.select(*names)
    if n_rows > SAMPLE_ROWS:
        sample = sample.sample(False, SAMPLE_ROWS / n_rows, seed)
    sample = sample.toArrow()
    raw = raw_rows(sample.combine_chunks(), names)
    bounds = {key: [_cut(v, max_bins) for v in feature_rows(raw, columns, normalize)] for key, columns in sets.items()}
    shape = {"seed": abs(seed), "depth": depth, "max_bins": max_bins}
    blocks = _blocks(rows, names, sets, normalize, bounds).persist(StorageLevel.MEMORY_AND_DISK)
    before = None
    try:
        if step is None:
            trees = _grow(blocks, bounds, n_trees, bootstrap=True, **shape)
            return {key: TreeEnsemble([trees[key, t] for t in range(n_trees)]) for key in sets}
        models = {key: TreeEnsemble([], []) for key in sets}
        for i in range(n_trees):
            grown = _grow(blocks, bounds, 1, bootstrap=False, **shape)
            if before is not None:
                before.unpersist()
            weight = step if i else 1.0
            for key, model in models.items():
                model.trees.append(grown[key, 0])
                model.weights.append(weight)
            if i + 1 < n_trees:
                before, blocks = blocks, _boosted(blocks, [grown[key, 0] for key in sets], weight).persist(StorageLevel.MEMORY_AND_DISK)
        return models
    finally:
        for kept in (before, blocks):
            if kept is not None:
                kept.unpersist()
