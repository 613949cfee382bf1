"""Forests and boosted trees grown together for many feature sets."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.operators.regression import BOOSTING, FOREST
from tarmac.operators.trees import SAMPLE_ROWS, _blocks, fit_ensembles


@pytest.fixture(scope="module")
def rows(spark):
    random = np.random.default_rng(5)
    x = random.integers(0, 12, (400, 3)).astype(float)
    y = np.where(x[:, 1] > 6, 20.0, x[:, 0]) + random.integers(0, 3, 400)
    return spark.createDataFrame([(float(v), *map(float, r)) for v, r in zip(y, x)], "label double, a double, b double, c double").coalesce(2).persist()


def test_first_split_is_the_best_of_all(rows):
    tree = fit_ensembles(rows, "abc", {0: [0, 1, 2]}, **BOOSTING)[0].trees[0]
    table = rows.toPandas()
    y = table["label"]
    errors = {(j, cut + 0.5): sum(((part - part.mean()) ** 2).sum() for part in (y[table[c] <= cut], y[table[c] > cut]))
              for j, c in enumerate("abc") for cut in range(11)}
    assert (tree.features[0][0], tree.bounds[0][0]) == min(errors, key=errors.get)


@pytest.mark.parametrize("settings", [FOREST, BOOSTING])
def test_more_feature_sets_take_no_more_passes_and_change_no_model(spark, rows, settings):
    sets = {1: [1], 2: [0, 1], 3: [0, 1, 2]}
    x = rows.toPandas()[list("abc")].to_numpy().T
    context = spark.sparkContext
    jobs, models = [], []
    for some in (sets, {3: sets[3]}):
        context.setJobGroup(f"trees {len(some)} {settings['seed']}", "")
        models.append(fit_ensembles(rows, "abc", some, **settings))
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"trees {len(some)} {settings['seed']}")))
    context.setJobGroup("", "")
    assert jobs[0] == jobs[1] > 0
    assert np.array_equal(models[0][3].predict(x), models[1][3].predict(x))


@pytest.mark.parametrize("settings", [FOREST, BOOSTING])
def test_a_fit_on_a_sample_for_the_bins_repeats(spark, settings):
    rows = spark.range(0, 2 * SAMPLE_ROWS, 1, 2).selectExpr("cast(id % 977 as double) as label", "cast(id * 7919 % 10007 as double) as a")
    first, second = (fit_ensembles(rows, "a", {0: [0]}, **settings | {"n_trees": 2})[0] for _ in range(2))
    for one, other in zip(first.trees, second.trees):
        assert all(np.array_equal(a, b) for a, b in zip(one.bounds, other.bounds))
        assert np.array_equal(one.values, other.values)


def test_few_partitions_still_keep_all_cores_busy(spark):
    n = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 20_000 * n, 1, 2).selectExpr("cast(id as double) as label", "cast(id % 9 as double) as a")
    blocks = _blocks(rows, ["a"], {0: [0]}, False, {0: [np.arange(8) + 0.5]})
    assert min(blocks.mapPartitions(lambda part: [sum(len(b[1]) for b in part)]).collect()) > 0
    assert sorted(blocks.map(lambda b: b[0]).collect()) == [(part << 32) + i for part in range(2) for i in range(n)]
