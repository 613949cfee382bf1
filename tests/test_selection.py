"""ANOVA scoring against MLlib's own F-test, variance threshold, nesting."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.encoding import SlotLayout, Vocabulary
from tarmac.operators.selection import anova_f_scores, rank_slots, slot_variances, top_k
from tarmac.plans.features import fit_selection
from tarmac.plans.prepare import prepare_flights
from tarmac.sources.tables import FlightTables


def test_scores_match_mllib_on_flights(spark, small_dir):
    prepared = prepare_flights(FlightTables(spark, small_dir).ontime())
    train = prepared.usable().where(F.col("is_train"))
    ours = {r.slot: (r.f_value, r.p_value) for r in fit_selection(train, prepared).scores.collect()}
    vec = train.select("label", array_to_vector(prepared.layout.dense_vector()).alias("features"))
    # MLlib's own ANOVA F-test, called through the JVM (PySpark has no wrapper).
    jdf = spark._jvm.org.apache.spark.ml.stat.ANOVATest.test(vec._jdf, "features", "label", True)
    res = DataFrame(jdf, spark).collect()
    assert len(res) == prepared.layout.width == len(ours)
    for r in res:
        f, p = ours[r.featureIndex]
        if np.isnan(r.fValue):
            assert f is None
        elif np.isinf(r.fValue):
            assert f == float("inf") and p == 0.0
        else:
            assert abs(f - r.fValue) <= 1e-8 * max(1.0, abs(r.fValue))
            assert abs(p - r.pValue) <= 1e-9


def test_ranking_ties_go_to_lower_slot(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(3000):
        y = rng.randint(-3, 3)
        noise = rng.gauss(0, 1)
        rows.append((float(y), 5.0, rng.gauss(0, 1), y + noise, y + 0.1 * noise))
    df = spark.createDataFrame(rows, "label double, a double, b double, c double, d double")
    vocab = Vocabulary((), {}, {})
    layout = SlotLayout.build(["a", "b", "c", "d"], vocab)
    ranking = rank_slots(anova_f_scores(df, layout))
    assert ranking == [2, 3, 1, 0]
    assert top_k(ranking, 2) == [2, 3]
    assert top_k(ranking, 9) == [0, 1, 2, 3]


def test_variance_threshold_is_strict(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0), (2.0, 2.5, 1.0)], "a double, b double, c double")
    layout = SlotLayout.build(["a", "b", "c"], Vocabulary((), {}, {}))
    v = {r.slot: r.variance for r in slot_variances(df, layout).collect()}
    assert v[0] == 2.0 and [s for s in v if v[s] > 2.0] == [1]


def test_selections_nest(spark, small_dir):
    prepared = prepare_flights(FlightTables(spark, small_dir).ontime())
    sel = fit_selection(prepared.usable().where(F.col("is_train")), prepared)
    for k in range(1, 14):
        assert set(sel.slots(k)) <= set(sel.slots(k + 1))
        assert len(sel.slots(k)) == k


def test_selection_stability_counts_seeds(spark, odd_dir):
    from tarmac.plans.features import selection_stability
    prepared = prepare_flights(FlightTables(spark, odd_dir).ontime())
    seeds = (42, 7, 42)
    rows = selection_stability(prepared, seeds=seeds, k=5).collect()
    default = fit_selection(prepared.usable().where(F.col("is_train")), prepared).ranking[:5]
    other = fit_selection(prepared.usable(seed=7).where(F.col("is_train")), prepared).ranking[:5]
    # Rank under the first seed is the default selection's rank.
    assert {r.slot: r.default_rank for r in rows if r.default_rank} == \
        {s: i + 1 for i, s in enumerate(default)}
    # Brute force: how many of the three splits pick each slot, and its rank range.
    for r in rows:
        picks = [lst.index(r.slot) + 1 for lst in (default, other, default) if r.slot in lst]
        assert r.n_seeds == len(picks) and r.share_seeds == len(picks) / 3
        assert (r.best_rank, r.worst_rank) == (min(picks), max(picks))
        assert r.column_name == prepared.layout.describe(r.slot)[0]
    assert {r.slot for r in rows} == set(default) | set(other)
    with pytest.raises(ValueError):
        selection_stability(prepared, seeds=seeds, k=0)
