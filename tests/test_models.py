"""Linear fits against MLlib and NumPy, tree-model laws, sweep consistency."""

from __future__ import annotations

import dataclasses
import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import functions as F

from tarmac.operators.regression import GLR_REG_PARAM, collect_moments, solve_linear
from tarmac.plans import experiments, modeling
from tarmac.plans.prepare import prepare_flights
from tarmac.sources.tables import FlightTables


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(2000):
        a, b, c = rng.gauss(0, 1), rng.uniform(-2, 2), rng.gauss(3, 2)
        rows.append((a, b, c, 1.5 * a - 0.7 * b + 0.2 * c + 4 + rng.gauss(0, 0.5)))
    return spark.createDataFrame(rows, "a double, b double, c double, y double")


def _mllib_coefficients(df, estimator):
    data = df.select(F.col("y").alias("label"),
                     array_to_vector(F.array("a", "b", "c")).alias("features"))
    model = estimator.fit(data)
    return model.intercept, model.coefficients.toArray()


def test_least_squares_matches_mllib_and_numpy(table):
    cols = [F.col("a"), F.col("b"), F.col("c")]
    fit = solve_linear(collect_moments(table, {0: cols}, F.col("y"))[0])
    b0, beta = _mllib_coefficients(table, LinearRegression(maxIter=10, elasticNetParam=0.8, regParam=0.0))
    assert abs(fit.intercept - b0) < 1e-8 and np.allclose(fit.coefficients, beta, atol=1e-8)
    x = np.array(table.select("a", "b", "c").collect())
    y = np.array([r.y for r in table.select("y").collect()])
    ref = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)[0]
    assert np.allclose([fit.intercept, *fit.coefficients], ref, atol=1e-8)


def test_ridge_matches_mllib_glm(table):
    cols = [F.col("a"), F.col("b"), F.col("c")]
    fit = solve_linear(collect_moments(table, {0: cols}, F.col("y"))[0], GLR_REG_PARAM)
    b0, beta = _mllib_coefficients(
        table, GeneralizedLinearRegression(family="gaussian", link="identity", maxIter=10,
                                           regParam=GLR_REG_PARAM))
    assert abs(fit.intercept - b0) < 1e-6 and np.allclose(fit.coefficients, beta, atol=1e-6)


def test_singular_system_still_fits_least_squares(spark):
    # Two features that always sum to one are collinear with the intercept.
    rows = [(float(i % 3) / 2, 1 - float(i % 3) / 2, float(i % 3) * 2 + 1) for i in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    fit = solve_linear(collect_moments(df, {0: [F.col("a"), F.col("b")]}, F.col("y"))[0])
    pred = fit.intercept + fit.coefficients[0] * 0.5 + fit.coefficients[1] * 0.5
    assert abs(pred - 3.0) < 1e-9


@pytest.fixture(scope="module")
def flights(spark, small_dir):
    prepared = prepare_flights(FlightTables(spark, small_dir).ontime())
    data = experiments.model_data(prepared, 14)
    data.frame.persist()
    yield data
    data.frame.unpersist()


def test_sweep_equals_refitting_each_k(flights):
    results = experiments.sweep(flights, ["LR", "GLR"], [1, 5, 14])
    for k in (1, 5, 14):
        for algo in ("LR", "GLR"):
            one = modeling.model_summary(modeling.fit_model(flights, algo, k)).first()
            assert one.n_test == results[(k, algo)][0]
            assert abs(one.rmse - results[(k, algo)][1]) < 1e-9


def test_metric_laws_and_unknown_algorithm(flights):
    results = experiments.sweep(flights, ["LR", "GLR"], [1, 14])
    test = flights.test()
    var = test.agg(F.var_pop("label")).first()[0]
    for (_, _), (_, rmse, r2) in results.items():
        assert rmse >= 0 and abs(r2 - (1 - rmse ** 2 / var)) < 1e-9
    with pytest.raises(ValueError):
        experiments.check_algorithm("svm")
    assert experiments.check_algorithm("glr") == "GLR"


def test_trees_beat_the_mean_and_stay_in_range(flights):
    base = modeling.mean_baseline(flights.prepared.usable()).first().rmse
    lo, hi = flights.train().agg(F.min("label"), F.max("label")).first()
    for algo in ("RF", "GBR"):
        model = modeling.fit_model(flights, algo, 14)
        assert modeling.model_summary(model).first().rmse < base
        if algo == "RF":
            preds = model.predict(flights.test()).agg(F.min("prediction"), F.max("prediction")).first()
            assert lo <= preds[0] and preds[1] <= hi
            imp = model.trees.featureImportances.toArray()
            assert (imp >= 0).all() and abs(imp.sum() - 1) < 1e-9
            assert model.trees.getNumTrees == 20


def test_boosting_curve(flights):
    model = modeling.fit_model(flights, "GBR", 14)
    curve = modeling.boosting_curve(model).orderBy("rounds").collect()
    assert [r.rounds for r in curve] == list(range(1, 11))
    train = [r.train_rmse for r in curve]
    assert all(b <= a + 1e-9 for a, b in zip(train, train[1:]))
    assert abs(curve[-1].test_rmse - modeling.model_summary(model).first().rmse) < 1e-9


def test_concurrent_fits_follow_partitions(spark, small_dir):
    from tarmac.plans.experiments import concurrent_fits, model_data
    prepared = prepare_flights(FlightTables(spark, small_dir).ontime())
    data = model_data(prepared, 3)
    cores = spark.sparkContext.defaultParallelism
    parts = data.frame.rdd.getNumPartitions()
    assert concurrent_fits(data, 28) == min(28, -(-2 * cores // parts))
    assert concurrent_fits(data, 1) == 1
    wide = dataclasses.replace(data, frame=data.frame.repartition(4 * cores))
    assert concurrent_fits(wide, 28) == 1


def test_features_with_large_means_keep_their_coefficients(spark):
    # Seconds since 1970 vary little for their size, but they are no constant.
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=500), 1.2e9 + rng.uniform(0, 800, 500), np.full(500, 0.1)])
    y = 2 * x[:, 0] + 0.05 * (x[:, 1] - 1.2e9) + rng.normal(size=500)
    df = spark.createDataFrame([(*map(float, row), float(v)) for row, v in zip(x, y)], "a double, b double, c double, y double")
    fit = solve_linear(collect_moments(df, {0: [F.col("a"), F.col("b"), F.col("c")]}, F.col("y"))[0])
    centred = np.column_stack([x[:, 0] - x[:, 0].mean(), x[:, 1] - x[:, 1].mean()])
    assert np.allclose(fit.coefficients, [*np.linalg.lstsq(centred, y - y.mean(), rcond=None)[0], 0.0], rtol=1e-6)


def test_holdout_metrics_are_taken_while_records_are_cached(spark, tmp_path):
    from tarmac import jobs
    from tarmac.roles import ONTIME_COLUMNS
    fixed = {"Year": "2007", "Cancelled": "0"}
    rows = spark.range(300).select(F.col("id").alias("row_id"), *[
        F.lit(fixed[c]).alias(c) if c in fixed else ((F.col("id") * (i + 3)) % 12 + 1).cast("string").alias(c) for i, c in enumerate(ONTIME_COLUMNS)])
    rows.write.parquet(f"{tmp_path}/ontime.parquet")
    predicted = jobs.predict_holdout(spark, str(tmp_path))
    for metric, job in (("r2", jobs.holdout_r2), ("rmse", jobs.holdout_rmse)):
        found = job(spark, str(tmp_path))
        assert found.inputFiles() == []
        expected = experiments.metric_columns(F.col("label"), F.col("prediction"))
        assert found.first()[metric] == pytest.approx(predicted.agg(*expected).first()[metric])
