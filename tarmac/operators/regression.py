"""Regression models: closed-form linear and ridge fits, and tree ensembles.

Linear least squares and the Gaussian identity-link model with an L2
penalty both reduce to normal equations over first and second moments. One
distributed aggregation collects the moments of many feature sets at once
(for instance every k of a sweep), the small systems are solved on the
driver, and predictions are plain column expressions. That is one pass over
the training rows for any number of linear fits, where fitting estimator
by estimator would scan the data once per fit.

Forests and boosted trees are grown level by level (see ``trees``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.trees import TreeEnsemble, fit_ensembles, raw_rows

# Ridge penalty of the generalised linear model.
GLR_REG_PARAM = 0.8
# Tree settings: 20 trees or 10 boosting rounds, depth 5, 32 bins, step 0.1.
RF_NUM_TREES = 20
GBT_MAX_ITER = 10
TREE_MAX_DEPTH = 5
TREE_MAX_BINS = 32
GBT_STEP_SIZE = 0.1
# Fixed seeds so tree fits repeat run to run.
RF_SEED = 235498149
GBT_SEED = -131597770

# Relative size below which a singular value of the correlation matrix is treated as zero.
_RANK_TOLERANCE = 1e-10
# Spread, relative to the mean, that rounding alone gives a feature with one value.
_ROUNDING = 16 * np.finfo(float).eps


@dataclass(frozen=True)
class Moments:
    """Counts, sums and cross-products of features and label over some rows.

    Products are taken about ``centre_x`` and ``centre_y``, values close to the
    means, so that features with large means keep their precision.
    """

    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float
    centre_x: np.ndarray | float = 0.0
    centre_y: float = 0.0


@dataclass(frozen=True)
class LinearFit:
    """Intercept and coefficients of a linear predictor."""

    intercept: float
    coefficients: np.ndarray

    def predict(self, features: Sequence[Column]) -> Column:
        """Prediction as a column expression; NULL if any feature is NULL."""
        out = F.lit(float(self.intercept))
        for b, x in zip(self.coefficients, features):
            out = out + F.lit(float(b)) * x
        return out


def collect_moments(df: DataFrame, feature_sets: Mapping[object, Sequence[Column]],
                    label: Column) -> dict[object, Moments]:
    """Moments of every feature set over ``df`` in two aggregations: means, then products about them.

    Each task adds up one small matrix per feature set with NumPy, whatever
    the number of its rows; a group-by adds these matrices.
    """
    keys = list(feature_sets)
    names = [["y", *(f"x{g}_{i}" for i in range(len(feature_sets[key])))] for g, key in enumerate(keys)]
    columns = [label.cast("double").alias("y")]
    columns += [x.cast("double").alias(n) for key, own in zip(keys, names) for x, n in zip(feature_sets[key], own[1:])]
    rows = df.select(*columns)

    def summed(centres: list[np.ndarray] | None) -> list[np.ndarray]:
        """Per set the sums of ``[1, y, x]``, or with ``centres`` those of its products about them."""
        def run(batches):
            totals = [0.0] * len(names)
            for batch in batches:
                for g, own in enumerate(names):
                    z = np.vstack([np.ones(batch.num_rows), raw_rows(batch, own)])
                    if centres is None:
                        totals[g] = totals[g] + z.sum(axis=1)
                    else:
                        z[1:] -= centres[g][:, None]
                        totals[g] = totals[g] + z @ z.T
            yield pa.RecordBatch.from_arrays([pa.array(range(len(names)), pa.int32()), pa.array([np.ravel(t).tolist() for t in totals], pa.list_(pa.float64()))], ["g", "v"])

        cells = rows.mapInArrow(run, "g int, v array<double>").select("g", F.posexplode("v")).groupBy("g", "pos").agg(F.sum("col").alias("v"))
        found = sorted(cells.collect())
        # A task without rows gives a single zero.
        sizes = [len(own) + 1 if centres is None else (len(own) + 1) ** 2 for own in names]
        parts = [np.array([r.v for r in found if r.g == g]) for g in range(len(names))]
        return [part if len(part) == size else np.zeros(size) for part, size in zip(parts, sizes)]

    centres = [t[1:] / max(t[0], 1.0) for t in summed(None)]
    result = {}
    for key, own, centre, g in zip(keys, names, centres, summed(centres)):
        g = g.reshape(len(own) + 1, -1)
        result[key] = Moments(n=float(g[0, 0]), sx=g[0, 2:], sy=float(g[0, 1]), sxx=g[2:, 2:], sxy=g[2:, 1], syy=float(g[1, 1]),
                              centre_x=centre[1:], centre_y=float(centre[0]))
    return result


def _covariances(m: Moments):
    xbar, ybar = m.sx / m.n, m.sy / m.n
    cov = m.sxx / m.n - np.outer(xbar, xbar)
    cxy = m.sxy / m.n - xbar * ybar
    vy = max(m.syy / m.n - ybar * ybar, 0.0)
    return m.centre_x + xbar, m.centre_y + ybar, cov, cxy, vy


def solve_linear(m: Moments, reg_param: float = 0.0) -> LinearFit:
    """Least squares with intercept, optionally with the ridge penalty.

    Plain least squares solves ``C β = c``; with ``reg_param > 0`` it solves
    ``(C + (reg_param / σ_y) diag(C)) β = c``, the Gaussian identity-link
    model with an L2 penalty on standardised features. ``C`` and ``c`` are
    population covariances and the intercept is ``ȳ - x̄·β``. Constant
    features get coefficient 0. A singular plain system yields the
    minimum-norm least-squares solution, whose predictions are those of
    every least-squares solution.
    """
    k = len(m.sx)
    if m.n <= 0:
        return LinearFit(float("nan"), np.full(k, np.nan))
    xbar, ybar, cov, cxy, vy = _covariances(m)
    beta = np.zeros(k)
    var = np.diag(cov) if k else np.zeros(0)
    live = np.sqrt(np.maximum(var, 0.0)) > _ROUNDING * np.abs(xbar)
    if live.any():
        s = np.sqrt(var[live])
        corr = cov[np.ix_(live, live)] / np.outer(s, s)
        rhs = cxy[live] / s
        if reg_param > 0 and vy > 0:
            corr = corr + (reg_param / np.sqrt(vy)) * np.eye(len(s))
            gamma = np.linalg.solve(corr, rhs)
        else:
            gamma = np.linalg.lstsq(corr, rhs, rcond=_RANK_TOLERANCE)[0]
        beta[live] = gamma / s
    return LinearFit(float(ybar - xbar @ beta), beta)


FOREST = {"n_trees": RF_NUM_TREES, "seed": RF_SEED, "depth": TREE_MAX_DEPTH, "max_bins": TREE_MAX_BINS}
BOOSTING = {"n_trees": GBT_MAX_ITER, "seed": GBT_SEED, "depth": TREE_MAX_DEPTH, "max_bins": TREE_MAX_BINS, "step": GBT_STEP_SIZE}


def _fit_trees(train: DataFrame, features: Sequence[Column], label: str, settings: dict) -> TreeEnsemble:
    names = [f"x{i}" for i in range(len(features))]
    rows = train.select(F.col(label).cast("double").alias("label"), *[x.cast("double").alias(n) for x, n in zip(features, names)])
    return fit_ensembles(rows, names, {0: range(len(names))}, **settings)[0]


def random_forest(train: DataFrame, features: Sequence[Column], label: str = "label",
                  seed: int = RF_SEED) -> TreeEnsemble:
    """Fit a 20-tree regression forest (depth 5, 32 bins, variance impurity)."""
    return _fit_trees(train, features, label, FOREST | {"seed": seed})


def boosted_trees(train: DataFrame, features: Sequence[Column], label: str = "label",
                  seed: int = GBT_SEED) -> TreeEnsemble:
    """Fit 10 rounds of gradient-boosted trees (depth 5, step 0.1, squared loss)."""
    return _fit_trees(train, features, label, BOOSTING | {"seed": seed})


def tree_predictions(model: TreeEnsemble, df: DataFrame, features: Sequence[Column],
                     keep: Sequence[str] = ("row_id", "label")) -> DataFrame:
    """Attach ``prediction`` from a fitted tree model."""
    return df.select(*keep, model.prediction([x.cast("double") for x in features]).alias("prediction"))
