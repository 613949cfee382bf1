"""Model comparisons over a growing number of selected features.

For every k, the k best-ranked slots are taken (the ranking is fitted once
on the training rows), optionally L1-normalised per row, and each chosen
algorithm is fitted on the training rows and scored on the test rows.

The work is shaped for large tables:

* the usable rows are reduced once to ``(key, is_train, label)`` plus the
  raw values of the best-ranked slots, and that compact table is persisted
  and shared by every fit;
* all linear and ridge fits of the sweep come from one moment aggregation;
* the forests of all k grow together, and so do the boosted trees, each
  level in one pass over the training rows; the two run at the same time
  unless the table is large (see ``concurrent_fits``);
* one pass over the test rows scores every fit.
"""

from __future__ import annotations

from collections.abc import Sequence
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.encoding import l1_normalize
from tarmac.operators.metrics import metric_columns
from tarmac.operators.regression import BOOSTING, FOREST, GLR_REG_PARAM, LinearFit, Moments, solve_linear
from tarmac.operators.trees import feature_rows, fit_ensembles, raw_rows
from tarmac.plans.features import FeatureSelection, fit_selection
from tarmac.plans.prepare import PreparedFlights
from tarmac.sizing import persisted

# Algorithm names in report order.
ALGORITHMS = ["LR", "GLR", "RF", "GBR"]
DEFAULT_KS = list(range(1, 15))
# Rows per partition of the compact model table (about 130 bytes a row).
ROWS_PER_PARTITION = 250_000
REPORT_SCHEMA = "n_features int, algorithm string, rmse double, r2 double"


def check_algorithm(name: str) -> str:
    """Upper-cased algorithm name; anything but LR, GLR, RF or GBR is an error."""
    code = str(name).upper()
    if code not in ALGORITHMS:
        raise ValueError(f"unknown algorithm {name!r}; choose one of {', '.join(ALGORITHMS)}")
    return code


@dataclass
class ModelData:
    """Persistable training/test table holding the raw best-ranked slots."""

    prepared: PreparedFlights
    selection: FeatureSelection
    frame: DataFrame
    top: list[int]

    def raw(self, slots: Sequence[int]):
        return [F.col(f"s{s}") for s in slots]

    def features(self, k: int, normalize: bool = True):
        raw = self.raw(self.selection.slots(k))
        return l1_normalize(raw) if normalize else raw

    def train(self) -> DataFrame:
        return self.frame.where(F.col("is_train"))

    def test(self) -> DataFrame:
        return self.frame.where(~F.col("is_train"))

    def rows_with(self, *extra: str) -> DataFrame:
        """Usable rows with the best-ranked slots plus ``extra`` model-table columns.

        Per-group reports predict on these rows and group them in the same
        pass, instead of joining predictions back to the table on the key.
        """
        prepared = self.prepared
        slots = [c.alias(f"s{s}") for s, c in zip(self.top, prepared.layout.slot_columns(self.top))]
        return prepared.usable().select(prepared.key, "is_train", "label", *extra, *slots)


def model_data(prepared: PreparedFlights, max_k: int = 14,
               selection: FeatureSelection | None = None, partitions: int | None = None) -> ModelData:
    """Fit the selection on training rows and build the compact model table.

    ``partitions`` is as in :func:`place_rows`.
    """
    usable = prepared.usable()
    if selection is None:
        selection = fit_selection(usable.where(F.col("is_train")), prepared)
    top = sorted(selection.ranking[:max_k])
    frame = usable.select(prepared.key, "is_train", "label",
                          *[c.alias(f"s{s}") for s, c in zip(top, prepared.layout.slot_columns(top))])
    return ModelData(prepared, selection, place_rows(frame, usable.count(), partitions), top)


def place_rows(frame: DataFrame, n_rows: int, partitions: int | None = None) -> DataFrame:
    """Give every row of the compact model table a place that follows from its values alone.

    Tree fits draw their samples by partition and position, so rows placed by
    where they were read would change the models with the file layout. The
    number of ``partitions`` still matters to them: set it to repeat a fit on
    other data sizes. By default there is one for each ``ROWS_PER_PARTITION``
    rows, and at least two.
    """
    target = partitions or max(2, math.ceil(n_rows / ROWS_PER_PARTITION))
    return frame.repartition(target, *frame.columns).sortWithinPartitions(*frame.columns)


def size_partitions(frame: DataFrame, n_rows: int,
                    rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Give the compact model table about ``rows_per_partition`` rows per partition.

    Model fitting runs many short jobs over this table; tasks far smaller
    than that are dominated by scheduling, while larger tables keep one
    partition for each of these shares. Reducing uses ``coalesce`` (no shuffle).
    """
    target = max(2, math.ceil(n_rows / rows_per_partition))
    current = frame.rdd.getNumPartitions()
    if current > target:
        return frame.coalesce(target)
    if current < target:
        return frame.repartition(target)
    return frame


def _gram_partials(m: int, ks: list[int], normalize: bool, centres: dict | None = None):
    """Per-partition augmented Gram matrices ``[1, x, y]ᵀ[1, x, y]`` for every k.

    With ``centres`` (k to a vector for x and y) products are taken about
    them; without, only the sums ``[1, x, y]`` are returned.

    Runs inside the tasks on Arrow batches with NumPy (a k×k product per
    batch), so each partition returns one small matrix per k whatever its
    row count. Self-contained: it needs nothing but NumPy and pandas.
    """
    def run(batches):
        import numpy as np
        import pandas as pd
        acc = {}
        for pdf in batches:
            y = pdf["label"].to_numpy(dtype=float)
            raw = pdf[[f"r{j}" for j in range(m)]].to_numpy(dtype=float)
            for k in ks:
                x = raw[:, :min(k, m)]
                if normalize:
                    total = np.abs(x).sum(axis=1)
                    total[total == 0] = 1.0
                    x = x / total[:, None]
                z = np.column_stack([np.ones(len(y)), x, y])
                if centres is None:
                    g = z.sum(axis=0)
                else:
                    z[:, 1:] -= centres[k]
                    g = z.T @ z
                acc[k] = g if k not in acc else acc[k] + g
        yield pd.DataFrame({"k": list(acc), "g": [acc[k].ravel().tolist() for k in acc]})
    return run


def linear_fits(data: ModelData, ks: Sequence[int], normalize: bool = True) -> dict:
    """LR and GLR fits for every k from two passes over the training rows: means, then products about them.

    Each task sums augmented Gram matrices of its rows for every k (slots in
    rank order, so the selection for k is the first k columns); a small
    group-by then adds the per-task matrices element by element. The
    solved coefficients are in rank order of the slots.
    """
    ks = [int(k) for k in ks]
    ranked = data.selection.ranking[:max(ks)]
    m = len(ranked)
    rows = data.train().select("label", *[F.col(f"s{s}").alias(f"r{j}") for j, s in enumerate(ranked)])

    def summed(centres: dict | None) -> dict[int, np.ndarray]:
        partials = rows.mapInPandas(_gram_partials(m, ks, normalize, centres), "k int, g array<double>")
        sums = sorted(partials.select("k", F.posexplode("g").alias("pos", "v"))
                      .groupBy("k", "pos").agg(F.sum("v").alias("v")).collect())
        return {k: np.array([r.v for r in sums if r.k == k]) for k in ks}

    totals = summed(None)
    centres = {k: t[1:] / t[0] if len(t) else np.zeros(min(k, m) + 1) for k, t in totals.items()}
    grams = summed(centres)
    fits = {}
    for k in ks:
        kk = min(k, m)
        size = kk + 2
        g = (grams[k] if len(grams[k]) else np.zeros(size * size)).reshape(size, size)
        moments = Moments(g[0, 0], g[0, 1:kk + 1], g[0, kk + 1], g[1:kk + 1, 1:kk + 1],
                          g[1:kk + 1, kk + 1], g[kk + 1, kk + 1], centres[k][:-1], centres[k][-1])
        fits[(k, "LR")] = solve_linear(moments)
        fits[(k, "GLR")] = solve_linear(moments, GLR_REG_PARAM)
    return fits


def fit_trees(data: ModelData, algo: str, ks: Sequence[int], normalize: bool = True) -> dict:
    """Forests or boosted trees for every k, grown together over the training rows."""
    sets = {int(k): [data.top.index(s) for s in data.selection.slots(k)] for k in ks}
    settings = FOREST if algo == "RF" else BOOSTING
    names = [f"s{s}" for s in data.top]
    models = fit_ensembles(data.train().select("label", *names), names, sets, normalize=normalize, **settings)
    return {(k, algo): model for k, model in models.items()}


def score(data: ModelData, fits: dict, normalize: bool = True) -> dict:
    """``(n_test, rmse, r2)`` of every fit, from one pass over the test rows."""
    names = [f"s{s}" for s in data.top]
    ranked = [data.top.index(s) for s in data.selection.ranking[:len(data.top)]]
    columns = [f"p{i}" for i in range(len(fits))]
    # Linear fits have their coefficients in rank order, trees their features in slot order.
    plans = [(ranked[:k], fit.intercept, fit.coefficients) if isinstance(fit, LinearFit) else (sorted(ranked[:k]), None, fit)
             for (k, _), fit in fits.items()]

    def predicted(batches):
        for batch in batches:
            raw, found, vectors = raw_rows(batch, names), [batch.column("label")], {}
            for order, intercept, fit in plans:
                if tuple(order) not in vectors:
                    vectors[tuple(order)] = feature_rows(raw, order, normalize)
                x = vectors[tuple(order)]
                found.append(pa.array(fit.predict(x) if intercept is None else intercept + fit @ x))
            yield pa.RecordBatch.from_arrays(found, ["label", *columns])

    rows = data.test().select("label", *names).mapInArrow(predicted, ", ".join(f"{c} double" for c in ["label", *columns]))
    row = rows.agg(*[m for c in columns for m in metric_columns(F.col("label"), F.col(c), f"_{c}")]).first()
    return {key: (row[f"n_rows_{c}"], row[f"rmse_{c}"], row[f"r2_{c}"]) for key, c in zip(fits, columns)}


def concurrent_fits(data: ModelData, n_fits: int) -> int:
    """How many tree fits to run at once over the compact model table.

    Every tree fit caches its own binned copy of the training rows.
    Enough fits run together to keep about two tasks per core busy, and
    no more: a table with at least twice as many partitions as the
    cluster has cores is fitted one model at a time, so cached copies
    never multiply with the number of fits.
    """
    cores = data.frame.sparkSession.sparkContext.defaultParallelism
    parts = max(1, data.frame.rdd.getNumPartitions())
    return max(1, min(n_fits, math.ceil(2 * cores / parts)))


def sweep(data: ModelData, algorithms: Sequence[str], ks: Sequence[int] = DEFAULT_KS,
          normalize: bool = True, parallelism: int | None = None) -> dict:
    """``{(k, algorithm): (n_test, rmse, r2)}`` for every requested pair."""
    algorithms = [check_algorithm(a) for a in algorithms]
    linear = [a for a in algorithms if a in ("LR", "GLR")]
    trees = [a for a in algorithms if a in ("RF", "GBR")]
    fits = {key: fit for key, fit in linear_fits(data, ks, normalize).items() if key[1] in linear} if linear else {}
    if trees:
        with ThreadPoolExecutor(max_workers=max(1, parallelism or concurrent_fits(data, len(trees)))) as pool:
            for fitted in pool.map(lambda algo: fit_trees(data, algo, ks, normalize), trees):
                fits.update(fitted)
    return score(data, fits, normalize)


def report_frame(spark: SparkSession, results: dict) -> DataFrame:
    """Results as ``(n_features, algorithm, rmse, r2)`` rows in report order."""
    rows = [(k, a, v[1], v[2]) for (k, a), v in results.items()]
    rows.sort(key=lambda r: (r[0], ALGORITHMS.index(r[1])))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def metrics_report(results: DataFrame) -> DataFrame:
    """Order finished results by k, then LR, GLR, RF, GBR; values unchanged."""
    order = F.array_position(F.array(*[F.lit(a) for a in ALGORITHMS]), F.col("algorithm"))
    return results.orderBy(F.col("n_features").asc(), order.asc()).select(
        "n_features", "algorithm", "rmse", "r2")


def compare_models(prepared: PreparedFlights, algorithms: Sequence[str] = ALGORITHMS,
                   ks: Sequence[int] = DEFAULT_KS, normalize: bool = True,
                   parallelism: int | None = None) -> DataFrame:
    """Held-out RMSE and R² of each algorithm for each k on one shared split."""
    algorithms = [check_algorithm(a) for a in algorithms]
    data = model_data(prepared, max(ks))
    spark = data.frame.sparkSession
    with persisted(data.frame):
        results = sweep(data, algorithms, ks, normalize, parallelism)
    return report_frame(spark, results)
