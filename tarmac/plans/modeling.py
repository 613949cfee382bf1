"""Single-model jobs: fit at one k, predict, explain, and score new requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import season
from tarmac.functions.codes import category_text
from tarmac.functions.hashing import md5_train_flag
from tarmac.functions.numbers import lenient_int
from tarmac.operators.cleaning import filter_cancelled
from tarmac.operators.encoding import index_column, l1_normalize_plain
from tarmac.operators.metrics import metric_columns
from tarmac.operators.regression import (GLR_REG_PARAM, boosted_trees, collect_moments, random_forest,
                                         solve_linear, tree_predictions)
from tarmac.plans.experiments import ModelData, check_algorithm, model_data
from tarmac.plans.prepare import PreparedFlights, typed_flights
from tarmac.roles import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tarmac.sizing import join_lookup


@dataclass
class FittedModel:
    """A model fitted on the training rows of the selected slots at one k."""

    data: ModelData
    k: int
    algorithm: str
    normalize: bool
    linear: object = None
    trees: object = None

    @property
    def slots(self) -> list[int]:
        return self.data.selection.slots(self.k)

    def predict(self, df: DataFrame, keep=("row_id", "label")) -> DataFrame:
        """Attach ``prediction`` to rows of the compact model table."""
        feats = self.data.features(self.k, self.normalize)
        if self.linear is not None:
            return df.select(*keep, self.linear.predict(feats).alias("prediction"))
        return tree_predictions(self.trees, df, self.tree_features(), keep)

    def tree_features(self) -> list:
        raw = self.data.raw(self.slots)
        return l1_normalize_plain(raw) if self.normalize else raw


def fit_model(data: ModelData, algorithm: str, k: int = 14, normalize: bool = True) -> FittedModel:
    """Fit one algorithm on the training rows of ``data`` at ``k`` slots."""
    algo = check_algorithm(algorithm)
    model = FittedModel(data, k, algo, normalize)
    feats = data.features(k, normalize)
    if algo in ("LR", "GLR"):
        # Sums don't depend on the rows' places, which only a kept table has at no cost.
        rows = data.frame if data.frame.is_cached else data.rows_with()
        m = collect_moments(rows.where(F.col("is_train")), {k: feats}, F.col("label"))[k]
        model.linear = solve_linear(m, GLR_REG_PARAM if algo == "GLR" else 0.0)
    elif algo == "RF":
        model.trees = random_forest(data.train(), feats)
    else:
        model.trees = boosted_trees(data.train(), feats)
    return model


def model_summary(model: FittedModel) -> DataFrame:
    """One row: ``n_features, n_train, n_test, rmse, r2`` of a fitted model."""
    data = model.data
    preds = model.predict(data.frame, keep=("row_id", "label", "is_train"))
    row = preds.agg(
        F.count_if(F.col("is_train")).alias("n_train"),
        *metric_columns(F.when(~F.col("is_train"), F.col("label")), F.col("prediction"))).first()
    spark = data.frame.sparkSession
    return spark.createDataFrame(
        [(model.k, row["n_train"], row["n_rows"], row["rmse"], row["r2"])],
        "n_features int, n_train bigint, n_test bigint, rmse double, r2 double")


def coefficient_frame(spark: SparkSession, prepared: PreparedFlights, slots: list[int],
                      fit, values: list[float] | None = None) -> DataFrame:
    """``(slot, column_name, value, coefficient)`` per slot plus an intercept row."""
    rows = []
    coefs = fit.coefficients if values is None else values
    for s, b in zip(slots, coefs):
        name, value, _ = prepared.layout.describe(s)
        rows.append((s, name, value, float(b)))
    if values is None:
        rows.append((None, "intercept", None, float(fit.intercept)))
    return spark.createDataFrame(rows, "slot int, column_name string, value string, coefficient double")


def importance_frame(spark: SparkSession, prepared: PreparedFlights, slots: list[int], model) -> DataFrame:
    """``(slot, column_name, value, importance)`` from a fitted forest."""
    imp = model.featureImportances.toArray()
    rows = [(s, *prepared.layout.describe(s)[:2], float(v)) for s, v in zip(slots, imp)]
    return spark.createDataFrame(rows, "slot int, column_name string, value string, importance double")


def boosting_curve(model: FittedModel) -> DataFrame:
    """Training and test RMSE after each boosting round, from one pass over the rows."""
    data = model.data
    feats = model.tree_features()
    rounds = range(1, model.trees.getNumTrees + 1)
    errors = data.frame.select("is_train", "label", model.trees.staged_predictions(feats).alias("p")).groupBy("is_train").agg(
        *[F.sqrt(F.avg((F.col("label") - F.col("p")[m - 1]) ** 2)).alias(f"rmse{m}") for m in rounds]).collect()
    rmse = {r.is_train: r for r in errors}
    rows = [(m, *(rmse[side][f"rmse{m}"] if side in rmse else None for side in (True, False))) for m in rounds]
    return data.frame.sparkSession.createDataFrame(rows, "rounds int, train_rmse double, test_rmse double")


def mean_baseline(usable: DataFrame) -> DataFrame:
    """Score the constant prediction of the training mean on the test rows.

    ``usable`` holds ``is_train`` and ``label``; the rows do not depend on k.
    """
    mean = usable.where(F.col("is_train")).agg(F.avg("label")).first()[0]
    pred = F.lit(mean).cast("double")
    row = usable.where(~F.col("is_train")).agg(*metric_columns(F.col("label"), pred)).first()
    return usable.sparkSession.createDataFrame(
        [(mean, row["n_rows"], row["rmse"], row["r2"])],
        "train_mean double, n_test bigint, rmse double, r2 double")


def dep_delay_line(ontime: DataFrame) -> tuple[float | None, float | None, DataFrame]:
    """Least-squares line ``ArrDelay = a + b * DepDelay`` on the training split.

    Uses every non-cancelled record with both delays readable; the split
    follows the md5 rule on ``row_id``. Returns slope, intercept and the
    split rows ``(is_train, dep, arr)``.
    """
    rows = (filter_cancelled(ontime)
            .select(md5_train_flag(F.col("row_id")).alias("is_train"),
                    lenient_int("DepDelay").cast("double").alias("dep"),
                    lenient_int("ArrDelay").cast("double").alias("arr"))
            .where(F.col("dep").isNotNull() & F.col("arr").isNotNull()))
    fit = rows.where(F.col("is_train")).agg(F.regr_slope("arr", "dep").alias("b"),
                                            F.regr_intercept("arr", "dep").alias("a")).first()
    return fit["b"], fit["a"], rows


def dep_delay_baseline(ontime: DataFrame) -> DataFrame:
    """Slope, intercept and held-out RMSE and R² of the departure-delay line."""
    slope, intercept, rows = dep_delay_line(ontime)
    pred = F.lit(intercept).cast("double") + F.lit(slope).cast("double") * F.col("dep")
    row = rows.where(~F.col("is_train")).agg(*metric_columns(F.col("arr"), pred)).first()
    return rows.sparkSession.createDataFrame(
        [(row["n_rows"], slope, intercept, row["rmse"], row["r2"])],
        "n_test bigint, slope double, intercept double, rmse double, r2 double")


def scoring_model(model: FittedModel):
    """The saveable scoring form of a fitted linear model."""
    from tarmac.plans.scoring import ScoringModel
    if model.linear is None:
        raise ValueError("only linear models are kept as scoring models")
    return ScoringModel(model.data.prepared.vocab, model.slots, model.linear, model.normalize)


def request_categories(requests: DataFrame) -> DataFrame:
    """``(column_name, value, n_requests)`` of the six categoricals of scoring requests.

    Values are read as the model reads them: raw text with NULL as ``'NA'``,
    and Season from the request's month. One hash aggregate with map-side
    partial counts; its result has one row per distinct value.
    """
    month = lenient_int("Month")
    values = requests.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (season(month) if c == "Season" else category_text(c)).alias("value"))
        for c in CATEGORICAL_FEATURES])).alias("v")).select("v.*")
    return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_requests"))


def unseen_categories(requests: DataFrame, prepared: PreparedFlights) -> DataFrame:
    """Category values of requests absent from the fitted vocabularies, with counts."""
    spark = requests.sparkSession
    vocab = prepared.vocab.to_frame(spark).select("column_name", "value")
    size = sum(len(prepared.vocab.values[c]) for c in prepared.vocab.columns)
    return join_lookup(request_categories(requests), vocab, on=["column_name", "value"],
                       how="left_anti", lookup_rows=size)


def vocabulary_drift(requests: DataFrame, prepared: PreparedFlights) -> DataFrame:
    """Share of every category value among historical flights and among requests.

    One row per ``(column_name, value)`` seen on either side: the fitted
    vocabulary's count and share of kept flights, the requests' count and
    share, and the change in share. Values missing on one side count 0
    there; ``in_vocabulary`` is false for values the model has never seen.
    Both inputs are per-value aggregates, so the full outer join only moves
    distinct values, never records.
    """
    spark = requests.sparkSession
    vocab = prepared.vocab
    history = vocab.to_frame(spark).select("column_name", "value", F.col("n_rows").alias("n_history"))
    totals = spark.createDataFrame([(c, int(sum(vocab.counts[c]))) for c in vocab.columns],
                                   "column_name string, history_total bigint")
    asked = request_categories(requests)
    asked_totals = asked.groupBy("column_name").agg(F.sum("n_requests").alias("request_total"))
    both = (history.join(asked, on=["column_name", "value"], how="full")
            .join(F.broadcast(totals), on="column_name", how="left")
            .join(F.broadcast(asked_totals), on="column_name", how="left"))
    n_hist = F.coalesce(F.col("n_history"), F.lit(0)).cast("bigint")
    n_req = F.coalesce(F.col("n_requests"), F.lit(0)).cast("bigint")
    share_hist = F.coalesce(F.try_divide(n_hist, F.col("history_total")), F.lit(0.0))
    share_req = F.coalesce(F.try_divide(n_req, F.col("request_total")), F.lit(0.0))
    return both.select(
        "column_name", "value", n_hist.alias("n_history"), share_hist.alias("share_history"),
        n_req.alias("n_requests"), share_req.alias("share_requests"),
        (share_req - share_hist).alias("share_change"),
        F.col("n_history").isNotNull().alias("in_vocabulary"))
