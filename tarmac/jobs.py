"""Ready-to-run jobs over a data folder.

Every job takes a ``SparkSession`` and the folder holding the Parquet
tables (``ontime``, ``ontime_lines``, ``schedules``, ``airports``,
``carriers``), reads whole tables, and returns a DataFrame. Jobs that fit
models or vocabularies collect only those small fitted objects and their
metrics to the driver.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import epoch_seconds, iso_date, season
from tarmac.functions.hashing import md5_train_flag, seeded_uniform
from tarmac.functions.numbers import lenient_int
from tarmac.operators import cleaning, corrections
from tarmac.operators.encoding import count_categories, index_column, l1_normalize_array, one_hot_rows
from tarmac.operators.metrics import holdout_metrics
from tarmac.operators.selection import slot_variances, top_k
from tarmac.plans import backtest, experiments, features, history, modeling, penalties, reports, timing
from tarmac.plans.features import fit_selection
from tarmac.plans.prepare import assembled_rows, model_table_columns, prepare_flights, typed_flights, usable_rows
from tarmac.plans.scoring import refresh_model
from tarmac.roles import CATEGORICAL_FEATURES, LABEL, ONTIME_COLUMNS, RAW_NUMERIC_COLUMNS
from tarmac.sizing import persisted, scratch_path
from tarmac.sources import lines as received
from tarmac.sources.tables import FlightTables


def _tables(spark: SparkSession, root: str) -> FlightTables:
    return FlightTables(spark, root)


def _typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of flights not cancelled, for jobs that need no category codes."""
    return typed_flights(cleaning.filter_cancelled(_tables(spark, root).ontime()))


# ---------------------------------------------------------------- cleaning

def cast_integers(spark: SparkSession, root: str) -> DataFrame:
    """The eight raw numeric fields and the label read leniently as integers."""
    cols = [*RAW_NUMERIC_COLUMNS, LABEL]
    return cleaning.cast_integers(_tables(spark, root).ontime().select("row_id", *cols), cols)


def filter_cancelled(spark: SparkSession, root: str) -> DataFrame:
    """Records whose cancellation flag reads as 0, all columns unchanged."""
    return cleaning.filter_cancelled(_tables(spark, root).ontime())


def drop_leakage_columns(spark: SparkSession, root: str) -> DataFrame:
    """Records without the ten columns unknown at departure."""
    return cleaning.drop_leakage_columns(_tables(spark, root).ontime())


def drop_excluded_columns(spark: SparkSession, root: str) -> DataFrame:
    """Records without leakage columns and without the six excluded columns."""
    return cleaning.drop_excluded_columns(cleaning.drop_leakage_columns(_tables(spark, root).ontime()))


def season_from_month(spark: SparkSession, root: str) -> DataFrame:
    """Raw month text and the season named from it."""
    df = _tables(spark, root).ontime()
    return df.select("row_id", "Month", season(lenient_int("Month")).alias("Season"))


def iso_date_text(spark: SparkSession, root: str) -> DataFrame:
    """Each record's date parts as ``YYYY-MM-DD`` text."""
    df = _tables(spark, root).ontime()
    return df.select("row_id", iso_date(lenient_int("Year"), lenient_int("Month"),
                                        lenient_int("DayofMonth")).alias("flight_date"))


def date_to_epoch(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Seconds since the epoch at midnight of each record's date in ``zone``."""
    df = _tables(spark, root).ontime()
    return df.select("row_id", epoch_seconds(lenient_int("Year"), lenient_int("Month"),
                                             lenient_int("DayofMonth"), zone).alias("TimeAsEpoch"))


def invalid_dates(spark: SparkSession, root: str) -> DataFrame:
    """Records whose date is missing, unparsable or not a real day."""
    return cleaning.invalid_dates(_tables(spark, root).ontime())


def ontime_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw column: NULLs, 'NA' markers, padded values, unreadable numbers."""
    return cleaning.quality_report(_tables(spark, root).ontime())


def dedupe_ontime(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct record content with its smallest row_id and count."""
    return cleaning.dedupe_records(_tables(spark, root).ontime())


def conflicting_flight_records(spark: SparkSession, root: str) -> DataFrame:
    """Flights recorded more than once with differing figures."""
    return corrections.conflicting_records(_tables(spark, root).ontime())


def usable_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many records survive each cleaning rule, and the train/test split."""
    df = _tables(spark, root).ontime()
    kept = F.coalesce(cleaning.not_cancelled(), F.lit(False))
    present = epoch_seconds(lenient_int("Year"), lenient_int("Month"), lenient_int("DayofMonth")).isNotNull()
    for c in [*RAW_NUMERIC_COLUMNS, LABEL]:
        present = present & lenient_int(c).isNotNull()
    flags = df.select(kept.alias("kept"), present.alias("present"),
                      lenient_int(LABEL).isNull().alias("no_label"),
                      lenient_int("Distance").isNull().alias("no_distance"),
                      md5_train_flag(F.col("row_id")).alias("is_train"))
    usable = F.col("kept") & F.col("present")
    return flags.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("kept")).alias("cancelled"),
        F.count_if(F.col("kept") & F.col("no_label")).alias("no_label"),
        F.count_if(F.col("kept") & F.col("no_distance")).alias("no_distance"),
        F.count_if(usable).alias("usable"),
        F.count_if(usable & F.col("is_train")).alias("train"),
        F.count_if(usable & ~F.col("is_train")).alias("test"))


# ---------------------------------------------------------------- reports

def delay_by_origin_airport(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay statistics per origin airport with its listed name."""
    t = _tables(spark, root)
    return reports.delay_by_origin(t.ontime(), t.airports())


def delay_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Flights, cancellations and arrival delay per carrier with its name."""
    t = _tables(spark, root)
    return reports.delay_by_carrier(t.ontime(), t.carriers())


def route_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean departure and arrival delay per route."""
    return reports.route_delays(_tables(spark, root).ontime())


def monthly_cancellation_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of cancelled flights per calendar month."""
    return reports.monthly_cancellations(_tables(spark, root).ontime())


def unknown_code_report(spark: SparkSession, root: str) -> DataFrame:
    """Airport and carrier codes used by flights but missing from the lists."""
    t = _tables(spark, root)
    return reports.unknown_codes(t.ontime(), t.airports(), t.carriers())


def recent_delay_features(spark: SparkSession, root: str) -> DataFrame:
    """How late each flight's origin and carrier ran over the 28 days before."""
    return history.recent_delay_features(_tables(spark, root).ontime())


def delay_by_departure_hour(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay statistics per scheduled departure hour."""
    return reports.delay_by_departure_hour(_tables(spark, root).ontime())


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate arrival-delay percentiles per carrier."""
    return reports.delay_quantiles(_tables(spark, root).ontime())


def approx_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct destinations served from each origin."""
    return reports.distinct_destinations(_tables(spark, root).ontime())


def approx_top_airports(spark: SparkSession, root: str) -> DataFrame:
    """Origins holding at least 1% of all records."""
    return reports.busiest_origins(_tables(spark, root).ontime())


# ---------------------------------------------------------------- encoding

def prepare_flights_table(spark: SparkSession, root: str) -> DataFrame:
    """The coded model table of all non-cancelled records."""
    return model_table_columns(prepare_flights(_tables(spark, root).ontime()))


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Values, counts and codes of the six categoricals over kept records."""
    typed = typed_flights(cleaning.filter_cancelled(_tables(spark, root).ontime()))
    return count_categories(typed, CATEGORICAL_FEATURES)


def index_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each kept record's six category codes."""
    prepared = prepare_flights(_tables(spark, root).ontime())
    return prepared.table.select("row_id", *[index_column(c) for c in CATEGORICAL_FEATURES])


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Per kept record and categorical: block width and the slot set to 1."""
    prepared = prepare_flights(_tables(spark, root).ontime())
    return one_hot_rows(prepared.table, prepared.vocab)


def feature_slot_map(spark: SparkSession, root: str) -> DataFrame:
    """What every slot of the full feature vector stands for."""
    prepared = prepare_flights(_tables(spark, root).ontime())
    return prepared.layout.to_frame(spark)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Full-width feature vector of every record with all numerics present."""
    prepared = prepare_flights(_tables(spark, root).ontime())
    return prepared.assembled().select("row_id", "label", prepared.layout.dense_vector().alias("features"))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible training/test side of every assembled record."""
    return assembled_rows(_typed(spark, root)).select("row_id", md5_train_flag(F.col("row_id")).alias("is_train"))


def label_classes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct arrival-delay values of the training rows and their counts."""
    train = usable_rows(_typed(spark, root)).where(F.col("is_train"))
    return train.groupBy(F.col(LABEL).alias("arr_delay")).agg(F.count(F.lit(1)).alias("n_rows"))


def split_balance(spark: SparkSession, root: str) -> DataFrame:
    """Training and test counts per season and carrier."""
    usable = usable_rows(_typed(spark, root))
    return (usable.groupBy("Season", "UniqueCarrier")
            .agg(F.count_if(F.col("is_train")).alias("n_train"),
                 F.count_if(~F.col("is_train")).alias("n_test"))
            .withColumn("train_share", F.col("n_train") / (F.col("n_train") + F.col("n_test"))))


def sample_by_season(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible ~1% sample of assembled records, decided per row_id."""
    rows = assembled_rows(_typed(spark, root))
    return (rows.where(seeded_uniform(F.col("row_id"), seed) < fraction)
            .select("row_id", "Season", "label"))


# ---------------------------------------------------------------- selection

def anova_f_scores(spark: SparkSession, root: str) -> DataFrame:
    """F statistic and p-value of every slot against arrival delay (training rows)."""
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        return fit_selection(prepared.usable().where(F.col("is_train")), prepared).scores


def selection_stability(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """How often each slot makes the ANOVA top k across five split seeds."""
    from tarmac.plans.features import selection_stability as stability
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        return stability(prepared, k=k)


def label_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each numeric feature with arrival delay (training rows)."""
    from tarmac.operators.selection import label_correlations as correlations
    from tarmac.roles import NUMERIC_FEATURES
    train = usable_rows(_typed(spark, root)).where(F.col("is_train"))
    return correlations(train, NUMERIC_FEATURES)


def anova_select_top_k(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """The k slots with the smallest p-values, by rank."""
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        sel = fit_selection(prepared.usable().where(F.col("is_train")), prepared)
    top_k(sel.ranking, k)
    rows = [(i + 1, s) for i, s in enumerate(sel.ranking[:k])]
    return spark.createDataFrame(rows, "rank int, slot int")


def selected_slots_by_k(spark: SparkSession, root: str, max_k: int = 14) -> DataFrame:
    """The slots kept for every k from 1 to ``max_k``."""
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        sel = fit_selection(prepared.usable().where(F.col("is_train")), prepared)
    rows = [(k, s) for k in range(1, max_k + 1) for s in sel.slots(k)]
    return spark.createDataFrame(rows, "n_features int, slot int")


def univariate_filter(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """Raw values of the k best slots by an F-test over all usable rows."""
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        usable = prepared.usable()
        slots = fit_selection(usable, prepared).slots(k)
    return usable.select("row_id", "label", F.array(*prepared.layout.slot_columns(slots)).alias("selected"))


def l1_normalize(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """Per-row L1 normalisation of the univariate filter's selected values."""
    filtered = univariate_filter(spark, root, k)
    return filtered.select("row_id", l1_normalize_array(F.col("selected")).alias("normalized"))


def variance_threshold(spark: SparkSession, root: str, threshold: float = 2.0) -> DataFrame:
    """Slots whose sample variance over assembled records exceeds ``threshold``."""
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        rows = prepared.assembled()
        variances = slot_variances(rows, prepared.layout)
        keep = sorted(r.slot for r in variances.where(F.col("variance") > threshold).collect())
    return rows.select("row_id", F.array(*prepared.layout.slot_columns(keep)).cast("array<double>")
                       .alias("selected"))


def feature_vectors(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """Selected, L1-normalised features of every usable row, with its side."""
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        selection = fit_selection(prepared.usable().where(F.col("is_train")), prepared)
    return features.feature_vectors(prepared, selection, k)


# ---------------------------------------------------------------- models

def _model_job(spark: SparkSession, root: str, algorithm: str, k: int, normalize: bool = True):
    """Prepare, select and fit one model; the typed records are cached meanwhile."""
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        data = experiments.model_data(prepared, k)
        return data, modeling.fit_model(data, algorithm, k, normalize)


def _summary_job(spark: SparkSession, root: str, algorithm: str, k: int) -> DataFrame:
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        data = experiments.model_data(prepared, k)
        if algorithm in ("LR", "GLR"):
            # Sums need no fixed places, so the rows are read where they are kept.
            data = replace(data, frame=data.rows_with())
            return modeling.model_summary(modeling.fit_model(data, algorithm, k))
        with persisted(data.frame):
            return modeling.model_summary(modeling.fit_model(data, algorithm, k))


def linear_regression(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """Least squares on the selected, normalised features; held-out metrics."""
    return _summary_job(spark, root, "LR", k)


def generalized_linear_regression(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """Ridge (Gaussian, identity link, L2 0.8) regression; held-out metrics."""
    return _summary_job(spark, root, "GLR", k)


def random_forest_regression(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """20-tree forest on the selected features; held-out metrics."""
    return _summary_job(spark, root, "RF", k)


def gradient_boosted_regression(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """Ten rounds of boosted trees on the selected features; held-out metrics."""
    return _summary_job(spark, root, "GBR", k)


def predict_holdout(spark: SparkSession, root: str, algorithm: str = "GLR", k: int = 14) -> DataFrame:
    """Each held-out flight's label and predicted arrival delay."""
    data, model = _model_job(spark, root, algorithm, k)
    return model.predict(data.rows_with().where(~F.col("is_train")))


def _holdout_metric(spark: SparkSession, root: str, algorithm: str, k: int, metric: str) -> DataFrame:
    """``n_rows`` and one metric of held-out predictions, taken while the typed records are cached."""
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        data = experiments.model_data(prepared, k)
        preds = modeling.fit_model(data, algorithm, k).predict(data.rows_with().where(~F.col("is_train")))
        row = holdout_metrics(preds).select("n_rows", metric).first()
    return spark.createDataFrame([tuple(row)], f"n_rows bigint, {metric} double")


def holdout_rmse(spark: SparkSession, root: str, algorithm: str = "GLR", k: int = 14) -> DataFrame:
    """RMSE of held-out predictions."""
    return _holdout_metric(spark, root, algorithm, k, "rmse")


def holdout_r2(spark: SparkSession, root: str, algorithm: str = "GLR", k: int = 14) -> DataFrame:
    """R² of held-out predictions about the held-out mean."""
    return _holdout_metric(spark, root, algorithm, k, "r2")


def mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Held-out score of always predicting the training mean."""
    return modeling.mean_baseline(usable_rows(_typed(spark, root)))


def dep_delay_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Held-out score of the least-squares line on departure delay alone."""
    return modeling.dep_delay_baseline(_tables(spark, root).ontime())


def linear_coefficients(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """Least-squares coefficients of the selected slots, unnormalised."""
    data, model = _model_job(spark, root, "LR", k, normalize=False)
    return modeling.coefficient_frame(spark, data.prepared, model.slots, model.linear)


def ridge_coefficients(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """Ridge coefficients of the selected, normalised slots, and the intercept."""
    data, model = _model_job(spark, root, "GLR", k)
    return modeling.coefficient_frame(spark, data.prepared, model.slots, model.linear)


def forest_feature_importance(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """Share of the forest's variance reduction owed to each selected slot."""
    data, model = _model_job(spark, root, "RF", k)
    return modeling.importance_frame(spark, data.prepared, model.slots, model.trees)


def boosting_rounds_curve(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """Training and held-out RMSE after each boosting round."""
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        data = experiments.model_data(prepared, k)
        with persisted(data.frame):
            return modeling.boosting_curve(modeling.fit_model(data, "GBR", k))


def _ridge_predictions(spark: SparkSession, root: str, extra: tuple[str, ...], k: int = 14) -> DataFrame:
    """Held-out ridge predictions at ``k``, carrying ``extra`` columns for grouping."""
    data, model = _model_job(spark, root, "GLR", k)
    test = data.rows_with(*extra).where(~F.col("is_train"))
    return model.predict(test, keep=("row_id", "label", *extra))


def _residual_stats() -> list:
    resid = F.col("label") - F.col("prediction")
    return [F.count(F.lit(1)).alias("n_test"), F.avg(resid).alias("mean_residual"),
            F.sqrt(F.avg(resid * resid)).alias("rmse")]


def residuals_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Held-out ridge residuals per origin airport, with the airport's name."""
    from tarmac.functions.codes import clean_code
    from tarmac.sizing import join_lookup
    preds = _ridge_predictions(spark, root, ("Origin",))
    per = preds.groupBy(clean_code("Origin").alias("origin")).agg(*_residual_stats())
    names = (_tables(spark, root).airports()
             .select(clean_code("code").alias("origin"), "airport").dropDuplicates(["origin"]))
    return join_lookup(per, names, on="origin").select("origin", "airport", "n_test", "mean_residual", "rmse")


def residuals_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Held-out ridge residuals per season and carrier."""
    preds = _ridge_predictions(spark, root, ("Season", "UniqueCarrier"))
    return preds.groupBy("Season", "UniqueCarrier").agg(*_residual_stats())


def score_schedules(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """Ridge predictions for upcoming departures, tolerant of unseen values."""
    data, model = _model_job(spark, root, "GLR", k)
    return modeling.scoring_model(model).score(_tables(spark, root).schedules())


def refresh_and_score(spark: SparkSession, root: str, k: int = 14) -> DataFrame:
    """Merge received files, refit and save the ridge model, and predict all waiting departures.

    The model is saved in a new folder under ``spark.checkpoint.dir``.
    """
    model = refresh_model(merge_ontime_corrections(spark, root), scratch_path(spark, "delay-model"), k)
    return model.score(_tables(spark, root).schedules())


def unseen_category_report(spark: SparkSession, root: str) -> DataFrame:
    """Category values of scoring requests that the vocabularies never saw."""
    t = _tables(spark, root)
    prepared = prepare_flights(t.ontime())
    return modeling.unseen_categories(t.schedules(), prepared)


def vocabulary_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per category value: share among historical flights vs. scoring requests."""
    t = _tables(spark, root)
    prepared = prepare_flights(t.ontime())
    return modeling.vocabulary_drift(t.schedules(), prepared)


# ---------------------------------------------------------------- comparisons

def feature_sweep(spark: SparkSession, root: str, algorithm: str = "LR") -> DataFrame:
    """Held-out RMSE and R² of one algorithm for k = 1..14."""
    algo = experiments.check_algorithm(algorithm)
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        return experiments.compare_models(prepared, [algo])


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Held-out RMSE and R² of LR, GLR, RF and GBR for k = 1..14."""
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        return experiments.compare_models(prepared)


def ridge_penalty_search(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated error of the ridge model for each number of features and penalty."""
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        return penalties.ridge_penalty_search(prepared)


def yearly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """All four regressions fitted on all earlier years and scored on the next."""
    return backtest.yearly_backtest(_tables(spark, root).ontime())


def sweep_timing_report(spark: SparkSession, root: str) -> DataFrame:
    """Wall time of each of the model comparison's 56 fits, run one after another."""
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        return timing.sweep_timing(prepared)


def unnormalized_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The four-model comparison without per-row L1 normalisation."""
    with prepare_flights(_tables(spark, root).ontime(), cache=True) as prepared:
        return experiments.compare_models(prepared, normalize=False)


def metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """The model comparison's results as a report table in report order."""
    return experiments.metrics_report(model_comparison(spark, root))


def model_comparison_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """The four-model comparison over received CSV lines instead of the table.

    Malformed lines are dropped; each line's key is file name, receipt time
    and line number, and it takes the place of ``row_id`` in the split.
    """
    records = received.csv_scan(_tables(spark, root).ontime_lines(), drop_malformed=True)
    keyed = records.withColumn("row_id", received.line_key())
    with prepare_flights(keyed, cache=True) as prepared:
        return experiments.compare_models(prepared)


# ---------------------------------------------------------------- received lines

def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every received data line as 29 text columns, leniently."""
    return received.csv_scan(_tables(spark, root).ontime_lines())


def csv_drop_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Every received data line with exactly 29 fields."""
    return received.csv_scan(_tables(spark, root).ontime_lines(), drop_malformed=True)


def ingest_ontime_lines(spark: SparkSession, root: str) -> DataFrame:
    """Records loaded from received files, once per file name."""
    return received.ingest_lines(_tables(spark, root).ontime_lines())


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Received data lines that cannot load, with the reason."""
    return received.quarantine_lines(_tables(spark, root).ontime_lines())


def file_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per received file: lines read, loaded, quarantined, blank; header; resend."""
    return received.file_summary(_tables(spark, root).ontime_lines())


def merge_ontime_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Flight records with restated flights replaced and new flights added."""
    t = _tables(spark, root)
    return corrections.merge_corrections(t.ontime(), received.ingest_lines(t.ontime_lines()))


def restatement_diff(spark: SparkSession, root: str) -> DataFrame:
    """Old and new arrival delay and cancellation flag of restated flights."""
    t = _tables(spark, root)
    return corrections.restatements(t.ontime(), received.ingest_lines(t.ontime_lines()))
