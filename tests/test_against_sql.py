"""Jobs whose result SQL can state exactly, checked against DuckDB.

Run on the ``odd`` folder (NULLs, repeated rows and keys, junk text) and
on the smallest scale.
"""

from __future__ import annotations

import pytest

from tarmac import jobs
from tarmac.operators import cleaning_sql as C
from tarmac.plans import modeling_sql as M
from tarmac.plans import prepare_sql as P
from tarmac.plans import reports_sql as R
from tests.helpers import compare

CASES = [
    (jobs.cast_integers, C.CAST_INTEGERS_SQL),
    (jobs.filter_cancelled, C.FILTER_CANCELLED_SQL),
    (jobs.drop_leakage_columns, C.DROP_LEAKAGE_SQL),
    (jobs.drop_excluded_columns, C.DROP_EXCLUDED_SQL),
    (jobs.season_from_month, C.SEASON_FROM_MONTH_SQL),
    (jobs.iso_date_text, C.ISO_DATE_SQL),
    (jobs.date_to_epoch, C.DATE_TO_EPOCH_SQL),
    (jobs.invalid_dates, C.INVALID_DATES_SQL),
    (jobs.ontime_quality_report, C.QUALITY_REPORT_SQL),
    (jobs.dedupe_ontime, C.DEDUPE_SQL),
    (jobs.conflicting_flight_records, C.CONFLICTS_SQL),
    (jobs.usable_row_counts, C.USABLE_ROW_COUNTS_SQL),
    (jobs.delay_by_origin_airport, R.DELAY_BY_ORIGIN_SQL),
    (jobs.delay_by_carrier, R.DELAY_BY_CARRIER_SQL),
    (jobs.route_delay_summary, R.ROUTE_DELAYS_SQL),
    (jobs.monthly_cancellation_rates, R.MONTHLY_CANCELLATIONS_SQL),
    (jobs.unknown_code_report, R.UNKNOWN_CODES_SQL),
    (jobs.approx_distinct_routes, R.DISTINCT_DESTINATIONS_SQL),
    (jobs.approx_top_airports, R.BUSIEST_ORIGINS_SQL),
    (jobs.category_vocabulary, P.CATEGORY_VOCABULARY_SQL),
    (jobs.prepare_flights_table, P.PREPARE_FLIGHTS_SQL),
    (jobs.index_categories, P.INDEX_CATEGORIES_SQL),
    (jobs.one_hot_encode, P.ONE_HOT_SQL),
    (jobs.feature_slot_map, P.FEATURE_SLOT_MAP_SQL),
    (jobs.train_test_split, P.TRAIN_TEST_SPLIT_SQL),
    (jobs.label_classes, P.LABEL_CLASSES_SQL),
    (jobs.split_balance, P.SPLIT_BALANCE_SQL),
    (jobs.mean_baseline, P.MEAN_BASELINE_SQL),
    (jobs.dep_delay_baseline, P.DEP_DELAY_BASELINE_SQL),
    (jobs.delay_by_departure_hour, R.DELAY_BY_DEPARTURE_HOUR_SQL),
    (jobs.recent_delay_features, R.RECENT_DELAY_FEATURES_SQL),
    (jobs.label_correlations, P.LABEL_CORRELATIONS_SQL),
    (jobs.unseen_category_report, M.UNSEEN_CATEGORIES_SQL),
    (jobs.vocabulary_drift, M.VOCABULARY_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_job_matches_sql(spark, job, sql, folder):
    from tests.conftest import data_dir
    root = data_dir(folder)
    compare(job(spark, root), sql, root)
