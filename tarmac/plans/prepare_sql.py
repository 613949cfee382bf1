"""Reference SQL (DuckDB) for the model table, vocabularies and split jobs."""

from __future__ import annotations

from tarmac.functions.sql_text import epoch_rule, int_rule, md5_train, season_rule
from tarmac.roles import CATEGORICAL_FEATURES, RAW_NUMERIC_COLUMNS

_Y, _M, _D = int_rule("Year"), int_rule("Month"), int_rule("DayofMonth")

# Typed, non-cancelled records (the input of every fit).
TYPED_CTE = ("typed AS (SELECT row_id, "
             + ", ".join(f"{int_rule(c)} AS {c}" for c in RAW_NUMERIC_COLUMNS)
             + f", {epoch_rule(_Y, _M, _D)} AS TimeAsEpoch, {int_rule('ArrDelay')} AS ArrDelay, "
             + "coalesce(Origin, 'NA') AS Origin, coalesce(Dest, 'NA') AS Dest, "
             + "coalesce(UniqueCarrier, 'NA') AS UniqueCarrier, coalesce(DayofMonth, 'NA') AS DayofMonth, "
             + f"{season_rule(_M)} AS Season, coalesce(DayOfWeek, 'NA') AS DayOfWeek "
             + f"FROM ontime WHERE {int_rule('Cancelled')} = 0)")

VOCAB_CTE = ("vocab AS (SELECT column_name, value, n_rows, "
             "CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) - 1 AS INTEGER) AS code "
             "FROM (" + " UNION ALL ".join(
                 f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n_rows FROM typed GROUP BY 2"
                 for c in CATEGORICAL_FEATURES) + "))")

_CODE_JOINS = " ".join(
    f"JOIN vocab v{i} ON v{i}.column_name = '{c}' AND v{i}.value = t.{c}"
    for i, c in enumerate(CATEGORICAL_FEATURES))
_CODES = ", ".join(f"v{i}.code AS Ind_{c}" for i, c in enumerate(CATEGORICAL_FEATURES))
CODED_CTE = f"coded AS (SELECT t.*, {_CODES} FROM typed t {_CODE_JOINS})"

_NUMERICS = [*RAW_NUMERIC_COLUMNS, "TimeAsEpoch"]
_ASSEMBLED = " AND ".join(f"{c} IS NOT NULL" for c in _NUMERICS)

CATEGORY_VOCABULARY_SQL = f"WITH {TYPED_CTE}, {VOCAB_CTE} SELECT * FROM vocab"

PREPARE_FLIGHTS_SQL = (f"WITH {TYPED_CTE}, {VOCAB_CTE}, {CODED_CTE} SELECT row_id, "
                       + ", ".join(_NUMERICS) + ", ArrDelay, " + ", ".join(CATEGORICAL_FEATURES) + ", "
                       + ", ".join(f"Ind_{c}" for c in CATEGORICAL_FEATURES) + " FROM coded")

INDEX_CATEGORIES_SQL = (f"WITH {TYPED_CTE}, {VOCAB_CTE}, {CODED_CTE} SELECT row_id, "
                        + ", ".join(f"Ind_{c}" for c in CATEGORICAL_FEATURES) + " FROM coded")

ONE_HOT_SQL = (f"WITH {TYPED_CTE}, {VOCAB_CTE}, {CODED_CTE}, "
               "widths AS (SELECT column_name, CAST(greatest(count(*) - 1, 0) AS INTEGER) AS width "
               "FROM vocab GROUP BY 1) "
               + " UNION ALL ".join(
                   f"SELECT row_id, '{c}' AS column, w.width, "
                   f"CASE WHEN Ind_{c} < w.width THEN Ind_{c} END AS hot_slot "
                   f"FROM coded JOIN widths w ON w.column_name = '{c}'"
                   for c in CATEGORICAL_FEATURES))

_BLOCK_ORDER = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(CATEGORICAL_FEATURES))
FEATURE_SLOT_MAP_SQL = (
    f"WITH {TYPED_CTE}, {VOCAB_CTE}, "
    "sizes AS (SELECT column_name, count(*) AS n, CASE column_name " + _BLOCK_ORDER + " END AS b "
    "FROM vocab GROUP BY 1), "
    "offs AS (SELECT column_name, n, 8 + coalesce(sum(greatest(n - 1, 0)) OVER "
    "(ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM sizes) "
    "SELECT CAST(i AS INTEGER) AS slot, name AS column_name, CAST(NULL AS VARCHAR) AS value "
    "FROM (VALUES " + ", ".join(f"({i}, '{c}')" for i, c in enumerate(_NUMERICS)) + ") AS t(i, name) "
    "UNION ALL SELECT CAST(o.off + v.code AS INTEGER), v.column_name, v.value "
    "FROM vocab v JOIN offs o USING (column_name) WHERE v.code < o.n - 1")

TRAIN_TEST_SPLIT_SQL = (f"WITH {TYPED_CTE} SELECT row_id, {md5_train('row_id')} AS is_train "
                        f"FROM typed WHERE {_ASSEMBLED}")

_USABLE = f"{_ASSEMBLED} AND ArrDelay IS NOT NULL"

LABEL_CLASSES_SQL = (f"WITH {TYPED_CTE} SELECT ArrDelay AS arr_delay, count(*) AS n_rows FROM typed "
                     f"WHERE {_USABLE} AND {md5_train('row_id')} GROUP BY 1")

SPLIT_BALANCE_SQL = (f"WITH {TYPED_CTE} SELECT Season, UniqueCarrier, "
                     f"count(*) FILTER (WHERE {md5_train('row_id')}) AS n_train, "
                     f"count(*) FILTER (WHERE NOT {md5_train('row_id')}) AS n_test, "
                     f"count(*) FILTER (WHERE {md5_train('row_id')}) / count(*) AS train_share "
                     f"FROM typed WHERE {_USABLE} GROUP BY 1, 2")

MEAN_BASELINE_SQL = (
    f"WITH {TYPED_CTE}, u AS (SELECT ArrDelay::DOUBLE AS y, {md5_train('row_id')} AS tr FROM typed "
    f"WHERE {_USABLE}), m AS (SELECT avg(y) AS mu FROM u WHERE tr) "
    "SELECT mu AS train_mean, count(*) AS n_test, sqrt(avg((y - mu) ^ 2)) AS rmse, "
    "CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - mu) ^ 2) / var_pop(y) END AS r2 "
    "FROM u, m WHERE NOT tr GROUP BY mu")

DEP_DELAY_BASELINE_SQL = (
    f"WITH b AS (SELECT {int_rule('DepDelay')}::DOUBLE AS x, {int_rule('ArrDelay')}::DOUBLE AS y, "
    f"{md5_train('row_id')} AS tr FROM ontime WHERE {int_rule('Cancelled')} = 0), "
    "u AS (SELECT * FROM b WHERE x IS NOT NULL AND y IS NOT NULL), "
    "fit AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM u WHERE tr) "
    "SELECT count(*) AS n_test, slope, intercept, sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse, "
    "CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - intercept - slope * x) ^ 2) / var_pop(y) END AS r2 "
    "FROM u, fit WHERE NOT tr GROUP BY slope, intercept")

LABEL_CORRELATIONS_SQL = (
    f"WITH {TYPED_CTE}, u AS (SELECT * FROM typed WHERE {_USABLE} AND {md5_train('row_id')}) "
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, corr({c}::DOUBLE, ArrDelay::DOUBLE) AS correlation "
                         f"FROM u" for c in _NUMERICS))
