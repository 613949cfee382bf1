"""Reference SQL (DuckDB) stating what the cleaning jobs return.

Each constant reads the ``ontime`` table and yields the rows and columns
of the matching job; the tests compare the two.
"""

from __future__ import annotations

from tarmac.functions.sql_text import epoch_rule, int_rule, md5_train, season_rule
from tarmac.roles import EXCLUDED_COLUMNS, LEAKAGE_COLUMNS, ONTIME_COLUMNS, RAW_NUMERIC_COLUMNS, TEXT_COLUMNS

_Y, _M, _D = int_rule("Year"), int_rule("Month"), int_rule("DayofMonth")

CAST_INTEGERS_SQL = "SELECT row_id, " + ", ".join(
    f"{int_rule(c)} AS {c}" for c in [*RAW_NUMERIC_COLUMNS, "ArrDelay"]) + " FROM ontime"

FILTER_CANCELLED_SQL = f"SELECT * FROM ontime WHERE {int_rule('Cancelled')} = 0"

_AFTER_LEAKAGE = [c for c in ONTIME_COLUMNS if c not in LEAKAGE_COLUMNS]
DROP_LEAKAGE_SQL = "SELECT row_id, " + ", ".join(_AFTER_LEAKAGE) + " FROM ontime"

DROP_EXCLUDED_SQL = "SELECT row_id, " + ", ".join(
    c for c in _AFTER_LEAKAGE if c not in EXCLUDED_COLUMNS) + " FROM ontime"

SEASON_FROM_MONTH_SQL = f"SELECT row_id, Month, {season_rule(_M)} AS Season FROM ontime"

ISO_DATE_SQL = (f"SELECT row_id, CASE WHEN {_Y} IS NOT NULL AND {_M} IS NOT NULL AND {_D} IS NOT NULL "
                f"THEN printf('%04d-%02d-%02d', {_Y}, {_M}, {_D}) END AS flight_date FROM ontime")

DATE_TO_EPOCH_SQL = f"SELECT row_id, {epoch_rule(_Y, _M, _D)} AS TimeAsEpoch FROM ontime"

INVALID_DATES_SQL = f"""
SELECT DISTINCT row_id, Year, Month, DayofMonth,
       CASE WHEN y IS NULL OR m IS NULL OR d IS NULL THEN 'missing' ELSE 'no_such_date' END AS reason
FROM (SELECT *, {_Y} AS y, {_M} AS m, {_D} AS d FROM ontime)
WHERE y IS NULL OR m IS NULL OR d IS NULL OR {epoch_rule('y', 'm', 'd')} IS NULL
"""

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} = 'NA') AS n_na, count(*) FILTER (WHERE {c} <> trim({c})) AS n_padded, "
    + ("CAST(NULL AS BIGINT)" if c in TEXT_COLUMNS else
       f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> 'NA' AND {int_rule(c)} IS NULL)")
    + " AS n_bad_number FROM ontime"
    for c in ONTIME_COLUMNS)

DEDUPE_SQL = ("SELECT min(row_id) AS row_id, count(*) AS n_records, " + ", ".join(ONTIME_COLUMNS)
              + " FROM ontime GROUP BY " + ", ".join(ONTIME_COLUMNS))

_KEY = (f"{_Y} AS year, {_M} AS month, {_D} AS day, upper(trim(UniqueCarrier)) AS carrier, "
        f"{int_rule('FlightNum')} AS flight_num, upper(trim(Origin)) AS origin")
_KEY_COLS = "year, month, day, carrier, flight_num, origin"
_KEY_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in _KEY_COLS.split(", "))

CONFLICTS_SQL = f"""
WITH keyed AS (SELECT {_KEY}, * FROM ontime),
versions AS (
  SELECT {_KEY_COLS}, count(*) AS n, min(row_id) AS lo, max(row_id) AS hi
  FROM keyed WHERE {_KEY_PRESENT}
  GROUP BY {_KEY_COLS}, {", ".join(ONTIME_COLUMNS)})
SELECT {_KEY_COLS}, sum(n)::BIGINT AS n_records, count(*) AS n_versions,
       min(lo) AS min_row_id, max(hi) AS max_row_id
FROM versions GROUP BY {_KEY_COLS} HAVING count(*) > 1
"""

_PRESENT = " AND ".join([f"{int_rule(c)} IS NOT NULL" for c in [*RAW_NUMERIC_COLUMNS, "ArrDelay"]]
                        + [f"{epoch_rule(_Y, _M, _D)} IS NOT NULL"])

USABLE_ROW_COUNTS_SQL = f"""
WITH f AS (
  SELECT coalesce({int_rule('Cancelled')} = 0, false) AS kept,
         {int_rule('ArrDelay')} IS NULL AS no_label,
         {int_rule('Distance')} IS NULL AS no_distance,
         ({_PRESENT}) AS present,
         {md5_train('row_id')} AS is_train
  FROM ontime)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE NOT kept) AS cancelled,
       count(*) FILTER (WHERE kept AND no_label) AS no_label,
       count(*) FILTER (WHERE kept AND no_distance) AS no_distance,
       count(*) FILTER (WHERE kept AND present) AS usable,
       count(*) FILTER (WHERE kept AND present AND is_train) AS train,
       count(*) FILTER (WHERE kept AND present AND NOT is_train) AS test
FROM f
"""
