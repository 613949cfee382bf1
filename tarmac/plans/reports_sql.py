"""Reference SQL (DuckDB) stating what the report jobs return."""

from __future__ import annotations

from tarmac.functions.sql_text import int_rule

_KEPT = f"{int_rule('Cancelled')} = 0"
_ARR = int_rule("ArrDelay")

DELAY_BY_ORIGIN_SQL = f"""
WITH per AS (
  SELECT upper(trim(Origin)) AS origin, count(*) AS n_flights, avg(d) AS avg_arr_delay,
         avg(CASE WHEN d >= 15 THEN 1.0 ELSE 0.0 END) AS share_late
  FROM (SELECT Origin, {_ARR} AS d FROM ontime WHERE {_KEPT}) WHERE d IS NOT NULL
  GROUP BY 1)
SELECT per.origin, a.airport, a.city, a.state, n_flights, avg_arr_delay, share_late
FROM per LEFT JOIN airports a ON upper(trim(a.code)) = per.origin
"""

DELAY_BY_CARRIER_SQL = f"""
WITH per AS (
  SELECT upper(trim(UniqueCarrier)) AS carrier, count(*) AS n_records,
         count(*) FILTER (WHERE c = 1) AS n_cancelled,
         avg(CASE WHEN c = 0 THEN d END) AS avg_arr_delay
  FROM (SELECT UniqueCarrier, {int_rule('Cancelled')} AS c, {_ARR} AS d FROM ontime)
  GROUP BY 1)
SELECT per.carrier, trim(c.description) AS description, n_records, n_cancelled, avg_arr_delay
FROM per LEFT JOIN carriers c ON upper(trim(c.code)) = per.carrier
"""

ROUTE_DELAYS_SQL = f"""
SELECT upper(trim(Origin)) AS origin, upper(trim(Dest)) AS dest, count(*) AS n_flights,
       avg({int_rule('DepDelay')}) AS avg_dep_delay, avg({_ARR}) AS avg_arr_delay
FROM ontime WHERE {_KEPT} AND Origin IS NOT NULL AND Dest IS NOT NULL
GROUP BY 1, 2
"""

MONTHLY_CANCELLATIONS_SQL = f"""
SELECT year, month, count(*) AS n_records, count(*) FILTER (WHERE c = 1) AS n_cancelled,
       count(*) FILTER (WHERE c IS NULL) AS n_unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE c IS NULL) > 0
            THEN count(*) FILTER (WHERE c = 1) / (count(*) - count(*) FILTER (WHERE c IS NULL)) END AS rate
FROM (SELECT {int_rule('Year')} AS year, {int_rule('Month')} AS month, {int_rule('Cancelled')} AS c FROM ontime)
WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY year, month
"""

UNKNOWN_CODES_SQL = """
WITH uses AS (
  SELECT 'airport' AS kind, upper(trim(Origin)) AS code FROM ontime
  UNION ALL SELECT 'airport', upper(trim(Dest)) FROM ontime
  UNION ALL SELECT 'carrier', upper(trim(UniqueCarrier)) FROM ontime)
SELECT kind, code, count(*) AS n_uses FROM uses
WHERE code IS NOT NULL AND code <> 'NA'
  AND NOT (kind = 'airport' AND code IN (SELECT upper(trim(code)) FROM airports))
  AND NOT (kind = 'carrier' AND code IN (SELECT upper(trim(code)) FROM carriers))
GROUP BY kind, code
"""

DISTINCT_DESTINATIONS_SQL = """
SELECT upper(trim(Origin)) AS origin, count(*) AS n_flights, count(DISTINCT upper(trim(Dest))) AS n_dests
FROM ontime WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY 1
"""

BUSIEST_ORIGINS_SQL = """
SELECT origin, est_count FROM (
  SELECT upper(trim(Origin)) AS origin, count(*) AS est_count FROM ontime GROUP BY 1)
WHERE origin IS NOT NULL AND est_count >= 0.01 * (SELECT count(*) FROM ontime)
"""

DELAY_BY_DEPARTURE_HOUR_SQL = f"""
SELECT hour, count(*) AS n_flights, avg(d) AS avg_arr_delay,
       avg(CASE WHEN d >= 15 THEN 1.0 ELSE 0.0 END) AS share_late
FROM (SELECT CAST(trunc({int_rule('CRSDepTime')} / 100) AS INTEGER) AS hour, {_ARR} AS d
      FROM ontime WHERE {_KEPT})
WHERE hour IS NOT NULL AND d IS NOT NULL GROUP BY hour
"""

RECENT_DELAY_FEATURES_SQL = f"""
WITH f AS (
  SELECT row_id, {_ARR} AS delay, upper(trim(Origin)) AS origin, upper(trim(UniqueCarrier)) AS carrier,
         try_cast(format('{{:04d}}-{{:02d}}-{{:02d}}', {int_rule('Year')}, {int_rule('Month')}, {int_rule('DayofMonth')}) AS DATE) AS day
  FROM ontime WHERE {_KEPT}),
o AS (SELECT a.origin, a.day, count(*) AS n, avg(b.delay) AS mean FROM (SELECT DISTINCT origin, day FROM f) a
      JOIN f b ON a.origin = b.origin AND b.day BETWEEN a.day - 28 AND a.day - 1 WHERE b.delay IS NOT NULL GROUP BY 1, 2),
c AS (SELECT a.carrier, a.day, count(*) AS n, avg(b.delay) AS mean FROM (SELECT DISTINCT carrier, day FROM f) a
      JOIN f b ON a.carrier = b.carrier AND b.day BETWEEN a.day - 28 AND a.day - 1 WHERE b.delay IS NOT NULL GROUP BY 1, 2)
SELECT row_id, coalesce(o.n, 0) AS origin_flights, o.mean AS origin_avg_delay,
       coalesce(c.n, 0) AS carrier_flights, c.mean AS carrier_avg_delay
FROM f LEFT JOIN o USING (origin, day) LEFT JOIN c ON c.carrier = f.carrier AND c.day = f.day
"""
