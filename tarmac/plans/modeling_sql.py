"""Reference SQL (DuckDB) for the category checks of scoring requests."""

from __future__ import annotations

from tarmac.functions.sql_text import int_rule, season_rule
from tarmac.plans.prepare_sql import TYPED_CTE, VOCAB_CTE
from tarmac.roles import CATEGORICAL_FEATURES


def _request_value(column: str) -> str:
    if column == "Season":
        return season_rule(int_rule("Month"))
    return f"coalesce({column}, 'NA')"


# Category values of scoring requests, counted per column and value.
ASKED_CTE = ("asked AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_request_value(c)} AS value, count(*) AS n_requests "
    f"FROM schedules GROUP BY 2" for c in CATEGORICAL_FEATURES) + ")")

UNSEEN_CATEGORIES_SQL = (
    f"WITH {TYPED_CTE}, {VOCAB_CTE}, {ASKED_CTE} "
    "SELECT a.column_name, a.value, a.n_requests FROM asked a "
    "WHERE NOT EXISTS (SELECT 1 FROM vocab v WHERE v.column_name = a.column_name AND v.value = a.value)")

VOCABULARY_DRIFT_SQL = (
    f"WITH {TYPED_CTE}, {VOCAB_CTE}, {ASKED_CTE}, "
    "both_sides AS (SELECT coalesce(v.column_name, a.column_name) AS column_name, "
    "coalesce(v.value, a.value) AS value, coalesce(v.n_rows, 0) AS n_history, "
    "coalesce(a.n_requests, 0) AS n_requests, v.n_rows IS NOT NULL AS in_vocabulary "
    "FROM vocab v FULL OUTER JOIN asked a ON v.column_name = a.column_name AND v.value = a.value), "
    "shares AS (SELECT *, coalesce(n_history / nullif(sum(n_history) OVER (PARTITION BY column_name), 0), 0.0) "
    "AS share_history, coalesce(n_requests / nullif(sum(n_requests) OVER (PARTITION BY column_name), 0), 0.0) "
    "AS share_requests FROM both_sides) "
    "SELECT column_name, value, CAST(n_history AS BIGINT) AS n_history, share_history, "
    "CAST(n_requests AS BIGINT) AS n_requests, share_requests, share_requests - share_history AS share_change, "
    "in_vocabulary FROM shares")
