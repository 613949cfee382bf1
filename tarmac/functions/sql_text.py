"""The cleaning rules written as portable SQL text (DuckDB dialect).

Used to state, independently of the DataFrame code, what several jobs must
return: the reference queries in the ``*_sql`` modules are built from these
fragments and compared with the jobs in the tests.
"""

from __future__ import annotations

# Optional sign, then digits with an optional fraction, or a bare fraction.
NUMBER_REGEX = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)$"


def int_rule(col: str) -> str:
    """Lenient 32-bit integer reading of a text column."""
    t = f"trim({col})"
    return (f"(CASE WHEN regexp_full_match({t}, '{NUMBER_REGEX}') THEN coalesce("
            f"TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER), "
            f"CASE WHEN regexp_extract({t}, '^[+-]?([0-9]*)', 1) = '' THEN 0 END) END)")


def season_rule(month_int: str) -> str:
    return (f"(CASE WHEN {month_int} IN (12, 1, 2) THEN 'Winter' WHEN {month_int} IN (3, 4, 5) "
            f"THEN 'Spring' WHEN {month_int} IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END)")


def real_date_rule(y: str, m: str, d: str) -> str:
    """The date of integer parts, NULL when they name no real day."""
    return (f"TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE)")


def epoch_rule(y: str, m: str, d: str) -> str:
    """Seconds at UTC midnight of the date, NULL when it is not a real day."""
    day = (f"(CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 "
           f"THEN {real_date_rule(y, m, d)} END)")
    return f"CAST(epoch({day}) AS BIGINT)"


def clean_code(col: str) -> str:
    return f"upper(trim({col}))"


def md5_train(key: str) -> str:
    return f"(md5('42:' || CAST({key} AS VARCHAR)) < 'cccccccc')"
