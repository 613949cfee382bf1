"""Cleaning steps over raw flight records (text columns as exported)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.calendar import epoch_seconds, iso_date, real_date, season
from tarmac.functions.numbers import lenient_int
from tarmac.roles import (EXCLUDED_COLUMNS, LABEL, LEAKAGE_COLUMNS, ONTIME_COLUMNS,
                          RAW_NUMERIC_COLUMNS, TEXT_COLUMNS)


def cast_integers(df: DataFrame, columns: Iterable[str] = (*RAW_NUMERIC_COLUMNS, LABEL)) -> DataFrame:
    """Replace each named text column by its lenient 32-bit integer reading.

    All casts are added in one projection, so the plan keeps a single
    ``Project`` node and the parquet scan reads only the columns used.
    """
    return df.withColumns({c: lenient_int(c) for c in columns})


def not_cancelled(cancelled: str = "Cancelled"):
    """Predicate: the cancellation flag reads as exactly 0 (NULL and junk fail)."""
    return lenient_int(cancelled) == 0


def filter_cancelled(df: DataFrame, cancelled: str = "Cancelled") -> DataFrame:
    """Keep records whose cancellation flag reads as 0; diverted flights stay."""
    return df.where(not_cancelled(cancelled))


def drop_leakage_columns(df: DataFrame, columns: Iterable[str] = LEAKAGE_COLUMNS) -> DataFrame:
    """Drop columns not known at departure time; absent names are ignored."""
    return df.drop(*columns)


def drop_excluded_columns(df: DataFrame, columns: Iterable[str] = EXCLUDED_COLUMNS) -> DataFrame:
    """Drop the columns judged sparse or uninformative; absent names are ignored."""
    return df.drop(*columns)


def with_season(df: DataFrame, month: str = "Month", name: str = "Season") -> DataFrame:
    """Add the season named from the leniently read month."""
    return df.withColumn(name, season(lenient_int(month)))


def with_iso_date(df: DataFrame, name: str = "flight_date") -> DataFrame:
    """Add the zero-padded ``YYYY-MM-DD`` text of the date parts."""
    return df.withColumn(
        name, iso_date(lenient_int("Year"), lenient_int("Month"), lenient_int("DayofMonth")))


def with_epoch(df: DataFrame, zone: str = "UTC", name: str = "TimeAsEpoch") -> DataFrame:
    """Add seconds since the epoch at midnight of the flight date in ``zone``."""
    return df.withColumn(
        name,
        epoch_seconds(lenient_int("Year"), lenient_int("Month"), lenient_int("DayofMonth"), zone))


def invalid_dates(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Records whose date parts are missing, unparsable or name no real date.

    One row per distinct key (copies of a key are identical records); the
    raw texts are shown with the reason ``missing`` or ``no_such_date``.
    """
    y, m, d = lenient_int("Year"), lenient_int("Month"), lenient_int("DayofMonth")
    missing = y.isNull() | m.isNull() | d.isNull()
    reason = F.when(missing, "missing").when(real_date(y, m, d).isNull(), "no_such_date")
    return (df.select(key, "Year", "Month", "DayofMonth", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates([key]))


def quality_report(df: DataFrame, columns: Iterable[str] = ONTIME_COLUMNS,
                   text_columns: Iterable[str] = TEXT_COLUMNS) -> DataFrame:
    """Per column: rows, NULLs, ``'NA'`` markers, padded values, bad numbers.

    One pass: every count is a conditional sum in a single global aggregate
    (partial sums per task, one tiny final merge), then ``stack`` turns the
    wide result into one row per column.
    """
    columns = list(columns)
    text_columns = set(text_columns)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"n_null_{i}"),
            F.count_if(col == "NA").alias(f"n_na_{i}"),
            F.count_if(col != F.trim(col)).alias(f"n_padded_{i}"),
            (F.lit(None).cast("bigint") if c in text_columns else
             F.count_if(col.isNotNull() & (col != "NA") & lenient_int(col).isNull())
             ).alias(f"n_bad_{i}"),
        ]
    wide = df.agg(*aggs)
    pieces = ", ".join(
        f"'{c}', n_null_{i}, n_na_{i}, n_padded_{i}, n_bad_{i}" for i, c in enumerate(columns))
    return wide.selectExpr(
        f"stack({len(columns)}, {pieces}) as (column_name, n_null, n_na, n_padded, n_bad_number)",
        "n_rows",
    ).select("column_name", "n_rows", "n_null", "n_na", "n_padded", "n_bad_number")


def dedupe_records(df: DataFrame, key: str = "row_id",
                   columns: Iterable[str] = ONTIME_COLUMNS) -> DataFrame:
    """One row per distinct content of the text columns, NULL equal to NULL.

    Carries the smallest key among the copies and ``n_records``, the number
    of rows with that content. A single hash aggregate: partial aggregation
    folds copies inside each task before the shuffle, so a content repeated
    millions of times moves as one partial row per task.
    """
    columns = list(columns)
    return (df.groupBy(*columns)
            .agg(F.min(key).alias(key), F.count(F.lit(1)).alias("n_records"))
            .select(key, "n_records", *columns))
