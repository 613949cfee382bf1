"""Calendar features derived from the date parts of a flight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month numbers of each named season; every other value is Autumn.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)


def season(month: Column) -> Column:
    """Name the season of an integer month; unknown months fall into Autumn."""
    return (
        F.when(month.isin(*WINTER_MONTHS), "Winter")
        .when(month.isin(*SPRING_MONTHS), "Spring")
        .when(month.isin(*SUMMER_MONTHS), "Summer")
        .otherwise("Autumn")
    )


def iso_date(year: Column, month: Column, day: Column) -> Column:
    """Zero-padded ``YYYY-MM-DD`` text of integer parts; NULL if any part is NULL.

    Parts are not validated, so day 31 of June still formats.
    """
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull(), text)


def epoch_seconds(year: Column, month: Column, day: Column, zone: str = "UTC") -> Column:
    """Seconds from 1970-01-01T00:00:00Z to midnight of the date in ``zone``.

    A 64-bit value; NULL when a part is NULL or the date does not exist.
    """
    midnight = F.try_make_timestamp(year, month, day, F.lit(0), F.lit(0), F.lit(0), F.lit(zone))
    return F.unix_seconds(midnight)


def real_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of integer parts, NULL when they form no real date."""
    return F.to_date(F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)))
