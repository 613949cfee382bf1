"""How late airports and carriers ran in the days before a flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.calendar import real_date
from tarmac.functions.codes import clean_code
from tarmac.functions.numbers import lenient_int
from tarmac.operators.cleaning import filter_cancelled

HISTORY_DAYS = 28


def recent_delays(flights: DataFrame, code: str, prefix: str, days: int = HISTORY_DAYS) -> DataFrame:
    """``code, day`` with the arrival delays of that code's flights on the ``days`` days before.

    ``flights`` has ``day`` (days since 1970-01-01), ``delay`` and the code.
    Flights are added up per code and day first, in every task, so the window
    only sees one row for each day on which a code has flights.
    """
    daily = (flights.where(F.col(code).isNotNull() & F.col("day").isNotNull())
             .groupBy(code, "day").agg(F.count("delay").alias("n"), F.sum("delay").alias("total")))
    before = Window.partitionBy(code).orderBy("day").rangeBetween(-days, -1)
    n = F.coalesce(F.sum("n").over(before), F.lit(0))
    return daily.select(code, "day", n.alias(f"{prefix}_flights"), F.when(n > 0, F.sum("total").over(before) / n).alias(f"{prefix}_avg_delay"))


def recent_delay_features(ontime: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Number and mean arrival delay of earlier flights from the same origin and by the same carrier.

    One row per flight not cancelled. Only flights dated 1 to ``days`` days
    before count, so nothing known on the day itself or later leaks in; copies
    of a record count each time. A flight without a real date, or without the
    code, has no history: 0 flights and a NULL mean.
    """
    date = real_date(lenient_int("Year"), lenient_int("Month"), lenient_int("DayofMonth"))
    flights = filter_cancelled(ontime).select("row_id", F.unix_date(date).alias("day"), lenient_int("ArrDelay").alias("delay"),
                                              clean_code("Origin").alias("origin"), clean_code("UniqueCarrier").alias("carrier"))
    found = flights.drop("delay")
    for code in ("origin", "carrier"):
        found = found.join(recent_delays(flights, code, code, days), [code, "day"], "left")
    return found.select("row_id", *[column for code in ("origin", "carrier") for column in (
        F.coalesce(f"{code}_flights", F.lit(0)).alias(f"{code}_flights"), F.col(f"{code}_avg_delay"))])
