"""Descriptive reports over flight records: delays, cancellations, codes, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.codes import clean_code
from tarmac.functions.numbers import lenient_int
from tarmac.operators.cleaning import filter_cancelled
from tarmac.sizing import join_lookup

# Arrival delay, in minutes, from which a flight counts as late.
LATE_MINUTES = 15


def delay_by_origin(ontime: DataFrame, airports: DataFrame) -> DataFrame:
    """Arrival delay per origin airport, with the listed name and location.

    Rows are flights not cancelled with a readable arrival delay. The
    per-origin aggregate is computed first (partial sums in every task, so
    a hub holding a large share of flights is no hot spot), and only the
    small per-origin result meets the airport list.
    """
    delay = lenient_int("ArrDelay")
    per_origin = (filter_cancelled(ontime)
                  .select(clean_code("Origin").alias("origin"), delay.alias("d"))
                  .where(F.col("d").isNotNull())
                  .groupBy("origin")
                  .agg(F.count(F.lit(1)).alias("n_flights"), F.avg("d").alias("avg_arr_delay"),
                       F.avg(F.when(F.col("d") >= LATE_MINUTES, 1.0).otherwise(0.0)).alias("share_late")))
    listed = (airports.select(clean_code("code").alias("origin"), "airport", "city", "state")
              .dropDuplicates(["origin"]))
    return (join_lookup(per_origin, listed, on="origin")
            .select("origin", "airport", "city", "state", "n_flights", "avg_arr_delay", "share_late"))


def delay_by_carrier(ontime: DataFrame, carriers: DataFrame) -> DataFrame:
    """Records, cancellations and mean arrival delay per carrier, with its name."""
    flag = lenient_int("Cancelled")
    delay = lenient_int("ArrDelay")
    per_carrier = (ontime.select(clean_code("UniqueCarrier").alias("carrier"), flag.alias("c"),
                                 delay.alias("d"))
                   .groupBy("carrier")
                   .agg(F.count(F.lit(1)).alias("n_records"),
                        F.count_if(F.col("c") == 1).alias("n_cancelled"),
                        F.avg(F.when(F.col("c") == 0, F.col("d"))).alias("avg_arr_delay")))
    listed = (carriers.select(clean_code("code").alias("carrier"), F.trim("description").alias("description"))
              .dropDuplicates(["carrier"]))
    return (join_lookup(per_carrier, listed, on="carrier")
            .select("carrier", "description", "n_records", "n_cancelled", "avg_arr_delay"))


def route_delays(ontime: DataFrame) -> DataFrame:
    """Mean departure and arrival delay per (origin, destination) route."""
    return (filter_cancelled(ontime)
            .select(clean_code("Origin").alias("origin"), clean_code("Dest").alias("dest"),
                    lenient_int("DepDelay").alias("dep"), lenient_int("ArrDelay").alias("arr"))
            .where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
            .groupBy("origin", "dest")
            .agg(F.count(F.lit(1)).alias("n_flights"), F.avg("dep").alias("avg_dep_delay"),
                 F.avg("arr").alias("avg_arr_delay")))


def monthly_cancellations(ontime: DataFrame) -> DataFrame:
    """Share of cancelled flights per (year, month); unknown flags are set apart."""
    flag = lenient_int("Cancelled")
    return (ontime.select(lenient_int("Year").alias("year"), lenient_int("Month").alias("month"),
                          flag.alias("c"))
            .where(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if(F.col("c") == 1).alias("n_cancelled"),
                 F.count_if(F.col("c").isNull()).alias("n_unknown"))
            .withColumn("rate", F.when(F.col("n_records") - F.col("n_unknown") > 0,
                                       F.col("n_cancelled") / (F.col("n_records") - F.col("n_unknown")))))


def unknown_codes(ontime: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Airport and carrier codes in use that the reference lists do not contain.

    Uses are counted per code first (partial aggregation), then the small
    per-code table is anti-joined with each list.
    """
    uses = (ontime.select(F.explode(F.array(
                F.struct(F.lit("airport").alias("kind"), clean_code("Origin").alias("code")),
                F.struct(F.lit("airport").alias("kind"), clean_code("Dest").alias("code")),
                F.struct(F.lit("carrier").alias("kind"), clean_code("UniqueCarrier").alias("code")),
            )).alias("u")).select("u.*")
            .where(F.col("code").isNotNull() & (F.col("code") != "NA"))
            .groupBy("kind", "code").agg(F.count(F.lit(1)).alias("n_uses")))
    listed = (airports.select(F.lit("airport").alias("kind"), clean_code("code").alias("code"))
              .unionByName(carriers.select(F.lit("carrier").alias("kind"), clean_code("code").alias("code")))
              .distinct())
    return join_lookup(uses, listed, on=["kind", "code"], how="left_anti").select("kind", "code", "n_uses")


def delay_quantiles(ontime: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per carrier.

    ``percentile_approx`` keeps a mergeable quantile sketch per carrier in
    every task, so memory stays bounded and a dominant carrier is no hot
    spot. Its rank error is at most ``1 / accuracy`` of the group size, and
    each answer is a value present in the group.
    """
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return (filter_cancelled(ontime)
            .select(clean_code("UniqueCarrier").alias("carrier"), lenient_int("ArrDelay").alias("d"))
            .where(F.col("d").isNotNull())
            .groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("n_flights"), q.alias("q"))
            .select("carrier", "n_flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def distinct_destinations(ontime: DataFrame) -> DataFrame:
    """Flights and number of distinct destinations per origin.

    Counted in two aggregation levels: distinct (origin, destination) pairs
    first, folded inside each task before the shuffle, then pairs per
    origin. The pair table is far smaller than the records, and the count
    is exact, which also meets any approximation bound.
    """
    pairs = (ontime.select(clean_code("Origin").alias("origin"), clean_code("Dest").alias("dest"))
             .where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
             .groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n")))
    return pairs.groupBy("origin").agg(F.sum("n").alias("n_flights"), F.count(F.lit(1)).alias("n_dests"))


def busiest_origins(ontime: DataFrame, share: float = 0.01) -> DataFrame:
    """Origins holding at least ``share`` of all records, with their counts.

    One aggregation pass with per-task partial counts (memory bounded by
    the number of distinct origins per task, spilling if needed); the
    threshold is applied with a window over the small per-origin result.
    """
    per_origin = (ontime.select(clean_code("Origin").alias("origin"))
                  .groupBy("origin").agg(F.count(F.lit(1)).alias("est_count")))
    total = F.sum("est_count").over(Window.partitionBy())
    return (per_origin.withColumn("n_all", total)
            .where(F.col("origin").isNotNull() & (F.col("est_count") >= F.lit(share) * F.col("n_all")))
            .select("origin", "est_count"))



def delay_by_departure_hour(ontime: DataFrame) -> DataFrame:
    """Arrival delay by scheduled departure hour (``CRSDepTime`` div 100).

    Rows: flights not cancelled with a readable arrival delay and scheduled
    departure. One row per hour: flights, mean delay and share late.
    """
    hour = (lenient_int("CRSDepTime") / 100).cast("int")
    return (filter_cancelled(ontime)
            .select(hour.alias("hour"), lenient_int("ArrDelay").alias("d"))
            .where(F.col("hour").isNotNull() & F.col("d").isNotNull())
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("n_flights"), F.avg("d").alias("avg_arr_delay"),
                 F.avg(F.when(F.col("d") >= LATE_MINUTES, 1.0).otherwise(0.0)).alias("share_late")))
