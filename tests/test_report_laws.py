"""Jobs without an exact SQL form, checked by their laws or a brute-force version.

Delay percentiles must be values of their group within the stated rank
error; the seasonal sample must be reproducible, whole per key and of the
expected size; the unseen-category report must equal a set difference
computed in plain Python.
"""

from __future__ import annotations

import math

import pytest

from tests.conftest import data_dir
from tarmac import jobs
from tarmac.roles import CATEGORICAL_FEATURES

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_quantiles_within_rank_error(spark, folder):
    root = data_dir(folder)
    got = jobs.approx_delay_quantiles(spark, root).collect()
    assert got, "no carriers"
    # Delay values per carrier, read by the integer rule (tested on its own) after
    # the cancellation filter (tested against SQL).
    from tarmac.functions.numbers import lenient_int
    from tarmac.operators.cleaning import filter_cancelled
    from tarmac.sources.tables import FlightTables
    from pyspark.sql import functions as F
    kept = (filter_cancelled(FlightTables(spark, root).ontime())
            .select(F.upper(F.trim("UniqueCarrier")).alias("carrier"),
                    lenient_int("ArrDelay").alias("d"))
            .where(F.col("d").isNotNull()).collect())
    groups: dict = {}
    for r in kept:
        groups.setdefault(r.carrier, []).append(r.d)
    assert {r.carrier for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.carrier])
        n = len(values)
        assert r.n_flights == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            below = sum(x < v for x in values)
            at_or_below = sum(x <= v for x in values)
            assert below <= (q + 0.01) * n
            assert at_or_below >= (q - 0.01) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_by_season_laws(spark, folder):
    root = data_dir(folder)
    sample = jobs.sample_by_season(spark, root).collect()
    again = jobs.sample_by_season(spark, root).collect()
    assert sorted(map(tuple, sample)) == sorted(map(tuple, again))

    from tarmac.plans.prepare import prepare_flights
    from tarmac.sources.tables import FlightTables
    rows = prepare_flights(FlightTables(spark, root).ontime()).assembled() \
        .select("row_id", "Season", "label").collect()
    population = [tuple(r) for r in rows]
    # Every sampled row is an input row, unchanged, and copies of a key go together.
    pool: dict = {}
    for r in population:
        pool.setdefault(r, 0)
        pool[r] += 1
    taken: dict = {}
    for r in sample:
        taken[tuple(r)] = taken.get(tuple(r), 0) + 1
    assert all(r in pool and taken[r] == pool[r] for r in taken)
    sampled_ids = {r[0] for r in taken}
    assert all(r[0] not in sampled_ids or r in taken for r in population)
    # Per season the size is within four standard deviations of 1%.
    for s in {r[1] for r in population}:
        n = sum(1 for r in population if r[1] == s)
        k = sum(1 for r in sample if r.Season == s)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1e-9


def test_sample_does_not_depend_on_partitioning(spark):
    from pyspark.sql import functions as F
    from tarmac.functions.hashing import seeded_uniform
    df = spark.range(0, 20000).withColumnRenamed("id", "row_id")
    pick = seeded_uniform(F.col("row_id"), 7) < 0.01
    a = sorted(r.row_id for r in df.where(pick).collect())
    b = sorted(r.row_id for r in df.repartition(13).where(pick).collect())
    c = sorted(r.row_id for r in df.where(seeded_uniform(F.col("row_id"), 8) < 0.01).collect())
    assert a == b and a != c
    assert abs(len(a) - 200) <= 4 * math.sqrt(20000 * 0.01 * 0.99)


@pytest.mark.parametrize("folder", FOLDERS)
def test_unseen_categories_are_a_set_difference(spark, folder):
    root = data_dir(folder)
    got = {(r.column_name, r.value): r.n_requests
           for r in jobs.unseen_category_report(spark, root).collect()}
    vocab: dict = {}
    for r in jobs.category_vocabulary(spark, root).collect():
        vocab.setdefault(r.column_name, set()).add(r.value)

    from tarmac.functions.calendar import season
    from tarmac.functions.numbers import lenient_int
    from tarmac.sources.tables import FlightTables
    requests = FlightTables(spark, root).schedules().select(
        *[c for c in CATEGORICAL_FEATURES if c != "Season"],
        season(lenient_int("Month")).alias("Season")).collect()
    expected: dict = {}
    for r in requests:
        for c in CATEGORICAL_FEATURES:
            v = "NA" if r[c] is None else r[c]
            if v not in vocab.get(c, set()):
                expected[(c, v)] = expected.get((c, v), 0) + 1
    assert got == expected
