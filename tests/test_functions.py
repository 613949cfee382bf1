"""Column functions and small operators on literal tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.functions.calendar import epoch_seconds, iso_date, season
from tarmac.functions.distributions import f_upper_tail_values
from tarmac.functions.hashing import md5_train_flag, train_bound
from tarmac.functions.numbers import lenient_int
from tarmac.operators.encoding import SlotLayout, Vocabulary, l1_normalize, l1_normalize_array


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_int_rule(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    cases = {" 7 ": 7, "+7": 7, "-3": -3, "0730": 730, "12.7": 12, "-0.9": 0, "0.00": 0, ".5": 0,
             "5.": 5, ".": 0, "-.5": 0, "NA": None, "": None, "1e2": None, "-": None,
             "2147483648": None, "-2147483648": -2147483648, "1.2.3": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    got = {r.x: r.v for r in df.select("x", lenient_int("x").alias("v")).collect()}
    spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == cases


def test_season_defaults_to_autumn(spark):
    months = ["12", "3", "8", "9", "13", "NA", None]
    df = spark.createDataFrame([(m,) for m in months], "m string")
    got = [r.s for r in df.select(season(lenient_int("m")).alias("s")).collect()]
    assert got == ["Winter", "Spring", "Summer", "Autumn", "Autumn", "Autumn", "Autumn"]


def test_iso_date_and_epoch(spark):
    df = spark.createDataFrame([("1990", "3", "5"), ("1990", "NA", "5"), ("1990", "2", "30"),
                                ("2040", "1", "1")], "y string, m string, d string")
    y, m, d = lenient_int("y"), lenient_int("m"), lenient_int("d")
    rows = df.select(iso_date(y, m, d).alias("t"), epoch_seconds(y, m, d).alias("e")).collect()
    assert [r.t for r in rows] == ["1990-03-05", None, "1990-02-30", "2040-01-01"]
    assert rows[0].e == 636595200 and rows[1].e is None and rows[2].e is None
    assert rows[3].e == 2208988800  # beyond 2038: stays a 64-bit value


def test_split_is_partition_independent(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "row_id")
    a = {r.row_id: r.t for r in df.select("row_id", md5_train_flag(F.col("row_id")).alias("t")).collect()}
    b = {r.row_id: r.t for r in df.repartition(7).select("row_id", md5_train_flag(F.col("row_id")).alias("t")).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.77 < share < 0.83
    assert train_bound(0.8) == "cccccccc"


def test_vocabulary_ties_sort_as_text(spark):
    df = spark.createDataFrame([("2",), ("10",), ("1",), ("z",), ("z",)], "x string")
    vocab = Vocabulary.fit(df, ["x"])
    assert vocab.values["x"] == ("z", "1", "10", "2")
    assert vocab.width("x") == 3
    coded = vocab.encode(df).collect()
    assert {r.x: r.Ind_x for r in coded} == {"z": 0, "1": 1, "10": 2, "2": 3}


def test_single_value_column_has_no_slots(spark):
    df = spark.createDataFrame([("a", "p"), ("a", "q")], "x string, y string")
    vocab = Vocabulary.fit(df, ["x", "y"])
    layout = SlotLayout.build(["n"], vocab)
    assert vocab.width("x") == 0 and layout.width == 2
    assert layout.describe(1) == ("y", "p", 0)


def test_l1_normalize_per_row(spark):
    df = spark.createDataFrame([([0.0],), ([-4.0],), ([9.0],), ([-1.0, 3.0],)], "f array<double>")
    got = [r.g for r in df.select(l1_normalize_array(F.col("f")).alias("g")).collect()]
    assert got == [[0.0], [-1.0], [1.0], [-0.25, 0.75]]
    two = spark.createDataFrame([(-1.0, 3.0), (0.0, 0.0)], "a double, b double")
    cols = l1_normalize([F.col("a"), F.col("b")])
    assert [tuple(r) for r in two.select(*cols).collect()] == [(-0.25, 0.75), (0.0, 0.0)]


def test_f_upper_tail_has_its_closed_forms():
    """With two degrees of freedom above or below the line, the tail is a power."""
    f, d = (v.ravel() for v in np.meshgrid([0.01, 0.5, 1.0, 3.0, 20.0], [1.0, 5.0, 80.0, 1e4, 1e9]))
    two = np.full_like(f, 2.0)
    np.testing.assert_allclose(f_upper_tail_values(f, two, d), np.exp(-d / 2 * np.log1p(2 * f / d)), rtol=1e-8, atol=1e-14)
    np.testing.assert_allclose(f_upper_tail_values(f, d, two), -np.expm1(-d / 2 * np.log1p(2 / (d * f))), rtol=1e-8, atol=1e-14)
    odd = f_upper_tail_values(np.array([0.0, -1.0, np.inf, np.nan, 1.0]), np.ones(5), np.array([3.0, 3, 3, 3, 0]))
    np.testing.assert_array_equal(odd, [1, 1, 0, np.nan, np.nan])
