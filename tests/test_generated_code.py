"""Row-wise steps that run on every record stay small enough for the JVM to compile, and do nothing twice."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from tarmac.functions.numbers import lenient_int
from tarmac.operators.cleaning import filter_cancelled
from tarmac.operators.encoding import SlotLayout, Vocabulary, l1_normalize
from tarmac.plans.prepare import typed_flights
from tarmac.roles import ONTIME_COLUMNS

# Longer methods are only interpreted (HotSpot's HugeMethodLimit).
LONGEST_COMPILED = 8000


def longest_method(df) -> int:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("codegen")
    assert "WholeStageCodegen subtrees" in text.getvalue()
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue())), default=0)


def test_reading_flight_records_is_compiled(spark):
    raw = spark.range(3).select(F.col("id").alias("row_id"), *[F.col("id").cast("string").alias(c) for c in ONTIME_COLUMNS])
    assert longest_method(typed_flights(filter_cancelled(raw))) < LONGEST_COMPILED


def test_scaling_writes_the_sum_of_a_row_once(spark):
    rows = spark.range(3).select(*[(F.col("id") + i).cast("double").alias(f"s{i}") for i in range(14)])
    scaled = rows.select(l1_normalize([F.col(c) for c in rows.columns])[1].alias("x"))
    assert [r.x for r in scaled.collect()] == [(i + 1) / (14 * i + 91) for i in range(3)]
    assert scaled._jdf.queryExecution().analyzed().toString().count("abs(") == 1


def test_vectors_call_no_function_for_each_slot(spark):
    vocabulary = Vocabulary(("c",), {"c": ("a", "b", "d")}, {"c": (3, 2, 1)})
    rows = spark.createDataFrame([(1.5, 0), (2.5, 1), (3.5, 2), (4.5, None)], "n double, Ind_c int")
    vectors = rows.select(SlotLayout.build(["n"], vocabulary).dense_vector().alias("v"))
    assert [r.v for r in vectors.collect()] == [[1.5, 1.0, 0.0], [2.5, 0.0, 1.0], [3.5, 0.0, 0.0], [4.5, 0.0, 0.0]]
    assert "lambda" not in vectors._jdf.queryExecution().toString()


def test_seasons_need_no_number_but_the_month(spark):
    raw = spark.range(3).select(F.col("id").alias("row_id"), *[F.col("id").cast("string").alias(c) for c in ONTIME_COLUMNS])
    seasons = typed_flights(raw).select("Season")
    assert [r.Season for r in seasons.collect()] == ["Autumn", "Winter", "Winter"]
    assert "transform(" not in seasons._jdf.queryExecution().optimizedPlan().toString()


def test_plain_numbers_are_read_before_any_pattern(spark):
    numbers = spark.createDataFrame([("12",), ("0730",), ("NA",), ("\t12",), ("-0",), ("12\n",), (None,)], "x string").select(lenient_int("x").alias("n"))
    assert [r.n for r in numbers.collect()] == [12, 730, None, None, 0, 12, None]
    plan = numbers._jdf.queryExecution().analyzed().toString()
    assert plan.index("cast(try_cast(x") < plan.index("regexp_extract(")
