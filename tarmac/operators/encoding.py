"""Category vocabularies, integer codes, indicator slots and feature vectors.

A vocabulary gives each value of a categorical column a 0-based code by
falling frequency, ties broken by ascending text. Column ``c`` with ``n``
values owns ``n - 1`` indicator slots: code ``i < n - 1`` sets slot ``i`` and
the last code sets none. Numeric features take the first slots, then the
categorical blocks follow in column order.

The vocabulary is the one thing fitted here; it is counted with one
distributed aggregation and kept on the driver (its size is bounded by the
distinct category values, and checked). Codes are attached with broadcast
hash joins, and vectors are built from plain column expressions, so the
full-width vector of a flight never has to exist to train or score models.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.codes import category_text
from tarmac.sizing import BROADCAST_ROW_LIMIT, persisted

# Upper bound on the vocabulary size kept on the driver.
MAX_VOCABULARY_VALUES = 5_000_000


def index_column(name: str) -> str:
    """Name of the code column of categorical ``name``."""
    return f"Ind_{name}"


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n_rows, code)`` for every value of every column.

    Values are compared as exact text with NULL read as ``'NA'``. The stacked
    ``(column_name, value)`` pairs are counted by one hash aggregate with
    map-side partial counts, so a value held by a third of all rows costs one
    partial row per task. Codes come from a window over the small result.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), category_text(c).alias("value"))
        for c in columns]))
    counts = (df.select(pairs.alias("p")).select("p.*")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))
    order = Window.partitionBy("column_name").orderBy(F.desc("n_rows"), F.asc("value"))
    return counts.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


@dataclass(frozen=True)
class Vocabulary:
    """Fitted values per categorical column, in code order, with their counts."""

    columns: tuple[str, ...]
    values: dict[str, tuple[str, ...]]
    counts: dict[str, tuple[int, ...]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str],
            max_values: int = MAX_VOCABULARY_VALUES) -> "Vocabulary":
        """Count the categories of ``df`` and keep them, in code order."""
        with persisted(count_categories(df, columns)) as table:
            n = table.count()
            if n > max_values:
                raise ValueError(f"{n} category values exceed the vocabulary limit {max_values}")
            rows = sorted(table.collect(), key=lambda r: (r.column_name, r.code))
        values = {c: [] for c in columns}
        counts = {c: [] for c in columns}
        for r in rows:
            values[r.column_name].append(r.value)
            counts[r.column_name].append(r.n_rows)
        return cls(tuple(columns), {c: tuple(v) for c, v in values.items()},
                   {c: tuple(v) for c, v in counts.items()})

    def size(self, column: str) -> int:
        return len(self.values[column])

    def width(self, column: str) -> int:
        """Indicator slots of ``column``: one fewer than its values, never below 0."""
        return max(self.size(column) - 1, 0)

    def n_values(self) -> int:
        return sum(self.size(c) for c in self.columns)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The vocabulary as ``(column_name, value, n_rows, code)`` rows."""
        rows = [(c, v, n, i) for c in self.columns
                for i, (v, n) in enumerate(zip(self.values[c], self.counts[c]))]
        return spark.createDataFrame(
            rows, "column_name string, value string, n_rows bigint, code int")

    def lookup(self, spark: SparkSession, column: str) -> DataFrame:
        """``(value, code)`` of one column, ready to join."""
        rows = [(v, i) for i, v in enumerate(self.values[column])]
        return spark.createDataFrame(rows, f"`{column}` string, `{index_column(column)}` int")

    def encode(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Attach ``Ind_<column>`` codes; values absent from the vocabulary get NULL.

        The categorical columns of ``df`` must already hold category text
        (see ``category_text``). Each lookup is broadcast only while its size
        stays under the broadcast limit; otherwise the join shuffles.
        """
        spark = df.sparkSession
        for c in columns or self.columns:
            side = self.lookup(spark, c)
            if self.size(c) <= BROADCAST_ROW_LIMIT:
                side = F.broadcast(side)
            df = df.join(side, on=c, how="left")
        return df


@dataclass(frozen=True)
class SlotLayout:
    """Where every numeric and indicator slot lies in the full feature vector."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    offsets: dict[str, int]
    widths: dict[str, int]
    values: dict[str, tuple[str, ...]]

    @classmethod
    def build(cls, numeric: Sequence[str], vocab: Vocabulary) -> "SlotLayout":
        offsets, widths, start = {}, {}, len(numeric)
        for c in vocab.columns:
            offsets[c], widths[c] = start, vocab.width(c)
            start += widths[c]
        return cls(tuple(numeric), tuple(vocab.columns), offsets, widths, dict(vocab.values))

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(self.widths.values())

    def describe(self, slot: int) -> tuple[str, str | None, int | None]:
        """``(column_name, category value, code)`` of a slot; value is None for numerics."""
        if slot < len(self.numeric):
            return self.numeric[slot], None, None
        for c in self.categorical:
            lo = self.offsets[c]
            if lo <= slot < lo + self.widths[c]:
                return c, self.values[c][slot - lo], slot - lo
        raise IndexError(f"slot {slot} outside a vector of width {self.width}")

    def slot_column(self, slot: int) -> Column:
        """Expression giving the raw (unscaled) value of one slot as a double."""
        name, _, code = self.describe(slot)
        if code is None:
            return F.col(name).cast("double")
        return F.when(F.col(index_column(name)) == code, 1.0).otherwise(0.0)

    def slot_columns(self, slots: Sequence[int]) -> list[Column]:
        return [self.slot_column(s) for s in slots]

    def dense_vector(self) -> Column:
        """The full vector as ``array<double>``: numerics, then one-hot blocks."""
        parts = [F.array(*[F.col(c).cast("double") for c in self.numeric])]
        for c in self.categorical:
            w = self.widths[c]
            if w == 0:
                continue
            # Zeros before the row's code, a 1 unless it sets no slot, and zeros after it.
            before = F.coalesce(F.least(F.col(index_column(c)), F.lit(w)), F.lit(w))
            ones = (before < w).cast("int")
            parts += [F.array_repeat(F.lit(0.0), before), F.array_repeat(F.lit(1.0), ones), F.array_repeat(F.lit(0.0), F.lit(w) - before - ones)]
        return F.concat(*parts) if len(parts) > 1 else parts[0]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """``(slot, column_name, value)`` for every slot, in slot order."""
        rows = [(s, *self.describe(s)[:2]) for s in range(self.width)]
        return spark.createDataFrame(rows, "slot int, column_name string, value string")

    def indicator_frame(self, spark: SparkSession) -> DataFrame:
        """``(column_name, code, slot)`` for every indicator slot."""
        rows = [(c, i, self.offsets[c] + i) for c in self.categorical for i in range(self.widths[c])]
        return spark.createDataFrame(rows, "column_name string, code int, slot int")


def one_hot_rows(df: DataFrame, vocab: Vocabulary, key: str = "row_id") -> DataFrame:
    """One row per (record, categorical column): block width and the hot slot.

    ``hot_slot`` is the code when it is below the block width, else NULL
    (the last value of a column sets no slot).
    """
    parts = []
    for c in vocab.columns:
        code = F.col(index_column(c))
        w = vocab.width(c)
        parts.append(F.struct(F.lit(c).alias("column"), F.lit(w).alias("width"),
                              F.when(code < w, code).alias("hot_slot")))
    return (df.select(key, F.explode(F.array(*parts)).alias("h"))
            .select(key, "h.column", "h.width", "h.hot_slot"))


def l1_normalize(values: Sequence[Column]) -> list[Column]:
    """Divide each value by the row's sum of absolute values; zeros stay zeros."""
    scaled = l1_normalize_array(F.array(*[v.cast("double") for v in values]))
    return [scaled[i] for i in range(len(values))]


def l1_normalize_plain(values: Sequence[Column]) -> list[Column]:
    """As ``l1_normalize``, without lambda functions, which the arguments of a Python function can't hold."""
    total = None
    for v in values:
        total = F.abs(v) if total is None else total + F.abs(v)
    return [F.when(total == 0, v).otherwise(v / total) for v in values]


def l1_normalize_array(arr: Column) -> Column:
    """Per-row L1 normalisation of an ``array<double>`` column."""
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    # The sum is bound to a variable: written into the division, it would be taken again for every value.
    return F.transform(F.array(total), lambda t: F.when(t == 0, arr).otherwise(F.transform(arr, lambda x: x / t)))[0]
