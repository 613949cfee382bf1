"""From raw flight records to the coded model table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.calendar import epoch_seconds, season
from tarmac.functions.codes import category_text
from tarmac.functions.hashing import SPLIT_SEED, TRAIN_BOUND_80, md5_train_flag
from tarmac.functions.numbers import lenient_int
from tarmac.operators.cleaning import filter_cancelled
from tarmac.operators.encoding import SlotLayout, Vocabulary, index_column
from tarmac.roles import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, RAW_NUMERIC_COLUMNS
from tarmac.sizing import spread

# Raw categorical text columns kept as-is (Season is derived from Month).
RAW_CATEGORICALS = ["Origin", "Dest", "UniqueCarrier", "DayofMonth", "DayOfWeek"]


def typed_flights(raw: DataFrame, zone: str = "UTC", key: str = "row_id", year_column: str | None = None) -> DataFrame:
    """Typed columns of flight records, before any fitting.

    Numerics and the label are read by the lenient integer rule,
    ``TimeAsEpoch`` is midnight of the flight date in ``zone``, ``Season``
    comes from the month, and categoricals keep their raw text with NULL
    read as ``'NA'``. Works for any frame with the export's text columns
    (the label may be absent, as for scoring requests). ``year_column`` names
    an extra column for the year, which is no feature.
    """
    # Numbers are read as one array: generated code for a dozen of them, in one method with what follows,
    # would be too long for the JVM to compile, and an interpreted one takes ten times as long.
    numbers = [*RAW_NUMERIC_COLUMNS, *([LABEL] if LABEL in raw.columns else []), "Year", "Month", "DayofMonth"]
    texts = ["Origin", "Dest", "UniqueCarrier", "DayofMonth", "DayOfWeek"]
    # The season's month is read on its own, so that counting categories needs no other number.
    read = raw.select(key, F.transform(F.array(*numbers), lenient_int).alias("_numbers"), lenient_int("Month").alias("_month"),
                      *[category_text(c).alias(c) for c in texts])
    value = {c: F.col("_numbers")[i] for i, c in enumerate(numbers)}
    features = [value[c].alias(c) for c in numbers[:-3]]
    epoch = epoch_seconds(value["Year"], value["Month"], value["DayofMonth"], zone).alias("TimeAsEpoch")
    n = len(RAW_NUMERIC_COLUMNS)
    return read.select(key, *features[:n], epoch, *features[n:], *texts[:4], season(F.col("_month")).alias("Season"), "DayOfWeek",
                       *([value["Year"].alias(year_column)] if year_column else []))


def assembled_rows(typed: DataFrame) -> DataFrame:
    """Typed records with every numeric present, with ``label``; needs no vocabulary."""
    present = reduce(and_, (F.col(c).isNotNull() for c in NUMERIC_FEATURES))
    return typed.where(present).withColumn("label", F.col(LABEL).cast("double"))


def usable_rows(typed: DataFrame, key: str = "row_id", seed: int = SPLIT_SEED, bound: str = TRAIN_BOUND_80) -> DataFrame:
    """Assembled records with a label, with ``is_train``; needs no vocabulary."""
    return assembled_rows(typed).where(F.col(LABEL).isNotNull()).withColumn("is_train", md5_train_flag(F.col(key), seed, bound))


@dataclass
class PreparedFlights:
    """The model table together with what was fitted to build it."""

    table: DataFrame
    vocab: Vocabulary
    layout: SlotLayout
    key: str = "row_id"
    cached: DataFrame | None = None

    def release(self) -> None:
        """Drop the persisted typed records, if any."""
        if self.cached is not None:
            self.cached.unpersist()
            self.cached = None

    def __enter__(self) -> "PreparedFlights":
        return self

    def __exit__(self, *exc) -> None:
        self.release()

    def usable(self, seed: int = SPLIT_SEED, bound: str = TRAIN_BOUND_80) -> DataFrame:
        """Rows with every numeric and the label present, with ``is_train`` and ``label``.

        ``is_train`` follows the md5 rule on the key, so it does not depend
        on partitioning and copies of a record share a side.
        """
        return usable_rows(self.table, self.key, seed, bound)

    def assembled(self) -> DataFrame:
        """Rows with every numeric present; the label is not looked at."""
        return assembled_rows(self.table)


def prepare_flights(raw: DataFrame, zone: str = "UTC", key: str = "row_id",
                    cache: bool = False) -> PreparedFlights:
    """Drop cancelled flights, type the columns, and code the six categoricals.

    The vocabularies are fitted on every kept record, copies included,
    before any split, so later training and test rows never meet an
    unseen value. Codes run from 0 for the most frequent value; equal
    counts order by ascending text.

    With ``cache``, numbers are parsed once: the vocabulary fit reads no more
    than the categories, and the coded table that feature scoring and model
    tables read is persisted; call ``release`` when done.
    """
    typed = typed_flights(filter_cancelled(spread(raw) if cache else raw), zone, key)
    vocab = Vocabulary.fit(typed, CATEGORICAL_FEATURES)
    layout = SlotLayout.build(NUMERIC_FEATURES, vocab)
    coded = vocab.encode(typed)
    table = coded.select(
        key, *NUMERIC_FEATURES, LABEL, *CATEGORICAL_FEATURES,
        *[F.col(index_column(c)).cast("int").alias(index_column(c)) for c in CATEGORICAL_FEATURES])
    if cache:
        table = table.persist(StorageLevel.MEMORY_AND_DISK)
    return PreparedFlights(table, vocab, layout, key, table if cache else None)


def model_table_columns(prepared: PreparedFlights) -> DataFrame:
    """The model table in report column order."""
    order = ["row_id", *RAW_NUMERIC_COLUMNS, "TimeAsEpoch", LABEL, *CATEGORICAL_FEATURES,
             *[index_column(c) for c in CATEGORICAL_FEATURES]]
    return prepared.table.select(*order)
