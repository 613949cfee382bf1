"""Helpers of the corpus operators: shared scratch tables, Arrow slices and word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarmac.sizing import scratch_path

# Bytes of text that one NumPy pass holds at a time; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20

# Random odd base and random byte values of the word hash, the same in every process.
_RANDOM = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as a Parquet table in the cluster's shared folder and read it back.

    Cuts the lineage: what follows neither recomputes the frame nor depends
    on the executors that made it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def slices(batches: Iterator[pa.RecordBatch], *text_columns: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of one slice stay near ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.zeros(batch.num_rows, dtype=np.int64)
        for name in text_columns:
            ends += np.cumsum(byte_lengths(batch.column(name)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Bytes of each text; 0 for null."""
    return np.diff(text_bytes(texts)[1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text starts (one entry more than texts)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last byte of each run of non-space bytes; texts never share a run."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    return starts, np.flatnonzero(inside & (~after | edge[1:])) + 1


def word_hashes(texts: pa.Array, bytes_as: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and where each text's words start.

    Words are runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return. ``bytes_as`` replaces each byte first; by
    default A-Z become a-z.
    """
    data, offsets = text_bytes(texts)
    data = bytes_as[data]
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by a polynomial over its bytes, wherever it lies."""
    power, inverse = _tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        base = np.full(n, _BASE, dtype=np.uint64)
        inverse = np.full(n, np.uint64(pow(int(_BASE), -1, 2**64)), dtype=np.uint64)
        base[0] = inverse[0] = 1
        tables = np.cumprod(base), np.cumprod(inverse)
        if n > 4 * SLICE_BYTES:  # one very long text: don't keep its tables
            return tables
        _powers = tables
    return _powers


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    return sets_of_runs(*word_hashes(texts), size)


def sets_of_runs(words: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """``shingle_sets`` of texts whose word hashes are known."""
    runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(31) + words[k:k + len(runs)] + np.uint64(k + 1))
    sets = []
    for start, stop in zip(bounds[:-1], bounds[1:]):
        if stop - start >= size:
            sets.append(np.unique(runs[start:stop - size + 1]))
        elif stop > start:
            short = np.array([stop - start], dtype=np.uint64)
            for k in range(start, stop):
                short = mix(short * np.uint64(37) + words[k:k + 1])
            sets.append(short)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
