"""Token ids of a corpus in compact files.

A file is a Parquet table with one row per block of consecutive documents:

``part``, ``block``
    The part of the corpus, in ascending id order, and the block's number in it.
``ranks``
    The block's distinct token ids as little-endian unsigned 32-bit integers,
    the most frequent first. A token is stored as its place in this list.
``control``
    Two bits a token, four tokens a byte from the low bits up: the bytes its
    place takes, less one.
``data``
    The places, little-endian, in one to four bytes each, one after another.
``doc_ids``, ``lengths``
    Each document's id and number of tokens.

As the sizes stand apart from the data, a reader looks up the four sizes of
each control byte in a table and gathers all bytes at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import documents, slices
from tarmac.llm.text_encoder import ENCODED_BYTES, encoder, tokenizer_definition
from tarmac.sizing import scratch_path

# Tokens of one block, unless a single document has more.
BLOCK_TOKENS = 1 << 20
END_ID = 0
BLOCKS = "block long, ranks binary, control binary, data binary, doc_ids array<long>, lengths array<long>"
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)


def encode(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``ranks``, ``control`` and ``data`` of a block's token ids."""
    counts = np.bincount(ids)
    ranks = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    place = np.zeros(len(counts), dtype=np.uint32)
    place[ranks] = np.arange(len(ranks))
    places = place[ids]
    sizes = 1 + (places > 0xFF) + (places > 0xFFFF) + (places > 0xFFFFFF)
    used = np.arange(4) < sizes[:, None]
    data = places.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    codes = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    codes[:len(ids)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    return ranks.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode(ranks: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` token ids of a block, as ``encode`` got them."""
    sizes = _SIZES[np.frombuffer(control, np.uint8)].ravel()[:count]
    used = np.arange(4, dtype=np.uint8) < sizes[:, None]
    places = np.zeros((count, 4), dtype=np.uint8)
    places[used] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranks, "<u4")[places.view("<u4").ravel()]


def _blocks(definition, block_tokens: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of one task's documents, which come in ascending id order."""
    encode_texts = encoder(definition.value)
    doc_ids, found, size, number = [], [], 0, 0

    def block() -> pa.RecordBatch:
        ranks, control, data = encode(np.concatenate(found))
        rows = {"block": number, "ranks": ranks, "control": control, "data": data, "doc_ids": doc_ids, "lengths": [len(x) for x in found]}
        return pa.RecordBatch.from_pylist([rows], pa.schema([
            ("block", pa.int64()), ("ranks", pa.binary()), ("control", pa.binary()), ("data", pa.binary()),
            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]))

    for part in slices(batches, "text", limit=ENCODED_BYTES):
        all_ids, starts = encode_texts(part.column("text"))
        for doc_id, ids in zip(part.column("doc_id").to_pylist(), np.split(all_ids, starts[1:-1])):
            if size and size + len(ids) >= block_tokens:
                yield block()
                doc_ids, found, size, number = [], [], 0, number + 1
            doc_ids.append(doc_id)
            found.append(np.append(ids, np.uint32(END_ID)))
            size += len(ids) + 1
    if found:
        yield block()


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str | None = None, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode whole texts and write them to ``path`` in ascending id order.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. A
    null text counts as empty. Every document ends with the id 0. Rows without
    an id are left out; repeated rows are written each time.
    ``tokenizer_file`` is a definition for the tokenizers library, by default
    ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``.
    A block has at most ``block_tokens`` tokens, unless a single document has more.
    """
    definition = tokenizer_definition(docs.sparkSession, tokenizer_file)
    ordered = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(partial(_blocks, definition, block_tokens), BLOCKS).withColumn("part", F.spark_partition_id()).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode blocks: per document its tokens before it in the part's block, count and checksum."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            lengths = np.array(block["lengths"], dtype=np.int64)
            ends = np.cumsum(lengths)
            ids = decode(block["ranks"], block["control"], block["data"], int(ends[-1])).astype("<u4")
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - lengths, ends)]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ends), block["block_start"])), pa.array(block["doc_ids"], pa.int64()),
                pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                ["block_start", "doc_id", "before", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in files of ``write_tokens``.

    ``start`` counts the tokens of all documents before it. Starts add up
    over parts first and then over the blocks of each part.
    """
    blocks = spark.read.schema(f"{BLOCKS}, part int").parquet(path)
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", earlier(Window.orderBy("part")).alias("part_start"))
    starts = (sizes.select("part", "block", earlier(Window.partitionBy("part").orderBy("block")).alias("block_start"))
              .join(parts, "part").select("part", "block", (F.col("block_start") + F.col("part_start")).alias("block_start")))
    found = (blocks.join(starts, ["part", "block"])
             .select("ranks", "control", "data", "doc_ids", "lengths", "block_start")
             .mapInArrow(_documents, "block_start long, doc_id long, before long, n_tokens long, ids_crc32 long"))
    return found.select("doc_id", (F.col("block_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list its documents as read back from them."""
    return token_index(documents(spark, folder))


def token_index(docs: DataFrame) -> DataFrame:
    """Write documents as token files in the cluster's shared folder and list them as read back."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path)
    return read_token_index(docs.sparkSession, path)
