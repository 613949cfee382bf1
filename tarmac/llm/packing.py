"""Training sequences of equal length, balanced by what attention over them costs.

A sequence holds pieces of several documents, and attention stays within a
piece. A piece of n tokens costs n for everything that grows with the tokens and
n * n / ``QUADRATIC`` for attention. Sequences of one long document therefore
cost more than those of many short ones, and a training step waits for the
dearest of its sequences.

Each task packs its documents in groups of some thousand sequences. What a
document has beyond whole sequences competes for the others: the longest first,
each goes to the sequence that costs least so far among those with room for all
of it. Documents that fit nowhere whole are cut to fill the remaining room. The
sequences of a group have room for exactly its tokens: the last, shorter ones
have lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents, slices
from tarmac.llm.text_encoder import ENCODED_BYTES, encoder, tokenizer_definition

SEQUENCE_TOKENS = 2048
# Tokens at which attention over a piece costs as much as all else.
QUADRATIC = 1024
# Tokens, and documents, of a group that is packed at once, unless a single document has more.
GROUP_TOKENS = 4 << 20
GROUP_DOCUMENTS = 1 << 16
END_ID = 1
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def cost(tokens: np.ndarray | int) -> np.ndarray | float:
    """Estimated cost of pieces of so many tokens."""
    return tokens + np.square(tokens, dtype=float) / QUADRATIC


def assign(sizes: np.ndarray, length: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Pack documents of ``sizes`` tokens; rows ``(document, start, size, sequence, offset)`` in order of the first two.

    All sequences are full. Their lengths are ``length``, and powers of two for
    what is left over all documents together.
    """
    whole = sizes // length
    document = np.repeat(np.arange(len(sizes)), whole)
    first = np.repeat(np.cumsum(whole) - whole, whole)
    start = (np.arange(len(document)) - first) * length
    pieces = [np.column_stack([document, start, np.full(len(document), length), np.arange(len(document)), np.zeros_like(document)])]

    rest = sizes - whole * length
    full, left = divmod(int(rest.sum()), length)
    room = np.array([length] * full + [1 << bit for bit in reversed(range(left.bit_length())) if left >> bit & 1], dtype=np.int64)
    size, spent, made, cut = room.copy(), np.zeros(len(room)), [], []

    def put(doc: int, at: int, tokens: int, place: int) -> None:
        made.append((doc, at, tokens, len(document) + place, size[place] - room[place]))
        room[place] -= tokens
        spent[place] += cost(tokens)

    for doc in np.argsort(-rest, kind="stable")[:np.count_nonzero(rest)].tolist():
        tokens = int(rest[doc])
        place = int(np.argmin(np.where(room >= tokens, spent, np.inf)))
        if room[place] >= tokens:
            put(doc, int(sizes[doc]) - tokens, tokens, place)
        else:
            cut.append(doc)
    for doc in cut:
        tokens = int(rest[doc])
        while tokens:
            place = int(np.argmax(room))
            taken = min(tokens, int(room[place]))
            put(doc, int(sizes[doc]) - tokens, taken, place)
            tokens -= taken
    pieces = np.concatenate([*pieces, np.array(made, dtype=np.int64).reshape(-1, 5)])
    return pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))]


def _pack(definition, length: int, group_tokens: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of one task's documents; its sequence numbers start with its partition's."""
    encode = encoder(definition.value)
    number = TaskContext.get().partitionId() << 40
    doc_ids, ids, sizes, tokens = [], [], [], 0

    def group() -> Iterator[pa.RecordBatch]:
        nonlocal number
        counts = np.concatenate(sizes)
        pieces = assign(counts, length)
        doc, start, size, sequence, offset = pieces.T
        # Pieces in document order follow one another in the ids.
        data, ends = np.concatenate(ids).astype("<u4").tobytes(), np.append(0, np.cumsum(size)) * 4
        owners = np.concatenate(doc_ids)
        step = max(1, ENCODED_BYTES // (4 * length))
        for a in range(0, len(pieces), step):
            part = slice(a, a + step)
            bounds = ends[a:a + step + 1]
            binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [
                None, pa.py_buffer(bounds - bounds[0]), pa.py_buffer(data[bounds[0]:bounds[-1]])])
            yield pa.RecordBatch.from_arrays([
                pa.array(owners[doc[part]]), pa.array(start[part]), pa.array(size[part]), pa.array(counts[doc[part]]),
                pa.array(number + sequence[part]), pa.array(offset[part]), binary.cast(pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        number += int(sequence.max()) + 1

    for part in slices(batches, "text", limit=ENCODED_BYTES):
        found, starts = encode(part.column("text"))
        found = np.insert(found, starts[1:], np.uint32(END_ID))
        doc_ids.append(part.column("doc_id").to_numpy())
        ids.append(found)
        sizes.append(np.diff(starts) + 1)
        tokens += len(found)
        if tokens >= group_tokens or sum(map(len, sizes)) >= GROUP_DOCUMENTS:
            yield from group()
            doc_ids, ids, sizes, tokens = [], [], [], 0
    if tokens:
        yield from group()


def pack(docs: DataFrame, tokenizer_file: str | None = None, length: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pack the token ids of whole texts into sequences of ``length`` tokens.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. A
    null text counts as empty. Every document ends with the id 1. Rows without
    an id are left out; repeated rows are packed each time.
    ``tokenizer_file`` is a definition for the tokenizers library, by default
    ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``.

    Returns one row per piece: ``doc_id``; ``start``, its document's ids before
    it; ``length``; ``doc_tokens``, all ids of the document; ``sequence_id``;
    ``offset``, the ids before it in the sequence; and ``ids`` as little-endian
    unsigned 32-bit integers. Texts are not shuffled. Sequences are shorter
    than ``length`` only at the end of a group, where their lengths are powers
    of two; none has gaps.
    """
    definition = tokenizer_definition(docs.sparkSession, tokenizer_file)
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_pack, definition, length, group_tokens), PIECES)


def corpus_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus packed into training sequences, with a checksum of each piece."""
    return pack(documents(spark, folder)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
