"""Passages that repeat across documents, removed to the byte.

Sorting all strings of ``LENGTH`` bytes finds them. One sorted list of a whole
corpus would need one machine, so equal passages are first brought together by their
content: every stretch of ``LENGTH`` bytes has an anchor, the smallest hash of
its ``ANCHOR``-byte strings, and equal stretches have equal anchors. Stretches
whose anchor occurs in one document only are never moved.

1. Documents are packed into slices of about a megabyte, compressed, in a
   scratch table. All later steps exchange positions within slices.
2. Each slice sends its anchors' hashes to ranges of hashes; each range tells
   the slices which of them occur elsewhere, one bit an anchor, and which are
   frequent.
3. Slices send the stretches around shared anchors, equal ones once, to
   content buckets. Around a frequent anchor each context of ``LENGTH`` bytes
   goes to a bucket by its own content, so that a common phrase with different
   text around it does not fill one bucket. A bucket sorts all
   contexts, equal ones in document order; one whose first equal comes from a
   smaller document is a match.
4. Matches go back to their slices, where covered bytes are cut out.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents, mix, saved, slices, span_hashes, text_bytes

LENGTH, ANCHOR = 50, 16
# Text of a slice, and expected anchors of a hash range or content bucket.
SLICE_TEXT = 1 << 20
GROUP_ANCHORS = 300_000
# Stretches from which on an anchor is too frequent for one bucket.
FREQUENT = 20_000

_SLICE = "slice_id long, doc_ids array<long>, sizes array<long>, texts binary"
_ANCHORS = "part int, slice_id long, hashes binary, counts binary"
_SHARED = "slice_id long, part int, shared binary, frequent binary"
_STRETCHES = "part int, slice_id long, texts binary, sizes binary, doc_ids binary, starts binary, again_starts binary, again_ends binary"
_MATCHES = "slice_id long, starts binary, ends binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of documents in ascending id order."""
    for part in slices(batches, "text", limit=SLICE_TEXT):
        part = part.take(pc.sort_indices(part.column("doc_id")))
        data, offsets = text_bytes(part.column("text"))
        yield _rows(_SLICE, slice_id=[random.getrandbits(63)], doc_ids=[part.column("doc_id").to_pylist()],
                    sizes=[np.diff(offsets)], texts=[pa.compress(data.tobytes(), "zstd", asbytes=True)])


def _rows(schema: str, **columns) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "string": pa.string()}
    kinds = dict(entry.split(" ") for entry in schema.split(", "))
    return pa.RecordBatch.from_arrays([pa.array(columns[name], types[kinds[name]]) for name in kinds], list(kinds))


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of Arrow batches, one at a time in memory."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


def _open(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A slice's bytes, where its documents start, and their ids."""
    offsets = np.append(0, np.cumsum(np.array(row["sizes"], dtype=np.int64)))
    data = pa.decompress(row["texts"], int(offsets[-1]), "zstd", asbytes=True) if offsets[-1] else b""
    return np.frombuffer(data, np.uint8), offsets, np.array(row["doc_ids"], dtype=np.int64)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of contexts with one anchor: its hash, document, first byte and past-the-last byte.

    Every string of ``LENGTH`` bytes inside a document lies in exactly one stretch.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64)
    value = data.astype(np.uint64)
    for width in (1, 2, 4):
        value = value[:-width] << np.uint64(8 * width) | value[width:]
    least = mix(value[:-8] * np.uint64(0x9E3779B97F4A7C15) + value[8:])
    width, target = 1, LENGTH - ANCHOR + 1
    while width < target:
        step = min(width, target - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    # A context belongs to the document it starts in and must end there.
    sizes = np.diff(offsets)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    long = sizes >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:len(least)], dtype=np.int8) > 0
    begins = np.append(True, least[1:] != least[:-1])
    begins[offsets[:-1][long]] = True
    begins &= inside
    starts = np.flatnonzero(begins)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)) - 1 + LENGTH, offsets[doc + 1])
    # The smallest hashes are mostly low numbers; mixed again, they spread evenly over ranges.
    return mix(least[starts]), doc, starts, ends


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Range of each hash; ``parts`` equal ranges cover all hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _short(hashes: np.ndarray) -> np.ndarray:
    """Bits of the hashes that tell them apart within their range."""
    return hashes.astype(np.uint32)


def _send_anchors(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _each(batches):
        hashes, counts = np.unique(anchors(*_open(row)[:2])[0], return_counts=True)
        cuts = np.searchsorted(_part(hashes, parts), np.arange(parts + 1))
        used = np.flatnonzero(np.diff(cuts))
        short, counts = _short(hashes), np.minimum(counts, 0xFFFF).astype(np.uint16)
        yield _rows(_ANCHORS, part=used, slice_id=np.full(len(used), row["slice_id"]), hashes=[short[cuts[p]:cuts[p + 1]].tobytes() for p in used],
                    counts=[counts[cuts[p]:cuts[p + 1]].tobytes() for p in used])


def _find_shared(frequent: int, group: pa.Table) -> pa.Table:
    """For each slice of a hash range, two bits an anchor: whether another slice has it too, and whether it is frequent."""
    lists = [np.frombuffer(x, np.uint32) for x in group["hashes"].to_pylist()]
    _, place, slices_with = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    total = np.bincount(place, np.concatenate([np.frombuffer(x, np.uint16) for x in group["counts"].to_pylist()]))
    cuts = np.cumsum([len(x) for x in lists])[:-1]
    bits = lambda found: [np.packbits(x).tobytes() for x in np.split(found[place], cuts)]
    return pa.Table.from_batches([_rows(_SHARED, slice_id=group["slice_id"].to_pylist(), part=group["part"].to_pylist(),
                                        shared=bits(slices_with > 1), frequent=bits(total >= frequent))])


def _send_stretches(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches with shared anchors by content bucket; copies within the slice are settled here."""
    for row in _each(batches):
        data, offsets, doc_ids = _open(row)
        hashes, doc, starts, ends = anchors(data, offsets)
        distinct, place = np.unique(hashes, return_inverse=True)
        part = _part(distinct, parts)
        cuts = np.searchsorted(part, np.arange(parts + 1))
        shared, frequent = np.zeros((2, len(distinct)), dtype=bool)
        for found in row["found"] or ():
            a, b = cuts[found["part"]], cuts[found["part"] + 1]
            shared[a:b] = np.unpackbits(np.frombuffer(found["shared"], np.uint8), count=b - a)
            frequent[a:b] = np.unpackbits(np.frombuffer(found["frequent"], np.uint8), count=b - a)
        first = np.full(len(distinct), len(offsets))
        np.minimum.at(first, place, doc)
        last = np.zeros(len(distinct), dtype=np.int64)
        np.maximum.at(last, place, doc)
        keep = np.flatnonzero((shared | (first < last))[place])
        split, keep = keep[frequent[place[keep]]], keep[~frequent[place[keep]]]
        count = (ends - starts)[split] - LENGTH + 1
        single = np.repeat(starts[split] - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
        part = np.append(part[place[keep]], _part(span_hashes(data, single, single + LENGTH), parts))
        doc = np.append(doc[keep], np.repeat(doc[split], count))
        starts, ends = np.append(starts[keep], single), np.append(ends[keep], single + LENGTH)
        order = np.argsort(part, kind="stable")
        raw, bounds = data.tobytes(), np.searchsorted(part[order], np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(bounds)):
            seen: dict[bytes, int] = {}
            own, again = [], []
            for i in order[bounds[p]:bounds[p + 1]].tolist():
                owner = seen.setdefault(raw[starts[i]:ends[i]], i)
                (again if doc_ids[doc[i]] > doc_ids[doc[owner]] else own).append(i)
            yield _rows(_STRETCHES, part=[p], slice_id=[row["slice_id"]], texts=[b"".join(raw[starts[i]:ends[i]] for i in own)], sizes=[(ends - starts)[own].tobytes()],
                        doc_ids=[doc_ids[doc[own]].tobytes()], starts=[starts[own].tobytes()],
                        again_starts=[starts[again].tobytes()], again_ends=[ends[again].tobytes()])


def _in_smaller(data: np.ndarray, at: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """For each context that starts at ``at``, whether a smaller document has it too; ``doc_ids`` (ascending) has the document of each."""
    contexts = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]
    keys = np.ascontiguousarray(contexts).view(f"S{LENGTH}").ravel()
    rows = np.argsort(keys, kind="stable")
    keys = keys[rows]
    first = np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1]), np.arange(len(rows)), 0))
    found = np.zeros(len(rows), dtype=bool)
    found[rows] = doc_ids[rows[first]] < doc_ids[rows]
    return found


def _match(group: pa.Table) -> pa.Table:
    """Matches of one content bucket: for each slice the covered stretches."""
    numbers = lambda name: [np.frombuffer(x, np.int64) for x in group[name].to_pylist()]
    sizes, doc_ids, starts = (np.concatenate(numbers(name)) for name in ("sizes", "doc_ids", "starts"))
    owner = np.repeat(np.arange(group.num_rows), [len(x) for x in numbers("sizes")])
    texts = b"".join(group["texts"].to_pylist())
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(doc_ids, kind="stable")
    # Of equal stretches only those of the smallest document are indexed; the others are matches.
    seen: dict[bytes, int] = {}
    own, again = [], []
    for i in order.tolist():
        first = seen.setdefault(texts[begins[i]:begins[i] + sizes[i]], i)
        (again if doc_ids[i] > doc_ids[first] else own).append(i)
    indexed = b"\0".join(texts[begins[i]:begins[i] + sizes[i]] for i in own)
    own, again = np.array(own, dtype=np.int64), np.array(again, dtype=np.int64)
    room = sizes[own] + 1
    data = np.frombuffer(b"\0" + indexed, np.uint8)
    begins = np.cumsum(room) - room + 1
    count = sizes[own] - LENGTH + 1
    inner = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    context_docs = np.repeat(doc_ids[own], count)
    found = _in_smaller(data, np.repeat(begins, count) + inner, context_docs)
    matched, slice_of = (np.repeat(starts[own], count) + inner)[found], np.repeat(owner[own], count)[found]
    firsts = np.flatnonzero(np.append(True, (matched[1:] != matched[:-1] + 1) | (slice_of[1:] != slice_of[:-1])))[:len(matched)]
    lasts = np.append(firsts[1:], len(matched))[:len(firsts)] - 1
    all_starts = np.concatenate([matched[firsts], starts[again]])
    all_ends = np.concatenate([matched[lasts] + LENGTH, starts[again] + sizes[again]])
    all_owners = np.concatenate([slice_of[firsts], owner[again]])
    order = np.argsort(all_owners, kind="stable")
    cuts = np.searchsorted(all_owners[order], np.arange(group.num_rows + 1))
    lists = [[np.append(own_part, x).tobytes() for own_part, x in zip((values[order][a:b] for a, b in zip(cuts[:-1], cuts[1:])), numbers(name))]
             for values, name in ((all_starts, "again_starts"), (all_ends, "again_ends"))]
    return pa.Table.from_batches([_rows(_MATCHES, slice_id=group["slice_id"].to_pylist(), starts=lists[0], ends=lists[1])])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the covered bytes of each document of a slice."""
    for row in _each(batches):
        data, offsets, doc_ids = _open(row)
        starts, ends = (np.frombuffer(b"".join(found[name] for found in row["found"] or ()), np.int64) for name in ("starts", "ends"))
        cover = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
        gone = np.cumsum(cover[:-1]) > 0
        texts, removed, spans = [], [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            own = gone[a:b]
            texts.append(data[a:b][~own].tobytes())
            removed.append(int(own.sum()))
            spans.append(int((own & ~np.append(False, own[:-1])[:len(own)]).sum()))
        yield _rows(_KEPT, doc_id=doc_ids, n_bytes=np.diff(offsets), n_removed=removed, n_spans=spans, kept_text=texts)


_KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary"


def remove_repeats(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Cut every byte that lies in a ``LENGTH``-byte string which also starts in a document with a smaller id.

    ``docs`` has ``doc_id`` (long) and ``text``, taken as UTF-8; other columns
    are ignored. Returns ``doc_id, n_bytes, n_removed, n_spans, kept_text``:
    the text's bytes, how many were cut, in how many runs, and the bytes left.
    Strings are judged on the input, not on what is left. A null text is
    empty. Rows without an id are left out; rows that repeat an id do not
    count as smaller than one another. ``frequent`` only changes how the work
    is dealt out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = saved(docs.mapInArrow(_pack, _SLICE), "slices")
    size = packed.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    parts = 1 + int(size * 2 / (LENGTH - ANCHOR + 2) / GROUP_ANCHORS)

    def find_shared(group: pa.Table) -> pa.Table:
        return _find_shared(frequent, group)

    shared = packed.mapInArrow(partial(_send_anchors, parts), _ANCHORS).groupBy("part").applyInArrow(find_shared, _SHARED)
    found = lambda rows, *names: rows.groupBy("slice_id").agg(F.collect_list(F.struct(*names)).alias("found"))
    stretches = packed.join(found(shared, "part", "shared", "frequent"), "slice_id", "left").mapInArrow(partial(_send_stretches, parts), _STRETCHES)
    matches = stretches.groupBy("part").applyInArrow(_match, _MATCHES)
    return packed.join(found(matches, "starts", "ends"), "slice_id", "left").mapInArrow(_cut, _KEPT)


def corpus_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document of the corpus once repeated passages are cut."""
    return remove_repeats(documents(spark, folder)).withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")
