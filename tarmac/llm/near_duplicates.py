"""Near-duplicate documents by one-permutation MinHash.

One hash of every shingle fills all positions of a signature: the hash range
is cut into bins and each bin keeps its smallest hash. An empty bin borrows
the value of the first filled bin in a fixed random order of its own
(optimal densification), so short texts are compared as fairly as long ones.
Bands of neighbouring bins are bucket keys, and documents that share a bucket
may be linked. Comparing all of them would grow with the square of a group, so
candidate edges form stars: in each bucket one document is the centre, and the
others have an edge to it. Documents that hang together over such edges are a
family.

A family's documents are told apart by their changes: the shingles in which a
document differs from the family's pattern, the set of shingles that most of
its members have. Two documents that share ``s`` changes differ in ``|A| + |B| - 2s``
shingles, where ``A`` and ``B`` are their changes. So those with few changes are
alike whatever the changes are, and one edge each, to the document closest to
the pattern, links them all. Any other link needs shared changes, and how many
it needs follows from the numbers of changes. An index of the changes, rarest
first, gives the few pairs that can share enough. Nothing is left out: a pair of
a family that is not compared is either linked already or can't be alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents, mix, saved, shingle_sets, slices
from tarmac.llm.graph import components

BANDS, ROWS = 32, 6
BINS = BANDS * ROWS
_DONORS = np.argsort(np.random.Generator(np.random.PCG64(7)).random((BINS, BINS)), axis=1)
_EDGES = (np.arange(BINS, dtype=np.float64) / BINS * 2.0**64).astype(np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a sorted, non-empty shingle set, empty bins filled."""
    first = np.searchsorted(shingles, _EDGES)
    filled = first < np.append(first[1:], len(shingles))
    values = shingles[np.minimum(first, len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _DONORS[empty]
        values[empty] = values[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return values


def _sign(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set's size, a digest of the set, and the bucket key of each band."""
    for part in slices(batches, "text"):
        sets = shingle_sets(part.column("text"), size)
        values = np.array([signature(s) if len(s) else np.zeros(BINS, np.uint64) for s in sets]).reshape(-1, BANDS, ROWS)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), values.shape[:2])
        for row in range(ROWS):
            keys = mix(keys * np.uint64(31) + values[:, :, row])
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([_digest(s) for s in sets], pa.binary()),
            pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64())),
        ], ["doc_id", "n_shingles", "set_key", "bands"])


def _compare(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document the shingles that only it or only its family's centre has.

    Rows that repeat an id may bring another text; only the texts meant by the keys count.
    """
    for part in slices(batches, "text", "centre_text"):
        own, centres = (shingle_sets(part.column(name), size) for name in ("text", "centre_text"))
        meant = [_digest(a) == key and _digest(b) == centre for a, b, key, centre in
                 zip(own, centres, part.column("set_key").to_pylist(), part.column("centre_key").to_pylist())]
        changes = [np.setxor1d(a, b, assume_unique=True).view(np.int64) if ok else None for a, b, ok in zip(own, centres, meant)]
        yield pa.RecordBatch.from_arrays([
            *(part.column(name) for name in ("set_key", "doc_id", "family", "members")),
            pa.array([len(s) for s in own], pa.int64()), pa.array(changes, pa.list_(pa.int64())),
        ], ["set_key", "doc_id", "family", "members", "n_shingles", "changes"]).filter(pa.array(meant, pa.bool_()))


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _families(heads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The star edges of all buckets, and each document with its family and the family's centre.

    The centre of a bucket or family is the document whose buckets are the
    fullest: copies differ from each other more than from the text they were
    made of, and that text has the values most copies have.
    """
    full = heads.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(heads.join(full, "bucket").groupBy("set_key", "doc_id").agg(F.sum("n").alias("weight"), F.collect_set("bucket").alias("buckets")), "members")
    fullest = F.max_by(F.struct(F.col("doc_id").alias("centre"), F.col("set_key").alias("centre_key")), F.struct("weight", F.xxhash64("doc_id"), "set_key")).alias("c")
    placed = members.select("set_key", "doc_id", "weight", F.explode("buckets").alias("bucket"))
    edges = saved(placed.join(placed.groupBy("bucket").agg(fullest), "bucket").select("set_key", "doc_id", "c.*").distinct(), "edges")
    family = components(edges.select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))).withColumnsRenamed({"node": "doc_id", "component": "family"})
    found = saved(members.drop("buckets").join(family, "doc_id", "left").withColumn("family", F.coalesce("family", "doc_id")), "families")
    centres = found.groupBy("family").agg(F.count("*").alias("members"), fullest).select("family", "members", "c.*")
    return edges, found.join(centres, "family").drop("weight")


def _changes(docs: DataFrame, members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Per document its changes against the family's pattern that another member shares, rarest first.

    ``far`` says how far it is from the pattern: two documents are alike when
    their ``far`` add up to no more than ``2 * (100 + percent)`` for each shared change.
    """
    texts = (members.join(docs.select(F.col("doc_id").alias("centre"), F.col("text").alias("centre_text")), "centre").join(docs, "doc_id")
             .select("set_key", "doc_id", "family", "members", "centre_key", "text", "centre_text"))
    against_centre = texts.mapInArrow(partial(_compare, shingle), "set_key binary, doc_id long, family long, members long, n_shingles long, changes array<long>")
    against_centre = saved(against_centre.dropDuplicates(["set_key"]), "changes")
    # What most members change belongs to the pattern; against it, the others have the change.
    usual = (against_centre.select("family", "members", F.explode("changes").alias("change")).groupBy("family", "members", "change").count()
             .where("2 * count > members").groupBy("family").agg(F.collect_list("change").alias("usual")))
    changed = F.concat(F.array_except("changes", "usual"), F.array_except("usual", "changes"))
    against_pattern = saved(against_centre.join(usual, "family", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<long>")))
                            .select("set_key", "doc_id", "family", "n_shingles", changed.alias("changes"))
                            .withColumn("far", (100 + percent) * F.size("changes").cast("long") - (100 - percent) * F.col("n_shingles")), "changes")
    single = against_pattern.select("set_key", "family", F.explode("changes").alias("change"))
    often = single.groupBy("family", "change").count().where("count > 1")
    shared = single.join(often, ["family", "change"]).groupBy("set_key").agg(F.sort_array(F.collect_list(F.struct("count", "change"))).alias("shared"))
    return saved(against_pattern.drop("changes", "n_shingles").join(shared.select("set_key", F.col("shared.change").alias("shared")), "set_key", "left")
                 .withColumn("shared", F.coalesce("shared", F.array().cast("array<long>"))), "shared")


def _alike(pairs: DataFrame, changes: DataFrame, share: int) -> DataFrame:
    """The pairs ``set_key, other_key`` that are alike, with both ids."""
    other = changes.select(F.col("set_key").alias("other_key"), F.col("doc_id").alias("other"), F.col("far").alias("other_far"), F.col("shared").alias("other_shared"))
    return (pairs.join(changes.select("set_key", "doc_id", "far", "shared"), "set_key").join(other, "other_key")
            .where(F.col("far") + F.col("other_far") <= share * F.size(F.array_intersect("shared", "other_shared"))).select("set_key", "doc_id", "other"))


def _linked(docs: DataFrame, heads: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(node, component)`` of all linked documents among ``heads`` (``set_key, doc_id, bucket``)."""
    share = 2 * (100 + percent)  # what one shared change makes up for
    edges, members = _families(heads)
    changes = _changes(docs, members, shingle, percent)
    nearest = changes.groupBy("family").agg(F.min(F.struct("far", "doc_id")).alias("nearest")).select("family", F.col("nearest.far").alias("least"), F.col("nearest.doc_id").alias("nearest"))
    changes = saved(changes.join(nearest, "family").withColumn("linked_to", F.when(F.col("far") + F.col("least") <= 0, F.col("nearest"))), "nearest")
    # The others may be alike with the centre of one of their buckets.
    others = edges.where("set_key <> centre_key").join(changes.where("linked_to is null").select("set_key"), "set_key").select("set_key", F.col("centre_key").alias("other_key"))
    to_centres = saved(_alike(others, changes, share), "links")
    linked_to = to_centres.groupBy("set_key").agg(F.min("other").alias("centre"))
    changes = changes.join(linked_to, "set_key", "left").withColumn("linked_to", F.coalesce("linked_to", "centre", "doc_id"))
    # A pair's first shared change, in the order of the index, leaves at most ``left`` shared ones.
    needed = F.greatest(F.lit(1), F.ceil((F.col("far") + F.col("least")) / share)).cast("int")
    index = (changes.where(F.size("shared") >= needed)
             .select("set_key", "family", "far", "linked_to", F.size("shared").alias("n"), F.posexplode(F.slice("shared", F.lit(1), F.size("shared") - needed + 1)).alias("place", "change"))
             .withColumn("left", F.col("n") - F.col("place")).drop("n", "place"))
    index = saved(index, "index")
    reach = share * F.col("left") - F.col("far")
    open_ = index.groupBy("family", "change").agg(F.min("far").alias("low"), F.max(reach).alias("high"), F.min("linked_to").alias("first"), F.max("linked_to").alias("last")).where("first < last")
    index = index.join(open_.drop("first", "last"), ["family", "change"]).where((reach >= F.col("low")) & (F.col("far") <= F.col("high"))).drop("low", "high")
    other = index.withColumnsRenamed({"set_key": "other_key", "far": "other_far", "linked_to": "other_to", "left": "other_left"})
    pairs = (index.join(other, ["family", "change"]).where("set_key < other_key and linked_to <> other_to")
             .where(F.col("far") + F.col("other_far") <= share * F.least("left", "other_left")).select("set_key", "other_key").distinct())
    links = (changes.select(F.col("doc_id").alias("a"), F.col("linked_to").alias("b"))
             .union(to_centres.select("doc_id", "other")).union(_alike(pairs, changes, share).select("doc_id", "other")))
    return components(links)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets overlap by ``percent`` of their union or more.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id, n_shingles, component_id, kept``: the size of the set,
    the smallest id reachable over links, and whether that is the document
    itself. Words are runs of non-space characters with A-Z lower-cased; a
    text shorter than a shingle is one shingle. A null or blank text has an
    empty set and is linked with nothing. Rows without an id are left out;
    rows that repeat an id each get a row. Documents with equal sets form one
    class first, and only the class's smallest id is compared with others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    signed = saved(docs.mapInArrow(partial(_sign, shingle), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    heads = signed.join(classes.withColumnRenamed("class_id", "doc_id"), ["set_key", "doc_id"]).select("set_key", "doc_id", F.explode("bands").alias("bucket"))
    found = _linked(docs, heads, shingle, percent)
    classes = classes.join(found, classes.class_id == found.node, "left").select("set_key", F.coalesce("component", "class_id").alias("component_id"))
    return (signed.drop("bands").join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the corpus: three-word shingles, 85 % overlap."""
    return near_duplicates(documents(spark, folder), shingle=3, percent=85)
