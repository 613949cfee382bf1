"""Benchmark items that leaked into a corpus, found with a BM25 index.

The items are the indexed documents, and every passage of every text is a
query. Impacts are scaled so that an item's own text scores 1; a passage's
score for an item is thus the share of the item's BM25 weight that it holds.
Two bounds keep the work small without losing a hit. Words of many items
weigh little, so a passage must already hold enough of an item's rarer words
to reach the threshold at all. For the passages that do, items are searched in
blocks: a block whose best possible score is below the threshold is skipped
(block-max WAND, with the bounds of all blocks added up at once). Each item
retrieved is confirmed by the word runs that its question and its answer
share with the passage; without an answer, by those of the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import LOWER, documents, sets_of_runs, slices, word_hashes

THRESHOLD = 0.6
OVERLAP = 0.6
RUN = 3
# Items with fewer words would match by chance and are left out.
LEAST_WORDS = 5
LEAST_HALF = 64
BLOCK = 16
# Text of the items that one index holds; a larger benchmark is searched in several rounds.
INDEX_BYTES = 16 << 20

_WORDS_ONLY = LOWER.copy()
_WORDS_ONLY[[c for c in range(128) if not chr(c).isalnum()]] = 32


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text without punctuation."""
    return word_hashes(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), _WORDS_ONLY)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of a text's runs of ``size`` words."""
    return sets_of_runs(words, np.array([0, len(words)]), size)[0]


@dataclass(frozen=True)
class ItemIndex:
    """Postings of a set of benchmark items."""

    item_ids: list
    terms: np.ndarray        # sorted term hashes
    starts: np.ndarray       # where each term's postings start
    items: np.ndarray        # item of each posting
    impacts: np.ndarray      # its share of the item's weight
    rare: np.ndarray         # whether a term counts for the first bound
    rest: np.ndarray         # per item, the weight of its other terms
    half: int                # words of half a passage; no item is longer
    questions: list          # word runs of each item; a part shorter than a run is one run of its own length
    answers: list


def build_index(item_ids: list, questions: list[str], answers: list[str], k1: float = 1.2, b: float = 0.75) -> ItemIndex | None:
    """Index items; an item whose answer is None is confirmed by its whole text alone."""
    texts = pa.array([f"{q or ''} {a or ''}" for q, a in zip(questions, answers)], pa.large_string())
    words, bounds = _words(texts)
    sizes = np.diff(bounds)
    asked = np.diff(_words(pa.array([q or "" for q in questions], pa.large_string()))[1])
    good = np.flatnonzero(sizes >= LEAST_WORDS)
    if not len(good):
        return None
    item = np.repeat(np.arange(len(good)), sizes[good])
    words = np.concatenate([words[bounds[i]:bounds[i + 1]] for i in good])
    sizes, asked = sizes[good], asked[good]
    terms, place = np.unique(words, return_inverse=True)
    slots, counts = np.unique(place * len(good) + item, return_counts=True)
    term, items = slots // len(good), slots % len(good)
    found_in = np.bincount(term, minlength=len(terms))
    idf = np.log(1 + (len(good) - found_in + 0.5) / (found_in + 0.5))
    impacts = idf[term] * counts * (k1 + 1) / (counts + k1 * (1 - b + b * sizes[items] / sizes.mean()))
    impacts /= np.bincount(items, impacts)[items]
    starts = np.append(0, np.cumsum(found_in))
    # Leave out the most common terms as long as no item could reach the threshold by them alone.
    rare, rest = np.ones(len(terms), dtype=bool), np.zeros(len(good))
    for t in np.argsort(-found_in, kind="stable"):
        own = slice(starts[t], starts[t + 1])
        if found_in[t] > 1 and (rest[items[own]] + impacts[own] <= 0.75 * THRESHOLD).all():
            rest[items[own]] += impacts[own]
            rare[t] = False
    ends = np.cumsum(sizes)
    cuts = np.column_stack([ends - sizes, ends - sizes + np.minimum(asked, sizes), ends])
    runs = lambda a, z: _runs(words[a:z], max(1, min(RUN, z - a)))
    return ItemIndex([item_ids[i] for i in good], terms, starts, items, impacts, rare, rest, max(LEAST_HALF, int(sizes.max())),
                     [runs(a, m) for a, m, _ in cuts], [runs(m, z) for _, m, z in cuts])


def _expand(index: ItemIndex, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All postings of a list of terms, and which entry of the list each belongs to."""
    sizes = index.starts[terms + 1] - index.starts[terms]
    owner = np.repeat(np.arange(len(terms)), sizes)
    return np.repeat(index.starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(owner)), owner


def _retrieve(index: ItemIndex, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All items that a passage with these distinct terms scores at the threshold or above."""
    postings, owner = _expand(index, terms)
    items, impacts = index.items[postings], index.impacts[postings]
    blocks = items // BLOCK
    # Postings are in item order, so those of one term in one block stand together.
    first = np.flatnonzero(np.append(True, (blocks[1:] != blocks[:-1]) | (owner[1:] != owner[:-1])))
    bound = np.bincount(blocks[first], np.maximum.reduceat(impacts, first), len(index.item_ids) // BLOCK + 1)
    open_ = bound[blocks] >= THRESHOLD - 1e-9
    scores = np.bincount(items[open_], impacts[open_], len(index.item_ids))
    hits = np.flatnonzero(scores >= THRESHOLD - 1e-9)
    return hits, scores[hits]


def search(index: ItemIndex, texts: pa.Array) -> list[tuple[int, int, float, float, float]]:
    """Confirmed hits as (text, item, score, question overlap, answer overlap), the best passage for each pair."""
    words, bounds = _words(texts)
    if not len(words):
        return []
    known = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    at = np.flatnonzero(index.terms[known] == words)
    at_rare = at[index.rare[known[at]]]
    # Halves are numbered through all texts; passage h is the halves h and h + 1 of one text.
    halves = -(-np.diff(bounds) // index.half)
    first_half = np.append(0, np.cumsum(halves))
    text = np.searchsorted(bounds, at_rare, side="right") - 1
    half = first_half[text] + (at_rare - bounds[text]) // index.half
    postings, owner = _expand(index, known[at_rare])
    n = len(index.item_ids)
    inner = half[owner] > first_half[text[owner]]
    slots = np.concatenate([half[owner] * n + index.items[postings], (half[owner] * n + index.items[postings] - n)[inner]])
    slots, place = np.unique(slots, return_inverse=True)
    held = np.bincount(place, np.concatenate([index.impacts[postings], index.impacts[postings][inner]]), len(slots))
    hits: dict[tuple[int, int], tuple[float, float, float]] = {}
    for passage in np.unique(slots[held + index.rest[slots % n] >= THRESHOLD - 1e-9] // n):
        i = int(np.searchsorted(first_half, passage, side="right")) - 1
        start = bounds[i] + (passage - first_half[i]) * index.half
        stop = min(start + 2 * index.half, bounds[i + 1])
        own = at[np.searchsorted(at, start):np.searchsorted(at, stop)]
        items, scores = _retrieve(index, np.unique(known[own]))
        if not len(items):
            continue
        runs = np.concatenate([_runs(words[start:stop], size) for size in range(1, RUN + 1)])
        for item, score in zip(items.tolist(), scores.tolist()):
            question, answer = (float(np.isin(part, runs).mean()) if len(part) else 1.0 for part in (index.questions[item], index.answers[item]))
            if min(question, answer) >= OVERLAP:
                hits[i, item] = max(hits.get((i, item), (0.0, 0.0, 0.0)), (score, question, answer))
    return [(*pair, *values) for pair, values in hits.items()]


def _search(index, id_type: pa.DataType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = index.value
    for part in slices(batches, "text"):
        rows = search(index, part.column("text"))
        text, item, *scores = zip(*rows) if rows else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(text, pa.int64())), pa.array([index.item_ids[i] for i in item], id_type), *(pa.array(s, pa.float64()) for s in scores)],
            ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains.

    ``docs`` has ``doc_id`` (long) and ``text``; ``benchmark`` has ``item_id``
    and ``text``, and may have ``answer``. Other columns are ignored. Returns
    ``doc_id, item_id, score, question_overlap, answer_overlap``; the last is 1
    for items without an answer. Null and
    blank texts match nothing; items under ``LEAST_WORDS`` words and rows
    without an id are left out; repeated rows each give their pairs.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"), answer.alias("answer")).distinct()
    size = items.agg(F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")))).first()[0] or 0
    rounds, found = -(-size // INDEX_BYTES), []
    for k in range(rounds):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == k).orderBy("item_id", "text").collect()
        index = build_index([r.item_id for r in rows], [r.text for r in rows], [r.answer for r in rows])
        if index:
            found.append(docs.mapInArrow(partial(_search, spark.sparkContext.broadcast(index), pa.int64()), _FOUND))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], _FOUND)


_FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def corpus_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the corpus."""
    return find_leaks(documents(spark, folder), benchmark_items(spark, folder))


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ``benchmark`` table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
