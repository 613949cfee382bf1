"""Groups of spelling variants: each word's neighbours at one edit, and the frequent word it stands for.

The words' prefixes are the nodes of a trie, and its edges are a table: a node,
the letters that lead on, and what is known of the words below. A search state is
a word, how far it was read, the node reached and whether an edit was made. Each
join with the edges moves all states one level down; those that end with their
word after one edit are neighbours.

Two words at one edit share at least half of the shorter one before or after the
edit. So each word starts in the middle of its own way through the trie, where
few words are left, and the words read backwards form a second trie for edits in
the first half. A state moves on only if words of the right length and with the
right next letters lie below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import LOWER, saved, slices, text_bytes

LEAST_LETTERS, LEAST_COUNT, TIMES_AS_FREQUENT = 7, 2, 10
# Up to this depth an edge has one letter. Further down, where hardly any two words
# share a prefix, edges grow by a quarter of their depth: very long words take few levels.
SINGLE_LETTERS = 32
END = "$"
# Each step of a chain of forms leads to a word at least twice as frequent, so 2**6 steps are the most.
DOUBLINGS = 6


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last byte of each run of A-Z, a-z and U+00C0 to U+00FF; texts never share a run."""
    inside = ((data | 32) >= 97) & ((data | 32) <= 122)
    two = np.flatnonzero(data == 0xC3)  # the first byte of all letters in U+00C0 to U+00FF, and of no others
    inside[two] = inside[two + 1] = True
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    change = np.zeros(len(data) + 1, dtype=bool)
    change[1:-1] = inside[1:] != inside[:-1]
    bounds = np.flatnonzero(change | edge)[:-1]
    starts = inside[bounds]
    return bounds[starts], np.append(bounds[1:], len(data))[starts]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", limit=8 << 20):
        data, offsets = text_bytes(part.column("text"))
        starts, ends = letter_runs(data, offsets)
        # Words one after another, each but the last followed by the gap after it, which is dropped.
        bounds = np.column_stack([starts, ends]).ravel().astype(np.int64)
        if len(bounds):
            runs = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(LOWER[data]))
            found = runs.take(pa.array(np.arange(0, len(runs), 2))).value_counts()
            yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], ["word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` of all runs of A-Z, a-z and U+00C0 to U+00FF in whole texts, with A-Z lower-cased."""
    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _stops(length: Column) -> Column:
    """Depths of the nodes on the way of a word of ``length`` letters, its end sign excluded."""
    deeper = F.filter(F.array(*[F.lit(d) for d in _DEEP]), lambda d: d <= length)
    return F.concat(F.sequence(F.lit(1), F.least(length, F.lit(SINGLE_LETTERS))), deeper)


def _deep_stops() -> list[int]:
    stops, depth = [], SINGLE_LETTERS
    while depth < 1 << 31:
        depth += depth // 4
        stops.append(min(depth, (1 << 31) - 1))
    return stops


_DEEP = _deep_stops()


def _step(depth: Column) -> Column:
    """Letters of an edge that starts at ``depth``, unless words end before."""
    return F.when(depth < SINGLE_LETTERS, 1).otherwise(F.element_at(F.filter(F.array(*[F.lit(d) for d in _DEEP]), lambda d: d > depth), 1) - depth)


def _bit(value: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(value, F.lit(64)).cast("int"))


def _ahead(word: Column, at: Column) -> Column:
    """A bit that stands for the next two letters after the first ``at``."""
    return _bit(F.ascii(F.substr(word, at + 1, F.lit(1))) * 7 + F.ascii(F.substr(word, at + 2, F.lit(1))))


def _rest(word: Column, at: Column) -> Column:
    """A bit that stands for the number of letters after the first ``at``."""
    return _bit(F.length(word) - at)


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, near`` for every two words at exactly one inserted, deleted or replaced letter, in both orders."""
    spelled = words.select(F.explode(F.array(
        F.struct(F.lit(False).alias("back"), F.concat("word", F.lit(END)).alias("word")),
        F.struct(F.lit(True).alias("back"), F.concat(F.reverse("word"), F.lit(END)).alias("word")))).alias("s")).select("s.*")
    word, at = F.col("word"), F.col("at")
    length = F.length(word) - 1
    nodes = spelled.select("back", "word", F.explode(_stops(length)).alias("at")).withColumn("node", F.substr(word, F.lit(1), at))
    edges = (nodes.withColumn("letters", F.substr(word, at + 1, _step(at)))
             .select("back", "node", "letters", _ahead(word, at + F.length("letters")).alias("ahead"), _rest(word, at + F.length("letters")).alias("rest"))
             .groupBy("back", "node", "letters").agg(F.bit_or("ahead").alias("ahead"), F.bit_or("rest").alias("rest")))
    edges = saved(edges, "edges")

    def lies_below(read: Column) -> Column:
        return (F.col("ahead").bitwiseAND(_ahead(word, read)) != 0) & (F.col("rest").bitwiseAND(_rest(word, read)) != 0)

    # The first half is read as it stands; the edit comes on one of the edges from there on.
    half = F.floor(length / 2)
    starts = nodes.where((at + _step(at) > half))
    edited = []
    for more in (-1, 0, 1):
        taken = F.length("letters") + more
        edited.append(F.struct((F.levenshtein("letters", F.substr(word, at + 1, taken), 1) == 1).alias("fits"), (at + taken).cast("int").alias("at")))
    states = (starts.join(edges, ["back", "node"]).select("back", "word", "ahead", "rest", F.concat("node", "letters").alias("node"), F.explode(F.array(*edited)).alias("e"))
              .select("back", "word", "ahead", "rest", "node", "e.*").where("fits").where(lies_below(at)).drop("fits", "ahead", "rest"))
    found = None
    while True:
        states = saved(states.distinct(), "states")
        ended = states.where((at == F.length(word)) & F.endswith("node", F.lit(END))).select("back", "word", "node")
        found = ended if found is None else found.union(ended)
        going = states.where(at < F.length(word))
        if going.isEmpty():
            break
        states = (going.withColumn("letters", F.substr(word, at + 1, _step(F.length("node")))).join(edges, ["back", "node", "letters"])
                  .withColumn("at", (at + F.length("letters")).cast("int")).where(lies_below(at))
                  .select("back", "word", F.concat("node", "letters").alias("node"), "at"))
    plain = [F.substr(c, F.lit(1), F.length(c) - 1) for c in ("word", "node")]
    return found.select(*[F.when(F.col("back"), F.reverse(c)).otherwise(c).alias(name) for c, name in zip(plain, ("word", "near"))]).distinct()


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Words of whole texts with the frequent word that each is a variant of.

    ``docs`` has ``text``; other columns are ignored, and a null text has no
    words. Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased,
    of ``least_letters`` letters and ``least_count`` occurrences or more.

    Returns one row per word: ``word``; ``form``, of the words at one edit the
    most frequent, if that occurs ``times`` times as often (ties: the first in
    code-point order); ``root``, where following forms ends, the word itself if
    it has none; ``n``, its occurrences; ``n_near``, words at one edit; and
    ``form_n``, the form's occurrences.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    words = saved(count_words(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    pairs = near_pairs(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    formed = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    found = saved(words.join(best, "word", "left").select(
        "word", formed["form"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-formed["less"]).alias("form_n")), "forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        roots = saved(roots, "roots")
        roots = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
