"""Text quality without hand-made labels.

Simple labellers look at each text and vote "poor", "fine" or nothing. None of
them is right all the time and they overlap. Expectation-maximisation over the
counts of all vote patterns in the corpus estimates how often each labeller
votes what on poor and on fine texts, and from that how likely a text with a
given pattern is poor. These posterior labels of a bounded sample train a
linear scorer on hashed word shapes, which then scores every text. The scorer
sees the whole text in finer grain than the labellers, so it also judges texts
on which they are silent or at odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents, mix, slices, span_hashes, text_bytes, word_hashes, word_spans

# Documents whose posterior labels train the scorer.
TRAINING_DOCUMENTS = 3000
FEATURES = 4096
POOR_PRIOR = 0.2
# The labellers' bounds are set so that at most this share of fine texts is called poor by any of them.
# Without that, texts that are bad in one way only could pass for a kind of fine text.
MOST_FALSE = 0.001
# Texts with fewer words are too short to look poor; every labeller passes them.
LEAST_WORDS = 8

_NO_VOTE, _FINE, _POOR = 0, 1, 2
# Letters by case, digits, and each other sign for itself; bytes of letters beyond ASCII count as small.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[48:58], _SHAPE[128:] = 65, 97, 48, 97
_SIGN = np.zeros(256, dtype=bool)
_SIGN[[ord(c) for c in "!#$%&*<=>@[]^_`{|}~\\"]] = True


@dataclass(frozen=True)
class Labeller:
    """Votes "poor" from ``poor`` up and "fine" up to ``fine``, on one measure of a text."""

    measure: str
    fine: float
    poor: float


LABELLERS = (
    Labeller("capitals", 0.15, 0.3),       # capital letters among ASCII letters
    Labeller("signs", 0.01, 0.05),         # signs unusual in prose among all bytes
    Labeller("repeats", 0.05, 0.2),        # words equal to the one before
    Labeller("marked_words", 0.3, 0.5),    # words that end neither in a letter nor a digit
    Labeller("distinct_lack", 0.6, 0.85),  # 1 - distinct words among the first 100 of each 100
)
_ALL_FINE = sum(_FINE * 3**i for i in range(len(LABELLERS)))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.float64))[bounds])


def _measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and its measures in the order of ``LABELLERS``."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    words, bounds = word_hashes(texts)
    n = np.diff(bounds)
    shape = _SHAPE[data]
    capitals, letters = _sums(shape == 65, offsets), _sums((shape == 65) | (shape == 97), offsets)
    again = np.append(False, words[1:] == words[:-1])
    again[bounds[:-1][n > 0]] = False
    last = shape[ends - 1]
    # Distinct words within stretches of 100 words, so that length has no part in it.
    stretch = np.arange(len(words)) - np.repeat(bounds[:-1], n)
    stretch = np.repeat(np.arange(len(n), dtype=np.int64), n) * (1 << 32) + stretch // 100
    key = mix(stretch.astype(np.uint64)) ^ words
    order = np.argsort(key)
    new = np.ones(len(words))
    new[order[1:]] = key[order[1:]] != key[order[:-1]]
    share = lambda part, whole: part / np.maximum(whole, 1)
    return n, np.column_stack([
        share(capitals, letters), share(_sums(_SIGN[data], offsets), np.diff(offsets)), share(_sums(again, bounds), n),
        share(_sums((last != 65) & (last != 97) & (last != 48), bounds), n), 1 - share(_sums(new, bounds), n)])


def votes(texts: pa.Array) -> np.ndarray:
    """Each text's votes as one number in base 3; -1 for a text without words."""
    n, measures = _measures(texts)
    pattern = np.zeros(len(n), dtype=np.int64)
    for column, labeller in enumerate(LABELLERS):
        vote = np.where(measures[:, column] >= labeller.poor, _POOR, np.where(measures[:, column] <= labeller.fine, _FINE, _NO_VOTE))
        pattern = pattern * 3 + vote
    return np.where(n >= LEAST_WORDS, pattern, np.where(n > 0, _ALL_FINE, -1))


def posteriors(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """How likely each vote pattern means a poor text, by expectation-maximisation over all counts."""
    patterns = np.array(sorted(p for p in counts if p >= 0), dtype=np.int64)
    weight = np.array([counts[p] for p in patterns], dtype=np.float64)
    cast = patterns[:, None] // 3 ** np.arange(len(LABELLERS) - 1, -1, -1) % 3
    # Begin with one "poor" vote outweighing the others: junk is usually bad in one way only.
    poor = np.where((cast == _POOR).any(axis=1), 0.9, 0.05)
    for _ in range(rounds):
        log = []
        for share, prior in ((poor, POOR_PRIOR), (1 - poor, 1 - POOR_PRIOR)):
            mass = weight * share
            rates = np.array([[mass[cast[:, j] == v].sum() + 1 for v in range(3)] for j in range(cast.shape[1])])
            rates /= rates.sum(axis=1, keepdims=True)
            if log:  # fine texts
                rates[:, _POOR] = np.minimum(rates[:, _POOR], MOST_FALSE)
            log.append(np.log(mass.sum() + 10 * prior) + np.log(rates[np.arange(cast.shape[1]), cast]).sum(axis=1))
        poor = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return dict(zip(patterns.tolist(), poor.tolist()))


def shape_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of each text as (text, feature, value) entries.

    Features are the shapes of words (runs of like signs count once), pairs
    of neighbouring shapes, and repeated words; values are shares of the text's
    words, held down for texts of few words, which say little about quality.
    """
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    words, bounds = word_hashes(texts)
    shape = _SHAPE[data]
    begins = np.append(True, shape[1:] != shape[:-1])[:len(shape)]
    begins[starts] = True
    at = np.append(0, np.cumsum(begins))
    shapes = span_hashes(shape[begins], at[starts], at[ends - 1] + begins[ends - 1])
    pairs = mix(np.append(np.uint64(0), shapes[:-1])[:len(shapes)] * np.uint64(3) + shapes)
    again = mix(np.append(False, words[1:] == words[:-1])[:len(words)].astype(np.uint64) + np.uint64(77))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    slots = np.concatenate([text * FEATURES + (h % np.uint64(FEATURES)).astype(np.int64) for h in (shapes, pairs, again)])
    slots, counts = np.unique(slots, return_counts=True)
    return slots // FEATURES, slots % FEATURES, counts / (np.diff(bounds)[slots // FEATURES] + LEAST_WORDS)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        patterns, counts = np.unique(votes(part.column("text")), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(patterns), pa.array(counts)], ["pattern", "n"])


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        text, slots, values = shape_features(part.column("text"))
        cuts = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            pa.array(votes(part.column("text"))), pa.ListArray.from_arrays(cuts, pa.array(slots)), pa.ListArray.from_arrays(cuts, pa.array(values))],
            ["pattern", "slots", "shares"])


@dataclass(frozen=True)
class QualityScorer:
    """A linear scorer on ``shape_features``; gives the chance that a text is fine."""

    weights: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        text, slots, values = shape_features(texts)
        sums = np.bincount(text, self.weights[slots] * values, len(texts)) + self.bias
        blank = np.bincount(text, minlength=len(texts)) == 0
        return np.where(blank, 0.0, 1 / (1 + np.exp(np.clip(sums, -50, 50))))


def _train(features: np.ndarray, poor: np.ndarray, steps: int = 300) -> QualityScorer:
    """Logistic regression on soft labels by accelerated gradient steps."""
    weights, poor = np.zeros(FEATURES + 1, np.float32), poor.astype(np.float32)
    ahead, momentum = weights.copy(), np.float32(0.98)
    features = np.column_stack([features, np.ones(len(features), features.dtype)])
    rate = np.float32(4 / max((features**2).sum(axis=1).mean(), 1e-9))
    for _ in range(steps):
        error = 1 / (1 + np.exp(-features @ ahead)) - poor
        new = ahead - rate * (features.T @ error / np.float32(len(poor)) + np.float32(1e-5) * ahead)
        ahead, weights = new + momentum * (new - weights), new
    return QualityScorer(weights[:-1].astype(np.float32), float(weights[-1]))


def fit_quality(docs: DataFrame) -> QualityScorer:
    """Fit the scorer on ``docs`` (``doc_id``, ``text``): votes of all rows, a sample of ``TRAINING_DOCUMENTS`` for the weights.

    The sample is the rows with the smallest hash of their id, so reruns agree.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    counts = docs.select("text").mapInArrow(_vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    poor = posteriors({row.pattern: row.n for row in counts})
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = docs.join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(_training_rows, "pattern long, slots array<long>, shares array<double>").where("pattern >= 0").toPandas()
    if rows.empty:
        return QualityScorer(np.zeros(FEATURES, np.float32), -1.0)
    features = np.zeros((len(rows), FEATURES), dtype=np.float32)
    for i, (slots, values) in enumerate(zip(rows["slots"], rows["shares"])):
        features[i, slots] = values
    return _train(features, rows["pattern"].map(poor).to_numpy())


def _score(scorer: QualityScorer, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scorer(part.column("text")))], ["doc_id", "quality"])


def score_quality(docs: DataFrame, scorer: QualityScorer | None = None) -> DataFrame:
    """``doc_id, quality, kept`` for every row of ``docs`` (``doc_id`` long, ``text``).

    ``quality`` is between 0 and 1; rows from 0.5 are kept. Null and blank
    texts have quality 0. Other columns are ignored, repeated rows are scored
    each time. Without a scorer, one is fitted on ``docs``.
    """
    scorer = scorer or fit_quality(docs)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_score, scorer), "doc_id long, quality double").withColumn("kept", F.col("quality") >= 0.5)


def _keep(scorer: QualityScorer, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        yield part.filter(pa.array(scorer(part.column("text")) >= 0.5))


def keep_good(docs: DataFrame, scorer: QualityScorer | None = None) -> DataFrame:
    """The rows of ``docs`` whose text ``score_quality`` keeps, with all their columns."""
    return docs.mapInArrow(partial(_keep, scorer or fit_quality(docs)), docs.schema)


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document of the corpus."""
    return score_quality(documents(spark, folder))
