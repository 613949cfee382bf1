"""Languages of words and texts by a linear-chain conditional random field.

Every word gets a score for each language from its letters: runs of two to
four bytes with marks at the word's ends, so that prefixes and suffixes have
features of their own, and the word as a lexicon entry. Learned transitions
tie neighbouring words together, and forward-backward gives each word its
chance of each language, also where a text switches between languages. A
text's language is the one with the largest mean chance over all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import LOWER, documents, mix, slices, span_hashes, text_bytes, word_spans

# Words of one chain; a longer text is several chains.
CHAIN = 64
# Training texts of each language, and chains taken from each.
TEXTS_PER_LANGUAGE, CHAINS_PER_TEXT = 300, 2
SLOTS = 1 << 16
UNKNOWN = "und"

_LETTERS = LOWER.copy()
_LETTERS[[c for c in range(128) if not chr(c).isalpha()]] = 32


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature slots of each distinct word, where they start, each word's number, and where texts start."""
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")))
    data = _LETTERS[data]
    starts, ends = word_spans(data, offsets)
    hashes, first, number = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    starts_of_texts = np.searchsorted(starts, offsets)
    starts, sizes = starts[first], (ends - starts)[first]
    # Lay the distinct words out with a mark before and after each.
    room = sizes + 2
    begin = np.cumsum(room) - room
    inner = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    marked = np.full(int(room.sum()) + 3, 1, dtype=np.uint64)
    marked[np.repeat(begin + 1, sizes) + inner] = data[np.repeat(starts, sizes) + inner]
    length = int(room.sum())
    left = np.repeat(room, room) - (np.arange(length) - np.repeat(begin, room))
    run, slots, owners = marked[:length], [hashes], [np.arange(len(hashes))]
    word = np.repeat(np.arange(len(hashes)), room)
    for n in (2, 3, 4):
        run = run * np.uint64(257) + marked[n - 1:length + n - 1]
        slots.append(mix(run[left >= n] + np.uint64(n << 40)))
        owners.append(word[left >= n])
    order = np.argsort(np.concatenate(owners), kind="stable")
    slots = (np.concatenate(slots)[order] % np.uint64(SLOTS)).astype(np.int32)
    return slots, np.searchsorted(np.concatenate(owners)[order], np.arange(len(hashes) + 1)), number, starts_of_texts


def _chains(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into chains: word places (chain, position), which of them are words, and each chain's text."""
    sizes = np.diff(bounds)
    count = -(-sizes // CHAIN)
    text = np.repeat(np.arange(len(sizes)), count)
    begin = bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * CHAIN
    places = begin[:, None] + np.arange(CHAIN)
    return places, places < bounds[text + 1][:, None], text


def _chances(scores: np.ndarray, real: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: chance of each label per word, and of each move between labels in total."""
    potentials = np.where(real[..., None], np.exp(scores - scores.max(axis=2, keepdims=True)), 1.0).astype(np.float64)
    step = np.exp(moves)
    forward, backward = np.empty_like(potentials), np.ones_like(potentials)
    forward[:, 0] = potentials[:, 0]
    forward[:, 0] /= forward[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, CHAIN):
        forward[:, t] = forward[:, t - 1] @ step * potentials[:, t]
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    for t in range(CHAIN - 2, -1, -1):
        after = (potentials[:, t + 1] * backward[:, t + 1]) @ step.T
        backward[:, t] = np.where(real[:, t + 1, None], after / after.sum(axis=1, keepdims=True), 1.0)
    chances = forward * backward
    chances /= chances.sum(axis=2, keepdims=True)
    ahead = potentials[:, 1:] * backward[:, 1:]
    total = np.einsum("cti,ij,ctj->ct", forward[:, :-1], step, ahead)
    weight = np.where(real[:, 1:], 1 / total, 0.0)
    return chances, step * np.einsum("cti,ctj->ij", forward[:, :-1] * weight[..., None], ahead)


@dataclass(frozen=True)
class LanguageTagger:
    """A trained field: labels, weights (slot, label) and transitions (label, next label)."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def word_chances(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each language for every word, and where each text's words start."""
        slots, starts, number, bounds = _distinct_words(texts)
        if not len(number):
            return np.zeros((0, len(self.languages))), bounds
        scores = _word_scores(self.weights, slots, starts)
        places, real, _ = _chains(bounds)
        chances, _ = _chances(scores[number[np.minimum(places, len(number) - 1)]], real, self.moves)
        return chances[real], bounds

    def __call__(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language and the mean chance of it over the text's words."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        chances, bounds = self.word_chances(texts)
        sums = np.diff(np.vstack([np.zeros(len(self.languages)), np.cumsum(chances, axis=0)])[bounds], axis=0)
        mean = sums / np.maximum(np.diff(bounds), 1)[:, None]
        best = mean.argmax(axis=1)
        letters = pc.match_substring_regex(texts.cast(pa.large_string()).fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        score = np.where(letters, np.clip(mean[np.arange(len(best)), best], 0, 1), 0.0)
        return [self.languages[b] if known else UNKNOWN for b, known in zip(best, letters)], score


def _word_scores(weights: np.ndarray, slots: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Score of each distinct word for each label: the mean weight of its features."""
    return SCALE * np.add.reduceat(weights[slots], starts[:-1], axis=0) / np.diff(starts)[:, None]


SCALE = 8.0


def train(chains: list[str], languages: list[str], steps: int = 50) -> LanguageTagger:
    """Fit the field to texts whose words all bear the text's language, by adaptive gradient steps on the likelihood."""
    labels = sorted(set(languages))
    if not labels:
        return LanguageTagger([], np.zeros((SLOTS, 0)), np.zeros((0, 0)))
    slots, starts, number, bounds = _distinct_words(pa.array(chains, pa.large_string()))
    places, real, text = _chains(bounds)
    places = np.minimum(places, max(len(number) - 1, 0))
    gold = np.searchsorted(labels, languages)[text]
    k, word = len(labels), number[places[real]]
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    seen = np.bincount(np.repeat(gold, real.sum(axis=1)) * (len(starts) - 1) + word, minlength=k * (len(starts) - 1)).reshape(k, -1).T
    stayed = np.diag(np.bincount(gold, (real[:, 1:]).sum(axis=1), k)).astype(np.float64)
    values = [np.zeros((SLOTS, k), np.float32), np.zeros((k, k))]
    speed, size = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        chances, moved = _chances(_word_scores(values[0], slots, starts)[number[places]], real, values[1])
        expected = np.column_stack([np.bincount(word, chances[..., j][real], len(starts) - 1) for j in range(k)])
        error = (seen - expected) * SCALE / np.diff(starts)[:, None]
        slopes = [np.column_stack([np.bincount(slots, error[owner, j], SLOTS) for j in range(k)]) / len(word) - 1e-6 * values[0],
                  (stayed - moved) / len(word) - 1e-3 * values[1]]
        for value, slope, s, z in zip(values, slopes, speed, size):
            s += 0.1 * (slope - s)
            z += 0.01 * (slope**2 - z)
            value += 0.1 * (s / (1 - 0.9**step)) / (np.sqrt(z / (1 - 0.99**step)) + 1e-8)
    return LanguageTagger(labels, values[0], values[1])


def _sample_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to ``CHAINS_PER_TEXT`` stretches of ``CHAIN`` words, evenly spaced over each text."""
    for batch in batches:
        texts, languages = [], []
        for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            words = text.split()
            starts = range(0, len(words), CHAIN)
            for k in sorted({i * len(starts) // CHAINS_PER_TEXT for i in range(CHAINS_PER_TEXT)} if starts else ()):
                texts.append(" ".join(words[starts[k]:starts[k] + CHAIN]))
                languages.append(language)
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(languages, pa.string())], ["text", "lang"])


def fit_languages(labelled: DataFrame) -> LanguageTagger:
    """Train on a sample of ``labelled`` (``doc_id``, ``text``, ``lang``): ``TEXTS_PER_LANGUAGE`` texts of each language.

    The texts with the smallest hash of their id are taken, so reruns agree.
    Rows with a null text or language are left out.
    """
    rows = labelled.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("doc_id", "lang").withColumn("place", F.row_number().over(first)).where(F.col("place") <= TEXTS_PER_LANGUAGE).select("doc_id", "lang").distinct()
    sample = rows.join(chosen, ["doc_id", "lang"]).select("text", "lang").mapInArrow(_sample_chains, "text string, lang string").toPandas().sort_values(["lang", "text"])
    return train(sample["text"].tolist(), sample["lang"].tolist())


def _tag(tagger, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        languages, scores = tagger.value(part.column("text"))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id``, ``text``).

    A null text or one without letters is ``und`` with score 0. Other columns
    are ignored; repeated rows each get a row.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_tag, docs.sparkSession.sparkContext.broadcast(tagger)), "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """Whether a document is kept from training: one in three, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document of the corpus, learned from the documents not held out."""
    docs = documents(spark, folder)
    tagger = fit_languages(docs.where(~held_out()))
    return identify_languages(docs, tagger).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
