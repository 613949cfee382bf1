"""Token ids of whole texts, with a memory of the pieces that recur.

A byte-level tokenizer first splits a text into runs of letters, of digits, of
other signs and of white space, and never joins characters across such a split.
Every text is cut at those of the splits that can be told from two neighbouring
bytes. Each distinct piece goes through the tokenizer once, and a text's ids are
those of its pieces one after another. The few texts for which neighbouring
bytes don't settle the splits go through the tokenizer whole.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from tarmac.llm.common import text_bytes

# Pieces whose ids a Python worker remembers.
KNOWN_PIECES = 1_000_000
# New pieces that the tokenizer gets as one text.
JOINED_PIECES = 50
# Bytes of text to encode at a time: the more, the fewer times each distinct piece is looked up.
ENCODED_BYTES = 8 << 20

_LETTER, _DIGIT, _SPACE, _APOSTROPHE, _BEYOND, _SIGN = range(6)
_KIND = np.full(256, _SIGN, dtype=np.uint8)
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[39] = _APOSTROPHE
_KIND[128:] = _BEYOND
# Kinds of two neighbouring bytes that always stand apart. An apostrophe may
# belong to the letters after it, and bytes beyond ASCII to any kind.
_APART = np.zeros((6, 6), dtype=bool)
_APART[_LETTER, [_DIGIT, _APOSTROPHE, _SIGN]] = True
_APART[_DIGIT, [_LETTER, _APOSTROPHE, _SIGN]] = True
_APART[_SIGN, [_LETTER, _DIGIT]] = True
# Separates pieces. A text with this character, with separators that count as
# white space or with white space beyond ASCII is encoded whole.
_BETWEEN = "\x01"
_UNSETTLED = r"[\x01\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def cut(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each piece of the texts starts, and the end of the last one."""
    kind = _KIND[data]
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[1:-1] = _APART.ravel()[kind[:-1] * np.uint8(6) + kind[1:]]
    # The last sign of white space before other text starts a piece: a space belongs to what follows, others stand alone.
    space = np.flatnonzero(kind == _SPACE)
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[offsets] = True
    last = space[~ends[space + 1]]
    last = last[kind[last + 1] != _SPACE]
    starts[last] = True
    starts[last[data[last] != 32] + 1] = True
    starts[offsets] = True
    return np.flatnonzero(starts)


class TextEncoder:
    """Encodes texts with a byte-level tokenizer as it encodes each of them whole, without special tokens."""

    def __init__(self, definition: str, known_pieces: int = KNOWN_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole, self.pieces = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.pieces.add_special_tokens([AddedToken(_BETWEEN, normalized=False)])
        self.between = self.pieces.token_to_id(_BETWEEN)
        self.known_pieces = known_pieces
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """The number under which each piece's ids are remembered."""
        numbers = np.fromiter((self.known.get(piece, -1) for piece in pieces), np.int64, len(pieces))
        new = np.flatnonzero(numbers < 0)
        if not len(new):
            return numbers
        if self.known and len(self.known) + len(new) > self.known_pieces:
            self._forget()
            return self._learn(pieces)
        words = [pieces[i] for i in new]
        texts = [_BETWEEN.join(words[i:i + JOINED_PIECES]) + _BETWEEN for i in range(0, len(words), JOINED_PIECES)]
        ids = _flat(self.pieces, texts)[0]
        numbers[new] = np.arange(len(self.known), len(self.known) + len(new))
        self.known.update(zip(words, numbers[new].tolist()))
        ends = np.flatnonzero(ids == self.between)
        self.starts = np.append(self.starts, len(self.ids) + ends - np.arange(len(ends)))
        self.ids = np.append(self.ids, np.delete(ids, ends))
        return numbers

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text's ids start (one entry more than texts); null counts as empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = cut(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
        places = pieces.indices.to_numpy()
        bounds = np.searchsorted(starts, offsets)
        unsettled = pc.match_substring_regex(pieces.dictionary, _UNSETTLED)
        numbers = self._learn(pc.if_else(unsettled, "", pieces.dictionary).to_pylist())
        lengths = np.diff(self.starts)[numbers][places]
        ends = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(self.starts[numbers][places] - ends[:-1], lengths) + np.arange(ends[-1])]
        ends = ends[bounds]

        whole = np.zeros(len(offsets) - 1, dtype=bool)
        unsettled = unsettled.to_numpy(zero_copy_only=False)
        if unsettled.any():
            whole[np.searchsorted(bounds, np.flatnonzero(unsettled[places]), side="right") - 1] = True
        for token in self.special:
            whole |= pc.match_substring(texts.fill_null(""), token).to_numpy(zero_copy_only=False)
        if not whole.any():
            return ids, ends
        own, sizes = _flat(self.whole, [texts[i].as_py() for i in np.flatnonzero(whole)])
        parts = np.split(ids, ends[1:-1])
        for i, part in zip(np.flatnonzero(whole), np.split(own, np.cumsum(sizes)[:-1])):
            parts[i] = part
        return np.concatenate(parts), np.append(0, np.cumsum([len(part) for part in parts]))


def _flat(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' ids one after another, and how many each text has."""
    found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    sizes = np.array([len(ids) for ids in found], dtype=np.int64)
    return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes


@cache
def encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return TextEncoder(definition)


def tokenizer_definition(spark: SparkSession, tokenizer_file: str | None = None) -> Broadcast:
    """A definition for the tokenizers library, by default ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
