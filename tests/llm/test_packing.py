"""Packing into training sequences: whole ids, no gaps, balanced cost. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarmac.llm import packing
from tarmac.llm.text_encoder import TextEncoder


def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("known", [3, 1000])
def test_encoder_gives_the_tokenizers_own_ids(known):
    draw = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "a", "word", "The", "'", "'s", "'ll", "23", ".", "!?", "é", "“", " ", " ", "日本", "\x01",
             "_", "<|endoftext|>", "\r\n", "\x1f", "½", "\x00", "\u0085"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(3000)] + [None, "x" * 5000]
    encode, plain = TextEncoder(definition(), known), Tokenizer.from_str(definition())
    for chunk in (texts[:1500], texts[1500:], ["", None], []):
        ids, starts = encode(pa.array(chunk, pa.string()))
        assert [part.tolist() for part in np.split(ids, starts[1:-1])][:len(chunk)] == [plain.encode(t or "", add_special_tokens=False).ids for t in chunk]


def test_pack_puts_every_id_in_one_place_without_gaps(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choice(["one", "Two,", "three\n", "four's"]) for _ in range(n)) for n in (0, 1, 5, 40, 300, 301, 5000, 33)]
    rows = [(i, text, "x") for i, text in enumerate([*texts, None, texts[4]])] + [(3, texts[3], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    pieces = packing.pack(docs, length=64, group_tokens=2000).collect()
    plain, found, sequences = Tokenizer.from_str(definition()), defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text, _ in rows[:10]:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        copies = 2 if doc_id == 3 else 1
        assert sum(p.length for p in found[doc_id]) == copies * len(ids)
        for p in found[doc_id]:
            assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.start:p.start + p.length] and p.doc_tokens == len(ids)
    assert None not in found
    for parts in sequences.values():
        parts.sort()
        ends = np.cumsum([0, *(length for _, length in parts)]).tolist()
        assert [offset for offset, _ in parts] == ends[:-1]
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack(docs.limit(0)).count() == 0


def test_assign_balances_cost():
    draw = np.random.default_rng(2)
    sizes = np.append(draw.integers(1, 500, 4000), [2048, 5000])
    made = packing.assign(sizes)
    assert (np.bincount(made[:, 0], made[:, 2]) == sizes).all()
    assert sorted(made[:, 0].tolist()) == made[:, 0].tolist()

    def spread(doc_sizes, sequence):
        full = np.bincount(sequence, doc_sizes) == 2048
        return np.std(np.bincount(sequence, packing.cost(doc_sizes))[full])

    short = made[made[:, 2] < 2048]
    shuffled = np.cumsum(draw.permutation(sizes[:4000]))  # cut as they come, without regard to cost
    bounds = np.union1d(np.append(0, shuffled), np.arange(0, shuffled[-1], 2048))
    assert spread(short[:, 2], short[:, 3]) < 0.2 * spread(np.diff(bounds), bounds[:-1] // 2048)
