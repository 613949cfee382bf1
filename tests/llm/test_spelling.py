"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from tarmac.llm.spelling import count_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(counts: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w, ""), root(w), n, len(near[w]), counts[form[w]] if w in form else 0) for w, n in counts.items())


def test_variants_match_all_pairs(spark):
    draw = random.Random(8)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(6, 10))) for _ in range(250)]
    long = "ab" * 60 + "c" * 300
    words += [long, long[:150] + "x" + long[150:], long[:50] + long[51:], long[:-1], "x" + long, long[:33] + "é" + long[34:], "ÀÿbcdeF", "Àÿbcdef"]
    chain = ["parallel", "paralel", "paralell", "paraxell"]
    texts = [" ".join([word] * draw.choice([1, 2, 3, 30])) + draw.choice([".", "1", "-x", "中"]) for word in words]
    texts += [" ".join([word] * n) for word, n in zip(chain, (2000, 150, 12, 2))] + [None, "", " \n"]
    docs = spark.createDataFrame([(text, "x", i) for i, text in enumerate(texts)], "text string, word string, n long").repartition(4)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert {r.word: r.n for r in count_words(docs).collect()} == counts
    wanted = expected({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling_variants(docs).collect())
    assert got == wanted
    assert any(form != root for _, form, root, *_ in got if form)
    assert spelling_variants(docs.limit(0)).count() == 0
