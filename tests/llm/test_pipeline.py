"""The chain of corpus stages on a small folder with known poor, copied and leaked documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_corpus import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, bucket string"
ITEMS = [prose(2000 + i, 30) for i in range(10)]


def rows() -> list[tuple]:
    """Made-up documents: 120 plain ones, 30 of junk, a near copy, a leak, a repeated row and odd rows."""
    texts = {i: prose(1000 + i, 80) for i in range(120)}
    texts |= {200 + i: " ".join(f"{{{k * i}}} $$ ## <{k}>" for k in range(40)) for i in range(30)}
    texts[300] = texts[0] + " more"
    texts[301] = f"{prose(3000, 60)} {ITEMS[4]} {prose(3001, 60)}"
    texts |= {302: None, 303: "", 304: " \n\t"}
    made = [(i, text, "en", None if i % 7 == 0 else f"s{i % 2}", len(text or ""), "x", None) for i, text in texts.items()]
    return [*made, made[1], (None, prose(4000, 80), None, None, None, None, None)]


@pytest.fixture
def folder(spark, tmp_path):
    def write(made: list[tuple]) -> str:
        spark.createDataFrame(made, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)
    return write


def test_each_stage_drops_what_it_should(spark, folder):
    path = folder(rows())
    docs, left = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.saved(stage(spark, docs, path), name)
        assert after.columns == docs.columns
        docs, left[name] = after, sorted((r.doc_id for r in after.select("doc_id").collect()), key=lambda i: -1 if i is None else i)
    good = [None, 0, 1, 1, *range(2, 120)]
    assert left["quality"] == [*good, 300, 301]
    assert left["near_duplicates"] == [*good, 301]
    assert left["decontamination"] == good
    assert set(left["mixing"]) <= set(good[1:])
    index = corpus_pipeline.STAGES[-1][1](spark, docs, path).collect()
    assert sorted(r.doc_id for r in index) == left["mixing"]


def test_empty_table_gives_an_empty_index(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
