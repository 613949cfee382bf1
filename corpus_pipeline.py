"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the documents that the one before kept, whole, as a table
with the columns of ``documents``, and returns such a table; the last one
returns the index of the token files that it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.common import documents, saved
from tarmac.llm.decontamination import benchmark_items, find_leaks
from tarmac.llm.mixing import mixed
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.quality import keep_good
from tarmac.llm.token_files import token_index


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows of ``ids``; rows that have no id stay."""
    return docs.join(saved(ids.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality scorer accepts."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"), "duplicates")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return _without(docs, find_leaks(docs, benchmark_items(spark, folder)), "leaks")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixed(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token files; returns the files' index."""
    return token_index(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to the written result of the one before.

    Null and blank texts count as poor and go first. Rows without an id go at
    the mixing stage. Rows that repeat an id stay or go together. An empty
    table gives an empty index. Further columns pass through up to the files.
    """
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
