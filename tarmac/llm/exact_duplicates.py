"""Exact duplicate documents by salted digest groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents


def exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Group documents with identical texts and keep the largest id of each group.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.
    A null text counts as empty, and nothing is changed before comparing.
    Rows without an id are left out; a repeated row counts each time.

    Texts are merged three times, always by their full content under their
    digest: within each task, then within ``salts`` parts of each digest
    group, then across those parts. However many copies a text has, no task
    receives more than one row per part or per earlier task. Only ids and
    digests, not texts, are joined back to the rows.
    """
    rows = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    salted = (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int"))
              .groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    groups = (salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
              .where("group_size > 1").drop("text"))
    return rows.drop("text").join(groups, "digest", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def corpus_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate groups of the corpus."""
    return exact_duplicates(documents(spark, folder))
