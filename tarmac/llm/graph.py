"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of links ``(a, b)``: the smallest node it can reach.

    Each step hangs every node's neighbours on the smallest of them, first
    the larger ones, then the smaller ones, until nothing changes; the number
    of steps grows with the logarithm of the longest chain. Each step is
    written as a table. No node's neighbours are gathered in one row.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = saved(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.union(smallest.where("a > m")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(smaller.union(least).distinct(), "links")
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if found == state:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        state = found
