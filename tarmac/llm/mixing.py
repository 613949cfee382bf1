"""Mixing sources to target weights by pivotal rounding.

Every document of a source is due the same number of copies, its source's
target divided by its source's size. The whole part is taken as it is. The
fractional parts are rounded in pairs: probability mass moves at random from
one document to the other until one of them is settled at 0 or 1, and the
other goes on with what is left. Documents of like size meet first, in blocks
of bounded size; the one unsettled document of each block goes up to the next
level of a tree, until one per source is left. The words taken from a source
then differ from its target by about one document; ``CORRECTIONS`` times, one
copy more or less of the document whose size fits best makes up for most of that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import documents, saved

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BLOCK = 64
CORRECTIONS = 3
_WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target`` in words for each source of ``sizes`` (source, size).

    Sources in code-point order, null last, take the weights in turn and share
    the size of the whole corpus by them. No target exceeds ``MOST_COPIES``
    times its source's size; what is above goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(named) - 1) % len(weights) + 1))
    # The smaller a source is for its weight, the sooner its target is held back. ``level`` is the
    # share of one weight unit if exactly the sources before this one are held back.
    total, most = F.sum("source_size").over(Window.partitionBy()), F.col("source_size") * float(MOST_COPIES)
    filled = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum(most).over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    totals = totals.withColumn("level", level)
    free = F.when(F.col("level") * F.col("weight") <= most, F.col("level"))
    return (totals.withColumn("level", F.first(free, ignorenulls=True).over(filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("source", "source_size", F.least(F.col("level") * F.col("weight"), most).alias("target")))


def _uniform(*keys: Column | str) -> Column:
    """A number in [0, 1) that depends only on the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def _settle(units: Column) -> Column:
    """Round the probabilities of an array of (order, id, p) in turn.

    Returns the ids settled at 1 and the one unit left with its probability.
    """
    first = units[0]
    start = F.struct(F.array().cast("array<bigint>").alias("taken"), first["id"].alias("id"), first["p"].alias("p"))

    def pair(held: Column, unit: Column) -> Column:
        both, draw = held["p"] + unit["p"], _uniform(held["id"], unit["id"], F.lit("pair"))
        over = both >= 1.0
        # The chance that the held unit goes on unsettled.
        goes_on = F.when(over, draw * (2.0 - both) >= 1.0 - unit["p"]).otherwise(draw * both < held["p"])
        settled = F.when(goes_on, unit["id"]).otherwise(held["id"])
        return F.struct(
            F.when(over, F.concat(held["taken"], F.array(settled))).otherwise(held["taken"]).alias("taken"),
            F.when(goes_on, held["id"]).otherwise(unit["id"]).alias("id"),
            F.when(over, both - 1.0).otherwise(both).alias("p"))

    return F.aggregate(F.slice(units, 2, F.size(units)), start, pair)


def _level(units: DataFrame, *keys: str) -> DataFrame:
    """Settle each group of units but one; the groups are of bounded size."""
    order = F.array_sort(F.collect_list(F.struct("place", "id", "p")))
    return units.groupBy(*keys).agg(order.alias("units")).select(*keys, _settle(F.col("units")).alias("s")).select(*keys, "s.*")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id`` (long), ``source`` and ``text``; other columns are
    ignored. Returns ``doc_id, size, source_size, target, copies, taken``:
    words of the text, words of its source, the source's target, how often
    the document is taken (0 to ``MOST_COPIES``) and the words so taken. A
    null or blank text has size 0 and is never taken; a null source is a
    source. Rows without an id are left out. Rows that repeat an id are
    rounded alike. Reruns give the same result.
    """
    sizes = saved(docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(_WORDS)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = saved(source_targets(sizes, weights), "targets")
    due = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    due = due.withColumn("ratio", F.when(F.col("size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(MOST_COPIES)))).otherwise(0.0))
    due = due.withColumn("whole", F.floor(F.col("ratio") + 1e-9)).withColumn("p", F.greatest(F.col("ratio") - F.col("whole"), F.lit(0.0)))

    units = due.where("p > 1e-9").select("source", F.floor(F.log2("size") * 8).cast("int").alias("class"), F.col("doc_id").alias("id"), "p").distinct()
    classes = units.groupBy("source", "class").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).select(F.struct("source", "class").alias("of"), "blocks")
    units = (units.join(classes, F.struct("source", "class").eqNullSafe(F.col("of")))
             .withColumn("place", F.xxhash64("id")).withColumn("block", F.pmod("place", "blocks")))
    levels = [saved(_level(units, "source", "class", "block"), "rounded")]
    while levels[-1].where("block > 0").limit(1).count():
        above = levels[-1].select("source", "class", F.col("block").alias("place"), F.floor(F.col("block") / BLOCK).alias("block"), "id", "p")
        levels.append(saved(_level(above, "source", "class", "block"), "rounded"))
    levels.append(saved(_level(levels[-1].select("source", F.col("class").alias("place"), "id", "p"), "source"), "rounded"))
    last = levels[-1].where(_uniform("id", F.lit("last")) < F.col("p")).select("id")
    taken = reduce(DataFrame.union, (level.select(F.explode("taken").alias("id")) for level in levels), last)

    copies = F.col("whole") + F.when(F.col("id").isNotNull(), 1).otherwise(0)
    rounded = saved(due.join(taken.distinct(), due.doc_id == taken.id, "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies")), "rounded")
    for _ in range(CORRECTIONS):
        changes = _closest_change(rounded)
        change = F.when(F.col("doc_id") == F.col("changed_id"), F.col("change")).otherwise(0)
        rounded = saved(rounded.join(changes, rounded.source.eqNullSafe(changes.of), "left")
                        .select("doc_id", "source", "size", "source_size", "target", (F.col("copies") + change).alias("copies")), "rounded")
    return rounded.drop("source").withColumn("taken", F.col("size") * F.col("copies"))


def _closest_change(rounded: DataFrame) -> DataFrame:
    """Per source the one document whose copies to raise or lower by one so that its words come closest to the target."""
    gaps = rounded.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap")).select(F.col("source").alias("of"), "gap")
    change = F.signum("gap").cast("int")
    off = F.abs(F.col("size") - F.abs("gap"))
    return (rounded.join(gaps, rounded.source.eqNullSafe(gaps.of))
            .where((F.col("copies") + change).between(0, MOST_COPIES) & (off < F.abs("gap")))
            .groupBy("of").agg(F.min(F.struct(off.alias("off"), F.col("doc_id").alias("changed_id"), change.alias("change"))).alias("best"))
            .select("of", "best.changed_id", "best.change"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The rows of ``docs`` as often as ``mix_sources`` takes them, with all their columns."""
    taken = mix_sources(docs, weights).where("copies > 0").select(F.col("doc_id").alias("taken_id"), F.col("copies").alias("times")).distinct()
    each = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("taken_id"))
    return each.join(taken, "taken_id").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus mixed by the weights 5, 2 and 1 in turn."""
    return mix_sources(documents(spark, folder))
