"""Univariate feature selection: ANOVA F-test and variance threshold.

The F-test treats every distinct label value as a class. Scores are built
from aggregates instead of from full-width vectors:

* numeric slots: one group-by on the label gives each class's size, mean and
  population variance (Spark's numerically stable moment aggregates);
* indicator slots: an indicator's class sum is just the number of class
  rows holding that category, so one group-by on (label, column, code)
  counts them, touching only the codes a row actually has.

From these, SSB and SSW of every slot follow without a second pass over the
records. The per-slot table (one row per slot) is small, so p-values are
computed from it on the driver with the F distribution's upper tail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import numpy as np

from tarmac.functions.distributions import f_upper_tail_values
from tarmac.operators.encoding import SlotLayout, index_column


def anova_f_scores(df: DataFrame, layout: SlotLayout, label: str = "label") -> DataFrame:
    """``(slot, f_value, p_value)`` of every slot of ``layout`` against ``label``.

    ``df`` holds one row per observation with a non-NULL ``label``, the
    numeric feature columns of the layout (non-NULL) and the ``Ind_*`` codes.
    Undefined scores (a constant slot, fewer than two classes, or no more
    rows than classes) are NULL.
    """
    spark = df.sparkSession
    numeric = list(layout.numeric)
    stats = []
    for i, c in enumerate(numeric):
        x = F.col(c).cast("double")
        stats += [F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    classes = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_g"), *stats)
    classes = classes.persist()
    try:
        head = classes.agg(
            F.sum("n_g").alias("N"), F.count(F.lit(1)).alias("G"),
            *[(F.sum(F.col("n_g") * F.col(f"m{i}")) / F.sum("n_g")).alias(f"mean{i}")
              for i in range(len(numeric))]).first()
        n_total, n_classes = int(head["N"] or 0), int(head["G"] or 0)
        d1, d2 = float(n_classes - 1), float(n_total - n_classes)

        def f_stat(ssb, ssw):
            # No spread inside classes but some between them: F is +infinity.
            defined = (F.lit(d1) > 0) & (F.lit(d2) > 0) & ~((ssb == 0) & (ssw == 0))
            return F.when(defined & (ssw == 0), F.lit(float("inf"))).when(
                defined, (ssb / d1) / (ssw / d2))

        # Numeric slots: SSB about the overall mean, SSW from class variances.
        num_aggs = []
        for i in range(len(numeric)):
            mean_i = head[f"mean{i}"] if head[f"mean{i}"] is not None else 0.0
            num_aggs += [
                F.sum(F.col("n_g") * (F.col(f"m{i}") - F.lit(mean_i)) ** 2).alias(f"ssb{i}"),
                F.sum(F.col("n_g") * F.col(f"v{i}")).alias(f"ssw{i}"),
            ]
        num_wide = classes.agg(*num_aggs)
        num_rows = num_wide.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("slot"), F.col(f"ssb{i}").alias("ssb"),
                     F.col(f"ssw{i}").alias("ssw")) for i in range(len(numeric))])).alias("s")
        ).select("s.*")

        # Indicator slots: per-class counts of each (column, code).
        blocks = [c for c in layout.categorical if layout.widths[c] > 0]
        if not blocks:
            return _score_table(spark, num_rows, d1, d2, f_stat)
        codes = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(index_column(c)).alias("code"))
            for c in blocks]))
        cells = (df.select(label, codes.alias("k")).select(label, "k.*")
                 .groupBy(label, "column_name", "code").agg(F.count(F.lit(1)).alias("c_g")))
        sizes = F.broadcast(classes.select(label, "n_g")) if n_classes <= 2_000_000 \
            else classes.select(label, "n_g")
        per_code = (cells.join(sizes, on=label)
                    .groupBy("column_name", "code")
                    .agg(F.sum("c_g").alias("c"), F.sum(F.col("c_g") ** 2 / F.col("n_g")).alias("q")))
        slots = F.broadcast(layout.indicator_frame(spark))
        ind_rows = (slots.join(per_code, on=["column_name", "code"], how="left")
                    .select("slot",
                            (F.coalesce("q", F.lit(0.0)) - F.coalesce("c", F.lit(0.0)) ** 2
                             / F.lit(float(max(n_total, 1)))).alias("ssb"),
                            (F.coalesce("c", F.lit(0.0)) - F.coalesce("q", F.lit(0.0))).alias("ssw")))

        return _score_table(spark, num_rows.unionByName(ind_rows), d1, d2, f_stat)
    finally:
        classes.unpersist()


def _score_table(spark, sums: DataFrame, d1: float, d2: float, f_stat) -> DataFrame:
    """F statistics from per-slot SSB and SSW, with p-values (one row per slot)."""
    scored = sums.select(F.col("slot").cast("int").alias("slot"),
                         f_stat(F.greatest(F.col("ssb"), F.lit(0.0)),
                                F.greatest(F.col("ssw"), F.lit(0.0))).alias("f_value"))
    rows = scored.orderBy("slot").collect()
    f = np.array([np.nan if r.f_value is None else r.f_value for r in rows], dtype=float)
    p = f_upper_tail_values(f, np.full(f.shape, d1), np.full(f.shape, d2))
    out = [(r.slot, None if np.isnan(fv) else float(fv), None if np.isnan(pv) else float(pv))
           for r, fv, pv in zip(rows, f, p)]
    return spark.createDataFrame(out, "slot int, f_value double, p_value double")


def rank_slots(scores: DataFrame, least_p: float = 0.0) -> list[int]:
    """Slots by ascending p-value, ties to the lower slot, undefined scores last.

    P-values below ``least_p`` count as 0, so that rounding doesn't order them.
    """
    p_value = F.when(F.col("p_value") < least_p, 0.0).otherwise(F.col("p_value"))
    ordered = scores.orderBy(p_value.asc_nulls_last(), F.col("slot").asc())
    return [r.slot for r in ordered.select("slot").collect()]


def top_k(ranking: Sequence[int], k: int) -> list[int]:
    """The ``k`` best-ranked slots in ascending slot order (output-vector order)."""
    if not isinstance(k, int) or isinstance(k, bool) or k < 1:
        raise ValueError("k must be a positive whole number")
    return sorted(ranking[:k])


def slot_variances(df: DataFrame, layout: SlotLayout) -> DataFrame:
    """``(slot, variance)``: the sample variance (divisor n - 1) of every slot.

    Indicator variances follow from counts: with ``c`` ones among ``n`` rows
    the sample variance is ``c (n - c) / (n (n - 1))``.
    """
    spark = df.sparkSession
    numeric = list(layout.numeric)
    head = df.agg(F.count(F.lit(1)).alias("n"),
                  *[F.var_samp(F.col(c).cast("double")).alias(f"v{i}")
                    for i, c in enumerate(numeric)]).first()
    n = float(head["n"])
    num_rows = spark.createDataFrame(
        [(i, head[f"v{i}"]) for i in range(len(numeric))], "slot int, variance double")
    blocks = [c for c in layout.categorical if layout.widths[c] > 0]
    if not blocks:
        return num_rows
    codes = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(index_column(c)).alias("code"))
        for c in blocks]))
    per_code = (df.select(codes.alias("k")).select("k.*")
                .groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("c")))
    ones = F.coalesce(F.col("c"), F.lit(0)).cast("double")
    variance = (ones * (F.lit(n) - ones) / F.lit(n * (n - 1))) if n > 1 else F.lit(None)
    ind = (F.broadcast(layout.indicator_frame(spark))
           .join(per_code, on=["column_name", "code"], how="left")
           .select(F.col("slot").cast("int"), variance.cast("double").alias("variance")))
    return num_rows.unionByName(ind)


def label_correlations(df: DataFrame, columns, label: str = "label") -> DataFrame:
    """``(column_name, correlation)``: Pearson correlation of each column with the label.

    One global aggregate of ``corr`` (partial moments per task); NULL for a
    constant column.
    """
    wide = df.agg(*[F.corr(F.col(c).cast("double"), F.col(label)).alias(f"c{i}")
                    for i, c in enumerate(columns)])
    pieces = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {pieces}) as (column_name, correlation)")
