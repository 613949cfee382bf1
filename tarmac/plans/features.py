"""Feature selection fitted on training rows, and the selected vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.encoding import l1_normalize
from tarmac.operators.selection import anova_f_scores, rank_slots, top_k
from tarmac.plans.prepare import PreparedFlights


@dataclass
class FeatureSelection:
    """ANOVA scores of every slot and the slot ranking they imply."""

    scores: DataFrame
    ranking: list[int]

    def slots(self, k: int) -> list[int]:
        """The k best slots in ascending slot order; k above the width keeps all."""
        return top_k(self.ranking, k)


def fit_selection(rows: DataFrame, prepared: PreparedFlights, label: str = "label", least_p: float = 0.0) -> FeatureSelection:
    """Score every slot by the ANOVA F-test on ``rows`` and rank the slots.

    Slots rank by ascending p-value; equal p-values (strong features often
    all reach exactly 0) go to the lower slot, and undefined scores rank
    last. Because the ranking is fixed once, the selections for growing k
    are nested. P-values below ``least_p`` rank as 0.
    """
    scores = anova_f_scores(rows.where(F.col(label).isNotNull()), prepared.layout, label)
    return FeatureSelection(scores, rank_slots(scores, least_p))


def selected_columns(prepared: PreparedFlights, slots: list[int], normalize: bool = True) -> list[Column]:
    """Expressions for the chosen slots, L1-normalised per row when asked."""
    raw = prepared.layout.slot_columns(slots)
    return l1_normalize(raw) if normalize else raw


def feature_vectors(prepared: PreparedFlights, selection: FeatureSelection, k: int,
                    normalize: bool = True) -> DataFrame:
    """``(row_id, is_train, label, features)`` of every usable row for ``k`` slots."""
    feats = selected_columns(prepared, selection.slots(k), normalize)
    return prepared.usable().select(prepared.key, "is_train", "label",
                                    F.array(*feats).alias("features"))


# Split seeds compared by the stability report; the first is the default split.
STABILITY_SEEDS = (42, 7, 1234, 2027, 99991)


def selection_stability(prepared: PreparedFlights, seeds=STABILITY_SEEDS, k: int = 14) -> DataFrame:
    """How often each slot enters the top ``k`` when the split seed changes.

    The ranking is refitted on the training rows of every seed's split
    (each fit is one distributed aggregation pass over the persisted model
    table). One row per slot selected under at least one seed:
    ``n_seeds`` and ``share_seeds`` count the seeds selecting it, the best
    and worst rank across seeds, and its rank under the first seed (NULL
    when that split leaves it out).
    """
    seeds = [int(s) for s in seeds]
    if not seeds:
        raise ValueError("give at least one split seed")
    if not isinstance(k, int) or isinstance(k, bool) or k < 1:
        raise ValueError("k must be a positive whole number")
    ranks: dict[int, list[int]] = {}
    first: dict[int, int] = {}
    for i, seed in enumerate(seeds):
        train = prepared.usable(seed=seed).where(F.col("is_train"))
        ranking = fit_selection(train, prepared).ranking
        for r, slot in enumerate(ranking[:k]):
            ranks.setdefault(slot, []).append(r + 1)
            if i == 0:
                first[slot] = r + 1
    rows = []
    for slot in sorted(ranks):
        name, value, _ = prepared.layout.describe(slot)
        got = ranks[slot]
        rows.append((slot, name, value, len(got), len(got) / len(seeds), min(got), max(got),
                     first.get(slot)))
    spark = prepared.table.sparkSession
    return spark.createDataFrame(
        rows, "slot int, column_name string, value string, n_seeds int, share_seeds double, "
              "best_rank int, worst_rank int, default_rank int")
