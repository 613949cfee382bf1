"""Deterministic per-row decisions that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default split seed, and the training bound: 0.8 * 2**32 as eight hex digits.
SPLIT_SEED = 42
TRAIN_BOUND_80 = "cccccccc"


def train_bound(fraction: float) -> str:
    """Eight lower-case hex digits below which an md5 digest means training."""
    if not 0.0 < fraction < 1.0:
        raise ValueError("train fraction must lie strictly between 0 and 1")
    return format(int(fraction * 2**32), "08x")


def md5_train_flag(key: Column, seed: int = SPLIT_SEED, bound: str = TRAIN_BOUND_80) -> Column:
    """True when ``md5('<seed>:' || key)`` sorts below ``bound``.

    Rows sharing a key share a side, and the answer depends on nothing but
    the key, so it is the same for any partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return digest < F.lit(bound)


def seeded_uniform(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) drawn from ``xxhash64(seed, key)``."""
    bits = F.xxhash64(F.lit(seed), key)
    return F.pmod(bits, F.lit(1 << 53)).cast("double") / float(1 << 53)
