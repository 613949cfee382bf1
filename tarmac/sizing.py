"""Guards for broadcasting, persisting and cutting lineage."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have before it is joined by
# shuffling instead of being broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def join_lookup(df: DataFrame, lookup: DataFrame, on, how: str = "left",
                lookup_rows: int | None = None,
                row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a lookup table, broadcasting it only when its row count is bounded.

    ``lookup_rows`` may be passed when the caller already knows the size;
    otherwise the lookup is counted first. Above ``row_limit`` the join is
    left to the planner (sort-merge or shuffle-hash with AQE).
    """
    n = lookup.count() if lookup_rows is None else lookup_rows
    side = F.broadcast(lookup) if n <= row_limit else lookup
    return df.join(side, on=on, how=how)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a frame over all cores when its scan yields fewer partitions.

    Large inputs already arrive in many splits and pass through unchanged;
    a small file with few row groups would otherwise leave most cores idle
    for every later pass over it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint directory. Raises when neither
    is set: scratch data must live on storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tarmac-{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def persisted(*frames: DataFrame):
    """Persist frames (memory, spilling to disk) for the block, then release them.

    A persisted partition lost with an executor is recomputed from its
    lineage, so this is safe on clusters that lose executors.
    """
    for frame in frames:
        frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frames if len(frames) != 1 else frames[0]
    finally:
        for frame in frames:
            frame.unpersist()
