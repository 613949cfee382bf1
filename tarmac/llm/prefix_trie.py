"""The trie of conversation prefixes: what conversations share from their first turn on.

Every distinct turn gets a number, and a conversation is the list of its turns'
numbers. Equal lists are merged first, so copies cost nothing further on, and
the distinct ones are sorted into range shards. Each shard builds ternary search
trees: one for the turns that may follow a given prefix, with the middle one on
top, so that a turn is found in few comparisons whatever the order of the input.

Walking the nodes from the last to the first adds up members, leaves and savings
of a shard. Only the nodes on the way to its first and its last conversation may
go on in a neighbouring shard. These few, at most two paths a shard, are merged
by a digest of their turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import saved
from tarmac.sizing import join_lookup

# Conversation ids that lie in one row of a member list: those with the same whole part of id / LISTED_IDS.
LISTED_IDS = 4096
# Turns of a shard's distinct conversations; a task with more builds several shards, one after another.
SHARD_TURNS = 500_000
NODES = ("shard long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, size long, ends long, edge byte, forked boolean")
# Which of a shard's outer paths a node lies on.
INSIDE, FIRST, LAST = 0, 1, 2


class TernaryTrie:
    """Nodes of a trie of number lists; the children of a node form a binary search tree."""

    def __init__(self):
        self.number, self.parent, self.depth = [0], [-1], [0]
        self.less, self.more, self.child = [0], [0], [0]

    def insert(self, numbers: list[int]) -> list[int]:
        """The nodes on the way of a list, from the root on; missing ones are added."""
        number, less, more, child = self.number, self.less, self.more, self.child
        at, way = 0, [0]
        for wanted in numbers:
            links, place = child, at
            while node := links[place]:
                if number[node] == wanted:
                    break
                links, place = (less if wanted < number[node] else more), node
            else:
                node = links[place] = len(number)
                number.append(wanted)
                self.parent.append(at)
                self.depth.append(len(way))
                for link in (less, more, child):
                    link.append(0)
            at = node
            way.append(at)
        return way


def middle_first(count: int) -> Iterator[int]:
    """0 to ``count`` - 1, the middle of every range before its halves."""
    ranges = [(0, count)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def build(paths: list[tuple[list[int], list[int], int, int]], shard: int) -> pa.Table:
    """All nodes of one shard: its distinct, sorted paths as ``(numbers, sizes, members, smallest member)``.

    Nodes on the way of the first and the last path are marked. What they have
    below them counts without other marked nodes, as these may be parts of nodes
    of other shards.
    """
    trie = TernaryTrie()
    size, n_convs, conv_id, ends, outer = [0], [0], [None], [None], {}
    for i in middle_first(len(paths)):
        numbers, sizes, members, smallest = paths[i]
        way = trie.insert(numbers)
        new = len(trie.number) - len(size)
        size += sizes[len(sizes) - new:]
        n_convs += [0] * new
        conv_id += [None] * new
        ends += [None] * new
        n_convs[way[-1]], conv_id[way[-1]], ends[way[-1]] = members, smallest, smallest
        if i in (0, len(paths) - 1):
            outer[i] = way
    first, last = outer[0], outer[len(paths) - 1]
    edge, forked = np.full(len(size), INSIDE, dtype=np.int8), np.zeros(len(size), dtype=bool)
    edge[first], edge[last] = FIRST, LAST
    forked[np.intersect1d(first, last)] = True

    inside = (edge == INSIDE).tolist()
    children, leaves, savings = [0] * len(size), [0] * len(size), [0] * len(size)
    for node in range(len(size) - 1, 0, -1):  # a node comes after its parent
        above = trie.parent[node]
        if inside[node]:
            savings[node] += (n_convs[node] - 1) * size[node]
            leaves[node] += not children[node]
            children[above] += 1
        n_convs[above] += n_convs[node]
        conv_id[above] = conv_id[node] if conv_id[above] is None else min(conv_id[above], conv_id[node])
        leaves[above] += leaves[node]
        savings[above] += savings[node]

    keys = {-1: None}
    for way in (first, last):
        digest = hashlib.blake2b(digest_size=16)
        for node in way:
            digest.update(trie.number[node].to_bytes(8, "little"))
            keys[node] = digest.digest()
    return pa.table({
        "shard": pa.array([shard] * len(size), pa.int64()),
        "key": pa.array([keys.get(node) for node in range(len(size))], pa.binary()),
        "parent_key": pa.array([keys.get(above) for above in trie.parent], pa.binary()),
        "conv_id": pa.array(conv_id, pa.int64()), "depth": pa.array(trie.depth, pa.int64()),
        "parent_conv_id": pa.array([None if above < 0 else conv_id[above] for above in trie.parent], pa.int64()),
        "n_convs": pa.array(n_convs, pa.int64()), "n_children": pa.array(children, pa.int64()), "n_leaves": pa.array(leaves, pa.int64()),
        "saved_tokens": pa.array(savings, pa.int64()), "size": pa.array(size, pa.int64()), "ends": pa.array(ends, pa.int64()),
        "edge": pa.array(edge), "forked": pa.array(forked)})


def _shards(shard_turns: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one task's sorted paths, shard by shard."""
    paths, turns, shard = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for path in zip(*(batch.column(name).to_pylist() for name in ("path", "sizes", "n_convs", "conv_id"))):
            paths.append(path)
            turns += len(path[0])
            if turns >= shard_turns:
                yield from build(paths, shard).to_batches(max_chunksize=1 << 16)
                paths, turns, shard = [], 0, shard + 1
    if paths:
        yield from build(paths, shard).to_batches(max_chunksize=1 << 16)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the member lists of each path, whose rows follow one another; ``ends`` is the first member."""
    def rows(found: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([ends for ends, _ in found], pa.int64()), pa.array([d for _, d in found], pa.string())],
                                          ["ends", "ends_sha256"])

    path, ends, digest = None, None, None
    for batch in batches:
        found = []
        for key, conv_id, members in zip(*(batch.column(name).to_pylist() for name in ("path_key", "conv_id", "members"))):
            if key == path:
                digest.update(b"," + members.encode())
                continue
            if digest:
                found.append((ends, digest.hexdigest()))
            path, ends, digest = key, conv_id, hashlib.sha256(members.encode())
        yield rows(found)
    if digest:
        yield rows([(ends, digest.hexdigest())])


def numbered(turns: DataFrame) -> DataFrame:
    """``conv_id, path, sizes``: the numbers and the lengths of each conversation's turns, in order."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turns = saved(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        # The role's length keeps role and text apart.
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("content"),
        F.length(text).cast("long").alias("size")), "turns")
    numbers = saved(turns.select("content").distinct().withColumn("number", F.monotonically_increasing_id() + 1), "turn-numbers")
    ordered = F.array_sort(F.collect_list(F.struct("turn", "content", "number", "size")))
    return (turns.join(numbers, "content").groupBy("conv_id").agg(ordered.alias("t"))
            .select("conv_id", F.col("t.number").alias("path"), F.col("t.size").alias("sizes")))


def merged(outer: DataFrame) -> DataFrame:
    """One row for each node that lies on an outer path of some shard, with all that shards have of it and below it."""
    parts = outer.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("inside_children"),
        F.min("shard").alias("owner"), F.first("size").alias("size"), F.first("depth").alias("depth"), F.max("ends").alias("ends"),
        F.first("parent_key").alias("parent_key"))
    children = parts.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("outer_children"))
    parts = saved(parts.join(children, "key", "left")
                  .withColumn("n_children", F.col("inside_children") + F.coalesce("outer_children", F.lit(0))), "outer-nodes")
    # Each node counts once, in the first of its shards. There, the nodes of an outer path below another follow it;
    # where the two paths have not forked yet, the rest of the first path lies below too.
    own = parts.select("key", "owner", ((F.col("n_convs") - 1) * F.col("size")).alias("own_saved"), (F.col("n_children") == 0).cast("long").alias("own_leaf"))
    below = Window.partitionBy("shard", "edge").orderBy(F.desc("depth"))
    sums = outer.join(own, "key")
    for total, value in (("saved_tokens", "own_saved"), ("n_leaves", "own_leaf")):
        counted = F.when(F.col("shard") == F.col("owner"), F.col(value)).otherwise(0)
        aside = F.sum(F.when(F.col("edge") == FIRST, counted)).over(Window.partitionBy("shard"))
        sums = sums.withColumn(total, F.col(total) + F.sum(counted).over(below) + F.when(F.col("forked"), F.coalesce(aside, F.lit(0))).otherwise(0))
    sums = sums.groupBy("key").agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))
    above = parts.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return saved(parts.join(sums, "key").join(above, "parent_key", "left"), "merged-nodes")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All distinct prefixes of conversations as nodes of a trie.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns stand in the order of ``turn``, null first, and
    equal ones in an order that depends on their contents alone; repeated rows
    are turns of their own. A null role or text counts as empty. Rows without a
    ``conv_id`` are left out. ``conversations`` may name, by ``conv_id``, further
    conversations that have no turns. A shard has about ``shard_turns`` turns.

    Returns one row per node, from the root, which has no turn and all
    conversations: ``conv_id``, the smallest member, a conversation that starts
    with this prefix; ``depth`` in turns; ``parent_conv_id``; ``n_convs``,
    members; ``n_children``; ``n_leaves``, nodes without children in its subtree,
    itself included; ``saved_tokens``, summed over its subtree, the characters of
    each node's last turn times the members beyond the first; and
    ``ends_sha256``, a digest of the ids of conversations that end here,
    ascending and joined by commas. Without conversations there is no row.
    """
    paths = numbered(turns)
    if conversations is not None:
        every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        none = F.array().cast("array<long>")
        paths = every.join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", none).alias("path"), F.coalesce("sizes", none).alias("sizes"))
    key = F.unhex(F.md5(F.array_join(F.col("path").cast("array<string>"), ",")))
    # Equal conversations meet here: however many there are, a row has a bounded part of them.
    lists = saved(paths.groupBy(key.alias("path_key"), F.floor(F.col("conv_id") / LISTED_IDS).alias("part")).agg(
        F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("members")), "conversations")
    distinct = lists.groupBy("path_key").agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"),
                                             F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = saved(distinct.drop("path_key").repartitionByRange("path").sortWithinPartitions("path").mapInArrow(partial(_shards, shard_turns), NODES), "nodes")
    digests = (lists.select("path_key", "conv_id", "members").repartition("path_key").sortWithinPartitions("path_key", "conv_id")
               .mapInArrow(_digests, "ends long, ends_sha256 string"))

    outer = merged(nodes.where(F.col("edge") != INSIDE))
    above = outer.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("outer_parent"))
    inside = (join_lookup(nodes.where(F.col("edge") == INSIDE), above, "parent_key")
              .withColumn("parent_conv_id", F.coalesce("outer_parent", "parent_conv_id")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    found = inside.select(*columns, "ends").union(outer.select(*columns, "ends"))
    return (found.where("ends is not null").join(digests, "ends").select(*columns, "ends_sha256")
            .union(found.where("ends is null").select(*columns, F.sha2(F.lit(""), 256))))
