"""Links between similar sets within groups of candidates, by signature trees.

Within a group every shingle that several sets hold has a bit of its own, so a set is a bitmap.  A binary tree over the
sets combines the bitmaps of its leaves with OR and keeps their range of sizes.  Two tree nodes are searched
together from the root: a pair is dropped when the bits that both hold, or the sizes, leave no leaf pair
similar enough, or when all its leaves are connected already.

A group is searched in blocks of bounded size, each with the group's leader, which connects near copies across blocks.  Where
several components remain, the sets outside the largest one are then searched against all blocks.  So no pair is
lost, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import merged
from shoplake.llm.corpus import stored

#: Shingles in a block, each set counting ``SET_COST`` more.
BLOCK_SHINGLES = 1 << 18
SET_COST = 128
#: Widest bitmap, in bits; in groups with more shared shingles some share a bit and leaf pairs are compared in full.
MOST_BITS = 1 << 14
STEP_WORDS = 1 << 21


def bitmaps(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Words of each set's bitmap over the shingles that several sets hold, and how many shingles share a bit."""
    sizes = np.array([len(s) for s in sets])
    _, place, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    bit = np.cumsum(shared) - 1
    width = max(1, min(int(shared.sum()), MOST_BITS))
    owner, held = np.repeat(np.arange(len(sets)), sizes), shared[place]
    at = bit[place[held]] % width
    flags = np.zeros((len(sets), -(-width // 64) * 64), bool)
    flags[owner[held], at] = True
    return (np.packbits(flags, axis=1).view(np.uint64),
            np.bincount(owner[held], minlength=len(sets)) - flags.sum(axis=1))


def similar_pairs(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> np.ndarray:
    """All pairs (a row each) of different labels with 100 * intersection >= ``percent`` * union."""
    order = np.lexsort(([len(s) for s in sets], labels))
    bits, hidden = (x[order] for x in bitmaps(sets))
    size = np.array([len(s) for s in sets])[order]
    # levels[k] has, for every node of 2**k leaves: bitmap, shingles without a bit, least and greatest size and label
    levels = [(bits, hidden, size, size, labels[order], labels[order])]
    while len(levels[-1][0]) > 1:
        n = len(levels[-1][0])
        left, right = np.arange(0, n, 2), np.minimum(np.arange(1, n + 1, 2), n - 1)
        joined = (np.bitwise_or, np.maximum, np.minimum, np.maximum, np.minimum, np.maximum)
        levels.append(tuple(f(x[left], x[right]) for f, x in zip(joined, levels[-1])))

    pairs = np.zeros((1, 2), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        bits, hidden, least, greatest, low, high = levels[depth]
        kept = []
        step = max(1, STEP_WORDS // bits.shape[1])
        for at in range(0, len(pairs), step):
            a, b = pairs[at:at + step].T
            overlap = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
            overlap = np.minimum(overlap, np.minimum(greatest[a], greatest[b]))
            open_ = ((100 + percent) * overlap >= percent * (least[a] + least[b])) & (
                (low[a] != high[b]) | (high[a] != low[b]))
            kept.append(pairs[at:at + step][open_])
        pairs = np.concatenate(kept) if kept else pairs
        if depth:
            n = len(levels[depth - 1][0])
            pairs = (2 * pairs[:, None] + np.array([[0, 0], [0, 1], [1, 0], [1, 1]])).reshape(-1, 2)
            pairs = pairs[(pairs < n).all(axis=1) & (pairs[:, 0] <= pairs[:, 1])]
    pairs = order[pairs[pairs[:, 0] < pairs[:, 1]]]
    if hidden.any():
        shared = np.array([len(np.intersect1d(sets[a], sets[b], True)) for a, b in pairs], np.int64)
        total = np.array([len(s) for s in sets])
        pairs = pairs[(100 + percent) * shared >= percent * (total[pairs[:, 0]] + total[pairs[:, 1]])]
    return pairs


def spanning_links(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all labels which similar sets connect, no more than needed.

    Everything like the first set is connected to it before the tree is searched, so near copies make no pairs.
    """
    links, leader = [], sets[0]
    labels = np.unique(labels, return_inverse=True)[1]
    parent = list(range(len(labels)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def connect(a: int, b: int) -> None:
        x, y = root(labels[a]), root(labels[b])
        if x != y:
            parent[max(x, y)] = min(x, y)
            links.append((a, b))

    for i, other in enumerate(sets):
        if root(labels[i]) != root(labels[0]):
            found = np.searchsorted(leader, other)
            shared = int((leader[np.minimum(found, len(leader) - 1)] == other).sum())
            if (100 + percent) * shared >= percent * (len(leader) + len(other)):
                connect(0, i)
    merged = np.array([root(x) for x in labels])
    if (merged != merged[0]).any():
        for a, b in similar_pairs(sets, merged, percent).tolist():
            connect(a, b)
    return links


def search(rows: DataFrame, percent: int, read: Callable[[Any], np.ndarray]) -> DataFrame:
    """Links (a, b) between the nodes of each ``block``; rows have block, first (the leader's), node, label, data."""
    kind = rows.schema["node"].dataType.simpleString()

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, nodes, labels, sets = None, [], [], []

        def found() -> pa.RecordBatch:
            names = {label: i for i, label in enumerate(dict.fromkeys(labels))}
            pairs = spanning_links(sets, np.array([names[x] for x in labels]), percent) if len(names) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([nodes[a] for a, _ in pairs], batch.schema.field("node").type),
                                               pa.array([nodes[b] for _, b in pairs], batch.schema.field("node").type)],
                                              ["a", "b"])

        for batch in batches:
            for name, node, label, data in zip(*(batch.column(c).to_pylist() for c in ("block", "node", "label", "data"))):
                if name != block and nodes:
                    yield found()
                    nodes, labels, sets = [], [], []
                block = name
                nodes.append(node)
                labels.append(label)
                sets.append(read(data))
        if nodes:
            yield found()

    return (rows.repartition("block").sortWithinPartitions("block", F.desc("first"), "node")
            .select("block", "node", "label", "data").mapInArrow(links, f"a {kind}, b {kind}"))


def shingles_in(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint64)


def connect(groups: DataFrame, sets: DataFrame, links: DataFrame | None, percent: int,
            read: Callable[[Any], np.ndarray] = shingles_in) -> DataFrame:
    """node and label of all ``sets``: the least node that links between similar sets reach.

    ``groups`` (leader, node; the leader is a member too) name the pairs to search: those with a common leader.
    ``sets`` has node, size (about how many shingles) and data, from which ``read`` gives the sorted shingles;
    ``links`` (a, b) are known already.
    """
    cost = F.col("size") + SET_COST
    sizes = sets.select("node", cost.alias("cost"))
    members = stored(groups.join(sizes, "node"), "groups")
    parts = F.ceil(F.sum("cost") / BLOCK_SHINGLES)
    placed = members.join(members.groupBy("leader").agg(parts.alias("parts")), "leader")
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    leads = F.col("node") == F.col("leader")
    rows = placed.select("leader", "node", leads.alias("first"), F.explode(
        F.when(leads, F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).otherwise(F.array(own))).alias("part"))
    data = sets.select("node", "data").hint("merge")
    found = search(rows.join(data, "node").select(F.xxhash64("leader", "part").alias("block"), "first", "node",
                                                  F.col("node").alias("label"), "data"), percent, read)
    found = stored(found if links is None else found.union(links), "links")
    labels = merged(sets.select("node").distinct().withColumn("label", F.col("node")), found)

    # Groups of several blocks: what is outside the largest component meets all blocks.
    split = stored(placed.where(F.col("parts") > 1).join(labels, "node").select("leader", "node", "cost", "label", "parts"),
                   "split-groups")
    if split.isEmpty():
        return labels
    largest = (split.groupBy("leader", "label").agg(F.sum("cost").alias("cost")).groupBy("leader")
               .agg(F.max_by("label", "cost").alias("main"),
                    F.ceil((F.sum("cost") - F.max("cost")) / BLOCK_SHINGLES).alias("rests")).where(F.col("rests") > 0))
    split = split.join(largest, "leader")

    def spread(rows: DataFrame, place: Column, times: str, i: str, j: str) -> DataFrame:
        again = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(times) - 1))
        return rows.select("leader", "node", "label", place.alias(i), again.alias(j)).select(
            F.xxhash64("leader", "rest", "part").alias("block"), F.lit(False).alias("first"), "node", "label")

    pairs = (spread(split, own, "rests", "part", "rest")
             .union(spread(split.where(F.col("label") != F.col("main")),
                           F.pmod(F.xxhash64("node"), F.col("rests")), "parts", "rest", "part")))
    return merged(labels, stored(search(pairs.join(data, "node"), percent, read), "links"))
