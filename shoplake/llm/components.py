"""Connected components of links between nodes, and the groups that leaders of shared buckets make."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.corpus import stored

#: A filter on ids has 16 bits for each, but at most so many (128 MB).
FILTER_BITS = 1 << 30


def bucket_members(sets: DataFrame) -> DataFrame:
    """bucket and node for every key in the column ``keys`` (64-bit integers) of ``sets``."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.column("keys").to_pylist()
            rows = np.repeat(np.arange(len(data)), [len(x) // 8 for x in data])
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(data), np.int64)),
                                              batch.column("node").take(pa.array(rows))], ["bucket", "node"])

    return sets.select("node", "keys").mapInArrow(members, f"bucket long, node {sets.schema['node'].dataType.simpleString()}")


def shared_buckets(members: DataFrame) -> DataFrame:
    """``members`` (bucket, node) of buckets with several nodes, with their ``count`` and ``leader``.

    Leaders are chosen alike in all buckets, so buckets with much the same nodes mostly have one leader.
    """
    first = F.min_by("node", F.xxhash64("node")).alias("leader")
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("count"), first).where(F.col("count") > 1)
    return members.join(shared.hint("merge"), "bucket")


def rows_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """doc_id and text of the rows whose doc_id is in ``nodes`` (column node), and of a few others.

    A bitmap of hashed ids goes to the tasks that read the texts, so no text is shuffled for a join.
    """
    bits = min(FILTER_BITS, 1 << max(16, (16 * nodes.count()).bit_length()))
    slot = F.pmod(F.xxhash64("node"), F.lit(bits)) + 1          # bitmaps count from 1
    parts = (nodes.groupBy(F.bitmap_bucket_number(slot).alias("number"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    bitmap = np.zeros(bits // 8, np.uint8)
    for part in parts:
        data = np.frombuffer(part["bits"], np.uint8)
        start = (part["number"] - 1) * len(data)
        bitmap[start:start + len(data)] = data[:len(bitmap) - start]
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("slot").to_numpy()
            yield batch.select(["doc_id", "text"]).filter(pc.cast(pa.array(shared.value[at >> 3] >> (at & 7) & 1), pa.bool_()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(bits)).alias("slot")).mapInArrow(
        keep, f"doc_id {kind}, text string")


def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, label) after joining the components that ``links`` (a, b) connect.

    Linked labels are contracted: each moves to the least label beside it, then on along the moves
    of that one, until no link joins two labels.  Every step is stored, so plans stay short.
    """
    def relabelled(links: DataFrame, names: DataFrame) -> DataFrame:
        x, y = (names.select(F.col("node").alias(end), F.col("label").alias(to)) for end, to in (("a", "x"), ("b", "y")))
        return (links.join(x, "a").join(y, "b").where(F.col("x") != F.col("y"))
                .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())

    between = stored(relabelled(links, labels), "component-links")
    while not between.isEmpty():
        moves = (between.union(between.select("b", "a")).groupBy(F.col("a").alias("node"))
                 .agg(F.min("b").alias("next")).select("node", F.least("node", "next").alias("label")))
        for _ in range(2):
            moves = stored(moves, "moves")
            onward = moves.select(F.col("node").alias("label"), F.col("label").alias("further"))
            moves = moves.join(onward, "label").select("node", F.col("further").alias("label"))
        moves = stored(moves, "moves")
        target = moves.select(F.col("node").alias("label"), F.col("label").alias("target"))
        labels = stored(labels.join(target, "label", "left").select("node", F.coalesce("target", "label").alias("label")),
                        "components")
        between = stored(relabelled(between, moves), "component-links")
    return labels
