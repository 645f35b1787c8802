"""Exact deduplication with an extendible-hash index on shared files.

Texts are equal when they are identical after every run of white space became one
space.  The index has one record per different text, in buckets that are ranges of a
64-bit key:

1. *Chaining.*  Records are grouped by key and whole normalised text, so texts whose
   keys collide stay apart by comparing their bytes.  Copies are combined before
   the shuffle: a text repeated in a third of all rows sends one row per task.
2. *Directory.*  It starts with one bucket.  While a bucket holds more records than
   its capacity, the directory doubles and the overfull buckets split on the next
   bit of the key.  Buckets that fit keep their shorter prefix.
3. *Owners.*  Each bucket is written by the task that owns its range of keys, so later
   batches can look their texts up in a few files.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.corpus import read_table, stored

BUCKET_CAPACITY = 1_000_000
SPACE_RUN = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text that is compared: null is empty, white-space runs are one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def key_prefix(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit key as a number."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def directory(records: DataFrame, capacity: int = BUCKET_CAPACITY) -> list[tuple[int, int]]:
    """Buckets as (depth, prefix), in key order, none with more than ``capacity`` records.

    The list has about two buckets per ``capacity`` records, so it stays small.  It
    can't grow without end: different texts rarely share a key, and a bucket of
    one key (64 bits deep) is left as it is.
    """
    buckets, depth = [], 0
    overfull = records.select("key")
    while True:
        counts = overfull.groupBy(key_prefix(F.col("key"), depth).alias("prefix")).count().collect()
        buckets += [(depth, r.prefix) for r in counts if r["count"] <= capacity or depth == 64]
        split = [r.prefix for r in counts if r["count"] > capacity and depth < 64]
        if not split:
            return sorted(buckets, key=lambda b: b[1] << (64 - b[0]))
        overfull = overfull.where(key_prefix(F.col("key"), depth).isin(split))
        depth += 1


def build_index(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """One record per different text: bucket, key, text_sha256, keep_id, group_size.

    ``keep_id`` is the smallest doc_id with the text and ``group_size`` the number of
    its rows.  The records are stored bucket by bucket on shared files.
    """
    text = normalised(F.col("text"))
    records = stored(
        docs.select("doc_id", text.alias("text"))
        .groupBy(F.xxhash64("text").alias("key"), "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "exact-records")
    buckets = directory(records, capacity)
    if len(buckets) < 2:
        return records.withColumn("bucket", F.lit(0))
    by_depth: dict[int, list[int]] = {}
    for depth, prefix in buckets:
        by_depth.setdefault(depth, []).append(prefix)
    # A bucket is named by the first key of its range.
    name = F.coalesce(*[
        F.when(key_prefix(F.col("key"), depth).isin(prefixes),
               F.shiftleft(key_prefix(F.col("key"), depth), 64 - depth))
        for depth, prefixes in by_depth.items()])
    return stored(records.withColumn("bucket", name).repartition(len(buckets), "bucket")
                  .sortWithinPartitions("bucket", "key"), "exact-index")


def look_up(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Each row's doc_id with the index record of its text."""
    text = normalised(F.col("text"))
    rows = (docs.select("doc_id", text.alias("text"))
            .select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256")))
    return rows.join(index, ["key", "text_sha256"])


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Null texts are empty texts, and empty texts are copies of each other.  Of equal
    texts the smallest doc_id stays; a null doc_id only stays when no copy has an id.
    Repeated rows count as copies and share their verdict.  Columns other than doc_id and text are not looked at.
    An empty table gives none.
    """
    return look_up(docs, build_index(docs, capacity)).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all rows of ``documents``."""
    return exact_duplicates(read_table(spark, folder, "documents"))
