"""Similarity join of documents by the Jaccard index of their word shingles, without loss.

Sets that reach the threshold differ in few shingles.  So every set is dealt into one part more than that: two similar
sets then agree in a whole part at least.  Each part is a bucket, and buckets with several sets form groups
around their leaders, in which signature trees find the links.

How many parts there are depends on the size of the sets, so sizes fall into classes.  A set close below the
next class is dealt into the parts of that class as well, since its partners may lie there.
"""

from __future__ import annotations

from functools import cache
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.components import bucket_members, rows_of, shared_buckets
from shoplake.llm.corpus import read_table, stored
from shoplake.llm.signature_tree import connect
from shoplake.llm.textblocks import mix64, of_sets, shingles_of

CLASS_GROWTH = 1.4


@cache
def size_classes(percent: int) -> np.ndarray:
    """Least set size of each class.  Similar sets lie in the same class or in neighbouring ones."""
    out = [1]
    while out[-1] < 1 << 40:
        out.append(int(out[-1] * max(CLASS_GROWTH, 100 / percent)) + 1)
    return np.array(out)


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's parts; similar but different sets have one in common."""
    n = len(shingles)
    classes = size_classes(percent)
    own = int(np.searchsorted(classes, n, side="right"))            # classes[own] begins the next class
    keys = [np.zeros(0, np.uint64)]
    for number in (own, own + 1):
        if number > own and 100 * n < percent * int(classes[own]):
            break
        differing = (100 - percent) * 2 * (int(classes[number]) - 1) // (100 + percent)
        if differing:                                              # else only equal sets are similar
            part = mix64(shingles + np.uint64(number)) % np.uint64(differing + 1)
            sums = np.zeros(differing + 1, np.uint64)
            np.add.at(sums, part.astype(np.int64), mix64(shingles ^ np.uint64(0x5555555555555555)))
            place = np.arange(differing + 1, dtype=np.uint64) + np.uint64(number << 40)
            keys.append(mix64(sums + mix64(place)))
    return np.concatenate(keys)


def described(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """node (doc_id), n_shingles, set_key and part keys of every row."""

    def describe(shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, b""
        return len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest(), part_keys(shingles, percent).tobytes()

    return of_sets(docs, width, describe, {"n_shingles": "long", "set_key": "binary", "keys": "binary"})


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the least doc_id that links reach).

    Words are runs without white space, A-Z in lower case; a shingle is ``width`` words, or all words of a shorter
    text.  Documents are linked when 100 * intersection >= ``percent`` * union of their sets.  Texts without words
    (null and empty ones too) are linked with nothing.  Rows without a doc_id are linked with nothing either.
    Repeated rows give their row again.  An empty table gives none; other columns are not looked at.
    """
    sets = stored(described(docs, width, percent), "sets")
    named = sets.where(F.col("set_key").isNotNull() & F.col("node").isNotNull())
    heads = stored(named.groupBy("set_key").agg(F.min("node").alias("node"), F.first("keys").alias("keys")), "heads")
    groups = stored(shared_buckets(bucket_members(heads)).select("leader", "node").distinct(), "groups")
    alike = groups.select("node").distinct()
    # Texts take less room on their way than the shingles that are made of them.
    texts = rows_of(docs, alike).select(F.col("doc_id").alias("node"), (F.length("text") / 6).cast("long").alias("size"),
                                        F.col("text").alias("data"))
    labels = connect(groups, stored(texts, "texts"), None, percent, lambda text: shingles_of(text, width))
    component = heads.join(labels, "node", "left").select("set_key", F.coalesce("label", "node").alias("component"))
    return (sets.join(component, "set_key", "left")
            .select(F.col("node").alias("doc_id"), "n_shingles",
                    F.when(F.col("node").isNotNull(), F.coalesce("component", "node")).alias("component_id")))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts among all rows of ``documents`` that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), width=3, percent=90)
