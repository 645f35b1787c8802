"""Near-duplicate documents by SetSketch registers, bands and exact verification.

A document is its set of word shingles.  Every register of a sketch keeps the least of one
exponential random value per shingle, truncated to an exponentially spaced grid.  Registers
of a union are the maxima of the registers, and equal registers are as likely as the
sets are similar (Jaccard).

1. Documents with the same set are one node.
2. Bands of registers put likely neighbours into one bucket.
3. In small buckets all pairs are compared: the registers give their most likely similarity, and pairs that may
   reach the threshold are verified on their whole sets.
4. Crowded buckets (near copies of one text, or texts from one template) are searched as groups by
   ``signature_tree``, which compares whole sets too and makes no pair rows.

Similar documents share a band with probability over 0.99999 at the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.components import bucket_members, rows_of, shared_buckets
from shoplake.llm.corpus import read_table, stored
from shoplake.llm.signature_tree import connect
from shoplake.llm.textblocks import mix64, of_sets

BAND_REGISTERS, BANDS = 6, 40
REGISTERS = BAND_REGISTERS * BANDS
BASE, RATE = 1.001, 20.0
THRESHOLD_PERCENT = 80
#: Pairs are verified from so many standard errors below the threshold.
SPARED_ERRORS = 4.5
#: Nodes in a bucket whose pairs are compared one by one.
SMALL_BUCKET = 8
FACTORS = np.random.default_rng(11).integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers (16 bits each) of a set of 64-bit shingle hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(least, (short[at:at + 256, None] * FACTORS).min(axis=0), out=least)
    value = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 65535).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs, from their registers (one row a pair) and set sizes."""
    higher, lower = (a > b).sum(axis=1), (a < b).sum(axis=1)
    share = n_a / (n_a + n_b)
    most = np.minimum(n_a, n_b) / np.maximum(n_a, n_b)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    def likelihood(j: np.ndarray) -> np.ndarray:
        up, down = chance(share - (1 - share) * j), chance(1 - share - share * j)
        return (higher * np.log(up) + lower * np.log(down)
                + (a.shape[1] - higher - lower) * np.log(np.maximum(1 - up - down, 1e-12)))

    low, high = np.zeros(len(a)), most.astype(float)
    for _ in range(25):          # the likelihood has one peak
        left, right = low + (high - low) / 3, high - (high - low) / 3
        rising = likelihood(left) < likelihood(right)
        low, high = np.where(rising, left, low), np.where(rising, high, right)
    return (low + high) / 2


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A key for every band of a sketch."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for part in registers.reshape(BANDS, BAND_REGISTERS).T.astype(np.uint64):
        keys = mix64(keys * np.uint64(65537) + part)
    return keys


def described(docs: DataFrame, width: int) -> DataFrame:
    """node (doc_id), n_shingles, set_key and band keys of every row."""

    def describe(shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, None
        return len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest(), band_keys(sketch(shingles)).tobytes()

    return of_sets(docs, width, describe, {"n_shingles": "long", "set_key": "binary", "keys": "binary"})


def whole_sets(docs: DataFrame, width: int) -> DataFrame:
    """node (doc_id), n_shingles, registers and sorted shingles of every row with words."""
    return of_sets(docs, width, lambda x: (len(x), sketch(x).tobytes() if len(x) else None, x.tobytes()),
                   {"n_shingles": "long", "registers": "binary", "shingles": "binary"}).where(F.col("n_shingles") > 0)


def compare(pairs: DataFrame, nodes: DataFrame, column: str, test) -> DataFrame:
    """The pairs (a, b) whose ``column`` and n_shingles pass ``test``, which sees whole batches."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                passed = test(*(batch.column(c) for c in ("data_a", "data_b", "n_a", "n_b")))
                yield batch.select(["a", "b"]).filter(pa.array(passed))

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                            F.col(column).alias(f"data_{name}"))

    kind = nodes.schema["node"].dataType.simpleString()
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "data_a", "data_b", "n_a", "n_b").mapInArrow(keep, f"a {kind}, b {kind}")


def may_be_similar(percent: int):
    """A test on registers: the most likely similarity is not clearly below the threshold."""
    bound = percent / 100 - SPARED_ERRORS * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)

    def test(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> np.ndarray:
        left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
        return likely_similarity(left, right, n_a.to_numpy(), n_b.to_numpy()) >= bound
    return test


def are_similar(percent: int):
    """A test on whole sets: 100 * intersection >= percent * union."""
    def test(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> list[bool]:
        out = []
        for x, y, n in zip(a, b, (n_a.to_numpy() + n_b.to_numpy()).tolist()):
            both = np.concatenate([np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (n - shared))
        return out
    return test


def pairs_within(members: DataFrame) -> DataFrame:
    """All pairs (a < b) of nodes that share one of these small buckets."""
    def partners(x: Column) -> Column:
        return F.transform(F.filter("nodes", lambda y: y > x), lambda y: F.struct(x.alias("a"), y.alias("b")))

    nodes = members.groupBy("bucket").agg(F.collect_list("node").alias("nodes"))
    return nodes.select(F.explode(F.flatten(F.transform("nodes", partners))).alias("pair")).select("pair.*").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Words are runs without white space, A-Z in lower case; a shingle is ``width`` words, or all words of a
    shorter text.  Documents are linked when 100 * intersection >= ``percent`` * union of their
    sets.  ``component_id`` is the least doc_id that links reach, and that document is kept.
    Texts without words (null and empty ones too) and rows without a doc_id are linked with nothing.
    Repeated rows give their row again.  An empty table gives none; other columns are not looked at.
    """
    sketches = stored(described(docs, width), "sketches")
    named = sketches.where(F.col("set_key").isNotNull() & F.col("node").isNotNull())
    heads = stored(named.groupBy("set_key").agg(F.min("node").alias("node"), F.first("keys").alias("keys")), "heads")
    members = stored(shared_buckets(bucket_members(heads)), "buckets")
    sets = stored(whole_sets(rows_of(docs, members.select("node").distinct()), width), "sets")

    crowded = F.col("count") > SMALL_BUCKET
    pairs = stored(pairs_within(members.where(~crowded)), "pairs")
    likely = stored(compare(pairs, sets, "registers", may_be_similar(percent)), "likely")
    links = compare(likely, sets, "shingles", are_similar(percent))
    labels = connect(members.where(crowded).select("leader", "node").distinct(),
                     sets.select("node", F.col("n_shingles").alias("size"), F.col("shingles").alias("data")), links, percent)

    component = heads.join(labels, "node", "left").select("set_key", F.coalesce("label", "node").alias("component"))
    return (sketches.select("node", "n_shingles", "set_key").join(component, "set_key", "left")
            .select(F.col("node").alias("doc_id"), "n_shingles",
                    F.when(F.col("node").isNotNull(), F.coalesce("component", "node")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all rows of ``documents``, on two-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=2)
