"""Packing documents into training sequences by conflict-constrained best fit.

Documents go into bins of a fixed number of tokens.  Each goes, the longest first, into the bin
with the least room that still holds it and has no conflict: a bin takes one document of a
duplicate cluster, and one of a source unless the source is so common that it can't be spread
that thinly.  Bins are kept in order of their remaining room, with a bitmap of the sources and
one of the clusters they hold; the search moves from the tightest bin to its successors
until one is compatible, and opens a new bin when none is.

Spark deals the documents evenly over independent packing groups by a hash of their id, so
no group grows with a source or a cluster.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bpe import byte_characters, tokenizer_file
from shoplake.llm.corpus import read_table, stored
from shoplake.llm.exact_dedup import normalised
from shoplake.llm.token_files import library_encoder

SEQUENCE_TOKENS = 2048
#: Pieces that one task packs together, on average.
GROUP_PIECES = 5_000
#: How byte-level vocabularies split text, without backtracking inside words.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: A run of white space that is too long for the fast encoder's pattern.
LONG_SPACE = 100_000


@cache
def token_counter(definition: str) -> Callable[[str], int]:
    """A function from a text to the number of its ids in a byte-level vocabulary (the text of a tokenizers file).

    tiktoken merges in the same order as the tokenizers library, in a fifth of the time.  Texts with special tokens or
    very long white space go to the tokenizers library.
    """
    spec, of = json.loads(definition), byte_characters()
    special = [token["content"] for token in spec["added_tokens"]]
    ranks = {bytes([b]): b for b in range(256)}
    for pair in spec["model"]["merges"]:
        token = "".join(pair.split(" ") if isinstance(pair, str) else pair)
        ranks.setdefault(bytes(map(of.__getitem__, token)), len(ranks))
    encode = tiktoken.Encoding("merges", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    long_space = re.compile(r"\s{%d}" % LONG_SPACE)

    def count(text: str) -> int:
        if any(x in text for x in special) or (len(text) >= LONG_SPACE and long_space.search(text)):
            return sum(len(ids) // 4 for ids in library_encoder(definition)(pa.array([text])))
        return len(encode(text))

    return count


def bits(values: np.ndarray, share: np.ndarray) -> list[int]:
    """A bitmap with one bit for every piece; the ``share`` bits of a value are taken in turn.

    Values that occur once conflict with nothing and get no bit.
    """
    first = np.cumsum(share) - share
    order = np.argsort(values, kind="stable")
    counts = np.bincount(values, minlength=len(share))
    turn = np.empty(len(values), np.int64)
    turn[order] = np.arange(len(values)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = first[values] + turn % np.maximum(share[values], 1)
    return [1 << p if n > 1 else 0 for p, n in zip(place.tolist(), counts[values].tolist())]


def pack(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> np.ndarray:
    """The bin number of every piece; sizes are at most ``capacity``, sources and clusters count from 0.

    A bin takes as many pieces of a source as the source needs to fit into the fewest bins that could hold
    everything: one, unless the source is very common.
    """
    if not len(sizes):
        return np.zeros(0, np.int64)
    fewest_bins = max(1, -(-int(sizes.sum()) // capacity))
    source_of = bits(sources, -(-np.bincount(sources) // fewest_bins))
    _, clusters, copies = np.unique(clusters, return_inverse=True, return_counts=True)
    cluster_of = bits(clusters, (copies > 1).astype(int))
    out, rooms, held = np.zeros(len(sizes), np.int64), [], []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, source, cluster = int(sizes[i]), source_of[i], cluster_of[i]
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and (held[rooms[at][1]][0] & source or held[rooms[at][1]][1] & cluster):
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(held)
            held.append((0, 0))
        out[i] = number
        held[number] = held[number][0] | source, held[number][1] | cluster
        if room > size:
            insort(rooms, (room - size, number))
    return out


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place: doc_id, piece, n_tokens, sequence, position.

    Tokens are the ids that the tokenizers library gives with the ``tokenizer`` file.  A longer document
    is cut into pieces of ``capacity`` ids and a rest; the pieces count as one duplicate cluster.  ``sequence`` names the bin and
    ``position`` is the piece's first token in it.  Null and empty texts are one piece of no tokens;
    a null source is a source of its own.  Texts that are equal but for white space are one cluster.
    Repeated rows and null ids are packed like others.  An empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = token_counter(shared.value)
        for batch in batches:
            total = pa.array([tokens_of(text.as_py() or "") for text in batch.column("text")], pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "source", "cluster")), total],
                                             ["doc_id", "source", "cluster", "total"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                        F.xxhash64(normalised(F.col("text"))).alias("cluster"), "text").mapInArrow(
        count, f"doc_id {kind}, source string, cluster long, total int")
    last = F.greatest(F.ceil(F.col("total") / capacity).cast("int") - 1, F.lit(0))
    pieces = stored(
        sized.select("*", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
        .select("doc_id", "source", "cluster", "piece",
                F.least(F.lit(capacity), F.col("total") - F.col("piece") * capacity).alias("n_tokens")), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sizes = rows["n_tokens"].to_numpy().astype(np.int64)
        source, cluster = (np.unique(rows[c].to_numpy(), return_inverse=True)[1] for c in ("source", "cluster"))
        bins = pack(sizes, source, cluster, capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(sizes[order])
        starts = ends - sizes[order]
        position = np.empty(len(bins), np.int64)
        position[order] = starts - starts[np.searchsorted(bins[order], bins[order])]
        names = [f"{rows['group'][0].as_py()}-{number}" for number in bins.tolist()]
        return rows.select(["doc_id", "piece", "n_tokens"]).append_column("sequence", pa.array(names)).append_column(
            "position", pa.array(position, pa.int32()))

    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "cluster"), F.lit(groups)))
            .groupBy("group").applyInArrow(
                place, f"doc_id {kind}, piece int, n_tokens int, sequence string, position int"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All of ``documents`` packed into training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer or tokenizer_file())
