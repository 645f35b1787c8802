"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes the documents that its predecessor kept
(columns doc_id, text, lang, source, n_chars and any others) and returns those it keeps with the
same columns; the last one returns the packed pieces.  ``run`` stores every step's result
on shared storage, so a lost executor costs a part of one step at most.  Rows without a doc_id, ids that
several texts share, repeated rows and null or empty texts go through every step like others; so do empty tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bpe import tokenizer_file
from shoplake.llm.corpus import read_table, stored
from shoplake.llm.exact_dedup import exact_duplicates, normalised
from shoplake.llm.near_dedup import near_duplicates
from shoplake.llm.packing import pack_documents
from shoplake.llm.private_data import sanitise
from shoplake.llm.quality import quality


def row_key() -> Column:
    """What tells rows apart: their id and text, as ids may be missing or shared by different texts.

    Keys are in the order of the ids; a missing one comes first.
    """
    text = F.pmod(F.xxhash64(normalised(F.col("text"))), F.lit(1 << 60))
    return (F.coalesce(F.col("doc_id"), F.lit(-1 << 63)).cast("decimal(19, 0)") * F.lit(1 << 60).cast("decimal(19, 0)")
            + text.cast("decimal(19, 0)")).cast("decimal(38, 0)")


def kept_rows(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], once: bool = False) -> DataFrame:
    """The rows that ``judge`` keeps, seeing ``row_key`` for their doc_id; ``once`` drops repeated rows."""
    name = "row_key"
    while name in map(str.lower, docs.columns):
        name += "_"
    rows = docs.withColumn(name, row_key())
    verdicts = judge(rows.withColumn("doc_id", F.col(name)).drop(name))
    kept = verdicts.where(F.col("kept")).select(F.col("doc_id").alias("kept_key"))
    rows = rows.join(kept, rows[name] == kept["kept_key"], "left_semi")
    return (rows.dropDuplicates([name]) if once else rows).drop(name)


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are long enough, repeat little and read like their language."""
    return kept_rows(docs, quality)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of equal texts the one with the smallest doc_id (a missing one counts as the smallest)."""
    return kept_rows(docs, exact_duplicates, once=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of texts that share four fifths of their five-word shingles the one with the smallest doc_id."""
    return kept_rows(docs, near_duplicates, once=True)


def remove_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without personal data in their texts."""
    return sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", reject_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("personal data", remove_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
