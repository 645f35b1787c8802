"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts, three bytes deep at most.  A node holds
how often each byte followed its context; a byte that never did costs an escape to
the next shorter context.  The statistics are frozen after training, so the exact
code length of a text under each language is a sum over its bytes.  The language with
the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bytegrams import ORDER, byte_grams, find, row_sums, shorter
from shoplake.llm.corpus import chosen, held_out, read_table
from shoplake.llm.textblocks import text_blocks

#: Documents that the trees are grown from, at most about so many.
TRAINING_DOCUMENTS = 20_000


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each four-byte window occurs per lang: lang, gram, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, index = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object).astype(str),
                                     return_inverse=True)
            found = []
            for block in text_blocks(batch.column("text")):
                of_byte = np.repeat(index[block.first:block.last], np.diff(block.offsets))
                found.append(np.unique(of_byte.astype(np.uint64) << np.uint64(32) | byte_grams(block),
                                       return_counts=True))
            keys = np.concatenate([k for k, _ in found]) if found else np.zeros(0, np.uint64)
            keys, inverse = np.unique(keys, return_inverse=True)
            n = np.bincount(inverse, np.concatenate([c for _, c in found]) if found else None, len(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs[(keys >> np.uint64(32)).astype(int)], pa.string()),
                 pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n.astype(np.int64))],
                ["lang", "gram", "n"])

    return (docs.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class ContextTrees:
    """Frozen context trees of several languages, with their code lengths in bits."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` has columns lang, gram and n."""
        self.langs = sorted(counts["lang"].unique())
        column = counts["lang"].map({x: i for i, x in enumerate(self.langs)}).to_numpy(np.int64)
        keys, inverse = np.unique(counts["gram"].to_numpy().astype(np.uint32), return_inverse=True)
        table = np.zeros((len(keys), len(self.langs)))
        np.add.at(table, (inverse, column), counts["n"].to_numpy())
        self.keys, self.bits = [np.zeros(1, np.uint32)], [np.full((1, len(self.langs)), 8.0, np.float32)]
        self.contexts, self.escapes = [np.zeros(0, np.uint32)], [np.zeros((0, len(self.langs)), np.float32)]
        for order in range(1, ORDER + 1):
            parts = [shorter(keys, table[:, i], order) for i in range(len(self.langs))]
            grams, seen = parts[0][0], np.stack([p[1] for p in parts], axis=1)
            contexts, inverse = np.unique(grams >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(self.langs)))
            np.add.at(total, inverse, seen)
            np.add.at(kinds, inverse, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                direct = np.log2((total + kinds)[inverse] / seen)
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
            by_escape = escape[inverse] + self._lengths(grams, order - 1)
            self.keys.append(grams)
            self.bits.append(np.where(seen > 0, direct, by_escape).astype(np.float32))
            self.contexts.append(contexts)
            self.escapes.append(escape.astype(np.float32))

    def _lengths(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Bits of the last byte of each gram, per language, from contexts of order - 1 bytes."""
        if order == 0:
            return np.repeat(self.bits[0], len(grams), axis=0)
        grams = grams & np.uint32((1 << (8 * order)) - 1)
        at, there = find(self.keys[order], grams)
        out = self.bits[order][at]
        if not there.all():
            new = grams[~there]
            context, known = find(self.contexts[order], new >> np.uint32(8))
            escape = np.where(known[:, None], self.escapes[order][context], 0)
            out[~there] = escape + self._lengths(new, order - 1)
        return out

    def code_lengths(self, block) -> np.ndarray:
        """Bits of every text of a block under every language."""
        return row_sums(self._lengths(byte_grams(block), ORDER), block.offsets)


def grow_trees(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> ContextTrees | None:
    """Trees from about ``most`` of the rows with a lang and a text, chosen by a hash; None without any."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = most / max(1, labelled.select("lang").count())
    if share < 1:
        labelled = labelled.where(chosen("doc_id", share))
    counts = gram_counts(labelled).toPandas()
    return ContextTrees(counts) if len(counts) else None


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """doc_id, lang_pred and score of every row, from its text alone.

    ``lang_pred`` is ``und`` (score 0) when the text is null or has no letter, or when
    there are no trees.  The score is the posterior probability of the language if all
    are equally likely beforehand.  Equal code lengths go to the first name.  Repeated rows give
    their row again; an empty table gives none; other columns are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            column = batch.column("text")
            for block in text_blocks(column):
                rows = range(block.last - block.first)
                low = block.data | 0x20
                letters = row_sums((low >= 97) & (low <= 122), block.offsets)
                bits = model.code_lengths(block) if model else None
                for i in rows:
                    text = "" if letters[i] else column[block.first + i].as_py() or ""
                    if bits is None or not letters[i] and not any(map(str.isalpha, text)):
                        names.append("und")
                        scores.append(0.0)
                    else:
                        best = int(bits[i].argmin())
                        names.append(model.langs[best])
                        scores.append(1 / np.exp2(np.maximum(bits[i, best] - bits[i], -1000)).sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every row of ``documents``, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, grow_trees(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
