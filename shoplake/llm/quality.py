"""Document quality: surface counts and n-gram perplexity bands.

A modified Kneser-Ney model of byte windows is counted by Spark over all documents of
each language and kept as sorted hash arrays: packed grams beside their log
probabilities and back-off weights.  A document's perplexity is compared with those of
its language: text far above the band is noise (symbols, random strings), text far
below it repeats itself or a stock phrase.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bytegrams import ORDER, byte_grams, find, row_sums, shorter
from shoplake.llm.corpus import read_table, stored
from shoplake.llm.exact_dedup import normalised
from shoplake.llm.language_id import gram_counts
from shoplake.llm.textblocks import TextBlock, mix64, span_hashes, text_blocks, word_bounds

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: How far the band of a language reaches beyond its quartiles, in quartile distances, for a long
#: text; a text of ``SHORT_WORDS`` words is allowed twice as much, since few words vary more.
BAND_REACH = 3.5
SHORT_WORDS = 150
#: Least quartile distance, in bits per letter, that a band is built on.
LEAST_SPREAD = 0.05
SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
#: Bytes that count as one letter each: ASCII letters and the first byte of any other character.
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(0xC0, 256)]] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which (row, hash) pairs occur more than once, and which repeat an earlier one."""
    keys = mix64(hashes ^ mix64(rows.astype(np.uint64) + np.uint64(1)))
    _, first, inverse, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return count[inverse] > 1, later


def surface_counts(block: TextBlock) -> np.ndarray:
    """The columns of ``COUNTS`` for every row of a block."""
    n_rows = len(block.offsets) - 1
    starts, ends, first = word_bounds(block)
    out = np.zeros((n_rows, len(COUNTS)), np.int64)
    out[:, 0] = np.diff(first)
    lead = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])      # code points so far
    row = np.repeat(np.arange(n_rows), out[:, 0])
    out[:, 1] = np.bincount(row, lead[ends] - lead[starts], n_rows)
    out[:, 2] = row_sums(SYMBOL[block.data], block.offsets)
    if not len(starts):
        return out
    # Lines that hold a word: those in which some word starts.
    breaks = np.flatnonzero(block.data == 0x0A)
    edges = np.unique(np.concatenate([breaks + 1, block.offsets]))
    line = np.unique(np.searchsorted(edges, starts, side="right") - 1)
    begin, end = edges[line], edges[line + 1]
    end = end - (block.data[end - 1] == 0x0A)
    line_row = np.searchsorted(block.offsets, begin, side="right") - 1
    out[:, 3] = np.bincount(line_row[_repeats(span_hashes(block.data, begin, end), line_row)[1]], minlength=n_rows)
    # Words inside a three-word window that the text holds twice or more.
    words = span_hashes(block.data, starts, ends)
    at = np.flatnonzero(row[:-2] == row[2:])
    window = mix64(words[at] * np.uint64(3) ^ mix64(words[at + 1] * np.uint64(5) ^ mix64(words[at + 2])))
    at = at[_repeats(window, row[at])[0]]
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[at + i] = True
    out[:, 4] = np.bincount(row[covered], minlength=n_rows)
    return out


class KneserNey:
    """Modified Kneser-Ney probabilities of a byte after the three before it, for one language."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """``grams`` are packed windows (four bytes, the last lowest), each once, with their counts."""
        order = np.argsort(grams)
        levels = {ORDER: (grams[order].astype(np.uint32), counts[order].astype(float))}
        for n in range(ORDER - 1, 0, -1):      # in how many different contexts the shorter gram occurs
            levels[n] = shorter(levels[n + 1][0], np.ones(len(levels[n + 1][0])), n)
        self.keys, self.bits = [np.zeros(1, np.uint32)], [np.full(1, 8.0, np.float32)]
        self.contexts, self.backoff = [np.zeros(0, np.uint32)], [np.zeros(0, np.float32)]
        for n in range(1, ORDER + 1):
            keys, seen = levels[n]
            of_count = [max(1, int((seen == i).sum())) for i in range(1, 5)]
            scale = of_count[0] / (of_count[0] + 2 * of_count[1])
            discounts = np.array([0.0] + [min(max(i - (i + 1) * scale * of_count[i] / of_count[i - 1], 0.1), i - 0.1)
                                          for i in (1, 2, 3)])
            cut = discounts[np.minimum(seen, 3).astype(int)]
            contexts, inverse = np.unique(keys >> np.uint32(8), return_inverse=True)
            total = np.bincount(inverse, seen)
            left = np.bincount(inverse, cut) / total
            p = (seen - cut) / total[inverse] + left[inverse] * np.exp2(-self.cost(keys, n - 1))
            self.keys.append(keys)
            self.bits.append(-np.log2(p).astype(np.float32))
            self.contexts.append(contexts)
            self.backoff.append(-np.log2(left).astype(np.float32))

    def cost(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of the last byte of each gram given the ``order`` - 1 bytes before it."""
        if order == 0:
            return np.full(len(grams), 8.0, np.float32)
        if order < ORDER:
            grams = grams & np.uint32((1 << (8 * order)) - 1)
        at, there = find(self.keys[order], grams)
        out = self.bits[order][at]
        if not there.all():
            new = grams[~there]
            context, known = find(self.contexts[order], new >> np.uint32(8))
            out[~there] = np.where(known, self.backoff[order][context], 0) + self.cost(new, order - 1)
        return out

    def packed(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, *self.keys, *self.bits, *self.contexts, *self.backoff)
        return out.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> KneserNey:
        model, n = cls.__new__(cls), ORDER + 1
        with np.load(io.BytesIO(data)) as arrays:
            parts = [arrays[f"arr_{i}"] for i in range(4 * n)]
        model.keys, model.bits, model.contexts, model.backoff = (parts[i * n:(i + 1) * n] for i in range(4))
        return model


def text_key() -> Column:
    """Equal for texts that are copies of each other."""
    return F.xxhash64(normalised(F.col("text")))


def language_models(docs: DataFrame) -> dict[str, bytes]:
    """A packed model for every lang, from the window counts of all its different texts.

    Copies (texts that differ in white space only) count once, so a text that is repeated
    often does not become the norm of its language.

    A model has one entry for each different window, which text of one language soon
    exhausts; its size follows the alphabet, not the corpus.
    """

    def fit(counts: pd.DataFrame) -> pd.DataFrame:
        model = KneserNey(counts["gram"].to_numpy(), counts["n"].to_numpy())
        return pd.DataFrame({"lang": counts["lang"].iloc[:1], "model": [model.packed()]})

    different = (docs.groupBy(F.coalesce("lang", F.lit("")).alias("lang"), text_key().alias("text_key"))
                 .agg(F.min("text").alias("text")))
    counts = gram_counts(different.select("lang", "text"))
    return {r.lang: bytes(r.model) for r in
            counts.groupBy("lang").applyInPandas(fit, "lang string, model binary").toLocalIterator()}


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, lang, the surface counts and the bits per letter of every row.

    Digits, symbols and white space cost bits too, but only letters are counted, so
    text that is littered with marks stands out even where the marks are common.
    """
    shared = docs.sparkSession.sparkContext.broadcast(language_models(docs))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = {k: KneserNey.unpacked(v) for k, v in shared.value.items()}
        for batch in batches:
            langs = np.array([x or "" for x in batch.column("lang").to_pylist()], dtype=object)
            counts, bits = [], []
            for block in text_blocks(batch.column("text")):
                counts.append(surface_counts(block))
                grams, cost = byte_grams(block), np.zeros(len(block.data), np.float32)
                own = langs[block.first:block.last]
                for lang in set(own):
                    mine = np.repeat(own == lang, np.diff(block.offsets))
                    cost[mine] = models[lang].cost(grams[mine]) if lang in models else 8.0
                bits.append(row_sums(cost, block.offsets)
                            / np.maximum(row_sums(LETTER[block.data], block.offsets), 1))
            table = np.concatenate(counts) if counts else np.zeros((0, len(COUNTS)), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(langs, pa.string()), *map(pa.array, table.T.copy()),
                 pa.array(np.concatenate(bits) if bits else np.zeros(0))],
                ["doc_id", "text_key", "lang", *COUNTS, "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key().alias("text_key"), "lang", "text").mapInArrow(
        measure, f"doc_id {kind}, text_key long, lang string, {', '.join(f'{c} long' for c in COUNTS)}, bits double")


def quality(docs: DataFrame) -> DataFrame:
    """doc_id, the surface counts, base_failed, kept and perplexity of every row.

    Words are runs without white space.  A text with fewer than 50 words, or with more
    than half of its words in repeated three-word windows, fails (null and empty texts
    do).  The others are kept when their perplexity lies in the band of their
    language, which is set by the quartiles of its different texts that did not fail, and
    has a least width, so that texts much alike don't shut out all others.  Rows
    without a lang form a language of their own.  An empty table gives no rows.
    """
    failed = ((F.col("n_words") < FEWEST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    rows = stored(measured(docs).withColumn("base_failed", failed), "quality")
    quartiles = F.percentile_approx("bits", [0.25, 0.75], 10_000)
    different = rows.where(~F.col("base_failed")).groupBy("lang", "text_key").agg(F.min("bits").alias("bits"))
    bands = (different.groupBy("lang").agg(quartiles.alias("q"))
             .select("lang", F.col("q")[0].alias("low"), F.col("q")[1].alias("high")))
    reach = F.greatest(F.col("high") - F.col("low"), F.lit(LEAST_SPREAD)) * BAND_REACH * (
        1 + SHORT_WORDS / F.greatest("n_words", F.lit(1)))
    inside = F.col("bits").between(F.col("low") - reach, F.col("high") + reach)
    # One row per language, like the models.
    return rows.join(F.broadcast(bands), "lang", "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
        F.pow(F.lit(2.0), "bits").alias("perplexity"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of ``documents``."""
    return quality(read_table(spark, folder, "documents"))
