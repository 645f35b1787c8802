"""Fill-in-the-middle examples: texts cut at two random units and put in another order.

A unit is a run of letters A-Z or a single other character.  To cut a text after any number of units, it is
taken in blocks of a fixed number of bytes, and a Fenwick tree over the blocks holds how many units and code points
begin in each.  Binary lifting descends the tree to the block of a cut, and only that block is then looked
through.  So every cut costs the logarithm of the text's length and one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.corpus import read_table
from shoplake.llm.textblocks import TextBlock, text_blocks

BLOCK = 4096
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"
LETTER = np.zeros(256, bool)
LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True


def begins(block: TextBlock) -> np.ndarray:
    """For every byte of a block of texts, whether a unit (row 0) and a code point (row 1) begin there."""
    data = block.data
    point = (data & 0xC0) != 0x80
    goes_on = LETTER[data]
    goes_on[1:] &= LETTER[data[:-1]]
    goes_on[block.offsets[:-1][block.offsets[:-1] < len(data)]] = False       # texts don't run into each other
    return np.stack([point & ~goes_on, point])


class Cuts:
    """Places in one text by its units; ``starts`` are its columns of ``begins``."""

    def __init__(self, starts: np.ndarray):
        self.starts = starts
        blocks = -(-starts.shape[1] // BLOCK)
        sums = np.zeros((blocks + 1, 2), np.int64)
        if blocks:
            np.cumsum(np.add.reduceat(starts, np.arange(0, starts.shape[1], BLOCK), axis=1, dtype=np.int64).T,
                      axis=0, out=sums[1:])
        self.units, self.points = sums[-1].tolist()
        at = np.arange(blocks + 1)
        self.tree = (sums - sums[at & (at - 1)]).tolist()      # node i holds the blocks from i without its last bit to i

    def after(self, units: int) -> tuple[int, int]:
        """Bytes and code points of the first ``units`` units."""
        if units >= self.units:
            return self.starts.shape[1], self.points
        block = points = 0
        step = 1 << len(self.tree).bit_length()
        while step:
            if block + step < len(self.tree) and self.tree[block + step][0] <= units:
                block += step
                units -= self.tree[block][0]
                points += self.tree[block][1]
            step >>= 1
        first = block * BLOCK
        inside = int(np.flatnonzero(self.starts[0, first:first + BLOCK])[units])
        return first + inside, points + int(np.count_nonzero(self.starts[1, first:first + inside]))


def draws(doc_id: Column, seed: int) -> Column:
    """Four numbers below 2**32 for a document, the same in every run with this seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output of every row.

    The output is the text itself (form ``plain``) or its prefix, suffix and middle behind their marks, with the prefix
    (``psm``) or the suffix (``spm``) first.  Empty and null texts and those that hold a mark stay plain.
    Equal ids are cut alike, and a null id counts as an empty one.  An empty table gives none; other columns
    are not looked at.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = np.reshape(batch.column("draws").flatten(), (-1, 4)).tolist()
            for block in text_blocks(batch.column("text")):
                starts, data, offsets = begins(block), block.data.tobytes(), block.offsets.tolist()
                rows = []
                for i, (h1, h2, h3, h4) in enumerate(drawn[block.first:block.last]):
                    text, cuts = data[offsets[i]:offsets[i + 1]], Cuts(starts[:, offsets[i]:offsets[i + 1]])
                    n = cuts.units
                    if not n or h3 % 100 >= 100 - plain_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                        rows.append((n, PLAIN, None, None, text))
                        continue
                    (a, before), (b, until) = map(cuts.after, sorted((h1 % (n + 1), h2 % (n + 1))))
                    prefix, suffix = PREFIX + text[:a], SUFFIX + text[b:]
                    first = h4 % 100 < suffix_first_percent
                    rows.append((n, SUFFIX_FIRST if first else PREFIX_FIRST, before, until - before,
                                 b"".join([*((suffix, prefix) if first else (prefix, suffix)), MIDDLE, text[a:b]])))
                n, form, before, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(rows)), pa.array(n, pa.int64()), pa.array(form, pa.string()),
                     pa.array(before, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text", draws(F.col("doc_id"), seed).alias("draws")).mapInArrow(transform, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(form == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
            .when(form == SUFFIX_FIRST, F.concat(part[2], part[3], part[1])).otherwise(output))


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Where every text of ``documents`` is cut, with digests of the outcome and of the text rebuilt from it."""
    return fill_in_middle(read_table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
