"""Columns of text as byte arrays: the shared ground of the vectorised text operators.

A text column arrives in Arrow batches.  ``text_blocks`` cuts a batch into runs of
rows of about a megabyte, each as one UTF-8 byte array with row offsets, so that
numpy can work on many short texts (or one very long text) at once in bounded memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20

# White space that separates words: space, tab, newline, vertical tab, form feed, return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class TextBlock:
    """Rows ``first`` to ``last`` (exclusive) of a batch; text i is data[offsets[i]:offsets[i+1]]."""

    first: int
    last: int
    offsets: np.ndarray
    data: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column (nulls count as empty) into blocks of about ``limit`` bytes."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield TextBlock(first, last, offsets[first:last + 1] - offsets[first],
                        data[offsets[first]:offsets[last]])
        first = last


def word_bounds(block: TextBlock, data: np.ndarray | None = None,
                between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word of a block, and the first word index of each row.

    A word is a longest run of bytes outside the table ``between``; it never crosses two rows.
    The third array has one entry more than the block has rows.
    """
    data = block.data if data is None else data
    if not len(data):
        return (np.zeros(0, np.int64), np.zeros(0, np.int64),
                np.zeros(len(block.offsets), np.int64))
    inside = ~between[data]
    after = np.empty(len(data) + 1, dtype=bool)      # a word may start here
    after[0] = True
    np.logical_not(inside, out=after[1:])
    after[block.offsets] = True
    starts = np.flatnonzero(inside & after[:-1])
    ends = np.flatnonzero(inside & (after[1:] | np.append(~inside[1:], True))) + 1
    return starts, ends, np.searchsorted(starts, block.offsets)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}
_BASE = 0x9E3779B97F4A7C15          # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(20, int(n).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        up = np.full(size, _BASE, dtype=np.uint64)
        down = np.full(size, _BASE_INVERSE, dtype=np.uint64)
        up[0] = down[0] = 1
        _POWERS[size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _POWERS[size]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte span, equal for equal spans wherever they stand."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word shingles of the lower-cased rows, and each row's first index.

    A row with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    data = LOWER[block.data]
    starts, ends, first = word_bounds(block, data)
    words = span_hashes(data, starts, ends)
    counts = np.diff(first)
    n_out = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(n_out)])
    rolled = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for i in range(width):
        rolled *= np.uint64(_BASE)
        rolled += words[i:len(words) - width + 1 + i] if len(rolled) else rolled
    rows = np.repeat(np.arange(len(counts)), n_out)
    at = first[rows] + np.arange(out_first[-1]) - out_first[rows]
    short = (counts < width)[rows]
    out = np.empty(len(at), dtype=np.uint64)
    out[~short] = mix64(rolled[at[~short]])
    for k in np.flatnonzero(short):
        row = rows[k]
        value = 0
        for w in words[first[row]:first[row + 1]].tolist():
            value = (value * _BASE + w + 1) % (1 << 64)
        out[k] = mix64(np.array([value ^ _BASE], dtype=np.uint64))[0]
    return out, out_first


def shingles_of(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct shingle hashes of one text."""
    return np.concatenate([np.unique(shingle_hashes(block, width)[0]) for block in text_blocks(pa.array([text], pa.string()))])


def of_sets(docs: DataFrame, width: int, describe: Callable[[np.ndarray], tuple], columns: dict[str, str]) -> DataFrame:
    """node (doc_id) and what ``describe`` says of the sorted distinct ``width``-word shingles of every row.

    ``columns`` gives the name and type (long or binary) of each value.  Rows are handed on block by block.
    """
    kinds = {"long": pa.int64(), "binary": pa.binary()}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, first = shingle_hashes(block, width)
                found = [describe(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(found)),
                     *(pa.array(x, kinds[kind]) for x, kind in zip(zip(*found), columns.values()))], ["node", *columns])

    return docs.select("doc_id", "text").mapInArrow(
        rows, ", ".join([f"node {docs.schema['doc_id'].dataType.simpleString()}", *map(" ".join, columns.items())]))
