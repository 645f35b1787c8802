"""Token-id files compressed with interleaved range asymmetric numeral systems (rANS).

Documents are laid out in ascending doc_id order in *segments* of about four million
tokens.  A segment has one static frequency table that all of its *blocks* share.  A
block codes up to 262,144 tokens with 2,048 interleaved coder states, so that
numpy advances all of them at once.  Each block keeps its final states (the checkpoint from
which it can be decoded without any other block) and a CRC-32 of its token ids.

A token file set is a Parquet folder with one row per segment: Spark commits it whole, and
any reader that knows the columns below can decode blocks in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.bpe import LONGEST_REMEMBERED, tokenizer_file
from shoplake.llm.corpus import read_table
from shoplake.llm.textblocks import TextBlock, text_blocks
from shoplake.session import scratch_location

LANES = 2048
BLOCK_TOKENS = LANES * 128
SEGMENT_TOKENS = 1 << 22
END_ID = 0
#: Encoded pieces that a worker remembers; then it keeps those at hand.
KNOWN_WORDS = 400_000
#: Bytes of text that are encoded together.
ENCODED_BYTES = 1 << 22
SPACED_WORD = re.compile(r" \S+")
SPACE_MARK = "\u0120"           # stands for a space in byte-level vocabularies
#: Kinds of bytes; WIDE ones are parts of characters beyond ASCII.
LETTER, DIGIT, SIGN, WIDE, SPACE, CONTROL = range(6)
KIND = np.array([SPACE if chr(b) in " \t\n\v\f\r" else WIDE if b > 127 else LETTER if chr(b).isalpha() else
                 DIGIT if chr(b).isdigit() else SIGN if chr(b).isprintable() else CONTROL for b in range(256)], np.uint8)
#: Whether text is cut between two kinds.
BORDER = np.zeros((6, 6), bool)
BORDER[:WIDE, :WIDE] = ~np.eye(3, dtype=bool)
WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in range(128, 0x3001) if chr(c).isspace()]
LOW = np.uint64(1 << 31)         # states stay in [2**31, 2**63)
WORD = np.uint64(32)

SEGMENTS = ("part int, number int, doc_ids array<{id}>, lengths array<long>, symbols binary, frequencies binary, "
            "blocks array<struct<n_tokens: int, states: binary, words: binary, crc32: long>>")


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts (all above 0) to a power of two at least 16 times their number, each staying above 0."""
    total = 1 << max(16, (16 * len(counts) - 1).bit_length())
    out = np.maximum(counts.astype(np.float64) * total / counts.sum(), 1).astype(np.int64)
    over = int(out.sum()) - total
    for i in np.argsort(-out, kind="stable"):
        if over <= 0:
            break
        cut = min(over, int(out[i]) // 2)
        out[i] -= cut
        over -= cut
    out[out.argmax()] -= min(over, 0)
    return out.astype(np.uint64)


class Coder:
    """Encodes and decodes blocks of symbol numbers under one frequency table."""

    def __init__(self, freq: np.ndarray):
        self.freq = freq
        self.first = np.concatenate([[np.uint64(0)], np.cumsum(freq)[:-1]]).astype(np.uint64)
        self.bits = np.uint64(int(freq.sum()).bit_length() - 1)
        self.limit = freq << (np.uint64(63) - self.bits)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final states and 32-bit words of a block; token i belongs to state i % LANES."""
        states, words = np.full(LANES, LOW), []
        for at in range((len(symbols) - 1) // LANES * LANES, -1, -LANES):
            s = symbols[at:at + LANES]
            x, freq = states[:len(s)], self.freq[s]
            full = x >= self.limit[s]
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> WORD, x)
            high, low = np.divmod(x, freq)
            states[:len(s)] = (high << self.bits) + low + self.first[s]
        return states, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)

    def decode(self, n: int, states: np.ndarray, words: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """The ``n`` symbols of a block; ``slots`` names the symbol of every place in the table."""
        out, states, next_word = np.empty(n, np.int64), states.copy(), 0
        words, mask = words.astype(np.uint64), (np.uint64(1) << self.bits) - np.uint64(1)
        for at in range(0, n, LANES):
            x = states[:min(LANES, n - at)]
            place = x & mask
            s = slots[place]
            out[at:at + LANES] = s
            x = self.freq[s] * (x >> self.bits) + place - self.first[s]
            empty = np.flatnonzero(x < LOW)
            x[empty] = x[empty] << WORD | words[next_word:next_word + len(empty)]
            next_word += len(empty)
            states[:len(x)] = x
        return out


def encode_segment(ids: np.ndarray) -> dict:
    """Frequency table and coded blocks of an array of token ids (uint32)."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    inverse = (np.cumsum(counts > 0) - 1)[ids]
    freq = frequencies(counts[symbols]) if len(ids) else np.zeros(0, np.uint64)
    coder, blocks = Coder(freq), []
    for at in range(0, len(ids), BLOCK_TOKENS):
        states, words = coder.encode(inverse[at:at + BLOCK_TOKENS])
        part = ids[at:at + BLOCK_TOKENS]
        blocks.append({"n_tokens": len(part), "states": states.tobytes(), "words": words.tobytes(),
                       "crc32": zlib.crc32(part.tobytes())})
    return {"symbols": symbols.astype(np.uint32).tobytes(), "frequencies": freq.astype(np.uint32).tobytes(),
            "blocks": blocks}


def decode_segment(segment: dict) -> np.ndarray:
    """The token ids of a segment; raises ValueError when a block does not match its checksum."""
    symbols = np.frombuffer(segment["symbols"], np.uint32)
    freq = np.frombuffer(segment["frequencies"], np.uint32).astype(np.uint64)
    coder, slots = Coder(freq), np.repeat(np.arange(len(freq), dtype=np.int32), freq.astype(np.int64))
    out = [np.zeros(0, np.uint32)]
    for block in segment["blocks"]:
        found = coder.decode(block["n_tokens"], np.frombuffer(block["states"], np.uint64),
                             np.frombuffer(block["words"], np.uint32), slots)
        out.append(symbols[found])
        if zlib.crc32(out[-1].tobytes()) != block["crc32"]:
            raise ValueError("a block of token ids is damaged: its checksum differs")
    return np.concatenate(out)


def piece_starts(block: TextBlock, whole: np.ndarray) -> np.ndarray:
    """Where the texts of a block may be cut so that the pieces, encoded alone, give the ids of the texts.

    These are borders that no token crosses: between ASCII letters, digits, signs and white space, and before a space
    after any other text.  Nothing is cut behind white space, whose tokens depend on what follows, but behind a
    lone tab or line end.  ``whole`` marks texts to leave uncut.
    """
    data, offsets = block.data, block.offsets
    kind = KIND[data]
    before = kind[:-1].copy()                  # the kind of the character that ends at each byte
    wide = np.flatnonzero((before == WIDE) & (kind[1:] != WIDE))
    pair = data[wide - 1].astype(np.int64) << 8 | data[wide]
    before[wide[(pair >= 0xC380) & (pair <= 0xC98F) & (pair != 0xC397) & (pair != 0xC3B7)]] = LETTER
    before[wide[np.isin(pair, WIDE_SPACES) | np.isin(pair | data[wide - 2].astype(np.int64) << 16, WIDE_SPACES)]] = SPACE
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = BORDER[before, kind[1:]]
    cut[1:-1] &= data[:-1] != ord("'")         # may begin 's or 'll
    cut[1:-1] |= (kind[1:] == SPACE) & (before != SPACE) & (before != CONTROL)
    cut[offsets] = True
    cut[2:-1] |= cut[1:-2] & (kind[1:-1] == SPACE) & (data[1:-1] != ord(" ")) & (kind[2:] < WIDE)
    for i in np.flatnonzero(whole).tolist():
        cut[offsets[i] + 1:offsets[i + 1]] = False
    return np.flatnonzero(cut)


@cache
def library_encoder(definition: str) -> Callable[[pa.Array], Iterator[bytes]]:
    """A function from a column of texts to the ids (bytes) of each, by the tokenizers library.

    Some megabytes of text at a time are cut into pieces that no token crosses.  The pieces that are not remembered
    are encoded together, each once, and every text is put together from the ids of its pieces.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")       # Spark deals out the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    known: dict[str, bytes] = {}

    def ids(pieces: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    begins = np.zeros(tokenizer.get_vocab_size(), bool)
    begins[[i for token, i in tokenizer.get_vocab().items() if token.startswith(SPACE_MARK)]] = True

    def learn(pieces: list[str]) -> None:
        """Encode pieces: words after a space as one text, cut where tokens begin with a space, others by themselves."""
        words = list(filter(SPACED_WORD.fullmatch, pieces))
        text = "".join(words)
        if any(x in text for x in special):
            words, text = [], ""
        rest = list(set(pieces).difference(words))
        found, *others = ids([text, *rest])
        known.update(zip(rest, [x.tobytes() for x in others]))
        cuts = [*(4 * np.flatnonzero(begins[found])).tolist(), 4 * len(found)]
        data = found.tobytes()
        known.update(zip(words, [data[a:b] for a, b in zip(cuts, cuts[1:])]))

    def encode(column: pa.Array) -> Iterator[bytes]:
        for block in text_blocks(column, ENCODED_BYTES):
            if not len(block.data):
                yield from [b""] * (block.last - block.first)
                continue
            texts = column.slice(block.first, block.last - block.first)
            whole = np.zeros(len(texts), bool)
            for token in special:
                whole |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
            starts = piece_starts(block, whole)
            pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1,
                                           [None, pa.py_buffer(starts), pa.py_buffer(block.data)]).dictionary_encode()
            words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
            new = [word for word in words if word not in known]
            if len(known) + len(new) > KNOWN_WORDS:
                again = {word: known[word] for word in words if word in known}
                known.clear()
                known.update(again)
            learn(new)
            parts = list(map(known.__getitem__, words))
            for word in new:
                if len(word) > LONGEST_REMEMBERED:      # unspaced text would fill the memory
                    del known[word]
            table = np.frombuffer(b"".join(parts), np.uint32)
            sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
            which = pieces.indices.to_numpy()
            ends = np.cumsum(sizes[which])
            first = (np.cumsum(sizes) - sizes)[which] - ends + sizes[which]
            data = table[np.repeat(first, sizes[which]) + np.arange(ends[-1])].tobytes()
            bounds = (4 * np.append(0, ends)[np.searchsorted(starts, block.offsets)]).tolist()
            yield from [data[a:b] for a, b in zip(bounds, bounds[1:])]

    return encode


def write_token_files(docs: DataFrame, tokenizer: str, where: str) -> None:
    """Encode every row with a byte-level tokenizers file, append ``END_ID`` and write the segments to ``where``.

    Null and empty texts have the end id alone.  Rows are in ascending doc_id order, a null
    doc_id first; the order of repeated ids is open.  An empty table gives an empty file set.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    end = np.array([END_ID], np.uint32).tobytes()
    schema = SEGMENTS.format(id=docs.schema["doc_id"].dataType.simpleString())
    arrow = pa.schema([("part", pa.int32()), ("number", pa.int32()),
                       ("doc_ids", pa.list_(docs.select("doc_id").limit(0).toArrow().schema.field(0).type)),
                       ("lengths", pa.list_(pa.int64())), ("symbols", pa.binary()), ("frequencies", pa.binary()),
                       ("blocks", pa.list_(pa.struct([("n_tokens", pa.int32()), ("states", pa.binary()),
                                                      ("words", pa.binary()), ("crc32", pa.int64())])))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = library_encoder(shared.value), TaskContext.get().partitionId()
        doc_ids, ids, size, number = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            row = {"part": part, "number": number, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in ids]}
            return pa.RecordBatch.from_pylist([row | encode_segment(np.frombuffer(b"".join(ids), np.uint32))], arrow)

        for batch in batches:
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                doc_ids.append(doc_id)
                ids.append(found + end)
                size += len(ids[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield segment()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, schema).write.option("compression", "none").parquet(where))


def read_token_files(spark: SparkSession, where: str) -> DataFrame:
    """doc_id, start and ids of every document: ``start`` counts the ids of all documents before it."""
    segments = spark.read.parquet(where)
    # One row of 16 bytes per four million tokens: 100 TB of text give about 100 MB.  That fits one
    # ordered window and a broadcast, and keeps the ids themselves from being shuffled.
    sizes = segments.select("part", "number", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
                            .alias("size"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "number", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                segment = row.to_pylist()[0]
                ids = decode_segment(segment).tobytes()
                ends = np.cumsum(segment["lengths"])
                begins = ends - segment["lengths"]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment["part"]] * n, pa.int32()), pa.array([segment["number"]] * n, pa.int32()),
                     row.column("doc_ids").flatten(), pa.array(begins),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(begins, ends)], pa.binary())],
                    ["part", "number", "doc_id", "within", "ids"])

    rows = segments.mapInArrow(read, f"part int, number int, doc_id {kind}, within long, ids binary")
    return rows.join(F.broadcast(starts), ["part", "number"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "ids")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all of ``documents`` as token files, read them back and report each document's place and checksum."""
    where = scratch_location(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer or tokenizer_file(), where)
    return read_token_files(spark, where).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
