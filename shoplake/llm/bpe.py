"""Byte-pair encoding and decoding with a public vocabulary, by dynamic programming.

Byte-pair encoding of a word has one valid last token for every prefix of the word.
An Aho-Corasick automaton over the vocabulary gives all tokens that end at a place, the
longest first; the one that may follow the last token of the prefix before it is stored.
Walking the stored tokens back from the end gives exactly the ids that repeated merging
gives, in time that grows with the length of the word alone.

Whether two tokens may stand side by side is decided from their merge histories: no merge
may have joined pieces across their border while both pieces existed.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from math import inf
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.corpus import read_table

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE_AFTER_SPACE = re.compile(r"\s ")
SPACE_AFTER_TEXT = re.compile(r"(?<=\S) ")
#: Encoded pieces and token pairs that a worker remembers; then it starts afresh.
REMEMBERED = 200_000
BORDERS = 400_000
LONGEST_REMEMBERED = 64


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file; the folder is $TOKENIZER_DIR unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Remembered(dict):
    """Encoded forms by piece of text, worked out when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def split_before_spaces(text: str) -> list[str]:
    """The first piece of a text, and each piece after a space that follows text (without that space)."""
    return SPACE_AFTER_TEXT.split(text) if SPACE_AFTER_SPACE.search(text) else text.split(" ")


def encode_by_spaces(text: str, first: Callable[[str], bytes], spaced: Remembered) -> bytes:
    """Ids of a whole text, from those of its first piece and of each piece after a space.

    No token crosses from text to a following space, so what stands between such borders
    is encoded by itself.
    """
    head, *words = split_before_spaces(text)
    return b"".join([first(head), *map(spaced.__getitem__, words)])


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@cache
def token_bytes(definition: str) -> dict[int, bytes]:
    """The bytes that each id of a vocabulary (the text of a tokenizers file) stands for."""
    spec, of = json.loads(definition), byte_characters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = {i: bytes(of[c] for c in token) for token, i in spec["model"]["vocab"].items() if token not in special}
    return plain | {i: token.encode() for token, i in special.items()}


def decode_ids(ids: bytes, definition: str) -> str:
    """The text of ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(token_bytes(definition).__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


class BytePairs:
    """Encoder for one byte-level vocabulary (the text of a tokenizers file)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        ids, bytes_of = spec["model"]["vocab"], token_bytes(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.rank: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            whole, parts = ids[left + right], (ids[left], ids[right])
            self.merges[parts] = rank
            if whole not in self.rank:
                self.rank[whole], self.halves[whole] = rank, parts
        self.endings = ahocorasick.Automaton()
        for token, i in ids.items():
            if token not in self.special and (len(token) == 1 or i in self.rank):
                self.endings.add_word(bytes_of[i].decode("latin-1"), (i, len(bytes_of[i])))
        self.endings.make_automaton()
        self.borders: dict[int, bool] = {}
        self.pieces = Remembered(self.encode_word)
        self.spaced = Remembered(lambda word: self.encode_plain(" " + word))
        self.split_special = re.compile("|".join(map(re.escape, self.special))) if self.special else None

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging would leave the border between two neighbouring tokens alone."""
        rank, merges = self.rank, self.merges
        left_until = right_until = inf       # when the piece on that side is merged into a larger one
        while True:
            across = merges.get((left, right))
            if across is not None and across < left_until and across <= right_until:
                return False
            left_since, right_since = rank.get(left, -1), rank.get(right, -1)
            if left_since > right_since:
                left_until, left = left_since, self.halves[left][1]
            elif right_since >= 0:
                right_until, right = right_since, self.halves[right][0]
            else:
                return True

    def encode_word(self, word: str) -> bytes:
        """Ids of one word of the pre-tokeniser; every prefix of a word has one valid last token."""
        last, sizes, done = [0], [0], -1
        borders = self.borders
        for end, (token, size) in self.endings.iter(word.encode().decode("latin-1")):
            if end == done:
                continue
            start = end + 1 - size
            if start:
                pair = last[start] << 32 | token
                fits = borders.get(pair)
                if fits is None:
                    if len(borders) >= BORDERS:
                        borders.clear()
                    fits = borders[pair] = self.may_follow(last[start], token)
                if not fits:
                    continue
            last.append(token)
            sizes.append(size)
            done = end
        ids, at = array("I"), len(sizes) - 1
        while at:
            ids.append(last[at])
            at -= sizes[at]
        ids.reverse()
        return ids.tobytes()

    def encode_plain(self, text: str) -> bytes:
        """Ids of a piece of text without special tokens."""
        return b"".join(map(self.pieces.__getitem__, WORD.findall(text)))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; special tokens are recognised."""
        if not text:
            return b""
        if not self.split_special or not self.split_special.search(text):
            return encode_by_spaces(text, self.encode_plain, self.spaced)
        out, at = [], 0
        for found in self.split_special.finditer(text):
            out += [self.encode(text[at:found.start()]), array("I", [self.special[found[0]]]).tobytes()]
            at = found.end()
        return b"".join([*out, self.encode(text[at:])])


@cache
def loaded(definition: str) -> BytePairs:
    """One encoder for all tasks that a Python worker runs."""
    return BytePairs(definition)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers, binary) of every row.

    ``tokenizer`` is the path of a byte-level tokenizers file on the machine that plans
    the job.  Null and empty texts have no ids.  Repeated rows give their row again; an empty table gives
    none; other columns are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = loaded(shared.value)
        for batch in batches:
            ids = [pairs.encode(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of ``encode_documents`` with the text that their ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition = shared.value
        for batch in batches:
            texts = [decode_ids(ids.as_py(), definition) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "text"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of every row of ``documents``."""
    tokenizer = tokenizer or tokenizer_file()
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
