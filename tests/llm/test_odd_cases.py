"""Cases that once lost data without a word: null and repeated ids, tiny samples, unusual tags.  The texts are made up."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoplake.llm import bpe, exact_dedup, html_text, language_id, near_dedup, packing, private_data, token_files, toxicity
from shoplake.llm.corpus import chosen
from tests.llm.test_text_operators import sentence

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_a_tiny_share_of_a_large_table_is_not_empty(spark):
    rows = spark.range(4_000_000)
    assert 0 < rows.where(chosen("id", 1e-5)).count() < 100
    assert rows.where(chosen("id", 0.25)).count() / 4e6 - 0.25 < 0.01


def test_packing_keeps_large_ids_beside_a_null_one(spark):
    large = 1152921504606846977
    docs = spark.createDataFrame([(large, "one two", None, None, 1), (None, "three", None, None, 1)], SCHEMA)
    assert {r.doc_id for r in packing.pack_documents(docs, TOKENIZER).collect()} == {large, None}


def test_revealing_names_are_found_in_rows_without_an_id(spark):
    rows = [(i, f"{sentence(i, 30)} Quillon <q@example.com> {sentence(i + 50, 30)}", "en", "a", 1) for i in range(6)]
    rows += [(100, "Met Quillon today", "en", "a", 1), (None, "Met Quillon today", "en", "a", 1)]
    found = private_data.find_private(spark.createDataFrame(rows, SCHEMA)).where("text LIKE 'Met%'").collect()
    assert found[0]["spans"] == found[1]["spans"] and [s["kind"] for s in found[0]["spans"]] == ["term"]


def test_text_after_closed_drawings_and_custom_elements_stays(spark):
    words = " ".join(["word"] * 30)
    html = f'<article><p>before {words} <svg width="1"/> and <button-row>x</button-row> un<img src="a">broken {words}</p></article>'
    pages = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    text = html_text.extract_text(pages, html_text.learn_weights(pages)).first()["text"]
    assert text.startswith("before") and text.endswith("word") and "unbroken" in text


def test_copies_with_shared_or_null_ids_are_dropped(spark):
    a, b = (" ".join(f"{name}{i}" for i in range(60)) for name in ("left", "right"))
    docs = spark.createDataFrame([(0, a, "en", "s", 1), (1, a, "en", "s", 1), (1, b, "en", "s", 1), (None, a, "en", "s", 1),
                                  (None, b, "en", "s", 1), (1, b, "en", "s", 1)], SCHEMA)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, "").select("text").collect()
        assert sorted(r.text for r in kept) == sorted((a, b))
        assert stage(spark, docs, "").columns == docs.columns


def test_token_counts_equal_the_tokenizers_library():
    library = Tokenizer.from_file(TOKENIZER)
    count = packing.token_counter(Path(TOKENIZER).read_text(encoding="utf-8"))
    signs = " \t\n\r\u00a0\u3000'sdmtlver09a\u00e9\u4e2d!?,.\u0301\u200b\x85\x1c\U0001f600\u00b2"
    rng = random.Random(5)
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 15))) for _ in range(3000)]
    texts += ["a<|endoftext|> b", " " * 1_200_000 + "a", "x" * 200_000, "long words " * 20_000]
    assert [count(text) for text in texts] == [len(library.encode(text, add_special_tokens=False).ids) for text in texts]


def test_encoded_pieces_equal_the_tokenizers_library():
    library = Tokenizer.from_file(TOKENIZER)
    encode = token_files.library_encoder(Path(TOKENIZER).read_text(encoding="utf-8"))
    signs = " \t\n\r'sdmtlver09aA!?,.\u00a0\u3000\u2003\u00e9\u00d7\u0416\u4e2d\u0301\u200b\x85\x1c\U0001f600\u00b2\u201d"
    rng = random.Random(6)
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 15))) for _ in range(20_000)]
    texts += ["a<|endoftext|> b", "<|endoftext|>", " " * 100_000 + "a", "x" * 50_000, "long words " * 20_000]
    found = [np.frombuffer(ids, np.uint32).tolist() for ids in encode(pa.array([None, *texts, "end"]).slice(1, len(texts)))]
    assert found == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def test_a_word_is_encoded_once_whatever_sign_follows(monkeypatch):
    sent = []

    class Counting:
        """The library's tokenizer, noting how many characters it is given."""

        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            sent.extend(map(len, texts))
            return self.tokenizer.encode_batch_fast(texts, **options)

    class Library:
        from_str = staticmethod(lambda definition: Counting(Tokenizer.from_str(definition)))

    monkeypatch.setattr(tokenizers, "Tokenizer", Library)
    encode = token_files.library_encoder.__wrapped__(Path(TOKENIZER).read_text(encoding="utf-8"))
    words = "".join(f" word{'abcdefghij'[i // 100]}{'abcdefghij'[i // 10 % 10]}{'abcdefghij'[i % 10]}" for i in range(1000))
    list(encode(pa.array([words.replace(" ", sign + " ") for sign in ("", ",", ".", ";", "!", "?", ")", ":")])))
    assert sum(sent) < 1.1 * len(words)


def no_labels(docs):
    return toxicity.train(docs, docs.select("doc_id", F.lit(None).cast("int").alias("toxic")))


PER_ROW = {
    "copies": exact_dedup.exact_duplicates,
    "near copies": near_dedup.near_duplicates,
    "ids": lambda docs: bpe.encode_documents(docs, TOKENIZER),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, no_labels(docs)),
    "language": lambda docs: language_id.identify(docs, None),
    "private data": private_data.sanitise,
    "pages": lambda docs: html_text.extract_text(
        docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"), "key", "node"), {}),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_repeated_rows_and_clashing_columns(spark, name):
    texts = ["Write to a.b@example.org today", None, "", "Plain words", "Plain words"]
    rows = [(n % 4 if n < 8 else None, texts[n % 4], "x", 1, "y", 0.5, "z") for n in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, node int, spans string, score double, lang string")
    found = PER_ROW[name](docs)
    got = [str(row) for row in found.collect()]
    assert len(got) == 9
    assert all(got.count(row) == 2 for row in got if "_id=None" not in row)
    assert PER_ROW[name](docs.limit(0)).columns == found.columns
    assert PER_ROW[name](docs.limit(0)).isEmpty()
