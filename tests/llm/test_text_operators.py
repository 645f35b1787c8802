"""Corpus operators against plain versions on small hand-made tables, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import (bpe, exact_dedup, html_text, language_id, near_dedup, packing, private_data, quality,
                          token_files, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, spans string"
WORDS = "the river bends north where old mills stand and a small boat waits for grain in autumn".split()


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + (str(rng.randrange(40)) if rng.random() < 0.3 else "") for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long = sentence(1, 300)
    return {1: long, 2: long.replace(" ", " \t\n", 20), 3: long + " and more", 4: sentence(2, 200), 5: None, 6: "",
            7: " \n ", 8: "one", 9: "One", 10: "x" * 30_000, 11: "a <|endoftext|>  b\r\n\n c é漢🙂", 12: sentence(3, 20_000),
            13: long, 14: "\n".join(["same line here"] * 30), 15: sentence(2, 190) + " " + sentence(9, 10)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "de"][i % 3], None if i == 4 else "web", None, "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df) -> dict:
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def test_exact_duplicates_group_texts_that_differ_in_white_space_only(docs, texts):
    found = by_id(exact_dedup.exact_duplicates(docs, capacity=2))      # many buckets
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    for i, text in plain.items():
        same = [j for j, other in plain.items() if other == text]
        assert found[i][1:] == (min(same), len(same), min(same) == i, hashlib.sha256(text.encode()).hexdigest())


def test_directory_splits_until_buckets_fit(spark):
    records = spark.range(1000).selectExpr("xxhash64(id) AS key")
    buckets = exact_dedup.directory(records, capacity=60)
    assert sum(2.0 ** -depth for depth, _ in buckets) == 1.0           # the ranges cover every key once


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 2]) for k in range(len(words) - 1)} or ({tuple(words)} if words else set())
    component = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = by_id(near_dedup.near_duplicates(docs, width=2))
    assert {i: tuple(r[1:]) for i, r in found.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_likely_similarity_follows_the_true_one():
    rng = np.random.default_rng(5)
    for shared in (300, 700, 900):
        a = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
        b = np.concatenate([a[:shared], rng.integers(0, 1 << 63, 1000 - shared, dtype=np.uint64)])
        n = np.array([1000])
        guess = near_dedup.likely_similarity(near_dedup.sketch(a)[None], near_dedup.sketch(b)[None], n, n)[0]
        assert abs(guess - shared / (2000 - shared)) < 0.12


def test_byte_pairs_equal_the_tokenizers_library(docs, texts):
    path = bpe.tokenizer_file()
    library = Tokenizer.from_file(path)
    found = by_id(bpe.decode_documents(bpe.encode_documents(docs, path), path))
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["ids"], np.uint32).tolist() == ids
        assert found[i]["text"] == (text or "")
    pairs = bpe.loaded(open(path, encoding="utf-8").read())
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choice("aaaabbE  \n\t'stre12=é漢 ing") for _ in range(rng.randrange(40)))
        assert np.frombuffer(pairs.encode(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    path = bpe.tokenizer_file()
    token_files.write_token_files(docs, path, str(tmp_path / "tokens"))
    found = by_id(token_files.read_token_files(spark, str(tmp_path / "tokens")))
    library, start = Tokenizer.from_file(path), 0
    for i in sorted(texts):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (found[i]["start"], np.frombuffer(found[i]["ids"], np.uint32).tolist()) == (start, ids)
        start += len(ids)


def test_a_damaged_block_is_noticed():
    ids = np.random.default_rng(1).zipf(1.3, 300_000).clip(0, 50_000).astype(np.uint32)
    segment = token_files.encode_segment(ids)
    assert (token_files.decode_segment(segment) == ids).all()
    segment["blocks"][1]["crc32"] = zlib.crc32(b"other")
    with pytest.raises(ValueError):
        token_files.decode_segment(segment)


def test_surface_counts_match_plain_ones(docs, texts):
    found = by_id(quality.quality(docs))
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:]))
        counts = {w: 0 for w in windows}
        for w in windows:
            counts[w] += 1
        covered = {k + d for k, w in enumerate(windows) if counts[w] > 1 for d in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered))
        assert found[i][1:6] == want
        assert found[i]["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert not found[5]["kept"]


def test_perplexity_rejects_noise_and_keeps_prose(spark):
    noise = " ".join("".join(random.Random(k).choices("#$%&@!qxz0123456789", k=7)) for k in range(200))
    rows = [(i, sentence(i, 200), "en") for i in range(300)] + [(1000, noise, "en")]
    found = by_id(quality.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert not found[1000]["kept"] and not found[1000]["base_failed"]
    assert sum(found[i]["kept"] for i in range(300)) >= 297


def test_copies_do_not_narrow_the_perplexity_band(spark):
    rows = [(i, sentence(i, 200), "en") for i in range(200)]
    rows += [(1000 + i, sentence(0, 200).replace(" ", "  ", i % 3), "en") for i in range(1200)]
    found = by_id(quality.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert sum(found[i]["kept"] for i in range(200)) >= 198


def test_languages_of_unseen_texts(spark):
    other = "der fluss biegt nach norden wo alte muehlen stehen und ein kleines boot auf korn wartet".split()
    rows = [(i, " ".join(random.Random(i).choices(WORDS if i % 2 else other, k=30)), "en" if i % 2 else "de")
            for i in range(80)]
    schema = "doc_id long, text string, lang string"
    trees = language_id.grow_trees(spark.createDataFrame(rows[:40], schema))
    unseen = [(i, t, None) for i, t, _ in rows[40:]] + [(100, None, "en"), (101, "12 -- ?", None), (102, "", None)]
    found = by_id(language_id.identify(spark.createDataFrame(unseen, schema), trees))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[40:])
    assert {found[i]["lang_pred"] for i in (100, 101, 102)} == {"und"}


def test_toxic_documents_and_places_of_held_out_rows(spark):
    # Made-up insults: "blarg" with changing endings.
    def text(i: int) -> str:
        words = sentence(i, 60).split()
        if i % 4 == 0:
            words[i % 50] = "blarg" + random.Random(i).choice(["", "er", "ing", "s"])
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(i)) for i in range(600)] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = by_id(toxicity.score_toxicity(docs, toxicity.train(docs, labels)))
    right = sum((found[i]["score"] >= 0.3) == (i % 4 == 0) for i in range(400, 600))
    assert right >= 196
    span = found[400]["spans"][0]
    assert text(400)[span["start"]:span["end"]].startswith("blarg")
    assert found[900]["score"] < 0.3 and found[900]["spans"] == []


def test_marginals_match_enumeration():
    scores, change = np.array([0.3, -1.0, 2.0, 0.5, 0.1]), np.array([[0.2, -0.4], [0.1, 0.9]])
    toxic, pair = toxicity.marginals(scores, np.array([0, 4, 4, 5]), change)
    weights = {}
    for state in np.ndindex(2, 2, 2, 2):
        weights[state] = np.exp(sum(scores[i] * s for i, s in enumerate(state))
                                + sum(change[a, b] for a, b in zip(state, state[1:])))
    total = sum(weights.values())
    for i in range(4):
        assert np.isclose(toxic[i], sum(w for s, w in weights.items() if s[i]) / total)
        if i:
            assert np.isclose(pair[i], sum(w for s, w in weights.items() if s[i] and s[i - 1]) / total)


# Addresses and numbers below are made up for the test.
PRIVATE = {
    1: "Write to jo.doe@mail.example.com, or a@b.c_d@e.fg. Host 10.0.0.255 not 10.0.0.256; 1.2.3.4.5.6.7.8",
    2: "card 4111 1111 1111 1111 or 4111 1111 1111 1112, call +1 (212) 555-0199 now é漢 +44 20 7946 0958",
    3: None, 4: "", 5: "7" * 5000, 6: "a" * 20_000 + "@x", 7: "1--2 +123456789012345",
}


def test_protected_values_match_plain_patterns(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        odd = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")),
                "card": 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(odd)) % 10 == 0,
                "phone": 9 <= len(digits) <= 15}[kind]

    docs = spark.createDataFrame(list(PRIVATE.items()), "doc_id long, text string")
    found = by_id(private_data.find_private(docs))
    for i, text in PRIVATE.items():
        want = sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(patterns.items()) if i != 6
                      for m in re.finditer(p, text or "") if valid(kind, m[0]))
        assert [(s["start"], private_data.KINDS.index(s["kind"]), s["end"]) for s in found[i]["spans"]] == want


def test_sanitise_removes_values_and_the_names_that_reveal_them(spark):
    rows = [(i, f"{sentence(i, 30)} Quillon <q@example.com> {sentence(i + 50, 30)}", 0, "own") for i in range(6)]
    rows += [(10, "Met Quillon today", 0, "own"), (11, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    found = by_id(private_data.sanitise(docs))
    assert found[10]["text"] == "Met [removed] today" and found[10]["n_chars"] == len("Met [removed] today")
    assert all("[removed] <[email]>" in found[i]["text"] and found[i]["spans"] == "own" for i in range(6))
    assert found[11]["text"] is None


def test_copies_of_contexts_do_not_hide_a_revealing_name(spark):
    # The name and the address are made up for the test.
    rows = [(10 * i + k, f"{sentence(i, 30)} Quillon <q@example.com> {sentence(i + 50, 30)} {sentence(10 * i + k + 90, 20)}")
            for i in range(3) for k in range(10)]
    found = by_id(private_data.find_private(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, text in rows:
        assert [text[s["start"]:s["end"]] for s in found[i]["spans"] if s["kind"] == "term"] == ["Quillon"]


def test_packing_places_every_token_once_without_conflicts(docs, texts):
    path = bpe.tokenizer_file()
    rows, library = packing.pack_documents(docs, path, capacity=256).collect(), Tokenizer.from_file(path)
    for i, text in texts.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        pieces = sorted((r["piece"], r["n_tokens"]) for r in rows if r["doc_id"] == i)
        assert pieces == [(k, min(256, n - 256 * k)) for k in range(max(1, -(-n // 256)))]
    used: dict[str, list] = {}
    for r in rows:
        used.setdefault(r["sequence"], []).append((r["position"], r["n_tokens"], r["doc_id"]))
    for pieces in used.values():
        pieces.sort()
        assert all(a[0] + a[1] == b[0] for a, b in zip(pieces, pieces[1:])) and pieces[-1][0] + pieces[-1][1] <= 256
        assert len({1 if p[2] == 13 else p[2] for p in pieces}) == len(pieces)      # 1 and 13 are copies


def test_main_text_of_pages(spark):
    article = ("<article class=post><h1>Old &amp; new</h1><p>The mill <b>st</b>ands\n here.<div class='ad'>Buy now!</div>"
               "<ul><li>one<li>two</ul><p>It turns.<section class=comments><p>First!</section></article>")
    html = (f"<html><head><title>No</title></head><body><nav><a href='/'>Home</a></nav>{article}"
            "<aside>More</aside><footer>&copy; us</footer><script>var a='<p>x</p>'</script>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", ""), (4, "w", "<nav>Home</nav>"),
                                   (5, "x", "plain words only"), (6, "y", "<" * 5000)],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages, html_text.learn_weights(pages)).collect()}
    assert found[1] == "Old & new The mill stands here. one two It turns."
    assert (found[2], found[3], found[4], found[5]) == ("", "", "", "plain words only")


def test_empty_tables(spark, docs):
    none = docs.where("false")
    path = bpe.tokenizer_file()
    for df in (exact_dedup.exact_duplicates(none), near_dedup.near_duplicates(none), quality.quality(none),
               bpe.encode_documents(none, path), packing.pack_documents(none, path), private_data.sanitise(none),
               language_id.identify(none, language_id.grow_trees(none))):
        assert df.count() == 0


def test_rows_that_came_in_twice_are_kept_once(spark):
    import corpus_pipeline

    rows = [(1, sentence(1, 80)), (1, sentence(1, 80)), (2, sentence(2, 80)), (3, sentence(1, 80)), (None, "x"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2]


def test_pipeline_on_sample_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count() > 500
