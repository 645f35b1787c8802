"""Toxic spans and document scores by a linear-chain conditional random field (CRF).

Every word is in one of two states, clean or toxic.  The field scores a word by itself
and by its first four, five and six letters (so that inflected forms of an
insult count), and scores each change of state.  Forward and backward passes give the
probability of the toxic state at every word.  A document's score comes from the sum
and the maximum of these, calibrated on labelled documents.

Only documents are labelled, so the words to learn from are labelled first: a word of
a toxic document is toxic when it, or its stem, is far more frequent in toxic documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.corpus import chosen, held_out, read_table
from shoplake.llm.textblocks import LOWER, TextBlock, shingle_hashes, span_hashes, text_blocks, word_bounds

#: Labelled documents that the field is fitted on, at most about so many, and their greatest length.
TRAINING_DOCUMENTS = 4_000
LONGEST_TRAINING_TEXT = 20_000
FEATURE_BITS = 21
STEMS = (4, 5, 6)
PASSES = 40
#: A feature marks a word as toxic from so many times its frequency in clean documents, and
#: so large a share of the toxic ones, with five documents at least.
ODDS, SHARE, FEWEST = 20.0, 0.004, 5
TOXIC_FROM = 0.3
BLOCK = 1 << 22
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(65, 91), *range(97, 123), *range(0x80, 256)]] = False
SPANS = "array<struct<start: int, end: int, probability: double>>"


@dataclass
class Words:
    """The words of a block: features by word, first word of each row, start and end byte."""

    features: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def words_of(block: TextBlock) -> Words:
    data = LOWER[block.data]
    starts, ends, first = word_bounds(block, data, NOT_LETTER)
    shift = np.uint64(64 - FEATURE_BITS)
    cuts = [ends, *(np.minimum(starts + n, ends) for n in STEMS)]
    features = [(span_hashes(data, starts, cut) * np.uint64(2 * i + 1)) >> shift for i, cut in enumerate(cuts)]
    return Words(np.stack(features, axis=1).astype(np.int32), first, starts, ends)


def marginals(scores: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state at every word, and of being toxic there and at the word before.

    ``scores`` are log odds of the toxic state by word alone; ``change[a, b]`` is the score of state
    b after state a.  Both passes keep the ratio of the two states only and run over all rows at once.
    """
    t, odds = np.exp(change), np.exp(np.clip(scores, -30, 30))
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    active = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
    ahead, behind = odds.copy(), np.ones(len(odds))
    begin, last = first[:-1][order], first[1:][order] - 1
    for step in range(1, len(active)):
        at = begin[:active[step]] + step
        r = ahead[at - 1]
        ahead[at] = np.clip(odds[at] * (t[0, 1] + t[1, 1] * r) / (t[0, 0] + t[1, 0] * r), 1e-30, 1e30)
        at = last[:active[step]] - step
        r = behind[at + 1] * odds[at + 1]
        behind[at] = (t[1, 0] + t[1, 1] * r) / (t[0, 0] + t[0, 1] * r)
    both = ahead * behind
    toxic = both / (1 + both)
    pair = np.zeros(len(odds))
    r, b = ahead[:-1], behind[1:] * odds[1:]
    weight = t[1, 1] * r * b
    pair[1:] = weight / (t[0, 0] + t[0, 1] * b + t[1, 0] * r + weight)
    pair[first[:-1][length > 0]] = 0
    return toxic, pair


def row_evidence(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row: 1, log of 1 + expected toxic words, and the highest probability."""
    out = np.zeros((len(first) - 1, 3))
    out[:, 0] = 1
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        out[filled, 1] = np.log1p(np.add.reduceat(toxic, first[filled]))
        out[filled, 2] = np.maximum.reduceat(toxic, first[filled])
    return out


@dataclass
class ToxicityField:
    """A fitted field: weights by feature, bias, scores of state changes and the calibration."""

    weights: np.ndarray
    bias: float
    change: np.ndarray
    calibration: np.ndarray

    def toxic(self, words: Words) -> np.ndarray:
        return marginals(self.weights[words.features].sum(axis=1) + self.bias, words.first, self.change)[0]

    def scores(self, toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-row_evidence(toxic, first) @ self.calibration))


def label_words(words: Words, row: np.ndarray, labels: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Whether each word is toxic, by how its features spread over toxic and clean documents.

    Only the rows in ``counted`` count, so that copies of one document don't vote.
    """
    toxic = np.zeros(len(row), bool)
    n_toxic, n_clean = max(1, (counted & labels).sum()), max(1, (counted & ~labels).sum())
    for feature in words.features.T:
        pairs = np.unique(feature.astype(np.int64) * len(labels) + row)
        documents = pairs % len(labels)
        kept = counted[documents]
        in_toxic, in_clean = (np.bincount(pairs[kept & (labels[documents] == x)] // len(labels),
                                          minlength=1 << FEATURE_BITS) for x in (True, False))
        telling = ((in_toxic >= max(FEWEST, SHARE * n_toxic))
                   & (in_toxic / n_toxic > ODDS * (in_clean + 0.5) / n_clean))
        toxic |= telling[feature]
    return toxic & labels[row]


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityField:
    """Fit the field and its calibration on texts with document labels (True: toxic)."""
    features, lengths = [], []
    signature = np.arange(len(labels), dtype=np.uint64)      # near copies mostly share their least shingle
    for block in text_blocks(texts):
        part = words_of(block)
        features.append(part.features)
        lengths.append(np.diff(part.first))
        shingles, first = shingle_hashes(block, 5)
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            signature[block.first + filled] = np.minimum.reduceat(shingles, first[filled])
    nowhere = np.zeros(0, np.int64)
    words = Words(np.concatenate(features), np.concatenate([[0], np.cumsum(np.concatenate(lengths))]), nowhere, nowhere)
    row = np.repeat(np.arange(len(labels)), np.diff(words.first))
    counted = np.zeros(len(labels), bool)
    counted[np.unique(signature, return_index=True)[1]] = True
    target = label_words(words, row, labels, counted).astype(float)
    together = np.zeros(len(row))
    together[1:] = target[1:] * target[:-1] * (row[1:] == row[:-1])
    inner = np.ones(len(row), bool)
    inner[words.first[:-1][np.diff(words.first) > 0]] = False
    size, n = 1 << FEATURE_BITS, max(1, len(row))
    flat = words.features.ravel()
    model = ToxicityField(np.zeros(size), -4.0, np.zeros((2, 2)), np.zeros(3))
    speed, speed_bias, speed_change = np.full(size, 1e-8), 1e-8, 1e-8
    for _ in range(PASSES):      # gradient ascent on the conditional likelihood, with a step by feature
        emission = model.weights[words.features].sum(axis=1) + model.bias
        toxic, pair = marginals(emission, words.first, model.change)
        error = target - toxic
        gradient = np.bincount(flat, np.repeat(error, words.features.shape[1]), size) - 0.01 * model.weights
        speed += gradient ** 2
        model.weights += gradient / np.sqrt(speed)
        bias = error.sum() / n
        speed_bias += bias ** 2
        model.bias += 0.3 * bias / np.sqrt(speed_bias)
        change = (together - pair)[inner].sum() / n
        speed_change += change ** 2
        model.change[1, 1] += 0.3 * change / np.sqrt(speed_change)
    evidence = row_evidence(model.toxic(words), words.first)
    for _ in range(30):          # Newton steps of a logistic regression, held back by a small prior
        p = 1 / (1 + np.exp(-evidence @ model.calibration))
        curve = (evidence * (p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(3)
        model.calibration += np.linalg.solve(curve, evidence.T @ (labels - p) - 0.1 * model.calibration)
    return model


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityField:
    """Fit on about ``most`` rows with a label and a text of usual length, chosen by a hash.

    ``labels`` has doc_id and toxic (0 or 1; null rows are left out).  Without any
    labelled text every score is one half.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    share = most / max(1, known.count())
    if share < 1:
        known = known.where(chosen("doc_id", share))
    rows = (docs.where(F.length("text") <= LONGEST_TRAINING_TEXT).select("doc_id", "text")
            .join(known, "doc_id").select("text", "toxic").toArrow().combine_chunks())
    if not rows.num_rows:
        return ToxicityField(np.zeros(1 << FEATURE_BITS), -4.0, np.zeros((2, 2)), np.zeros(3))
    return fit(pa.concat_arrays(rows["text"].chunks), rows["toxic"].to_numpy().astype(bool))


def score_toxicity(docs: DataFrame, model: ToxicityField) -> DataFrame:
    """doc_id, score (0 to 1) and toxic spans of every row, from its text alone.

    Spans are runs of words that are more likely toxic than not: start and end in code points
    and the highest probability.  Null, empty and wordless texts get the score of a
    text without any toxic word.  Repeated rows give their row again; an empty table gives none; other
    columns are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def spans(block: TextBlock, words: Words, toxic: np.ndarray) -> dict[int, list[dict]]:
        found: dict[int, list[dict]] = {}
        hits = np.flatnonzero(toxic > 0.5)
        rows = np.searchsorted(words.first, hits, side="right") - 1
        for i, (word, row) in enumerate(zip(hits.tolist(), rows.tolist())):
            base = block.offsets[row]
            start, end = (int((block.data[base:x] & 0xC0 != 0x80).sum()) for x in (words.starts[word], words.ends[word]))
            own = found.setdefault(row, [])
            if own and hits[i - 1] == word - 1:
                own[-1] |= {"end": end, "probability": max(own[-1]["probability"], float(toxic[word]))}
            else:
                own.append({"start": start, "end": end, "probability": float(toxic[word])})
        return found

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in batches:
            scores, offending = [np.zeros(0)], []
            for block in text_blocks(batch.column("text"), BLOCK):
                words = words_of(block)
                toxic = field.toxic(words)
                scores.append(field.scores(toxic, words.first))
                found = spans(block, words, toxic)
                offending += [found.get(i, []) for i in range(block.last - block.first)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(scores)),
                 pa.array(offending, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                                         ("probability", pa.float64())])))],
                ["doc_id", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, spans {SPANS}")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from three quarters of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")
