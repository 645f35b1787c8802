"""Links between similar texts against comparing all pairs; the texts are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from shoplake.llm import signature_tree
from shoplake.llm.jaccard_join import part_keys, similar_documents
from shoplake.llm.near_dedup import near_duplicates


def similar(x: set, y: set, percent: int) -> bool:
    return bool(x) and bool(y) and 100 * len(x & y) >= percent * len(x | y)


def varied(rng: random.Random, core: list[int], most: int) -> set[int]:
    """A copy of ``core`` with up to ``most`` members left out and others added."""
    return set(rng.sample(core, len(core) - rng.randint(0, most))) | {rng.getrandbits(63) for _ in range(rng.randint(0, most))}


def components(sets: dict, percent: int) -> dict:
    least = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if least[a] != least[b] and similar(sets[a], sets[b], percent):
            low, high = sorted((least[a], least[b]))
            least = {i: low if x == high else x for i, x in least.items()}
    return least


@pytest.mark.parametrize("bits", [1 << 14, 64])
@pytest.mark.parametrize("percent", [80, 90])
def test_signature_tree_finds_all_pairs(monkeypatch, bits, percent):
    monkeypatch.setattr(signature_tree, "MOST_BITS", bits)
    rng = random.Random(bits + percent)
    sets = [varied(rng, core, size // 6) for size in (3, 30, 90, 100) for core in [[rng.getrandbits(63) for _ in range(size)]]
            for _ in range(25)]
    labels = np.array([i % 7 if i < 50 else 7 for i in range(len(sets))])
    arrays = [np.array(sorted(s), np.uint64) for s in sets]
    found = {tuple(sorted(p)) for p in signature_tree.similar_pairs(arrays, labels, percent).tolist()}
    assert found == {(a, b) for a, b in combinations(range(len(sets)), 2)
                     if labels[a] != labels[b] and similar(sets[a], sets[b], percent)}


@pytest.mark.parametrize("percent", [70, 80, 90])
def test_similar_sets_have_a_part_in_common(percent):
    rng = random.Random(percent)
    checked = 0
    for size in [*range(2, 60), 150, 700, 3000]:
        core = [rng.getrandbits(63) for _ in range(size)]
        for _ in range(8):
            x, y = (varied(rng, core, max(1, size * (100 - percent) // 160)) for _ in range(2))
            if x != y and similar(x, y, percent):
                keys = [set(part_keys(np.array(sorted(s), np.uint64), percent).tolist()) for s in (x, y)]
                assert keys[0] & keys[1]
                checked += 1
    assert checked > 100


def words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]


def shingles(text: str | None, width: int) -> set:
    found = (text or "").lower().split()
    return {tuple(found[i:i + width]) for i in range(max(len(found) - width + 1, min(len(found), 1)))}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Groups of texts with a few words replaced, some beside the threshold, and odd rows."""
    rng = random.Random(4)
    out: dict[int, str | None] = {0: None, 1: "", 2: "  \n", 3: "One", 4: "one ", 5: "two words", 6: "x" * 50_000}
    for size in (12, 60, 400):
        core = words(rng, size)
        for _ in range(45):
            changed = core.copy()
            for _ in range(rng.randint(0, max(1, size // 30))):
                changed[rng.randrange(size)] = words(rng, 1)[0]
            out[len(out)] = " ".join(changed)
    return out | {len(out): out[20], len(out) + 1: out[20]}


@pytest.mark.parametrize("block", [1 << 18, 3000])
@pytest.mark.parametrize("operator, width, percent", [(similar_documents, 3, 90), (near_duplicates, 2, 80)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, texts, block, operator, width, percent):
    monkeypatch.setattr(signature_tree, "BLOCK_SHINGLES", block)        # groups of several blocks too
    rows = [*texts.items(), (20, texts[20]), (None, texts[20])]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, node string, count int")
    found = operator(docs, width, percent).collect()
    sets = {i: shingles(t, width) for i, t in texts.items()}
    want = components(sets, percent)
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        (i, len(sets[i]), want[i]) for i in texts}
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert len(set(want.values())) > 20
    assert operator(docs.limit(0), width, percent).count() == 0


def test_links_inside_a_large_group_of_less_similar_texts_are_found(spark):
    """Texts from one template, 0.79 alike, hold pairs that are just similar enough."""
    rng = random.Random(9)
    template = words(rng, 230)
    rows, partner = [], {}
    for i in range(1180):
        own = words(rng, 30)
        rows.append((i, " ".join(template + own)))
        if i % 29 == 0 and len(partner) < 40:
            partner[10_000 + i] = i
            rows.append((10_000 + i, " ".join(template + own[:12] + words(rng, 18))))
    sets = {i: shingles(t, 2) for i, t in rows}
    assert not similar(sets[1], sets[2], 80) and similar(sets[1], sets[2], 78)
    assert all(similar(sets[a], sets[b], 80) for a, b in partner.items()) and len(partner) == 40
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()}
    assert found == {i: partner.get(i, i) for i, _ in rows}
