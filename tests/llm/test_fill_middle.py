"""Fill-in-the-middle cuts against a plain version over code points; the texts are made up."""

from __future__ import annotations

import hashlib
import re

import pytest

from shoplake.llm import fill_middle
from shoplake.llm.fill_middle import fill_in_middle, restored
from pyspark.sql import functions as F

TEXTS = [None, "", " ", "one", "Two words", "a <P> mark", "é漢🙂", "x" * 20_000, "ab é\n" * 9_000, "<", "S><S", "a.b,c;d" * 40] * 6


def plain_version(doc_id: int | None, text: str, seed: int) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    first, second = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:second], units[second:]))
    order = f"<S>{suffix}<P>{prefix}<M>{middle}" if h4 % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if h4 % 100 < 20 else "psm", len(prefix), len(middle), order


@pytest.mark.parametrize("block, seed", [(4096, 1), (7, 2)])
def test_outputs_equal_the_plain_version_and_give_the_text_back(spark, monkeypatch, block, seed):
    monkeypatch.setattr(fill_middle, "BLOCK", block)
    rows = [(i if i % 11 else None, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    out = fill_in_middle(docs, seed)
    found = sorted(map(tuple, out.collect()), key=repr)
    assert found == sorted(((i, *plain_version(i, t or "", seed)) for i, t, _ in rows), key=repr)
    assert {row[2] for row in found} == {"plain", "psm", "spm"}
    again = [r[0] for r in out.select(restored(F.col("output"), F.col("form"))).collect()]
    assert sorted(again) == sorted(t or "" for t in TEXTS)
    assert fill_in_middle(docs.limit(0)).count() == 0
