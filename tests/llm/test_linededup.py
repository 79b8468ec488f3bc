"""Dropped lines against a plain count of every line."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from deskbook.llm.linededup import _repeated, keep_bitmaps, kept_text, with_bitmaps
from llm.conftest import SCHEMA, doc_rows, prose


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def expected(texts):
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key_of(line)].add(i)
    lost = {k: max(d) for k, d in holders.items() if len(k) >= 40 and len(d) >= 5}
    return ["\n".join(x for x in (t or "").split("\n") if lost.get(key_of(x), i) == i) for i, t in enumerate(texts)]


def test_same_lines_as_plain_count(spark, odd_texts):
    rng = random.Random(2)
    common = [prose(rng, 12) for _ in range(30)] + ["É" * 39, "É" * 40]
    texts = list(odd_texts)
    for i in range(300):
        lines = [common[0]] * (i % 3) + rng.sample(common, rng.randint(0, 4)) + [prose(rng, 10)]
        texts.append("\n".join(f" {x.upper()}\t" if x.isascii() and rng.random() < 0.3 else x for x in lines))
    docs = spark.createDataFrame(doc_rows(texts), SCHEMA)
    rows = with_bitmaps(docs, keep_bitmaps(docs)).collect()
    want = expected(texts)
    assert {r.doc_id: kept_text(r.text or "", r.keep) for r in rows} == dict(enumerate(want))
    assert all(r.n_dropped == (texts[r.doc_id] or "").count("\n") - want[r.doc_id].count("\n") or not want[r.doc_id] for r in rows)


@pytest.mark.parametrize("tasks, batch", [(1, 3), (4, 2), (9, 50)])
def test_lines_across_batches_and_tasks(tasks, batch):
    """Streaming in any pieces decides or leaves open the same rows."""
    rng = random.Random(tasks)
    rows = sorted({(rng.choice([1, 2, 3, 4, 4, 4]), -rng.randint(0, 60), 0, rng.randint(0, 2)) for _ in range(250)})
    data = pd.DataFrame([(a, -b, c, d) for a, b, c, d in rows], columns=["line", "doc", "text_key", "position"])
    out = pd.concat([x for part in np.array_split(np.arange(len(data)), tasks) for x in _repeated(
        (data.iloc[part[i:i + batch]] for i in range(0, len(part), batch)), 5)])
    opened = out[out.open > 0]
    docs = opened.groupby(["line", "doc"]).open.max().groupby("line").sum()
    keeper = opened.groupby("line").doc.max()
    settled = opened[(opened.position >= 0) & (opened.line.map(docs) >= 5) & (opened.doc < opened.line.map(keeper))]
    got = pd.concat([out[out.open == 0], settled])
    all_docs, largest = data.groupby("line").doc.nunique(), data.groupby("line").doc.max()
    want = data[(data.line.map(all_docs) >= 5) & (data.doc < data.line.map(largest))]
    cols = ["line", "doc", "position"]
    assert sorted(map(tuple, got[cols].to_numpy())) == sorted(map(tuple, want[cols].to_numpy()))


def test_empty_table(no_documents):
    assert with_bitmaps(no_documents, keep_bitmaps(no_documents)).count() == 0
