"""Benchmark hits against a search of every word window."""

import random
import re

import pytest
from deskbook.llm.decontamination import benchmark_hits
from llm.conftest import SCHEMA, doc_rows, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        w = words_of(item_text)
        n = min(10, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.fixture
def case(odd_texts):
    rng = random.Random(3)
    items = [(i, prose(rng, rng.randint(10, 40))) for i in range(12)]
    items += [(20, "one two three"), (21, ""), (22, None), (23, "É" + items[0][1].upper()), (24, "go " * 30), (25, items[3][1])]
    texts = list(odd_texts)
    for _, passage in items[:12]:
        w = passage.split(" ")
        a = rng.randint(0, len(w) - 5)
        texts += [prose(rng, 15) + " " + passage.upper() + ", " + prose(rng, 9), " ".join(w[a:a + 12]), " ".join(w[:9])]
    texts += ["say One, two; THREE and one two three.", "go " * 200, items[5][1] * 3, items[3][1] + " x " + items[4][1]]
    return texts, items


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_same_hits_as_search_of_all_windows(spark, case, broadcast_rows):
    texts, items = case
    docs = spark.createDataFrame(doc_rows(texts), SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in benchmark_hits(docs, bench, broadcast_rows).collect()}
    assert got == {i: expected(t, items) for i, t in enumerate(texts)}


def test_empty_tables(spark, documents, no_documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(no_documents, nothing).count() == 0
    rows = benchmark_hits(documents.union(documents), nothing).collect()
    assert len(rows) == 2 * documents.count() and not any(r.n_hit for r in rows)
