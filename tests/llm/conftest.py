"""Small made-up documents with the odd cases that every training-data job must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, shard string"


def prose(rng: random.Random, words: int) -> str:
    """Made-up prose: invented words of two or three syllables."""
    syllables = ["an", "the", "or", "ing", "sh", "re", "to", "lé", "Ma", "ku", "ßi", "on"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(words))


def doc_rows(texts: list, sources: list | None = None) -> list[tuple]:
    """Document rows with ids from 0 and extra columns named like some results."""
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    return [(i, t, ["en", "fr", None][i % 3], s, None if t is None else len(t), 0.5, "x")
            for i, (t, s) in enumerate(zip(texts, sources, strict=True))]


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Null, empty, blank, very long and repeated texts among ordinary ones."""
    rng = random.Random(7)
    texts = [prose(rng, rng.randint(1, 90)) for _ in range(40)]
    return [None, "", " \n\t ", "\n", "a", prose(rng, 20_000), *texts, *[texts[0]] * 12, texts[1] + "\n" + texts[2]]


@pytest.fixture
def documents(spark, odd_texts):
    return spark.createDataFrame(doc_rows(odd_texts), SCHEMA)


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
