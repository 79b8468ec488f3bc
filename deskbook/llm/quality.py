"""A quality classifier without hand-made labels.

Simple heuristics look at every document and call it junk, call it sound or abstain. They overlap
and err, so expectation-maximisation estimates how each votes on junk and on sound documents: the
latent class explains why they agree. It needs only how often each combination of votes occurs,
which Spark counts over all documents and which is at most 3^labellers rows. The posteriors then
train a hashed linear scorer on a bounded sample, and the scorer judges every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.llm.columns import text_of
from deskbook.llm.linear import OrdinalModel, fit, hashed, rows_of
from deskbook.session import written

TRAIN_ROWS = 20_000
BLOCK = 2_000  # words; a longer text repeats more words whatever it says
JUNK, SOUND, ABSTAIN = "0", "1", "-"
# The part of a word that is neither a lower-case letter nor beyond ASCII; capitals and digits by kind.
SHAPE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", b"A" * 26 + b"0" * 10)
PLAIN = b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
PUNCTUATION = b".,;:!?'\"()-+@/"
# Each labeller: a share from ``shares``, junk from the first limit up, sound below the second.
LABELLERS = (
    ("repeated", 0.3, 0.05), ("few_distinct", 0.75, 0.0), ("capitals", 0.5, 0.15), ("shouted", 0.3, 0.01),
    ("symbols", 0.08, 0.01), ("marked", 0.3, 0.03), ("letterless", 0.2, 0.02),
)


def shares(text: str) -> tuple[dict[str, float | None], Counter]:
    """Shares of suspicious words or characters in a text that has words, and the shapes of its words.

    How few distinct words a text has is None below 20 words: too few to tell.
    """
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    blocks = [words[i:i + BLOCK] for i in range(0, n - BLOCK, BLOCK)] + [words[-BLOCK:]]
    shapes = Counter(data.translate(SHAPE, PLAIN).split())
    odd = sum(c for s, c in shapes.items() if s.strip(PUNCTUATION).strip(b"A0"))
    letterless = sum(1 for w in words if not w.translate(None, SIGNS))
    capitals = sum(s.count(b"A") * c for s, c in shapes.items())
    symbols = sum(len(s.translate(None, PUNCTUATION + b"A0")) * c for s, c in shapes.items())
    return {
        "repeated": sum(map(bytes.__eq__, words, words[1:])) / n,
        "few_distinct": max(1.0 - len(set(b)) / len(b) for b in blocks) if n >= 20 else None,
        "capitals": capitals / max(1, len(text)), "shouted": sum(c for s, c in shapes.items() if s.count(b"A") > 1) / n,
        "symbols": symbols / len(data), "marked": odd / n, "letterless": letterless / n,
    }, shapes


def votes(found: dict[str, float | None]) -> str:
    def vote(share: float | None, junk: float, sound: float) -> str:
        return ABSTAIN if share is None or sound < share < junk else JUNK if share >= junk else SOUND

    return "".join(vote(found[name], junk, sound) for name, junk, sound in LABELLERS)


def features(found: dict[str, float | None], shapes: Counter) -> dict[bytes, float]:
    """The shares in steps, and how much of the text has each word shape."""
    n = max(1, sum(shapes.values()))
    out = {b"shape " + s: c / n for s, c in shapes.items()}
    return out | {f"{name} {min(10, int(share * 20))}".encode(): 1.0 for name, share in found.items() if share is not None}


def estimate(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Expectation-maximisation over vote patterns: the probability that each pattern is a sound document.

    Starts from the majority of votes, where one junk vote outweighs sound ones.
    """
    patterns = sorted(counts)
    if not patterns:
        return {}
    n = np.array([counts[p] for p in patterns], dtype=float)
    cast = np.array([[[v == x for x in (JUNK, SOUND, ABSTAIN)] for v in p] for p in patterns], dtype=float)
    sound = np.array([0.1 if JUNK in p else 0.9 for p in patterns])
    for _ in range(rounds):
        logs = []
        for belief in (sound, 1.0 - sound):
            weight = n * belief
            rates = (np.einsum("p,plv->lv", weight, cast) + 0.1) / (weight.sum() + 0.3)
            logs.append(np.log(weight.sum() + 1.0) + np.einsum("plv,lv->p", cast, np.log(rates)))
        sound = 1.0 / (1.0 + np.exp(np.clip(logs[1] - logs[0], -700, 700)))
    return dict(zip(patterns, sound.tolist(), strict=True))


def train(docs: DataFrame, train_rows: int = TRAIN_ROWS) -> OrdinalModel:
    """Fit the scorer: votes from all documents, weights from about ``train_rows`` of them."""
    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, chosen in zip(batch["text"], batch["chosen"], strict=True):
                if text.strip():
                    found, shapes = shares(text)
                    slots, values = hashed(features(found, shapes)) if chosen else (None, None)
                    out.append((votes(found), slots, values))
            yield pd.DataFrame(out, columns=["pattern", "slots", "values"])

    share = min(1.0, train_rows / max(1, docs.count()))
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share * 1_000_000
    seen = written(docs.select(text_of().alias("text"), chosen.alias("chosen"))
                   .mapInPandas(look, "pattern string, slots array<int>, values array<float>"), "quality-votes")
    sound = estimate({r["pattern"]: r["count"] for r in seen.groupBy("pattern").count().collect()})
    sample = seen.where("slots is not null").toArrow()
    belief = np.array([sound[p] for p in sample["pattern"].to_pylist()])
    return fit(list(zip(rows_of(sample["slots"]), rows_of(sample["values"]), strict=True)), np.c_[1.0 - belief, belief])


def soundness(spark: SparkSession, model: OrdinalModel) -> Column:
    """The probability that the text of a row is sound; 0 for null and blank texts."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(shared.value.above(features(*shares(t)))[0]) if t.strip() else 0.0 for t in texts], dtype=float)

    return score(text_of())


def sound_documents(spark: SparkSession, docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that are more likely sound than not, with all their columns; blank ones go."""
    return docs.where(soundness(spark, train(docs)) >= least)
