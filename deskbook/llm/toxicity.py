"""Toxicity grades from 0 (none) to 3 (severe) by cumulative-link ordinal regression.

One set of word weights serves all grades, and ordered thresholds cut its score. Labels only say
toxic or not, so labelled toxic documents are first graded by how many telling terms they hold:
terms that are far more frequent in toxic documents than in others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.llm.columns import text_of
from deskbook.llm.linear import BITS, OrdinalModel, fit, hashed, rows_of

TRAIN_ROWS = 20_000
LEAST_DOCS = 3
GRADE_TERMS = (1, 4, 7)  # one word makes up to three terms
STRIP = b".,;:!?'\"()[]*%$#&|-"


def features(text: str) -> dict[bytes, float]:
    """The distinct words of a text and their beginnings, which catch inflected forms."""
    words = {w.strip(STRIP) for w in set(text.encode("utf-8", "surrogatepass").lower().split())}
    terms = words | {w[:4] + b"*" for w in words} | {w[:5] + b"*" for w in words}
    return dict.fromkeys(terms, 1.0)


def train(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> OrdinalModel:
    """Fit on about ``train_rows`` labelled documents, chosen by a hash of their id.

    Labels need doc_id and toxic (0 or 1); null labels and documents without a label are not used.
    """
    @F.pandas_udf("struct<slots: array<int>>")
    def slots(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"slots": [np.unique(hashed(features(t))[0]) for t in texts]})

    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    share = min(1.0, train_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(chosen), "doc_id") \
        .select(slots("text").alias("f"), "_toxic").select("f.slots", "_toxic").toArrow()
    toxic, slots_of = sample["_toxic"].to_numpy() > 0, rows_of(sample["slots"])
    telling = _telling(slots_of, toxic)
    grades = np.eye(len(GRADE_TERMS) + 1)[_grades(slots_of, toxic, telling)]
    return fit([(s[telling[s]], np.ones(int(telling[s].sum()), np.float32)) for s in slots_of], grades, steps=2000, ridge=1e-4)


def _telling(slots: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Which terms at least ``LEAST_DOCS`` toxic documents hold, and 20 times the share of the others.

    Only these get weights: the many other words would fit the sample and not new texts. The least
    number does not grow with the sample, so the terms of a language with few documents count too."""
    uses = np.zeros((2, 1 << BITS))
    for s, t in zip(slots, toxic, strict=True):
        uses[int(t), s] += 1
    return (uses[1] >= LEAST_DOCS) & (uses[1] / max(1, toxic.sum()) > 20 * uses[0] / max(1, (~toxic).sum()))


def _grades(slots: list[np.ndarray], toxic: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """0 for other documents; toxic ones by their number of telling terms, 1 at least."""
    hits = np.array([telling[s].sum() for s in slots], dtype=int)
    return np.where(toxic, np.clip(np.searchsorted(GRADE_TERMS, hits, side="right"), 1, None), 0)


def severity(spark: SparkSession, model: OrdinalModel) -> Column:
    """A struct per row: expected (the expected grade), grade (the most probable side of each threshold).

    Null and empty texts have severity 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<expected: double, grade: int>")
    def score(texts: pd.Series) -> pd.DataFrame:
        above = [shared.value.above(features(t)) if t.strip() else np.zeros(1) for t in texts]
        return pd.DataFrame({"expected": [float(a.sum()) for a in above], "grade": [int((a > 0.5).sum()) for a in above]})

    return score(text_of())
