"""A hashed linear model with ordered grades, fitted in memory on a bounded sample.

The cumulative-link model gives a text one score, and P(grade > k) = sigmoid(score - threshold k):
all thresholds share the weights. With two grades it is logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa

BITS = 20


def hashed(features: dict[bytes, float]) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of named features; features may share a slot."""
    slots = np.fromiter((crc32(f) & ((1 << BITS) - 1) for f in features), dtype=np.int32, count=len(features))
    return slots, np.fromiter(features.values(), dtype=np.float32, count=len(features))


def rows_of(column: pa.ChunkedArray) -> list[np.ndarray]:
    """A column of number lists as one array per row, without a copy per row."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    return np.split(lists.flatten().to_numpy(), np.cumsum(lengths)[:-1]) if len(lengths) else []


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, features: dict[bytes, float]) -> np.ndarray:
        """P(grade > k) for each threshold k; their sum is the expected grade."""
        slots, values = hashed(features)
        return sigmoid(float(self.weights[slots] @ values) - self.thresholds)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, steps: int = 200, rate: float = 0.5,
        ridge: float = 0.01, least_rows: int = 3) -> OrdinalModel:
    """Full-batch adaptive gradient steps towards the greatest likelihood of all "grade > k" questions.

    The questions are taken together, not grade by grade: a grade that no text has then leaves two
    thresholds equal and does no harm. ``rows`` holds slots and values of each text, ``grades`` the
    probability of each grade (rows x grades), so labels may be uncertain. Slots that fewer than
    ``least_rows`` texts use get no weight. Without rows, or with one grade only in the labels, the
    model has no weights and thresholds at the labels' frequencies.
    """
    k = grades.shape[1]
    share = (grades.sum(axis=0) + 0.5) / (len(rows) + 0.5 * k)
    tail = np.clip(1.0 - np.cumsum(share)[:-1], 1e-6, 1 - 1e-6)
    thresholds = -np.log(tail / (1 - tail))
    weights = np.zeros(1 << BITS)
    if not rows or (grades.sum(axis=0) > 0).sum() < 2:
        return OrdinalModel(weights.astype(np.float32), thresholds)

    uses = np.zeros(1 << BITS, np.int32)
    for slots, _ in rows:
        uses[slots] += 1
    common = [uses[s] >= least_rows for s, _ in rows]  # most words are rare, so this keeps the arrays small
    used, slots = np.unique(np.concatenate([s[c] for (s, _), c in zip(rows, common, strict=True)]), return_inverse=True)
    values = np.concatenate([v[c] for (_, v), c in zip(rows, common, strict=True)])
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [int(c.sum()) for c in common])
    above = 1.0 - np.cumsum(grades, axis=1)[:, :-1]
    w, seen_w, seen_t = np.zeros(len(used)), np.full(len(used), 1e-8), np.full(k - 1, 1e-8)
    for _ in range(steps):
        score = np.bincount(row, weights=w[slots] * values, minlength=len(rows))
        short = above - sigmoid(score[:, None] - thresholds)
        by_threshold = -short.mean(axis=0)
        by_weight = np.bincount(slots, weights=values * short.sum(axis=1)[row], minlength=len(used)) / len(rows) - ridge * w
        seen_w += by_weight ** 2
        seen_t += by_threshold ** 2
        w += rate * by_weight / np.sqrt(seen_w)
        thresholds = np.maximum.accumulate(thresholds + rate * by_threshold / np.sqrt(seen_t))
    weights[used] = w
    return OrdinalModel(weights.astype(np.float32), thresholds)
