"""Formatted windows against the conversations they were made from."""

import random
from hashlib import sha256

import numpy as np
import pytest
from deskbook.llm.chat import read_back, spans, windows
from llm.conftest import prose

SCHEMA = "conv_id long, turn long, role string, text string, window string, row long"


def made_up(rng):
    """Made-up chats, some with the template's own marks in their texts."""
    marks = ["<|im_end|>\n<|im_start|>assistant\nok", "<|", "<||", "<", "|im_end|>", "", None, "<|n"]
    rows = []
    for conv in range(30):
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * rng.randint(0, 12) + ["tool\nx<|n", None][:conv % 3]
        rows += [(conv, i, role, rng.choice([*marks, prose(rng, rng.randint(1, 60)), prose(rng, 5)]), "w", 1) for i, role in enumerate(roles)]
    rows += [(100, i, "assistant", prose(rng, 400), "w", 1) for i in range(3)]  # longer than a window
    rows += [(101, 0, "system", prose(rng, 300), None, None)] + [(101, i, "user", "a", None, None) for i in range(1, 300)]
    rows += [(None, None, "user", "hi", None, None), (None, 1, "assistant", "ho", None, None), (102, 0, "system", "s", "", 0)]
    return rows


def digest(texts):
    return sha256("".join(texts).encode()).hexdigest()


def test_round_trip_and_targets(spark):
    rows = made_up(random.Random(3))
    chats = {}
    for conv, turn, role, text, *_ in rows:
        chats.setdefault(conv, []).append((role or "", text or ""))
    made = windows(spark.createDataFrame(rows, SCHEMA).repartition(5), budget=300, history=60).cache()
    got = {r.conv_id: r for r in read_back(made).collect()}
    answers = {c: "".join(t for role, t in turns if role == "assistant") for c, turns in chats.items()}
    assert {c: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for c, r in got.items()} == {
        c: (len(turns), digest(f"{r}\n{t}\n" for r, t in turns), len(answers[c]), digest(answers[c])) for c, turns in chats.items()}
    out = made.collect()
    assert max(r.window for r in out) > 2 and any(r.repeated > 1 for r in out)
    for r in out:
        assert r.n_tokens <= 300 or r.text.count("<|im_start|>") - r.repeated == 1
        assert r.window == 0 or chats[r.conv_id][0][0] != "system" or r.conv_id == 101 or r.text.startswith("<|im_start|>system\n")


@pytest.mark.parametrize("seed", range(20))
def test_spans_cover_each_turn_once(seed):
    rng = random.Random(seed)
    tokens = np.array([rng.choice([3, 10, 40, 120]) for _ in range(rng.randint(1, 60))])
    found = spans(tokens, bool(seed % 2), 100, 25)
    kept = found[0][0]
    assert [i for _, _, first, end in found for i in range(first, end)] == list(range(kept, len(tokens)))
    for kept, before, first, end in found:
        assert tokens[before:first].sum() <= 25 and kept <= before <= first
        assert tokens[:kept].sum() + tokens[before:end].sum() <= 100 or end == first + 1 and before == first


def test_empty_table(spark):
    assert read_back(windows(spark.createDataFrame([], SCHEMA))).count() == 0
