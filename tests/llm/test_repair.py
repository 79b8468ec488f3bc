"""Cheapest edits against a search over all edits, and faults against a plain count."""

import random
from functools import lru_cache
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from deskbook.llm.repair import mend, report
from xxhash import xxh64_intdigest

SCHEMA = "conv_id long, turn long, role string, text string, row long, fault string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(symbols):
    """Least (cost, audit), trying every edit at every place."""
    @lru_cache(maxsize=None)
    def best(i, last, inserted):
        found = [(0, "")] if i == len(symbols) and last in ("", "a") else []

        def go(letter, cost, role, i, inserted):
            if role is None or (last, role) in AFTER:
                c, audit = best(i, last if role is None else role, inserted)
                found.append((c + cost, letter + audit))
        if inserted < 2:
            for role in "ua":
                go("I", 2, role, i, inserted + 1)
        if i < len(symbols):
            go("D", 3, None, i + 1, 0)
            if symbols[i] != "x":
                cut = symbols[i].isupper()
                go("K", cut, symbols[i].lower(), i + 1, 0)
                for role in "ua":
                    go("R", 2 + cut, role, i + 1, 0)
        return min(found, default=(10**9, ""))
    return best(0, "", 0)


def test_all_short_conversations():
    for n in range(5):
        for symbols in product("suaoUAx", repeat=n):
            assert mend("".join(symbols))[:2] == cheapest(symbols), symbols


@pytest.mark.parametrize("seed", range(8))
def test_long_runs(seed):
    rng = random.Random(seed)
    symbols = "".join(rng.choice("suaoSUAOx") * rng.choice([1, 1, 2, 9, 25]) for _ in range(7))
    assert mend(symbols)[:2] == cheapest(tuple(symbols))


def test_very_long_run():
    cost, audit, roles = mend("u" * 100_001)
    assert cost == 100_002 and len(audit) == len(roles)


def expected(rows):
    """Counts, and the repaired turns by applying the audit, for the made-up chat of one id."""
    rows = sorted(((turn, role or " ", " " if text is None else text) for _, turn, role, text, *_ in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], np.uint64(xxh64_intdigest(r[2].encode(), 42)).astype(np.int64)))
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    symbols = tuple("x" if f in ("blank", "duplicate") else (r[0] if r[0] in "sua" else "o").upper() if f else r[0] if r[0] in "sua" else "o"
                    for f, (_, r, _) in zip(faults, rows, strict=True))
    cost, audit = cheapest(symbols)
    last, left, lines = "", iter(rows), []
    for letter in audit:
        _, role, text = (None, None, "") if letter == "I" else next(left)
        if letter != "D":
            role = role if letter == "K" else "assistant" if last == "u" else "user"
            lines.append(f"{role}:{text}")
            last = role[0]
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    pairs = [a[1][0] + b[1][0] for a, b in zip(rows, rows[1:])]
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def test_report(spark):
    """Deliberately damaged chats, made up for this test."""
    rng = random.Random(5)
    rows = []
    for conv in range(60):
        for i in range(rng.randint(1, 12)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", None, "tool"])
            row = (conv, rng.choice([i, i, i + 1, None]), role, rng.choice(["Yes.", "No!\n", "Why", None, "", "A.b", f"{i}?", f"{i}."]), 0, "x")
            rows += [row] * rng.choice([1, 1, 1, 2])
    ids = spark.createDataFrame([(i,) for i in range(61)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in report(spark.createDataFrame(rows, SCHEMA).repartition(6), ids).collect()}
    assert got.pop(60) == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert got == {conv: expected([r for r in rows if r[0] == conv]) for conv in range(60)}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert report(none, none).count() == 0
