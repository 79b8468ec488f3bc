"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by questions and answers in turn. Rows are
judged first: blank, repeated or cut off. What then matters of a row is one symbol, and equal symbols
in a row are handled as a run. The cost of passing a row, from each state of the dialogue to each other,
is a small matrix; in min-plus arithmetic its powers give the cost of a whole run, and the powers of two
are kept for all conversations. From the costs, the edits are read off from the first row to the last.

Only symbols of a conversation come together in one task, as many as its list of edits has letters.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskbook.llm.order import ordered

BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
# States: nothing yet, after the system turn, after a question, after an answer. What may follow, by initial.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
TURN = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))  # that an edit can put in each state
NEVER = 1 << 60
AT_END = (0, 2 * INSERT, INSERT, 0)  # missing turns are added


def judged(conversations: DataFrame) -> DataFrame:
    """The rows with a column ``row`` that gives their order, and the first fault of each: blank, duplicate, truncated or null.

    Rows are ordered by conv_id, turn (nulls first), role and a hash of the text. A null role or text is a space. A row is
    a duplicate if its role and text stand earlier in the conversation, and truncated if its last character
    that isn't blank is none of ``.!?``.
    """
    space = F.lit(" ")
    rows = conversations.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = ordered(rows.withColumn("_key", F.xxhash64("text")), "conv_id", "turn", "role", "_key")
    earliest = rows.groupBy("conv_id", "role", "_key").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("_first"))
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("_first").isNull(), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return rows.join(earliest, "row", "left").select("row", "conv_id", "turn", "role", "text", fault.alias("fault"))


def edits(rows: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation of judged rows: conv_id, counts of what is wrong, cost, audit and steps.

    The audit has a letter for each edit: Delete, Insert, Keep or Rerole. Of equally cheap ones it is the first in
    the alphabet. A step names the row it applies to (null for inserted turns) and the new role, if any.
    """
    initial = F.substring("role", 1, 1)
    symbol = F.struct("row", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("role"), F.coalesce(F.substring("fault", 1, 1), F.lit("-")).alias("fault"))
    turns = F.array_sort(F.collect_list(symbol))
    found = rows.groupBy("conv_id").agg(turns.alias("t"), (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    return found.select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
                        _mended()("t.row", F.array_join("t.role", ""), F.array_join("t.fault", "")).alias("m")).select("conv_id", "gaps", "m.*")


def repaired(rows: DataFrame, edited: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place, role and text. Inserted turns have an empty text."""
    steps = edited.select("conv_id", F.posexplode("steps").alias("place", "s")).select("conv_id", "place", "s.*").where("edit != 'D'")
    no_row = -1 - F.shiftrightunsigned(F.xxhash64("conv_id", "place"), 1)  # else all inserted turns meet in one task
    steps = steps.withColumn("row", F.coalesce("row", no_row))
    return steps.join(rows.select("row", F.col("role").alias("_role"), "text"), "row", "left").select(
        "conv_id", "place", F.coalesce("role", "_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """What was wrong with each conversation, the edits that repair it and a digest of the repaired turns.

    ``conv_ids`` names all conversations; those without rows count as empty. A digest covers a whole
    conversation, so its texts come together here.
    """
    rows = judged(conversations)
    edited = edits(rows)
    lines = F.array_sort(F.collect_list(F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))))
    digests = repaired(rows, edited).groupBy(F.col("conv_id").alias("_id")).agg(F.sha2(F.array_join(lines["line"], "\n"), 256).alias("_sha"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ids = conv_ids.select(F.col("conv_id").alias("_conv")).distinct()
    return ids.join(edited, F.col("_conv").eqNullSafe(F.col("conv_id")), "left") \
        .join(digests, F.col("_conv").eqNullSafe(F.col("_id")), "left").select(
        F.col("_conv").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("_sha", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def mend(symbols: str) -> tuple[int, str, list[str | None]]:
    """Cost, audit and the new role of each edit, for a conversation given by a symbol per row.

    Symbols are a role's initial, in upper case for a row that is cut off, or ``x`` for one that must go.
    """
    runs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
    after = [AT_END]  # costs from each state to the end, after each run
    for symbol, length in reversed(runs):
        after.append(_passed(symbol, length, after[-1]))
    cost, state, audit, roles = after.pop()[0], 0, [], []
    for symbol, length in runs:
        state = _unrolled(symbol, length, after.pop(), state, audit, roles)
    while AT_END[state]:
        role, state = TURN[state]
        audit.append("I")
        roles.append(role)
    return cost, "".join(audit), roles


def _options(symbol: str, state: int) -> list[tuple[str, int, int, str | None]]:
    """Edits of a row by letter: (letter, cost, next state, new role)."""
    found = [("D", DELETE, state, None)]
    if symbol != "x":
        more = CUT_OFF if symbol.isupper() else 0
        role, turned = TURN[state]
        if (kept := NEXT[state].get(symbol.lower())) is not None:
            found.append(("K", more, kept, None))
        found.append(("R", REROLE + more, turned, role))
    return found


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> tuple:
    """Least costs from state to state over 2**k equal rows, with turns inserted before any of them."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[i][m] + half[m][j] for m in range(4)) for j in range(4)) for i in range(4))
    costs = [[NEVER] * 4 for _ in range(4)]
    for state in range(4):
        at, spent = state, 0
        for _ in range(3):  # more inserted turns only come round again
            for _, cost, to, _ in _options(symbol, at):
                costs[state][to] = min(costs[state][to], spent + cost)
            at, spent = TURN[at][1], spent + INSERT
    return tuple(map(tuple, costs))


def _passed(symbol: str, length: int, after: tuple) -> tuple:
    """Costs to the end from before a run, given those from after it."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            power = _power(symbol, k)
            after = tuple(min(power[i][j] + after[j] for j in range(4)) for i in range(4))
    return after


def _unrolled(symbol: str, length: int, after: tuple, state: int, audit: list, roles: list) -> int:
    """Append the edits of a run and return the state after it. Long runs are halved, so few costs are held at a time."""
    if length > 1:
        rest = length // 2
        state = _unrolled(symbol, length - rest, _passed(symbol, rest, after), state, audit, roles)
        return _unrolled(symbol, rest, after, state, audit, roles)
    before = _passed(symbol, 1, after)
    while True:
        choices = [(letter, to, role) for letter, cost, to, role in _options(symbol, state) if cost + after[to] == before[state]]
        role, turned = TURN[state]
        if INSERT + before[turned] == before[state]:
            choices.append(("I", turned, role))
        letter, state, role = min(choices, key=lambda c: c[0])
        audit.append(letter)
        roles.append(role)
        if letter != "I":
            return state


def _mended():
    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                  "steps array<struct<edit: string, row: long, role: string>>")
    def mended(rows: pd.Series, initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
        out = []
        for ids, roles, wrong in zip(rows, initials, faults, strict=True):
            illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:]))
            symbols = "".join("x" if w in "bd" else r.upper() if w == "t" else r for w, r in zip(wrong, roles, strict=True))
            cost, audit, new = mend(symbols)
            left = iter(ids)
            steps = [(letter, None if letter == "I" else next(left), role) for letter, role in zip(audit, new, strict=True)]
            out.append((wrong.count("b"), wrong.count("d"), wrong.count("t"), illegal, cost, audit, steps))
        return pd.DataFrame(out, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "steps"])
    return mended
