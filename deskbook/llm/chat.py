"""Format conversations as training text, in windows of a limited number of tokens.

A conversation that exceeds the budget is cut between turns. Prefix sums over the token counts of its
turns tell how far each window reaches. Every window starts with the system turn and some of the turns
before it, and the loss mask leaves out whatever an earlier window has already taught: each answer is
a target once.

Only the token counts of a conversation come together in one task. Its texts are dealt out to windows.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskbook.llm.columns import text_of
from deskbook.llm.order import ordered

START, END = "<|im_start|>", "<|im_end|>\n"
MARKS = 3  # tokens of a turn's marks: start, end and the line break after it
TOKENIZER = "byte_bpe_multi_50k.tiktoken"
# How these ranks split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def escaped(text: Column) -> Column:
    """A text in which no mark can begin: every ``<|`` is followed by another bar."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def windows(conversations: DataFrame, budget: int = 2048, history: int = 512, tokenizer: str | None = None) -> DataFrame:
    """Windows of each conversation: conv_id, window, n_tokens, repeated, text and loss.

    ``repeated`` counts the turns at the start of the window that an earlier one holds already: the
    system turn and up to ``history`` tokens before the new turns. ``loss`` lists the targets as
    (start, end) in code points of the text: the texts of new assistant turns, with escapes.

    Turns are ordered by turn, nulls first, and then by role and a hash of the text; repeated rows are turns of their
    own. Null roles and texts are empty, and rows without conv_id form one conversation. A turn that
    exceeds the budget is kept whole in a window of its own, after the system turn. A system turn of
    more than half the budget stands in the first window only. ``tokenizer`` is a file of byte-pair ranks,
    by default the one for many languages in TOKENIZER_DIR.
    """
    if not 0 <= history <= budget // 4:
        raise ValueError("history may take up to a quarter of the budget")
    tokens = _token_counter(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    role = F.replace(escaped(text_of("role")), F.lit("\n"), F.lit("<|n"))
    turns = ordered(conversations.select("conv_id", "turn", role.alias("role"), escaped(text_of()).alias("text"))
                    .withColumn("_key", F.xxhash64("text")), "conv_id", "turn", "role", "_key")
    counts = F.array_sort(F.collect_list(F.struct("row", (tokens(F.concat_ws("\n", "role", "text")) + MARKS).alias("tokens"),
                                                  (F.col("role") == "system").alias("system"))))
    dealt = turns.groupBy("conv_id").agg(counts.alias("t")) \
        .select(F.explode(_deal(budget, history)("t.row", "t.tokens", F.col("t.system")[0])).alias("d")).select("d.*")

    head = F.length(F.lit(START)) + F.length("role") + 1
    turn = F.struct("row", "new", "tokens", F.concat(F.lit(START), "role", F.lit("\n"), "text", F.lit(END)).alias("text"),
                    F.when(F.col("new") & (F.col("role") == "assistant"), F.struct(
                        head.alias("start"), (head + F.length("text")).alias("end"))).alias("target"))
    return dealt.join(turns, "row").groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("t")).select(
        "conv_id", "window", F.aggregate("t.tokens", F.lit(0), lambda a, n: a + n).alias("n_tokens"),
        F.size(F.filter("t.new", lambda new: ~new)).alias("repeated"), F.array_join("t.text", "").alias("text"), _targets().alias("loss"))


def turns_of(text: Column, repeated: Column) -> Column:
    """The turns that a window adds, read from its text: an array of (role, text)."""
    pieces = F.split(text, START.replace("|", r"\|"), -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.struct(unescaped(F.replace(role, F.lit("<|n"), F.lit("\n"))).alias("role"), unescaped(body).alias("text"))
    return F.transform(F.slice(pieces, repeated + 2, F.size(pieces)), turn)


def targets_of(text: Column, loss: Column) -> Column:
    """The texts under the loss mask, without escapes."""
    return F.transform(loss, lambda s: unescaped(F.substring(text, s["start"] + 1, s["end"] - s["start"])))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the windows hold: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars.

    A digest covers a whole conversation, so its texts come together here.
    """
    turns = turns_of(F.col("text"), F.col("repeated"))
    parts = formatted.select("conv_id", F.length("text").alias("chars"), F.struct(
        "window", F.size(turns).alias("n"),
        F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join(targets_of(F.col("text"), F.col("loss")), "").alias("loss")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("p"), F.sum("part.n").alias("n_turns"),
                                         F.sum("chars").alias("formatted_chars"))
    loss = F.array_join("p.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("p.turns", ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")


def spans(tokens: np.ndarray, system: bool, budget: int, history: int) -> list[tuple[int, int, int, int]]:
    """Windows as (kept, before, first, end): system turns kept, and history from ``before`` up to the new turns."""
    sums = np.r_[0, np.cumsum(tokens)]
    kept = int(system and tokens[0] <= budget // 2)
    first, found = kept, []
    while first < len(tokens) or not found:
        before = max(kept, int(np.searchsorted(sums, sums[first] - history)))
        end = int(np.searchsorted(sums, sums[before] + budget - sums[kept], "right")) - 1
        if end <= first:  # the next turn needs the room of the history, or more
            before = first
            end = max(first + 1, int(np.searchsorted(sums, sums[first] + budget - sums[kept], "right")) - 1)
        end = min(end, len(tokens))
        found.append((kept, before, first, end))
        first = end
    return found


def _deal(budget: int, history: int):
    """Which turns go to which windows, and whether they are new there."""
    @F.pandas_udf("array<struct<row: long, tokens: int, window: int, new: boolean>>")
    def deal(rows: pd.Series, tokens: pd.Series, system: pd.Series) -> pd.Series:
        def dealt(rows: np.ndarray, tokens: np.ndarray, system: bool) -> list[tuple]:
            out = []
            for k, (kept, before, first, end) in enumerate(spans(tokens, system, budget, history)):
                out += [(rows[i], tokens[i], k, k == 0) for i in range(kept)]
                out += [(rows[i], tokens[i], k, i >= first) for i in range(before, end)]
            return out
        return pd.Series([dealt(*x) for x in zip(rows, tokens, system, strict=True)], dtype=object)
    return deal


def _targets() -> Column:
    """Targets of a window's turns, moved to where each turn stands in the text."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("found"))

    def step(a: Column, t: Column) -> Column:
        moved = F.struct((a["at"] + t["target"]["start"]).alias("start"), (a["at"] + t["target"]["end"]).alias("end"))
        return F.struct((a["at"] + F.length(t["text"])).alias("at"),
                        F.when(t["target"].isNull(), a["found"]).otherwise(F.array_append(a["found"], moved)).alias("found"))
    return F.aggregate("t", state, step, lambda a: a["found"])


def _token_counter(path: str):
    ranks = Path(path).read_bytes()

    @F.pandas_udf("int")
    def count(texts: pd.Series) -> pd.Series:
        encode = _encoding(ranks).encode_ordinary
        return texts.map(lambda t: len(encode(t))).astype("int32")
    return count


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
