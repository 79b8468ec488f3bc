"""Find credentials in text: known shapes, and strings that look random.

Known shapes are a value assigned to a telling name, cloud access key ids and long hexadecimal
strings. Beyond them, long unbroken strings are scanned with a sliding window. A count for each
character is carried along: one character enters, one leaves, and the Shannon entropy follows from
those two counts. Windows above the limit of the string's character class are reported. Known shapes
and the placeholders of an allow-list are cut out first, and what is left of the string is scanned.

Time grows in proportion to the text, also for a text that is one long string. Only texts that hold a
candidate pay for more than one regular-expression test per kind.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskbook.llm.columns import let, text_of

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
PIECE = 1000  # characters of a string that are scanned at a time
BLOCK = 256  # lengths that are summed at a time
# Character class of a candidate: bits per character from which a window counts as random.
CLASS_LIMITS = (
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", 3.0),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", 3.0),
    (r"^(?=.*[0-9])(?=.*[A-Za-z])", 3.6),
    (r"^(?=.*[a-z][A-Z])(?=.*[A-Z][a-z])", 4.0),
    (r"^([a-z]+|[A-Z]+)$", 3.65),  # long compound words stay below
)
ALLOWED = r"(?i)[a-z0-9+/]{0,33}examplekey|example|sample|dummy|placeholder|changeme|abcdef|012345|(.)\1{7}"


def find_secrets(docs: DataFrame, allowed: str = ALLOWED) -> DataFrame:
    """Per document, the spans of its secrets: doc_id and spans, an array of (start, kind, end).

    Positions count code points, the end is exclusive, and spans are sorted by start, then kind
    (an index into KINDS). Every input row gives one result row; null and empty texts have no
    spans. The allow-list applies to strings reported for their entropy alone, never to known
    shapes, and silences only the part that it matches. Random-looking strings inside a known
    shape are not reported again, but those beside it are.
    """
    text = F.col("text")
    known = F.concat(_matches(text, ASSIGN, 0, 1, 8), _matches(text, ACCESS, 1), _matches(text, HEX, 2))
    random = F.when(text.rlike(CANDIDATE), F.filter(_candidates(text, allowed), lambda s: s["end"] > s["start"])).otherwise(_none())
    return docs.select("doc_id", text_of().alias("text")).select("doc_id", F.array_sort(F.concat(known, random)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text, kind:start:end joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _span(start: Column, kind: int, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(kind).alias("kind"), end.cast("int").alias("end"))


def _none() -> Column:
    return F.slice(F.array(_span(F.lit(0), 0, F.lit(0))), 1, 0)


def _scan(numbers: Column, start: Column) -> Column:
    """The sums of a short array up to and including each number."""
    state = F.struct(start.alias("at"), F.slice(F.array(F.lit(0)), 1, 0).alias("all"))
    return F.aggregate(numbers, state, lambda a, n: F.struct(
        (a["at"] + n).alias("at"), F.array_append(a["all"], a["at"] + n).alias("all")), lambda a: a["all"])


def _running(numbers: Column) -> Column:
    """The same for an array of any length. Appending copies an array, so sums are taken in blocks."""
    def summed(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda x, n: x + n))
        before = F.concat(F.array(F.lit(0)), _scan(totals, F.lit(0)))
        return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), _scan))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int")),
                         lambda k: F.slice(numbers, k * BLOCK + 1, F.lit(BLOCK)))
    return F.when(F.size(numbers) > 0, let(blocks, summed)).otherwise(F.slice(F.array(F.lit(0)), 1, 0))


def _parts(text: Column, pattern: str) -> Column:
    """A text in parts, from left to right: (start, between, found), the text before a match and the match.

    The last part has an empty match. Splitting by the pattern gives the texts between the matches, and
    the lengths of both give the positions.
    """
    found = F.array_append(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.lit(""))
    parts = F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.struct(gap.alias("between"), m.alias("found")))
    return let(parts, lambda p: F.zip_with(p, _running(F.transform(p, lambda x: F.length(x["between"]) + F.length(x["found"]))), lambda x, end: F.struct(
        (end - F.length(x["between"]) - F.length(x["found"])).alias("start"), x["between"].alias("between"), x["found"].alias("found"))))


def _counts(found: Column, pattern: str, group: int, shortest: int) -> Column:
    """Whether a match is long enough in the group that matters."""
    return (found != "") & (F.length(F.regexp_extract(found, pattern, group)) >= shortest)


def _matches(text: Column, pattern: str, kind: int, group: int = 0, shortest: int = 0) -> Column:
    """Spans of the matches whose group has at least the given length."""
    def span(p: Column) -> Column:
        start = p["start"] + F.length(p["between"])
        return _span(start, kind, start + F.length(p["found"]))
    spans = F.transform(F.filter(_parts(text, pattern), lambda p: _counts(p["found"], pattern, group, shortest)), span)
    return F.when(text.rlike(pattern), spans).otherwise(_none())


def _blanked(text: Column, pattern: str, group: int = 0, shortest: int = 0) -> Column:
    """The text with spaces in place of the matches that _matches reports."""
    found = F.array_append(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.lit(""))
    pieces = F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.concat(
        gap, F.when(_counts(m, pattern, group, shortest), F.repeat(F.lit(" "), F.length(m))).otherwise(m)))
    return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)


def _candidates(text: Column, allowed: str) -> Column:
    """For every candidate string, the span of its random-looking windows; empty if there is none."""
    def strings(p: Column) -> Column:
        start = p["start"] + F.length(p["between"])
        whole = F.array(F.struct(start.alias("start"), p["found"].alias("found")))
        beside = F.transform(_parts(p["found"], allowed), lambda a: F.struct((start + a["start"]).alias("start"), a["between"].alias("found")))
        return F.filter(F.when(p["found"].rlike(allowed), beside).otherwise(whole), lambda m: F.length(m["found"]) >= WINDOW)

    def judged(m: Column) -> Column:
        limit = F.lit(None).cast("double")
        for shape, bits in reversed(CLASS_LIMITS):
            limit = F.when(m["found"].rlike(shape), F.lit(bits)).otherwise(limit)
        hot = let(limit, lambda bits: F.when(bits.isNotNull(), _hot_range(m["found"], bits)))
        return let(hot, lambda h: _span(m["start"] + F.coalesce(h["first"], F.lit(0)), 3, m["start"] + F.coalesce(h["last"], F.lit(0))))

    rest = let(_blanked(text, ASSIGN, 1, 8), lambda t: let(_blanked(t, ACCESS), lambda u: _blanked(u, HEX)))
    return let(rest, lambda r: F.transform(F.flatten(F.transform(_parts(r, CANDIDATE), strings)), judged))


def _hot_range(string: Column, bits: Column) -> Column:
    """First start and last end of the windows whose entropy reaches the limit.

    The string is scanned in pieces, each with the start of the next one, so that every window lies in one.
    """
    pieces = F.split(string, rf"(?<=\G.{{{PIECE}}})", -1)
    def scanned(p: Column, k: Column, following: Column) -> Column:
        chars = F.split(F.concat(p, F.substring(F.coalesce(following, F.lit("")), 1, WINDOW - 1)), "")
        return let(let(chars, lambda c: _hot_windows(c, bits)), lambda h: F.struct(
            (h["first"] + k * PIECE).alias("first"), (h["last"] + k * PIECE).alias("last")))

    hot = let(pieces, lambda every: F.transform(every, lambda p, k: scanned(p, k, F.get(every, k + 1))))
    return let(hot, lambda h: F.struct(F.array_min(h["first"]).alias("first"), F.array_max(h["last"]).alias("last")))


def _hot_windows(chars: Column, bits: Column) -> Column:
    """The same for an array of characters.

    With c counting each distinct character of a window of n, its entropy is log2(n) minus the sum
    of c*log2(c) over n. The counts are kept in a string with a letter for each character code, ``@`` for 0.
    """
    terms = F.array(*[F.lit(c * log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    none = F.lit(None).cast("int")

    def changed(counts: Column, total: Column, char: Column, by: int, then: Callable[[Column, Column], Column]) -> Column:
        code = F.ascii(char) + 1
        new = let(F.ascii(F.substring(counts, code, F.lit(1))) - ord("@"), lambda c: F.struct(
            F.overlay(counts, F.char(c + ord("@") + by), code, F.lit(1)).alias("counts"),
            (total + F.get(terms, c + by) - F.get(terms, c)).alias("sum")))
        return let(new, lambda n: then(n["counts"], n["sum"]))

    def step(a: Column, char: Column) -> Column:
        def state(counts: Column, total: Column) -> Column:
            hot = (a["at"] + 1 >= WINDOW) & (log2(WINDOW) - total / WINDOW >= bits)
            return F.struct((a["at"] + 1).alias("at"), counts.alias("counts"), total.alias("sum"),
                            F.when(hot, F.coalesce(a["first"], a["at"] + 1 - WINDOW)).otherwise(a["first"]).alias("first"),
                            F.when(hot, a["at"] + 1).otherwise(a["last"]).alias("last"))

        def enters(counts: Column, total: Column) -> Column:
            return changed(counts, total, char, 1, state)
        return F.when(a["at"] >= WINDOW, changed(a["counts"], a["sum"], F.get(chars, a["at"] - WINDOW), -1, enters)) \
            .otherwise(enters(a["counts"], a["sum"]))

    start = F.struct(F.lit(0).alias("at"), F.lit("@" * 128).alias("counts"), F.lit(0.0).alias("sum"), none.alias("first"), none.alias("last"))
    return F.aggregate(chars, start, step)
