"""Secrets in texts: known forms, and strings too random to be words, as column expressions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, group that holds the secret, and the fewest characters of that group. Order breaks ties of spans.
KNOWN = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
SPAN = "start:int,rank:int,end:int,kind:string,first_byte:int,last_byte:int,value:string"


@dataclass(frozen=True)
class RandomStrings:
    """Strings of one character class whose entropy reaches ``bits`` in some window of ``window`` characters."""

    kind: str
    characters: str
    window: int
    bits: float


RANDOM = (
    RandomStrings("random_hex", "[0-9A-Fa-f]", 20, 3.0),
    RandomStrings("random_text", "[A-Za-z0-9+/_-]", 20, 3.7),
)
#: Strings that only look random: UUIDs, runs of the alphabet or the digits, placeholders, keys printed in manuals.
ALLOWED = (
    r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{30}EXAMPLEKEY",
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(?i)abcdefgh|01234567|12345678|example|placeholder|xxxxxx",
)
#: Stands for each character of a known secret while other strings are looked for.
TAKEN = "\x01"
#: Groups of 8 or more characters, each with a letter among digits, that continue a known secret.
KEY_GROUPS = r"(?:[+/_-]?(?=[A-Za-z]*[0-9]+[A-Za-z]+[0-9])[0-9A-Za-z]{8,}(?![0-9A-Za-z]))+"
CONTINUED = rf"(?<={TAKEN}){KEY_GROUPS}|(?<![0-9A-Za-z]){KEY_GROUPS}[+/_-]?(?={TAKEN})"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, in as many passes as the length has binary digits."""

    def further(done: Column, step: Column) -> Column:
        return F.transform(done, lambda x, i: F.when(i >= step, combine(x, F.get(done, i - step))).otherwise(x))

    steps = F.array(*(F.lit(1 << i) for i in range(31)))
    return _with(values, lambda v: F.aggregate(F.filter(steps, lambda step: step < F.size(v)), v, further))


def _spans(text: Column, pattern: str, kind: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Every match of a pattern as a span of code points and of bytes, with the group's value.

    Matches and the texts between them alternate, so running lengths give the
    positions.
    """
    whole, value, between = (
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
        F.split(text, pattern, -1),
    )
    parts = F.arrays_zip(whole.alias("whole"), value.alias("value"), between.alias("between"))
    empty = F.from_json(F.lit("[]"), f"array<struct<{SPAN}>>")

    def placed(parts: Column) -> Column:
        ends = lambda size: _running(F.transform(parts, lambda p: size(p["between"]) + size(p["whole"])), Column.__add__)
        places = F.arrays_zip(parts.alias("part"), ends(F.length).alias("end"), ends(F.octet_length).alias("last_byte"))
        return F.transform(places, lambda p: F.struct(
            (p["end"] - F.length(p["part"]["whole"])).alias("start"), F.lit(rank).alias("rank"), p["end"].alias("end"), F.lit(kind).alias("kind"),
            (p["last_byte"] - F.octet_length(p["part"]["whole"])).alias("first_byte"), p["last_byte"].alias("last_byte"),
            p["part"]["value"].alias("value"),
        ))

    # The text after the last match has none of its own.
    spans = _with(F.filter(parts, lambda p: p["whole"].isNotNull()), placed)
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: F.length(s["value"]) >= least)).otherwise(empty)


def _replaced(text: Column, spans: Column, new: Callable[[Column, Column], Column]) -> Column:
    """The text with ``new(span, end)`` for every span, where ``end`` is the largest end, in bytes, of those before.

    Spans are sorted by start. What lies between them stays.
    """

    def pieces(data: Column, spans: Column) -> Column:
        ends = _running(F.transform(spans, lambda s: s["last_byte"]), F.greatest)
        # Each span with the largest end before it, and a last end for the text after all spans.
        before = F.concat(F.array(F.lit(0)), ends)
        gaps = F.transform(F.arrays_zip(spans.alias("span"), before.alias("end")), lambda p: F.concat(
            F.substring(data, p["end"] + 1, F.coalesce(p["span"]["first_byte"], F.octet_length(data)) - p["end"]).cast("string"),
            F.coalesce(new(p["span"], p["end"]), F.lit("")),
        ))
        return F.array_join(gaps, "")

    changed = _with(text.cast("binary"), lambda data: _with(spans, lambda found: pieces(data, found)))
    return F.when(F.size(spans) > 0, changed).otherwise(text)


def highest_entropy(value: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits, of ``window`` consecutive characters of a string.

    The entropy follows from the sum of n * log2(n) over the characters' counts
    n. Moving the window by one changes two counts by one each, so only those two
    terms change. Strings shorter than the window give null.
    """
    steps = [0.0] + [n * log2(n) - (n - 1) * log2(n - 1) if n > 1 else 0.0 for n in range(1, window + 1)]
    return _with(F.split(value, ""), lambda characters: _highest_entropy(characters, window, F.array(*map(F.lit, steps))))


def _highest_entropy(characters: Column, window: int, step: Column) -> Column:
    """``highest_entropy`` of a list of characters; ``step`` is what the n-th occurrence of one adds to the sum."""

    def change(start: Column, at: Column) -> Column:
        """What the character ``at`` adds to the sum of the window from ``start``, or leaves behind."""
        same = F.filter(F.slice(characters, start, F.lit(window)), lambda c: c == F.element_at(characters, at))
        return F.element_at(step, F.size(same) + 1)

    def moved(i: Column) -> Column:
        enters = F.when(i >= window, change(i - window + 1, i)).otherwise(
            F.element_at(step, F.size(F.filter(F.slice(characters, F.lit(1), i), lambda c: c == F.element_at(characters, i))) + 1)
        )
        return enters - F.when(i > window, change(i - window, i - window)).otherwise(0.0)

    def follow(state: Column, change: Column) -> Column:
        total, seen = state["total"] + change, state["seen"] + 1
        return F.struct(
            total.alias("total"), seen.alias("seen"),
            F.when(seen >= window, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
        )

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("seen"), F.lit(None).cast("double").alias("least"))
    changes = F.transform(F.sequence(F.lit(1), F.size(characters)), moved)
    return F.aggregate(changes, start, follow, lambda s: F.lit(log2(window)) - s["least"] / window)


def _plain(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(*(s[name] for name in ("start", "rank", "end", "kind", "first_byte", "last_byte"))))


def known_secrets(text: Column) -> Column:
    """Spans of assigned passwords and tokens, access keys and long hexadecimal numbers, by start then kind."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(
        _plain(_spans(text, pattern, kind, rank, group, least))
        for rank, (kind, pattern, group, least) in enumerate(KNOWN)
    )))


def _blanked(text: Column, spans: Column, blank: str) -> Column:
    """The text with every character of the spans, all ASCII, replaced by another."""
    return _replaced(text, spans, lambda s, end: F.repeat(F.lit(blank), s["last_byte"] - F.greatest(s["first_byte"], end)))


def random_strings(text: Column, known: Column) -> Column:
    """Spans of high-entropy strings in what known secrets and the allow-list leave of a text.

    A string counts with at least a window's length, a digit, a letter and
    enough entropy. Shorter groups of letters among digits count where they
    continue a known secret, as they belong to the same key.
    """
    text = F.coalesce(text, F.lit(""))
    longest = RANDOM[-1]
    may_hold = text.rlike(f"{longest.characters}{{{longest.window}}}") | (F.size(known) > 0)

    def found(rest: Column) -> Column:
        kinds = []
        for rank, form in enumerate(RANDOM, len(KNOWN)):
            runs = _spans(rest, f"(?<!{form.characters}){form.characters}{{{form.window},}}+", form.kind, rank)
            kinds.append(F.filter(runs, lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]") & (
                highest_entropy(s["value"], form.window) >= form.bits
            )))
        return _plain(F.concat(*kinds, _spans(rest, CONTINUED, longest.kind, rank)))

    allowed = lambda rest: _blanked(rest, _spans(rest, "|".join(ALLOWED), "allowed", 0), " ")
    spans = _with(_blanked(text, known, TAKEN), lambda rest: _with(allowed(rest), found))
    return F.array_distinct(F.array_sort(F.when(may_hold, spans).otherwise(F.slice(known, 1, 0))))


def with_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``known_secrets`` and ``secrets``, arrays of spans (start, rank, end, kind, first_byte, last_byte).

    Positions count code points, and bytes likewise, the end exclusive. Null and
    empty texts have no spans. The work grows with a text's length, not with its
    square. Rows and other columns stay as they are; columns that have the two
    names already are replaced.
    """
    known = docs.withColumn("known_secrets", known_secrets(F.col(text_col)))
    more = random_strings(F.col(text_col), F.col("known_secrets"))
    return known.withColumn("secrets", F.array_sort(F.concat("known_secrets", more)))


def masked(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span, overlapping ones together, replaced by ``mask``."""
    return _replaced(text, secrets, lambda s, end: F.when(s["first_byte"] >= end, F.lit(mask)))


def mask_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """The input's rows with every secret in their text masked.

    ``length_col``, if given, gets the new text's length where the text changed.
    """
    found = with_secrets(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    clean = found.select("row", (F.size("secrets") > 0).alias("changed"), masked(F.col("text"), F.col("secrets")).alias("clean"))
    new = {text_col: F.col("clean")}
    if length_col:
        length = F.length("clean").cast(docs.schema[length_col].dataType)
        new[length_col] = F.when(F.col("changed"), length).otherwise(F.col("row")[length_col])
    return clean.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
