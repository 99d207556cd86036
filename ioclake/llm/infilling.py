"""Texts rearranged so that a model learns to fill in their middle.

Where a text is cut is given in characters, so they have to be found among its
bytes. A rolling hash cuts texts into chunks by their content; texts that share
a passage share its chunks. What a chunk adds, its number of characters and the
bytes at its ends, is kept by its content, and a text's cuts are found by adding
up its chunks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = (b"<P>", b"<S>", b"<M>")
#: A chunk ends where the hash of the 16 bytes before it has 10 leading zeros, every 1024 bytes or so.
WINDOW, ZEROS = 16, 10
#: Bytes hashed at once, and so the longest chunk.
SPAN = 1 << 20
#: Chunks of up to so many bytes are kept, and so many of them.
SHARED_BYTES, SHARED = 8_192, 16_384
HASHES = (np.arange(1, 257, dtype=np.uint64) ** 3 * 2_654_435_761 >> 7).astype(np.uint32)
#: Bytes that don't start a character.
LATER_BYTES = bytes(range(0x80, 0xC0))


class Chunk(NamedTuple):
    """What a chunk adds to a text: characters, whether it holds a mark, and the bytes where a mark could straddle its ends."""

    chars: int
    marked: bool
    head: bytes
    tail: bytes


def chunk_ends(data: bytes) -> Iterator[int]:
    """Where the chunks of a text end; which follows from the ``WINDOW`` bytes before each end alone, up to every ``SPAN`` bytes."""
    for start in range(0, len(data), SPAN):
        rolling = HASHES[np.frombuffer(data, np.uint8, min(SPAN, len(data) - start), start)]
        for step in (1, 2, 4, 8):  # each step doubles the bytes that a hash covers
            rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
        ends = np.flatnonzero(rolling[WINDOW:] >> np.uint32(32 - ZEROS) == 0) + WINDOW + 1
        apart = (np.diff(ends, prepend=0) > 1) & (ends < len(rolling) - 1)  # so a mark can't span three chunks
        yield from (start + ends[apart]).tolist()
        yield start + len(rolling)


def summary(data: bytes) -> Chunk:
    return Chunk(len(data.translate(None, LATER_BYTES)), any(m in data for m in MARKS), data[:2], data[-2:])


class ChunkedTexts:
    """Finds characters in texts, with what is known of chunks seen before."""

    def __init__(self):
        self.known: dict[bytes, Chunk] = {}

    def chunk(self, data: bytes) -> Chunk:
        found = self.known.get(data)  # equal hashes are not enough: the bytes are compared
        if found is None:
            found = summary(data)
            if len(data) <= SHARED_BYTES:
                if len(self.known) >= SHARED:
                    self.known.clear()
                self.known[data] = found
        return found

    def cut(self, data: bytes, first: int, second: int) -> tuple[int, bool, int, int, int, int]:
        """Characters, whether a mark occurs, and both cuts in characters and in bytes.

        The cuts are the remainders of the numbers by one more than the characters, the smaller first.
        """
        ends = [0, *chunk_ends(data)]
        chunks = [self.chunk(data[a:b]) for a, b in zip(ends, ends[1:])]
        seams = (a.tail + b.head for a, b in zip(chunks, chunks[1:]))
        marked = any(c.marked for c in chunks) or any(m in seam for seam in seams for m in MARKS)
        before = [0, *accumulate(c.chars for c in chunks)]
        low, high = sorted((first % (before[-1] + 1), second % (before[-1] + 1)))

        def offset(place: int) -> int:
            if place == before[-1]:
                return len(data)
            at = bisect_right(before, place) - 1
            starts = np.flatnonzero(np.frombuffer(data, np.int8, ends[at + 1] - ends[at], ends[at]) >= -64)
            return ends[at] + int(starts[place - before[at]])

        return before[-1], marked, low, high, offset(low), offset(high)


CUTS = {"n": pa.int64(), "marked": pa.bool_(), "low": pa.int64(), "high": pa.int64(), "low_byte": pa.int32(), "high_byte": pa.int32()}


def cuts(text: Column, first: Column, second: Column) -> Column:
    """What ``ChunkedTexts.cut`` finds for every text."""

    @F.arrow_udf("struct<n:bigint,marked:boolean,low:bigint,high:bigint,low_byte:int,high_byte:int>")
    def compute(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        texts = ChunkedTexts()
        for columns in batches:
            found = [texts.cut(t.as_py(), a.as_py(), b.as_py()) for t, a, b in zip(*columns)]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 6, CUTS.values())], names=list(CUTS))

    return compute(text, first, second)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", epoch: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``id_col, n, form, prefix_chars, middle_chars, output`` for every row.

    A text of ``n`` characters is cut in two places into prefix, middle and
    suffix. Form ``psm`` is ``<P>prefix<S>suffix<M>middle``, form ``spm`` is
    ``<S>suffix<P>prefix<M>middle``, and ``plain`` leaves the text as it is, as it
    does texts that are empty or hold a mark. Id and ``epoch`` decide cuts and
    form, so another epoch gives others. A null text is empty; rows with a null
    id are cut alike. Repeated rows stay, other columns are not read, and an
    empty table gives no rows. Texts of any length are read whole.
    """
    digits = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    number = lambda i: F.conv(F.substring("digits", 8 * i + 1, 8), 16, 10).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"), digits.alias("digits"))
    cut = rows.select("*", cuts(F.col("data"), number(0), number(1)).alias("cut")).select("id", "data", "digits", "cut.*")
    plain = (F.col("n") == 0) | F.col("marked") | (number(2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(number(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    part = lambda start, end: F.substring("data", start + 1, end - start)
    low, high = F.col("low_byte"), F.col("high_byte")
    prefix, middle, suffix = part(F.lit(0), low), part(low, high), part(high, F.octet_length("data"))
    p, s, m = (F.lit(mark.decode()).cast("binary") for mark in MARKS)
    output = (
        F.when(F.col("form") == "plain", F.col("data"))
        .when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
        .otherwise(F.concat(s, suffix, p, prefix, m, middle))
    )
    cut_up = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        F.col("id").alias(id_col), "n", "form", F.when(cut_up, F.col("low")).alias("prefix_chars"),
        F.when(cut_up, F.col("high") - F.col("low")).alias("middle_chars"), output.cast("string").alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output of."""
    parts = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
        .otherwise(F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
    )
