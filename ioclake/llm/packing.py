"""Packing tokenised documents into training sequences of several lengths without padding."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ioclake.llm.byte_tokens import fast_encoder

Piece = tuple[int, int, int]  # document, first token, tokens


def tier_of(length: int, smallest: int) -> int:
    """The shortest context length, a power of two, that holds ``length`` tokens."""
    return max(smallest, 1 << (length - 1).bit_length())


def pack(lengths: list[int], longest: int = 2048, smallest: int = 64) -> list[list[Piece]]:
    """Arrange documents of the given lengths into windows that are full powers of two.

    Documents over ``longest`` tokens give full windows first. What is left of
    each document goes to the shortest tier that holds it. From the longest tier
    down, a document opens a window and the gap behind it takes the longest
    shorter documents that fit; when none fits, the shortest one is cut. The last
    window, for which nothing is left, is cut into powers of two.
    """
    windows = [[(i, start, longest)] for i, n in enumerate(lengths) for start in range(0, n - longest + 1, longest)]
    waiting = sorted((n % longest, i, n - n % longest) for i, n in enumerate(lengths) if n % longest)
    while waiting:
        length, i, start = waiting.pop()
        window, gap = [(i, start, length)], tier_of(length, smallest) - length
        while gap and waiting:
            fits = bisect_right(waiting, (gap + 1,)) - 1
            length, i, start = waiting.pop(max(fits, 0))
            if length > gap:
                insort(waiting, (length - gap, i, start + gap))
                length = gap
            window.append((i, start, length))
            gap -= length
        windows += [window] if not gap else _cut_in_powers(window)
    return windows


def _cut_in_powers(window: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces of an unfilled window, dealt into windows of powers of two."""
    left = sum(n for _, _, n in window)
    pieces = window[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        full = []
        while room:
            i, start, n = pieces.pop()
            if n > room:
                pieces.append((i, start + room, n - room))
                n = room
            full.append((i, start, n))
            room -= n
        yield full


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = 1, longest: int = 2048, step_tokens: int = 32_768) -> DataFrame:
    """Tokenise whole documents, end each with ``end_id``, and pack them.

    Returns a row per piece: the id, ``start`` (the document's tokens before
    it), ``length``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``step_group``. Every sequence is a full power of two. Step groups hold about
    ``step_tokens`` tokens each and the same mix of lengths. A null text counts
    as empty and gives its end token; repeated rows are separate documents; an
    empty table gives no rows. Documents are packed where they are read, one
    batch of them at a time, so nothing is shuffled and sequence ids repeat when
    a lost task runs again.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"`{id_col}` {id_type}, start long, length long, tokens binary, doc_tokens long, "
        "sequence_id long, offset long, step_group long"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = fast_encoder(ranks), end_id.to_bytes(4, "little")
        next_sequence = next_group = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, texts, part = batch.columns
            base = part[0].as_py() << 33
            tokens = [encoder.of_text(t.as_py() or "") + end for t in texts]
            windows = sorted(pack([len(t) // 4 for t in tokens], longest), key=lambda w: -sum(n for _, _, n in w))
            groups = -(-sum(map(len, tokens)) // (4 * step_tokens))
            rows = [
                (i, start, n, len(tokens[i]) // 4, base + next_sequence + k, base + next_group + k % groups)
                for k, window in enumerate(windows) for i, start, n in window
            ]
            offsets = [at for window in windows for at in _starts(window)]
            next_sequence, next_group = next_sequence + len(windows), next_group + groups
            for first in range(0, len(rows), 20_000):
                some = rows[first : first + 20_000]
                which, start, length, total, sequence, group = zip(*some)
                pieces = pa.array((tokens[i][4 * s : 4 * (s + n)] for i, s, n, *_ in some), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(which)), pa.array(start), pa.array(length), pieces, pa.array(total),
                     pa.array(sequence), pa.array(offsets[first : first + 20_000]), pa.array(group)],
                    names=[id_col, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset", "step_group"],
                )

    numbered = docs.select(id_col, text_col, F.spark_partition_id().cast("long").alias("_part"))
    return numbered.mapInArrow(run, schema)


def _starts(window: list[Piece]) -> Iterator[int]:
    at = 0
    for _, _, n in window:
        yield at
        at += n
