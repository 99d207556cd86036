"""Near-duplicate documents by SimHash fingerprints.

A fingerprint maps to a point on a grid: its number of set bits in each 4-bit
segment. Two fingerprints that differ in d bits lie at most d apart on the grid
(Manhattan distance), so a range join of grid points finds every candidate and
a comparison of all 64 bits decides.

All joined tables grow with the documents, so every join asks for a merge: a
broadcast would build the table in the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from ioclake.functions.components import connected_components
from ioclake.llm.tables import written

SEGMENT_BITS = 4
SHIFTS = range(0, 64, SEGMENT_BITS)
#: Cells with more fingerprints than this are joined by shared one-bit neighbours, not in pairs.
CROWDED = 8


def fingerprint_text(text: str | None, shingle_words: int, seed: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    hashes = b"".join(map(xxh64_digest, map(b" ".join, zip(*parts)), repeat(seed)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Fingerprint column: bit set where over half of the shingles' hashes have it set.

    Letters A-Z are lower-cased, words are split at ASCII white space, repeated
    shingles count each time. A text with fewer words than a shingle is one
    shingle; a null or wordless text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((fingerprint_text(t.as_py(), shingle_words, seed) for t in texts), pa.int64())

    return compute(text)


def _grid_cell(bits: Column) -> Column:
    """Set bits per segment, packed into one long."""
    counts = (
        F.shiftleft(F.bit_count(F.shiftrightunsigned(bits, s).bitwiseAND(F.lit(15))).cast("long"), s)
        for s in SHIFTS
    )
    return reduce(Column.bitwiseOR, counts)


def _grid_neighbours(cell: Column) -> Column:
    """The cell and every cell one step away in one segment."""
    steps = [cell]
    for s in SHIFTS:
        count = F.shiftrightunsigned(cell, s).bitwiseAND(F.lit(15))
        steps += [F.when(count > 0, cell - F.lit(1 << s)), F.when(count < SEGMENT_BITS, cell + F.lit(1 << s))]
    return F.array_compact(F.array(*steps))


def _one_bit_neighbours(bits: Column) -> Column:
    flips = [1 << i for i in range(63)] + [-(1 << 63)]
    return F.array(bits, *(bits.bitwiseXOR(F.lit(x).cast("long")) for x in flips))


def near_links(prints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) that differ in 1 or 2 bits.

    Two grid points at distance 2 or less always share a cell when each is
    entered in its own cell and those one step away. Fingerprints in a cell are
    compared in pairs; in a crowded cell each is instead entered under its 64
    one-bit changes, and those that meet there (65 at most) differ in 2 bits or
    fewer and are linked in a chain. Links then connect what all pairs would.
    """
    spread = prints.select("fingerprint").repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cells = spread.select("fingerprint", F.explode(_grid_neighbours(_grid_cell(F.col("fingerprint")))).alias("cell"))
    shared = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = written(cells.join(shared.hint("merge"), "cell"), "fingerprint-cells")

    few = members.where(F.col("size") <= CROWDED).select("cell", "fingerprint")
    other = few.withColumnRenamed("fingerprint", "other")
    pairs = few.join(other.hint("merge"), "cell").where(
        (F.col("fingerprint") < F.col("other"))
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= 2)
    ).select("fingerprint", "other")

    crowded = members.where(F.col("size") > CROWDED).select("fingerprint").distinct()
    meeting = (
        crowded.select("fingerprint", F.explode(_one_bit_neighbours(F.col("fingerprint"))).alias("between"))
        .groupBy("between").agg(F.collect_set("fingerprint").alias("met"))
        .where(F.size("met") > 1)
        .select(F.array_min("met").alias("fingerprint"), F.explode("met").alias("other"))
        .where("fingerprint != other")
    )
    return pairs.unionByName(meeting).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    carry: dict[str, Column] | None = None) -> DataFrame:
    """Group documents whose fingerprints link, directly or over others, at 2 or fewer differing bits.

    Returns one row per input row: the id, ``fingerprint`` (long), ``group``
    (one fingerprint that names the group) and ``component_id`` (smallest id in
    the group, null if all its ids are null), and the ``carry`` columns. Rows
    without words have fingerprint 0 and link like any other. Repeated rows stay
    repeated; other columns of the input are not read; an empty table gives no rows.
    """
    carry = carry or {}
    prints = written(
        docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"),
                    *(c.alias(name) for name, c in carry.items())),
        "fingerprints",
    )
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(near_links(distinct)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(roots.hint("merge"), "fingerprint", "left").withColumn("group", F.coalesce("root", "fingerprint"))
    smallest = labelled.groupBy("group").agg(F.min("first_id").alias("component_id"))
    groups = labelled.select("fingerprint", "group").join(smallest.hint("merge"), "group")
    return prints.join(groups.hint("merge"), "fingerprint").select(id_col, "fingerprint", "group", "component_id", *carry)


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3) -> DataFrame:
    """The input's rows without near duplicates: one row of each group stays.

    It is the row with the smallest id (null ids last), of several the one with
    the smallest text hash; of identical rows one stays.
    """
    text_hash = F.xxhash64(F.col(text_col))
    grouped = near_duplicates(docs, id_col, text_col, shingle_words, {"text_hash": text_hash})
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    kept = grouped.groupBy("group").agg(F.min(order).alias("kept")).select("kept.kept_id", "kept.kept_hash")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_hash.alias("text_hash"))
    match = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    return rows.join(kept.hint("merge"), match, "left_semi").dropDuplicates(["id", "text_hash"]).select("row.*")
