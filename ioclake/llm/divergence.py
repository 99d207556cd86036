"""How far the sources of a language differ in their words.

Each source's term counts form a segment tree over term ids. Equal subtrees are
one node, in whichever tree and place they occur, so two trees are compared by
walking them together and pricing every pair of nodes once, however often it
comes up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ioclake.llm.tables import written

#: Shares are whole numbers of this part of one, and every term counts as seen this often already.
UNIT, PRIOR = 1_000_000_000, 5
#: Counts above zero that one block of trees holds, about.
BLOCK_COUNTS = 200_000
#: Trees that one task compares with all others, at most.
TREES_PER_TASK = 64
#: A to Z in lower case; every other ASCII character that is no letter as a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: each group's occurrences of a term, and the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
            for lang, source, text in zip(*batch.columns):
                terms = text.as_py().translate(LETTERS).split()
                uses, holders = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                uses.update(terms)
                holders.update(set(terms))
            for (lang, source), (uses, holders) in groups.items():
                columns = [repeat(lang, len(uses)), repeat(source, len(uses)), uses, uses.values(), map(holders.__getitem__, uses)]
                kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "term", "n", "docs"])

    found = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(count, "lang string, source string, term binary, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


class CountTrees:
    """Segment trees over the columns of ``counts``, one per row, that share equal subtrees.

    The columns are filled up to a power of two with places that hold no term.
    """

    def __init__(self, counts: np.ndarray):
        rows, self.terms = counts.shape
        self.values, leaves = np.unique(counts, return_inverse=True)
        self.leaves = leaves.reshape(counts.shape)
        self.empty = len(self.values)
        width = 1 << max(self.terms - 1, 0).bit_length()
        nodes = np.pad(self.leaves, ((0, 0), (0, width - self.terms)), constant_values=self.empty)
        self.children: list[tuple[np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            base = int(nodes.max()) + 1
            unique, nodes = np.unique(nodes[:, ::2] * base + nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(rows, -1)
            self.children.append(np.divmod(unique, base))
        self.roots = nodes[:, 0]

    def leaf_pairs(self, one: int, other: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of leaves at equal places of two trees, and at how many places each occurs."""
        a, b, times = self.roots[[one]], self.roots[[other]], np.ones(1, np.int64)
        for left, right in reversed(self.children):
            a, b, times = np.append(left[a], right[a]), np.append(left[b], right[b]), np.append(times, times)
            pairs = a * (int(b.max()) + 1) + b
            _, first, same = np.unique(pairs, return_index=True, return_inverse=True)
            total = np.zeros(len(first), np.int64)
            np.add.at(total, same, times)
            a, b, times = a[first], b[first], total
        filled = a != self.empty
        return a[filled], b[filled], times[filled]


def shares(values: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``1 + floor(UNIT * (count + PRIOR) / (total + PRIOR * terms))`` of every count, in whole numbers of any size."""
    return np.array([1 + UNIT * (int(v) + PRIOR) // (total + PRIOR * terms) for v in values], np.int64)


def compare_block(rows: pa.Table, top: int, slices: int) -> pa.Table:
    """Prices of one block's terms between the groups of a language, and the ``top`` most overused terms of each.

    Rows without a term name the groups, with their total ``n`` and the number
    of ``terms`` in the language; all others are counts. Only every ``slices``-th
    group is compared with those after it, from the one that the rows' ``slice`` names.
    """
    lang, first = rows["lang"][0].as_py(), rows["slice"][0].as_py()
    groups = rows.filter(rows["term"].is_null()).sort_by("source")
    counts = rows.filter(rows["term"].is_valid())
    sources, totals, n_terms = groups["source"].to_pylist(), groups["n"].to_pylist(), groups["terms"][0].as_py()
    terms, columns = np.unique(np.array(counts["term"].to_pylist(), object), return_inverse=True)
    place = {source: i for i, source in enumerate(sources)}
    table = np.zeros((len(sources) + 1, len(terms)), np.int64)
    table[[place[s] for s in counts["source"].to_pylist()], columns] = counts["n"].to_numpy()
    table[-1] = table.sum(axis=0)  # the whole language

    trees = CountTrees(table)
    share = [shares(trees.values, total, n_terms) for total in (*totals, sum(totals))]
    found = []
    mine = range(first, len(sources), slices)
    for i, j in ((i, j) for i in mine for j in range(i + 1, len(sources))):
        a, b, times = trees.leaf_pairs(i, j)
        price = int(np.abs(share[i][a] - share[j][b]) @ times)
        found += [(lang, sources[i], "pair", sources[j].encode(), price), (lang, sources[j], "pair", sources[i].encode(), price)]
    for i in mine:
        a, b, _ = trees.leaf_pairs(i, len(sources))
        gain = np.where(trees.values[a] > 0, share[i][a] - share[-1][b], 0)
        pairs, base = a * len(trees.values) + b, len(trees.values)
        order = np.argsort(pairs)
        gains = gain[order][np.searchsorted(pairs[order], trees.leaves[i] * base + trees.leaves[-1])]
        best = np.argsort(-gains, kind="stable")[:top]
        found += [(lang, sources[i], "term", terms[t], int(gains[t])) for t in best if gains[t] > 0]
    kinds = {"lang": pa.string(), "source": pa.string(), "part": pa.string(), "item": pa.binary(), "value": pa.int64()}
    return pa.table([pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 5, kinds.values())], names=list(kinds))


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms each source overuses.

    ``docs`` has ``text, lang, source``; nulls count as ''. Terms are runs of
    letters and non-ASCII characters, A to Z in lower case. Those in at least
    ``least_docs`` documents of a language count, and a term's share of a group
    is that of ``shares``. Returns ``lang, source, part, item, value, rank``:

    * part ``pair``: each other source of the language, with the sum of the
      shares' differences over all its terms;
    * part ``term``: the ``top`` terms of the source whose share is above that
      in the whole language, with the difference.

    Ranks count from 1 by falling value, then by item. Repeated rows count as
    often as they occur, other columns are not read, and an empty table gives no
    rows. A language without such terms has distances of 0.
    """
    known = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    holders = F.sum("docs").over(Window.partitionBy("lang", "term"))
    counts = written(count_terms(known).withColumn("holders", holders).where(F.col("holders") >= least_docs).select("lang", "source", "term", "n"), "term-counts")

    blocks = 1 + counts.count() // BLOCK_COUNTS
    placed = counts.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    sizes = placed.groupBy("lang", "block").agg(F.countDistinct("term").alias("terms"))
    all_terms = sizes.groupBy("lang").agg(F.sum("terms").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = written(known.select("lang", "source").distinct(), "sources")
    groups = sources.join(totals, ["lang", "source"], "left").join(all_terms, "lang").na.fill(0, ["n"])
    rows = placed.withColumn("terms", F.lit(None).cast("long")).unionByName(
        groups.join(sizes.select("lang", "block"), "lang").withColumn("term", F.lit(None).cast("binary"))
    )
    most = sources.groupBy("lang").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    slices = max(-(-most // TREES_PER_TASK), 1)
    sliced = rows.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    prices = sliced.groupBy("lang", "block", "slice").applyInArrow(
        lambda table: compare_block(table, top, slices), "lang string, source string, part string, item binary, value long"
    )
    # Distances add up over the blocks, also where a language has none.
    other = sources.select("lang", F.col("source").cast("binary").alias("item"))
    none = sources.join(other, "lang").where(F.col("source").cast("binary") != F.col("item")).select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    summed = none.unionByName(prices).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (
        summed.select("lang", "source", "part", F.col("item").cast("string").alias("item"), "value", rank.alias("rank"))
        .where((F.col("part") == "pair") | (F.col("rank") <= top))
    )
