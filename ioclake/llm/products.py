"""Exact search for the vectors with the largest inner products.

Vectors are taken in buckets of similar length. A query's k-th best product so
far, divided by its length and a bucket's, is the cosine that the bucket has to
reach: over 1, no vector in it can; near 1, a few coordinates rule most out;
else only the shorter vectors are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ioclake.llm.tables import written
from ioclake.session import work_dir

BUCKET_ROWS = 1024
#: From this local cosine threshold on, a bucket is pruned by its first coordinates.
COORDINATE_COSINE = 0.8
FOCUS = 16


def _matrix(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Scaled whole-number vectors, padded with zeros, and which rows take part."""
    lists = vectors.to_pylist()
    width = max((len(v) for v in lists if v is not None), default=0)
    if vectors.null_count or vectors.flatten().null_count or any(len(v) != width for v in lists):
        taken = np.array([v is not None and None not in v for v in lists], bool)
        rows = np.zeros((len(lists), width))
        for i in np.flatnonzero(taken):
            rows[i, : len(lists[i])] = lists[i]
    else:
        rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), width)
        taken = np.ones(len(lists), bool)
    taken &= np.isfinite(rows).all(1)
    return np.floor(scale * np.where(taken[:, None], rows, 0)), taken


class BestProducts:
    """The k best products of each query so far: larger products first, then smaller ids."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.length = np.linalg.norm(queries, axis=1)
        self.bound = np.full(len(ids), -np.inf)
        self.best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))  # query, product, vector id

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        length = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-length, kind="stable")
        for first in range(0, len(order), BUCKET_ROWS):
            rows = order[first : first + BUCKET_ROWS]
            self._bucket(ids[rows], vectors[rows], length[rows])

    def _bucket(self, ids: np.ndarray, vectors: np.ndarray, length: np.ndarray) -> None:
        reach = self.length * length[0]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(reach > 0, self.bound / reach, np.where(self.bound > 0, np.inf, -np.inf))
        alive = np.flatnonzero(cosine <= 1 + 1e-9)
        by_coordinate = cosine[alive] >= COORDINATE_COSINE
        found = [self._by_coordinates(alive[by_coordinate], ids, vectors), self._by_length(alive[~by_coordinate], ids, vectors, length)]
        query, product, vector = (np.concatenate(parts) for parts in zip(self.best, *found))
        order = np.lexsort((vector, -product, query))
        query, product, vector = query[order], product[order], vector[order]
        starts = np.searchsorted(query, np.arange(len(self.ids)))
        rank = np.arange(len(query)) - starts[query]
        last = rank == self.k - 1
        self.bound[query[last]] = product[last]
        self.best = tuple(x[rank < self.k] for x in (query, product, vector))

    def _by_coordinates(self, some: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> tuple:
        """Pairs whose first coordinates, with the most that the others can add, reach the bound."""
        queries = self.queries[some]
        rest = np.outer(np.linalg.norm(queries[:, FOCUS:], axis=1), np.linalg.norm(vectors[:, FOCUS:], axis=1))
        at_most = queries[:, :FOCUS] @ vectors[:, :FOCUS].T + rest
        q, v = np.nonzero(at_most >= self.bound[some, None] - 1e-6)
        return self._verified(some[q], np.einsum("ij,ij->i", queries[q], vectors[v]), ids[v])

    def _by_length(self, some: np.ndarray, ids: np.ndarray, vectors: np.ndarray, length: np.ndarray) -> tuple:
        """Products with the vectors long enough for any of the queries, at least each one's k best."""
        if not len(some):
            return self._verified(some, np.zeros(0), some)
        with np.errstate(divide="ignore", invalid="ignore"):
            least = np.where(self.length[some] > 0, self.bound[some] / self.length[some], -np.inf).min()
        long_enough = int((length >= least - 1e-6).sum())
        product = self.queries[some] @ vectors[:long_enough].T
        own = np.flatnonzero(np.isin(self.ids[some], ids[:long_enough]))
        product[own] = np.where(self.ids[some[own], None] == ids[:long_enough], -np.inf, product[own])
        bound = self.bound[some]
        if long_enough > self.k:
            bound = np.maximum(bound, np.partition(product, -self.k, axis=1)[:, -self.k])
        q, v = np.nonzero(product >= bound[:, None])
        return self._verified(some[q], product[q, v], ids[v])

    def _verified(self, query: np.ndarray, product: np.ndarray, vector: np.ndarray) -> tuple:
        keep = (product >= self.bound[query]) & (self.ids[query] != vector)
        return query[keep], product[keep], vector[keep].astype(np.int64)


def top_products(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                 scale: float = 64.0, block_rows: int = 16_384) -> DataFrame:
    """For each query its ``k`` vectors of largest inner product, all other rows being candidates.

    Components count as floor(scale * x). Returns ``query_id, rank, vec_id,
    score``; equal scores go by smaller id. Rows with a null id, a null vector or
    a null or non-finite component take no part; missing components of shorter
    vectors count as 0; rows with the query's id are never its results; a query
    id given more than once counts once, with its smallest vector. Queries go to
    the executors in blocks of about ``block_rows``, each against all rows.
    """
    spark = vectors.sparkSession
    named = queries.where(F.col(id_col).isNotNull())
    blocks = -(-named.count() // block_rows) or 1
    # Written by block, so that each block later reads its own queries alone.
    wanted = written(
        named.groupBy(id_col).agg(F.min(vector_col).alias(vector_col))
        .withColumn("_block", F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")),
        "queries", "_block",
    )
    candidates = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), vector_col)
    found = work_dir(spark, "products")
    for block in range(blocks):
        rows = wanted.where(F.col("_block") == block).select(id_col, vector_col).orderBy(id_col).toArrow()
        query_vectors, taken = _matrix(rows.column(vector_col).combine_chunks(), scale)
        query_ids = rows.column(id_col).to_numpy().astype(np.int64)[taken]
        _search(candidates, query_ids, query_vectors[taken], k, scale).write.mode("append").parquet(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        spark.read.schema("query_id long, vec_id long, score long").parquet(found)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search(candidates: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int, scale: float) -> DataFrame:
    """The k best of each query within every partition of the candidates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestProducts(query_ids, queries, k)
        for batch in batches:
            vectors, taken = _matrix(batch.column(1), scale)
            width = queries.shape[1]
            vectors = np.pad(vectors, ((0, 0), (0, max(width - vectors.shape[1], 0))))[:, :width]
            if taken.any() and len(query_ids):
                best.add(batch.column(0).to_numpy()[taken], vectors[taken])
        query, product, vector = best.best
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[query]), pa.array(vector), pa.array(product.astype(np.int64))], names=["query_id", "vec_id", "score"]
        )

    return candidates.mapInArrow(run, "query_id long, vec_id long, score long")
