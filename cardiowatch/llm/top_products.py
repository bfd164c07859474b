"""Exact top-k search by inner product over vectors sorted by length.

Vectors are range-partitioned and sorted by descending length.  An orthogonal
rotation from the singular value decomposition of the corpus gathers most of
each vector in its first coordinates.  The product over those, plus the product
of the lengths of the two remainders (the Cauchy-Schwarz bound), is the most a
pair can reach; only pairs that can still enter a query's best k are computed in
full, in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiowatch.session import materialize, new_work_dir

SCALE = 1024
TOP = 10
#: Queries sent to every task in one pass over the vectors.
QUERY_BLOCK = 2048
ROWS_AT_ONCE = 1024
#: Whole numbers below this are exact in double precision.
EXACT = 2.0**53


def integer_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id``, integer components and length of every usable vector; exact repeats of a row count once."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return (table.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col(vec_id).cast("long").alias("id"), whole.alias("v")).distinct().withColumn("length", length))


def as_matrix(rows: list, width: int) -> np.ndarray:
    """Rows of numbers as a matrix; shorter ones are filled with zeros."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def principal_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of the matrix of all vectors, strongest first."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            part = as_matrix(batch.column(0).to_pylist(), width)
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("v").mapInArrow(moments, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(width * width)
    for r in cells.collect():  # width squared numbers
        total[r.cell] = r.value
    return np.linalg.svd(total.reshape(width, width))[2].T


def exact_products(vectors: np.ndarray, query: np.ndarray, most: float) -> np.ndarray:
    """Inner products of whole numbers, none above ``most``: in doubles, or in 64-bit integers where those would round."""
    return vectors @ query if most < EXACT else vectors.astype(np.int64) @ query.astype(np.int64)


class QueryBlock:
    """A block of queries that keeps each one's best k among the vectors it is shown."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.queries, self.rotation, self.k = ids, queries, rotation, k
        self.head = max(1, queries.shape[1] // 4)
        rotated = queries @ rotation
        self.first, self.rest = rotated[:, :self.head], np.linalg.norm(rotated[:, self.head:], axis=1)
        self.length = np.linalg.norm(queries, axis=1)
        self.least = floor.copy()
        self.best: list[list[tuple[int, int]]] = [[] for _ in ids]

    def show(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.linalg.norm(vectors, axis=1)
        open_to = np.flatnonzero(self.length * lengths.max() * (1 + 1e-9) + 1e-3 >= self.least)
        if not len(open_to):
            return
        rotated = vectors @ self.rotation
        most = self.first[open_to] @ rotated[:, :self.head].T + np.outer(
            self.rest[open_to], np.linalg.norm(rotated[:, self.head:], axis=1))
        slack = 1e-9 * np.outer(self.length[open_to], lengths) + 1e-3
        possible = most + slack >= self.least[open_to, None]
        for q, row in zip(open_to[possible.any(axis=1)], possible[possible.any(axis=1)]):
            at = np.flatnonzero(row & (ids != self.ids[q]))
            scores = exact_products(vectors[at], self.queries[q], self.length[q] * lengths.max())
            at, scores = at[scores >= self.least[q]], scores[scores >= self.least[q]]
            order = np.lexsort((ids[at], -scores))[:self.k]
            found = self.best[q] + [(-int(s), int(i)) for s, i in zip(scores[order], ids[at][order])]
            self.best[q] = sorted(found)[:self.k]
            if len(self.best[q]) == self.k:
                self.least[q] = max(self.least[q], np.nextafter(float(-self.best[q][-1][0]), -np.inf))


def _floor(ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """What a query's k-th best product is at least: its k-th best within the block."""
    distinct, first = np.unique(ids, return_index=True)
    if len(distinct) <= k:
        return np.full(len(ids), -np.inf)
    products = queries @ queries[first].T
    products[ids[:, None] == distinct] = -np.inf
    lengths = np.linalg.norm(queries, axis=1)
    most = lengths * lengths.max()
    return np.partition(products, -k, axis=1)[:, -k] - np.where(most < EXACT, 0, 1e-9 * most)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product, ties to the smaller id.

    Both tables come from ``integer_vectors``; a vector with the query's own id
    is not its result.  Shorter vectors count as filled with zeros.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    schema = "query_id long, vec_id long, score long"
    limits = vectors.agg(F.max(F.size("v")).alias("width"), F.max("length").alias("longest")).first()
    if not limits.width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if limits.longest**2 >= 2.0**63:
        raise ValueError("vectors are too long: their products may not fit into 64-bit integers")
    width = limits.width
    rotation = principal_directions(vectors, width)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_length = materialize(vectors.repartitionByRange(parts, F.desc("length"), "id")
                            .sortWithinPartitions(F.desc("length")), "vectors-by-length").select("id", "v")
    found = new_work_dir(spark, "top-products")
    spark.createDataFrame([], schema).write.parquet(found)  # there may be no queries
    rows = queries.select("id", "v").toLocalIterator()
    while block := list(islice(rows, QUERY_BLOCK)):
        ids, matrix = np.array([r.id for r in block]), as_matrix([r.v for r in block], width)
        shared = spark.sparkContext.broadcast((ids, matrix, rotation, _floor(ids, matrix, k), k))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            state = QueryBlock(*shared.value)
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                    part = batch.slice(at, ROWS_AT_ONCE)
                    state.show(part.column(0).to_numpy(), as_matrix(part.column(1).to_pylist(), width))
            hits = [(int(q), i, -s) for q, best in zip(state.ids, state.best) for s, i in best]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*hits) if hits else ([], [], []))],
                                             names=["query_id", "vec_id", "score"])

        by_length.mapInArrow(search, schema).write.mode("append").parquet(found)
    # several vectors may carry one id: the best of them counts
    hits = spark.read.schema(schema).parquet(found).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def most_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    vectors = materialize(integer_vectors(table, "vec_id", "embedding"), "vectors")
    return top_products(vectors, vectors.where(F.col("id") % 100 == 0))
