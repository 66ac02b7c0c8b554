"""Exact search for the vectors with the highest inner products, by pivot elimination.

The distances of every vector to a few dozen pivots are computed once.  By the triangle
inequality, a query's and a vector's distances to the same pivot differ by no more than
their own distance; the greatest difference over all pivots bounds it from below, and so
bounds their inner product from above.  Each query evaluates vectors in the order of that
bound and stops as soon as no bound left reaches the k-th best score so far.

Queries and vectors meet in blocks of bounded size, which Spark spreads over its tasks.

Components enter as whole numbers: floor(1024 * x).  Scores are exact while they fit 64
bits.  Defined cases: vectors that are null, or hold null or non-finite components, and
rows without an id take no part; a shorter vector is read as ending in zeros; ties go to
the smaller id; rows that share an id are separate queries and separate candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstream.session import materialize

SCALE = 1024
PIVOTS = 32
QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192
#: Vectors evaluated at a time before the stopping rule is checked again.
STRIDE = 256


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    full = np.zeros((len(size), width), values.dtype)
    full[np.arange(width) < size[:, None]] = values
    return full


def _width(column: pa.ChunkedArray | pa.Array) -> int:
    return max(pc.list_value_length(column).to_pylist(), default=0)


def _with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the distance of each vector to each pivot."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches):
        for batch in batches:
            own = shared.value
            width = max(own.shape[1], _width(batch["x"]))
            x = _matrix(batch["x"], width).astype(float)
            own = np.pad(own, ((0, 0), (0, width - own.shape[1]))).astype(float)
            distances = np.stack([np.sqrt(((x - p) ** 2).sum(axis=1)) for p in own], axis=1)
            lists = pa.array(list(distances), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "to_pivots"])

    return vectors.mapInArrow(run, "row long, vec_id long, asks boolean, x array<long>, to_pivots array<double>")


def best_products(
    q: np.ndarray, x: np.ndarray, bound: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """The k best rows of ``x`` for one query and their scores, ties to the smaller id, and
    how many rows were evaluated."""
    order = np.argsort(-bound, kind="stable")
    rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(order), STRIDE):
        if len(rows) == k and bound[order[start]] < scores[-1]:
            return rows, scores, start
        new = order[start : start + STRIDE]
        rows = np.concatenate([rows, new])
        scores = np.concatenate([scores, x[new] @ q])
        best = np.lexsort((ids[rows], -scores))[:k]
        rows, scores = rows[best], scores[best]
    return rows, scores, len(order)


def _search_block(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        width = max(_width(queries["x"]), _width(vectors["x"]))
        q, x = _matrix(queries["x"], width), _matrix(vectors["x"], width)
        pivots = _width(vectors["to_pivots"])
        q_far, x_far = (_matrix(t["to_pivots"], pivots) for t in (queries, vectors))
        row, ids = vectors["row"].to_numpy(), vectors["vec_id"].to_numpy()
        square = (x.astype(float) ** 2).sum(axis=1)
        found = {"query_row": [], "query_id": [], "vec_id": [], "score": []}
        names = zip(queries["row"].to_pylist(), queries["vec_id"].to_pylist(), strict=True)
        for i, (query_row, query_id) in enumerate(names):
            apart = np.abs(x_far - q_far[i]).max(axis=1, initial=0)
            both = square + (q[i].astype(float) ** 2).sum()
            # Rounding may not push a bound below the true product.
            bound = (both - apart**2) / 2 + 1e-9 * both + 1e-3
            other = row != query_row
            best, scores, _ = best_products(q[i], x[other], bound[other], ids[other], k)
            found["query_row"] += [query_row] * len(best)
            found["query_id"] += [query_id] * len(best)
            found["vec_id"] += ids[other][best].tolist()
            found["score"] += scores.tolist()
        return pa.table({name: pa.array(v, pa.int64()) for name, v in found.items()})

    return search


def search_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that is a query, the ``k`` other rows
    with the highest inner products: query_id, rank, vec_id and score."""
    usable = ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long"),
        is_query.alias("asks"),
        whole.alias("x"),
    )
    rows = materialize(rows, "whole-vectors")
    chosen = rows.orderBy(F.xxhash64("vec_id"), "row").limit(PIVOTS).select("x").toArrow()["x"]
    pivots = _matrix(chosen, _width(chosen)) if len(chosen) else np.zeros((0, 0), np.int64)
    rows = materialize(_with_distances(rows, pivots), "pivot-distances")
    queries = rows.where("asks")

    blocks = lambda n, size: max(1, -(-n // size))
    query_blocks = blocks(queries.count(), QUERY_BLOCK)
    vector_blocks = blocks(rows.count(), VECTOR_BLOCK)
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("qb", block(query_blocks)).withColumn("vb", every(vector_blocks))
    right = rows.withColumn("vb", block(vector_blocks)).withColumn("qb", every(query_blocks))
    found = (
        left.groupBy("qb", "vb")
        .cogroup(right.groupBy("qb", "vb"))
        .applyInArrow(_search_block(k), "query_row long, query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, among all vectors, of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search_products(vectors, F.col("vec_id") % 100 == 0)
