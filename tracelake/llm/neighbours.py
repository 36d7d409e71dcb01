"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a set of pivots, nearest
first. Vectors that lie close together see the pivots in a similar order. The
inverted file of a pivot holds its place in the order of every vector; the
footrule distance of two orders (places moved, summed over the pivots) ranks
the vectors for a query, and the first of them are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.tables import stored
from tracelake.llm.vectors import is_finite, matrix

PIVOTS = 128
# Share of the rows of a block that is compared exactly, and the least number of rows.
SHARE, LEAST = 0.3, 1024
# Rows of one block of the index, and queries that meet a block at once.
BLOCK_ROWS, BLOCK_QUERIES = 4096, 4096


def pivot_places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each pivot (row) its place, from 0, in the order of every vector (column)."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.int16)[None], axis=1)
    return np.ascontiguousarray(places.T)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of one block for each query: query ids, row ids and inner products."""
    posted, asked = pivot_places(vectors, pivots), pivot_places(queries, pivots).T
    nearest = min(len(ids), max(LEAST, k + 1, int(np.ceil(SHARE * len(ids)))))
    larger = np.empty_like(posted)
    found = []
    for query_id, query, places in zip(query_ids, queries, asked):
        # |a - b| = 2 * max(a, b) - a - b, and places add up to the same in every order.
        np.maximum(posted, places[:, None], out=larger)
        moved = np.add.reduce(larger, axis=0, dtype=np.int32)
        close = np.flatnonzero((moved <= np.partition(moved, nearest - 1)[nearest - 1]) & (ids != query_id))
        if not len(close):
            continue
        rough = vectors[close] @ query
        least = np.partition(rough, -min(k, len(close)))[-min(k, len(close))]
        close = close[rough >= least - 1e-9 * max(1.0, abs(least))]
        # Equal vectors must get equal scores, which a matrix product doesn't promise.
        scores = (vectors[close] * query).sum(axis=1)
        best = np.lexsort((ids[close], -scores))[:k]
        found.append((np.full(len(best), query_id), ids[close][best], scores[best]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest_neighbours(df: DataFrame, id_col: str, vector_col: str, is_query, k: int = 20) -> DataFrame:
    """Return the ``k`` rows with the largest inner product for every row where ``is_query`` holds.

    Every row is indexed; the 128 pivots are the vectors with the smallest hashes. In
    each block of about 4096 rows, the 30% that see the pivots in the most similar order
    (1024 at least, ties included) are compared exactly, in double precision. The share
    doesn't depend on the table's size, and neither does recall, about 0.97 on isotropic
    vectors. Pivot orders ignore lengths, so recall is stated for vectors of similar length.
    Queries are dealt into blocks of about 4096, and each meets every block of rows once.

    Returns ``query_id``, ``rank`` (from 1, nearest first, ties to the smaller id), id and
    ``score``. Rows without an id and vectors that are null, all zero or hold null, NaN or
    infinite components take no part, and neither do those of another length than most
    have. Of several rows with one id, the one with the smallest vector counts. A query is
    no neighbour of itself.
    """
    spark, vector = df.sparkSession, F.col(vector_col).cast("array<double>")
    good = df.where(F.col(id_col).isNotNull() & is_finite(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    good = good.where(F.exists("vector", lambda c: c != 0))
    rows = stored(good.groupBy("id").agg(F.min_by(F.struct("vector", "asks"), "vector").alias("row")).select("id", "row.*"),
                  "vectors")
    length = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if length is None:
        return spark.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score double")
    dims = length["dims"]
    rows = rows.where(F.size("vector") == dims)
    sample = rows.select("vector", F.xxhash64("vector").alias("hash")).distinct().orderBy("hash", "vector").limit(PIVOTS)
    pivots = np.array([r["vector"] for r in sample.collect()])
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).first()
    n_blocks, n_groups = -(-sizes["n"] // BLOCK_ROWS), max(1, -(-sizes["asking"] // BLOCK_QUERIES))

    def dealt(of: int, salt: str):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(of)).cast("int")

    posted = rows.select("id", "vector", dealt(n_blocks, "row").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("queries"))
    asked = rows.where("asks").select("id", "vector", dealt(n_groups, "query").alias("queries"),
                                      F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))

    def search(block: pa.Table, group: pa.Table) -> pa.Table:
        query_ids, ids, scores = search_block(
            block["id"].to_numpy(), matrix(block["vector"], dims), group["id"].to_numpy(), matrix(group["vector"], dims),
            pivots, k)
        return pa.table({"query_id": pa.array(query_ids, pa.int64()), "id": pa.array(ids, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    found = (posted.groupBy("block", "queries").cogroup(asked.groupBy("block", "queries"))
             .applyInArrow(search, "query_id long, id long, score double"))
    nearest = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", nearest).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
