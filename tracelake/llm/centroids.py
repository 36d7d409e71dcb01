"""Centroid clustering of embeddings on an integer grid, with distances read from lookup tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.tables import stored
from tracelake.llm.vectors import is_finite, matrix, on_grid

CLUSTERED = ("{id} {type}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector (row) to every centroid (column), in whole numbers.

    For each dimension, a table holds the squared difference of every value that
    occurs there to every centroid; a distance is a sum of table rows.
    """
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for column, centres in zip(vectors.T, centroids.T):
        values, places = np.unique(column, return_inverse=True)
        table = (values[:, None] - centres) ** 2
        total += table[places]
    return total


def _nearest(centroids: np.ndarray) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    def assign(batch: pa.RecordBatch):
        vectors = matrix(batch.column("x"), centroids.shape[1])
        distances = squared_distances(vectors, centroids)
        nearest = distances.argmin(axis=1)
        return vectors, nearest, distances[np.arange(len(vectors)), nearest]

    return assign


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> list:
    """Per non-empty cluster its number, size and sum per dimension; tasks add up their rows first."""
    assign = _nearest(centroids)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            rows, nearest, _ = assign(batch)
            sizes += np.bincount(nearest, minlength=len(centroids))
            for cluster in np.unique(nearest):
                sums[cluster] += rows[nearest == cluster].sum(axis=0)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": pa.array(sizes[used]),
                                          "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    parts = vectors.select("x").mapInArrow(partial, "cluster int, n long, sums array<long>")
    per_dimension = parts.select("cluster", "n", F.posexplode("sums").alias("dimension", "sum"))
    return (per_dimension.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
            .groupBy("cluster").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("dimension", "sum")))["sum"]
                                    .alias("sums")).collect())


def cluster(df: DataFrame, id_col: str, vector_col: str, dims: int, k: int = 16, rounds: int = 3,
            steps: int = 64, seed: int = 1) -> DataFrame:
    """Assign every vector to one of ``k`` centroids after ``rounds`` rounds of refinement.

    Components are taken as floor(steps * component), so all sums and distances
    are exact and the result doesn't depend on how rows are partitioned;
    components must stay below about 10 ** 8 for distances to fit into a long. The
    first centroids are the vectors whose ``seed:id`` has the smallest SHA-256,
    numbered from 0 in that order. Ties in distance go to the smaller number, and
    a centroid without vectors stays where it is. Only the centroids and their
    sums (k * dims numbers) pass through the driver.

    Returns id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all rows) and the final
    ``centroid``. Vectors that are null, of another length, or hold null, NaN or
    infinite components give no row. Repeated rows count and return each time; rows
    without an id take part too but are the last choice for a first centroid. With
    fewer than ``k`` vectors there are as many centroids as vectors.
    """
    spark, id_type = df.sparkSession, df.schema[id_col].dataType.simpleString()
    good = df.where(is_finite(F.col(vector_col)) & (F.size(vector_col) == dims))
    vectors = stored(good.select(F.col(id_col).alias("id"), on_grid(F.col(vector_col), steps).alias("x")), "grid")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "x").limit(k).select("x").collect()
    if not first:
        return spark.createDataFrame([], CLUSTERED.format(id=f"`{id_col}`", type=id_type))
    centroids = np.array([r["x"] for r in first], np.int64)
    for _ in range(rounds):
        for found in _cluster_sums(vectors, centroids):
            centroids[found["cluster"]] = np.array(found["sums"], np.int64) // found["n"]

    assign = _nearest(centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nearest, distance = assign(batch)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(nearest, pa.int32()), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    rows = stored(vectors.mapInArrow(assigned, f"id {id_type}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame([(number, inertia.get(number, 0), sum(inertia.values()), [int(c) for c in centroid])
                                      for number, centroid in enumerate(centroids)],
                                     "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return rows.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
