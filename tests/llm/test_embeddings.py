"""Clustering, whitening and nearest neighbours of embeddings against plain NumPy, on small made-up tables."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelake.llm.centroids import cluster, squared_distances
from tracelake.llm.neighbours import nearest_neighbours
from tracelake.llm.whitening import whiten

# Columns whose names the operators use themselves.
SCHEMA = "vec_id long, embedding array<float>, id string, cluster int, x int, rank int, vector int, index int, n int"
DIMS = 8


def vectors(n, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, DIMS))
    return (centres[rng.integers(0, 5, n)] + rng.normal(size=(n, DIMS)) * 0.4).astype("f4")


@pytest.fixture(scope="module")
def stored_vectors():
    """Made-up rows: ordinary vectors, one vector in a third of all rows, a repeated row and a row without an id."""
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors(300))]
    rows += [(1000 + i, rows[7][1]) for i in range(150)]
    return [*rows, rows[3], (None, rows[4][1])]


@pytest.fixture(scope="module")
def embeddings(spark, stored_vectors):
    bad = [(2000, None), (2001, []), (2002, [1.0] * 3), (2003, [None] + [1.0] * 7), (2004, [math.nan] + [1.0] * 7),
           (2005, [math.inf] + [1.0] * 7)]
    return spark.createDataFrame([(*r, "x", 1, 1, 1, 1, 1, 1) for r in [*stored_vectors, *bad]], SCHEMA).repartition(5)


def test_table_distances_equal_direct_ones():
    rng = np.random.default_rng(1)
    points, centres = rng.integers(-50, 50, (200, 6)), rng.integers(-50, 50, (7, 6))
    direct = ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)
    assert (squared_distances(points, centres) == direct).all()


def test_clusters_equal_plain_rounds(embeddings, stored_vectors):
    grid = [(i, [math.floor(64 * c) for c in v]) for i, v in stored_vectors]

    def digest(row):
        return (1, "", row[1]) if row[0] is None else (0, hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1])

    centres = [list(v) for _, v in sorted(grid, key=digest)[:6]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centres))

    for _ in range(3):
        members = [[] for _ in centres]
        for _, v in grid:
            members[nearest(v)[1]].append(v)
        centres = [[sum(column) // len(m) for column in zip(*m)] if m else c for m, c in zip(members, centres)]
    expected = [(i, nearest(v)[1], nearest(v)[0]) for i, v in grid]
    total = sum(d for *_, d in expected)
    by_cluster = {c: sum(d for _, x, d in expected if x == c) for c in range(6)}
    found = cluster(embeddings, "vec_id", "embedding", dims=DIMS, k=6).collect()
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in found) == sorted(
        (str(i), c, d) for i, c, d in expected)
    assert all((r["inertia"], r["cluster_inertia"], r["centroid"]) == (total, by_cluster[r["cluster"]], centres[r["cluster"]])
               for r in found)


def test_whitened_vectors_equal_plain_algebra(embeddings, stored_vectors):
    grid = [(i, tuple(math.floor(64 * c) + 1_000_000 for c in v)) for i, v in stored_vectors]
    fit = np.array(sorted({v for _, v in grid}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    found = whiten(embeddings, "vec_id", "embedding", components=5, offset=1_000_000).collect()
    assert len(found) == 5 * len(grid)
    expected = {v: (np.array(v) - sums / n) @ directions / np.sqrt(variances) for _, v in grid}
    by_id = dict(grid)
    for r in found:
        v, place = by_id[r["vec_id"]], r["component"] - 1
        assert (r["n"], r["deviation"]) == (n, sum((n * a - int(s)) ** 2 for a, s in zip(v, sums)))
        assert abs(r["whitened"]) == pytest.approx(abs(expected[v][place]), abs=1e-8)
        assert r["explained"] == pytest.approx(variances[place] / variances.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_components_without_variance_have_no_value(spark):
    rows = spark.createDataFrame([(i, [float(i), 2.0]) for i in range(4)], "id long, v array<float>")
    found = {(r["id"], r["component"]): r["whitened"] for r in whiten(rows, "id", "v").collect()}
    assert all(found[i, 1] is not None and found[i, 2] is None for i in range(4))
    alone = whiten(rows.where("id = 1"), "id", "v").collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in alone] == [(1, 0, None, None)] * 2


def test_neighbours_of_small_tables_are_exact(embeddings, stored_vectors):
    rows = {i: np.array(v, "f4").astype("f8") for i, v in stored_vectors if i is not None}
    found = nearest_neighbours(embeddings, "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=12).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == pytest.approx(float(rows[r["query_id"]] @ rows[r["vec_id"]]), rel=1e-12)
    expected = {}
    for q in (i for i in rows if i % 20 == 0):
        scores = {i: (v * rows[q]).sum() for i, v in rows.items() if i != q}
        expected[q] = sorted(scores, key=lambda i: (-scores[i], i))[:12]
    assert got == expected


def test_neighbours_are_found_in_nine_of_ten_cases(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(9000, 32)).astype("f4")
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, v array<float>")
    found = nearest_neighbours(rows, "id", "v", F.col("id") % 100 == 0).groupBy("query_id").agg(
        F.collect_set("id").alias("ids")).collect()
    scores = points.astype("f8") @ points.astype("f8").T
    np.fill_diagonal(scores, -2)
    hits = sum(len(set(np.argsort(-scores[r["query_id"]])[:20].tolist()) & set(r["ids"])) for r in found)
    assert len(found) == 90 and hits >= 0.9 * 20 * len(found)


def test_tables_without_usable_vectors_give_no_rows(embeddings):
    none, bad = embeddings.limit(0), embeddings.where("embedding IS NULL")
    for df in (none, bad):
        results = [cluster(df, "vec_id", "embedding", dims=DIMS), whiten(df, "vec_id", "embedding"),
                   nearest_neighbours(df, "vec_id", "embedding", F.lit(True))]
        assert [r.count() for r in results] == [0, 0, 0]
    alone = nearest_neighbours(embeddings.where("vec_id = 5"), "vec_id", "embedding", F.lit(True))
    assert alone.count() == 0
