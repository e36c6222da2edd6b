import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import loanframe.llm.neighbours as neighbours
from loanframe.llm.neighbours import CentroidGraph, balanced_centroids, nearest_neighbours
from loanframe.llm.text_rows import documents


def nearest_by_search(ids, x, query, k=10):
    apart = np.sqrt(((x - x[ids == query][0]) ** 2).sum(1))
    order = [i for i in np.lexsort((ids, apart)) if ids[i] != query]
    return [(int(ids[i]), apart[i]) for i in order[:k]]


def test_graph_finds_the_nearest_centroids():
    x = np.random.default_rng(1).normal(size=(6000, 16))
    graph = CentroidGraph.of(balanced_centroids(x, 700))
    assert graph.centroids.shape == (700, 16)
    found, apart = graph.nearest(x[:200], 8)
    want = np.argsort(((x[:200, None] - graph.centroids) ** 2).sum(2), 1)[:, :8]
    assert np.mean([len(set(a) & set(b)) / 8 for a, b in zip(found, want)]) > 0.95
    assert (np.diff(apart, axis=1) >= 0).all()


def test_walk_measures_a_centroid_once_per_row():
    class Counted(np.ndarray):
        measured = 0

        def __getitem__(self, at):
            Counted.measured += at.size if isinstance(at, np.ndarray) else 0
            return np.asarray(super().__getitem__(at))

    x = np.random.default_rng(2).normal(size=(3000, 8))
    graph = CentroidGraph.of(balanced_centroids(x, 100))
    graph.centroids = graph.centroids.view(Counted)
    graph.nearest(x[:50], 3)
    assert 0 < Counted.measured <= 50 * 100


def test_walk_puts_equally_near_centroids_in_order_of_their_ids():
    centroids = np.repeat(np.arange(5.0), 4)[:, None]
    found, apart = CentroidGraph.of(centroids).nearest(np.array([[2.0], [0.9]]), 6)
    assert found.tolist() == [[8, 9, 10, 11, 4, 5], [4, 5, 6, 7, 0, 1]]
    assert apart == pytest.approx(np.array([[0, 0, 0, 0, 1, 1], [0.1, 0.1, 0.1, 0.1, 0.9, 0.9]]))


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 50)
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 40)  # so that lists are split
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 5)
    df = documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "embeddings")
    all_rows = df.toPandas()
    ids, x = all_rows["vec_id"].to_numpy(), np.stack(all_rows["embedding"]).astype(float)
    got = nearest_neighbours(df, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, part in got.groupby("query_id"):
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 11)) and part["score"].is_monotonic_increasing
        hits += len(set(part["vec_id"]) & {i for i, _ in nearest_by_search(ids, x, query)})
    assert hits / (10 * (ids % 20 == 0).sum()) >= 0.9


def test_recall_holds_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 10)  # 600 lists; vectors without clusters have neighbours in many of them
    x = np.random.default_rng(3).normal(size=(6000, 24))
    x /= np.sqrt((x**2).sum(1))[:, None]
    ids = np.arange(len(x))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, F.col("vec_id") % 50 == 0).toPandas()
    hits = sum(len(set(part["vec_id"]) & {i for i, _ in nearest_by_search(ids, x, query)}) for query, part in got.groupby("query_id"))
    assert hits / (10 * 120) >= 0.95


def test_order_of_rows_does_not_matter(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 20)
    x = np.random.default_rng(4).normal(size=(600, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = [nearest_neighbours(spark.createDataFrame(r, "vec_id long, embedding array<double>"), F.col("vec_id") % 30 == 0).collect() for r in (rows, rows[::-1])]
    assert len(found[0]) == 200 and sorted(found[0]) == sorted(found[1])


def test_odd_vectors(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(1, 30)] + [(0, [3.0, 1.0]), (0, [3.0, 1.0]), (100, None), (200, [0.0, 0.0]), (300, [float("nan"), 1.0]), (400, [None, 1.0]), (None, [3.0, 1.0]), (500, [1.0]), (600, [float("inf"), 0.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, id int")
    got = nearest_neighbours(df, F.col("vec_id") % 100 == 0).orderBy("rank").collect()
    x = np.array([v for i, v in rows if i is not None and i < 100], float)
    ids = np.array([i for i, v in rows if i is not None and i < 100])
    assert [(r.vec_id, pytest.approx(r.score)) for r in got] == nearest_by_search(ids, x, 0)
    assert {r.query_id for r in got} == {0}
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(df.where("vec_id in (1, 2)"), F.lit(True)).count() == 2
