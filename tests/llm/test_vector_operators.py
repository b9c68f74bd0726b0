"""Operators on embeddings against comparisons of all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rillbill.llm import embedding_duplicates, neighbours
from rillbill.llm.hnsw import Graph

ODD = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]


def embeddings(spark, points):
    vectors = [point.tolist() for point in points] + ODD
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    return rows.withColumn("shard", F.lit("extra")).withColumn("copies", F.lit("extra"))


def test_neighbours_reach_the_recall(spark):
    points = np.random.default_rng(0).normal(size=(1500, 16)).astype(np.float32)
    points[7] = points[5]
    table = embeddings(spark, points)
    rows = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), nearest=20).toPandas()
    assert (rows.groupby("query_id")["rank"].max() == 20).all() and set(rows.query_id) == set(range(0, 1500, 20))
    exact, hits = points.astype(np.float64), 0
    for query, found in rows.sort_values("rank").groupby("query_id"):
        scores = exact @ exact[query]
        assert np.allclose(found.score, scores[found.vec_id]) and (np.diff(found.score) <= 0).all()
        scores[query] = -np.inf
        hits += len(set(found.vec_id) & set(np.argsort(-scores)[:20]))
    assert hits / len(rows) >= 0.9


def test_few_and_no_vectors(spark):
    table = embeddings(spark, np.eye(16)[:3])
    assert neighbours.nearest_neighbours(table, table, nearest=20).count() == 6
    assert neighbours.nearest_neighbours(table.limit(0), table, nearest=20).count() == 0
    assert embedding_duplicates.near_duplicate_vectors(table.limit(0), 0.9).count() == 0


def test_duplicate_groups_equal_all_pairs(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(300, 16))
    close = centres[:10].repeat(30, axis=0) + random.normal(scale=0.15, size=(300, 16))
    points = np.concatenate([centres, close, np.tile(centres[20], (25, 1))]).astype(np.float32)
    unit = points.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    component = np.arange(len(points))
    for _ in range(20):
        component = np.array([component[row].min() for row in linked])
    rows = embedding_duplicates.near_duplicate_vectors(embeddings(spark, points), 0.9).toPandas().sort_values("vec_id")
    assert len(rows) == len(points) + len(ODD)
    assert rows.n_links[:len(points)].tolist() == (linked.sum(axis=1) - 1).tolist()
    assert rows.component_id[:len(points)].tolist() == component.tolist()
    assert rows.n_links[len(points):].tolist() == [0] * len(ODD) and rows.kept[len(points):].all()


def clustered(size: int, near: int) -> np.ndarray:
    """Unit vectors of which `near` lie close to another one each."""
    random = np.random.default_rng(3)
    points = random.normal(size=(size, 32))
    points[-near:] = points[:near] + random.normal(scale=0.3, size=(near, 32))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_graph_finds_the_nearest_of_many_vectors():
    points = clustered(6000, 1500)
    built = Graph(points)
    for graph in (built, Graph.restored(points, built.links())):
        found, cosines = graph.search(points[:1500], 32)
        assert (found[:, 0] == np.arange(1500)).mean() >= 0.99 and (np.diff(cosines, axis=1) <= 0).all()
        wanted = np.argsort(-(points[:1500] @ points.T), axis=1)[:, :2]
        assert (found[:, 1] == wanted[:, 1]).mean() >= 0.9


def test_links_among_many_vectors_count_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "SHARD_ROWS", 3000)
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 2000)
    points = clustered(6000, 1500).astype(np.float32).astype(np.float64)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    rows = embedding_duplicates.near_duplicate_vectors(embeddings(spark, points), 0.9).toPandas().sort_values("vec_id")
    found = rows.n_links[:len(points)].to_numpy()
    assert wanted.sum() > 2000 and found.sum() % 2 == 0 and (found <= wanted).all()
    assert found.sum() >= 0.98 * wanted.sum()


class NarrowGraph:
    """Finds the nearest of the first nodes only, sixteen for each place in the beam."""

    def __init__(self, points):
        self.points = points

    def search(self, queries, beam):
        cosines = queries @ self.points[:16 * beam].T
        nodes = np.argsort(-cosines, axis=1)[:, :beam]
        return nodes, np.take_along_axis(cosines, nodes, 1)


def test_the_beam_widens_where_links_are_rare_or_one_group_is_large():
    random = np.random.default_rng(2)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    group = unit(np.ones((300, 32)) + random.normal(scale=0.05, size=(300, 32)))
    points = np.concatenate([group, unit(random.normal(size=(2700, 32)))])
    for others in (unit(random.normal(size=(3000, 32))), np.resize(group, (3000, 32))):
        others[1:6] = points[-5:]  # not among the audited ones
        links = embedding_duplicates._Links(points, others, NarrowGraph(points), 0.9)
        query, node, _ = links.searched(np.arange(1, 6), links.audited_beam())
        assert set(zip(query, node)) == {(i + 1, 2995 + i) for i in range(5)}
