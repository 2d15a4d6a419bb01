"""Adjacency parsing, degrees, graph edits and traversals on small invented graphs.

Every row and line in this file is made up for the tests.
"""

import random

from kestrel.operators import graph


def lines(spark, *values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no long, value string")


def small_graph(spark):
    vertices = spark.createDataFrame([(i,) for i in range(1, 7)], "id long")
    pairs = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4), (4, 5)], "src long, dst long")
    return graph.Graph(vertices, graph.canonical_edges(pairs, "src", "dst"))


def arcs(g):
    return graph.arcs_both_ways(g).count()


def test_degree_counts_listed_neighbours(spark):
    df = lines(spark, "1 2 3 ", "1 3 ", "4 ", "5 6", "")
    deg = {r.id: r.connections for r in graph.adjacency_degree(df).collect()}
    assert deg == {1: 3, 4: 0, 5: 1}
    parsed = sorted(tuple(r) for r in graph.parse_adjacency(df).collect())
    assert parsed == [(1, 2), (1, 3), (1, 3), (5, 6)]


def test_graph_from_lines_is_symmetric_without_loops(spark):
    g = graph.graph_from_adjacency(lines(spark, "1 2 2 1 ", "3 ", "2 4"))
    lists = {r.id: list(r.neighbors) for r in graph.adjacency_lists(g).collect()}
    assert lists == {1: [2], 2: [1, 4], 3: [], 4: [2]}


def test_edits(spark):
    g = small_graph(spark)
    added = graph.add_edges(g, spark.createDataFrame([(2, 1), (6, 7)], "src long, dst long"))
    assert added.vertices.count() == 7 and arcs(added) == 12
    removed = graph.remove_edges(g, spark.createDataFrame([(3, 1), (9, 8)], "src long, dst long"))
    assert removed.vertices.count() == 6 and arcs(removed) == 8
    gone = graph.remove_vertices(g, spark.createDataFrame([(3,)], "id long"))
    assert gone.vertices.count() == 5 and arcs(gone) == 4
    more = graph.add_vertices(g, spark.createDataFrame([(1,), (10,)], "id long"))
    assert more.vertices.count() == 7 and arcs(more) == arcs(g)


def test_bfs_distances(spark):
    g = small_graph(spark)
    got = {r.id: r.distance for r in graph.bfs_distances(g, 1).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3, 6: None}
    row = graph.degrees_of_separation(g, 1, 5).first()
    assert (row.source, row.target, row.distance) == (1, 5, 3)
    assert graph.degrees_of_separation(g, 1, 6).first().distance is None
    assert graph.degrees_of_separation(g, 2, 2).first().distance == 0


def test_bfs_rejects_unknown_source(spark):
    import pytest

    with pytest.raises(ValueError):
        graph.bfs_distances(small_graph(spark), 99).collect()


def test_components(spark):
    vertices = spark.createDataFrame([(i,) for i in range(1, 11)], "id long")
    pairs = spark.createDataFrame([(9, 8), (8, 7), (7, 2), (5, 6), (10, 3)], "src long, dst long")
    g = graph.Graph(vertices, graph.canonical_edges(pairs, "src", "dst"))
    got = {r.id: r.component for r in graph.connected_components(g).collect()}
    assert got == {1: 1, 2: 2, 7: 2, 8: 2, 9: 2, 3: 3, 10: 3, 4: 4, 5: 5, 6: 5}


def test_components_of_a_long_shuffled_path_take_few_rounds(spark, monkeypatch):
    n, writes = 5_000, []
    write = graph._materialize
    monkeypatch.setattr(graph, "_materialize", lambda spark, df, path: writes.append(path) or write(spark, df, path))
    ids = list(range(n))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame([*zip(ids, ids[1:]), (ids[3], ids[3]), (n + 5, n + 9)], "a long, b long")
    labels = {r.id: r.component for r in graph.component_labels(edges).collect()}
    assert labels == {**{i: 0 for i in ids}, n + 5: n + 5, n + 9: n + 5}
    assert sum("/round=" in path for path in writes) <= 24


def test_distances_of_many_pairs(spark):
    g = graph.graph_from_adjacency(lines(spark, "1 2 3 ", "2 4 ", "4 5 ", "8 9 ", "7 "))
    asked = [(0, 1, 5), (1, 5, 1), (2, 1, 5), (3, 1, 1), (4, 1, 9), (5, None, 2), (6, 2, None), (7, 77, 77), (8, 1, 77), (9, 8, 9), (10, 7, 7)]
    got = graph.pair_distances(g, spark.createDataFrame(asked, "pair_id long, source long, target long"))
    assert {r.pair_id: r.distance for r in got.collect()} == {0: 3, 1: 3, 2: 3, 3: 0, 4: None, 5: None, 6: None, 7: None, 8: None, 9: 1, 10: 0}
    assert got.columns == ["pair_id", "source", "target", "distance"]
