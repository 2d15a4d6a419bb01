"""Undirected graphs as two DataFrames, and traversals that stay distributed.

A ``Graph`` is ``vertices(id)`` plus ``edges(a, b)``: each undirected edge once, with
``a < b``.  Edits return a new graph.  Traversals (breadth-first distances, connected
components) loop on the driver over levels while every level is a distributed join;
each level is written to the shared work folder and read back, which keeps the plan
short and lets a lost executor's work be recomputed from the last written level.

Vertex lists are never collected; only counts and one-row facts reach the driver.
A hub vertex's arcs are joined against a frontier that is broadcast while its size is
proven small, and otherwise shuffled with adaptive skew handling, so the hub's arcs
need not sit in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.joins import BROADCAST_MAX_ROWS
from kestrel.sources.workspace import new_work_dir


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame  # id bigint, one row per vertex
    edges: DataFrame  # a bigint, b bigint with a < b, one row per undirected edge


# --- adjacency text ----------------------------------------------------------------------

def adjacency_pieces(lines: DataFrame, col: str = "value") -> DataFrame:
    """Non-blank adjacency lines as ``(line_no, id, neighbors)``: the non-empty pieces
    between single spaces, the first being the vertex and the rest its listed neighbours."""
    pieces = F.filter(F.split(F.col(col), " ", -1), lambda p: p != "")
    return (
        lines.select(*(["line_no"] if "line_no" in lines.columns else []), pieces.alias("_p"))
        .where(F.size("_p") > 0)
        .select(
            *(["line_no"] if "line_no" in lines.columns else []),
            F.get(F.col("_p"), 0).cast("long").alias("id"),
            F.transform(F.slice("_p", 2, F.greatest(F.size("_p") - 1, F.lit(0))), lambda p: p.cast("long")).alias("neighbors"),
        )
    )


def parse_adjacency(lines: DataFrame, col: str = "value") -> DataFrame:
    """One directed arc ``(src, dst)`` per listed neighbour; repeats and self-arcs kept."""
    return adjacency_pieces(lines, col).select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))


def adjacency_degree(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(id, connections)``: listed neighbours summed over all lines starting with the id."""
    return adjacency_pieces(lines, col).groupBy("id").agg(
        F.sum(F.size("neighbors")).cast("long").alias("connections")
    )


def graph_from_adjacency(lines: DataFrame, col: str = "value", parsed_dir: str | None = None) -> Graph:
    """The undirected simple graph of adjacency lines: every id appearing anywhere is a
    vertex; each listed pair of different ids is an edge; repeats collapse.

    With ``parsed_dir`` the lines are parsed once into ``(src, dst)`` rows (``dst`` NULL
    for a line listing no neighbour) written there, and both the vertex and the edge
    table are derived from that table instead of parsing the text twice.
    """
    pieces = adjacency_pieces(lines, col)
    arcs = pieces.select(F.col("id").alias("src"), F.explode_outer("neighbors").alias("dst"))
    if parsed_dir is not None:
        arcs = _materialize(lines.sparkSession, arcs, parsed_dir)
    listed = arcs.where(F.col("dst").isNotNull())
    vertices = arcs.select(F.col("src").alias("id")).unionByName(listed.select(F.col("dst").alias("id"))).distinct()
    return Graph(vertices, canonical_edges(listed, "src", "dst"))


def canonical_edges(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Undirected edges ``(a, b)``, ``a < b``, of the non-loop pairs, each once."""
    return (
        pairs.where(F.col(x) != F.col(y))
        .select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
        .distinct()
    )


def arcs_both_ways(g: Graph) -> DataFrame:
    """``(src, dst)`` in both directions of every edge."""
    return g.edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        g.edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def adjacency_lists(g: Graph) -> DataFrame:
    """``(id, neighbors)``: each vertex's neighbours ascending, empty when isolated.

    A vertex's list is one row, so one task gathers and sorts it; tasks that read the arcs
    send it partial lists.
    """
    lists = arcs_both_ways(g).groupBy(F.col("src").alias("id")).agg(F.array_sort(F.collect_list("dst")).alias("neighbors"))
    out = g.vertices.join(lists, "id", "left")
    return out.select("id", F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors"))


# --- edits -------------------------------------------------------------------------------

def add_vertices(g: Graph, ids: DataFrame) -> Graph:
    """Insert vertices (column ``id``); present ones keep their edges."""
    return Graph(g.vertices.unionByName(ids.select(F.col("id").cast("long"))).distinct(), g.edges)


def add_edges(g: Graph, pairs: DataFrame, x: str = "src", y: str = "dst") -> Graph:
    """Insert undirected edges and any missing endpoint; present edges are not doubled."""
    ends = pairs.select(F.col(x).cast("long").alias("id")).unionByName(pairs.select(F.col(y).cast("long").alias("id")))
    edges = g.edges.unionByName(canonical_edges(pairs, x, y)).distinct()
    return Graph(g.vertices.unionByName(ends).distinct(), edges)


def remove_edges(g: Graph, pairs: DataFrame, x: str = "src", y: str = "dst") -> Graph:
    """Delete undirected edges in both directions; endpoints stay; absent edges are a no-op."""
    gone = canonical_edges(pairs, x, y)
    return Graph(g.vertices, g.edges.join(gone, ["a", "b"], "left_anti"))


def remove_vertices(g: Graph, ids: DataFrame) -> Graph:
    """Delete vertices and every edge touching them."""
    gone = ids.select(F.col("id").cast("long")).distinct()
    edges = g.edges.join(gone.withColumnRenamed("id", "a"), "a", "left_anti").join(
        gone.withColumnRenamed("id", "b"), "b", "left_anti"
    )
    return Graph(g.vertices.join(gone, "id", "left_anti"), edges.select("a", "b"))


# --- traversals --------------------------------------------------------------------------

def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def written(g: Graph, work: str) -> Graph:
    """The graph with its vertex and edge tables written to ``work`` and read back, so
    every later round scans them instead of re-deriving them from their sources."""
    spark = g.vertices.sparkSession
    return Graph(_materialize(spark, g.vertices, f"{work}/vertices"), _materialize(spark, g.edges, f"{work}/edges"))


def _require_vertex(g: Graph, vid: int, what: str) -> None:
    if g.vertices.where(F.col("id") == F.lit(vid)).limit(1).count() == 0:
        raise ValueError(f"{what} {vid} is not a vertex of the graph")


def bfs_levels(
    g: Graph,
    source: int,
    max_depth: int | None = None,
    stop_at: int | None = None,
    broadcast_rows: int = BROADCAST_MAX_ROWS,
    work: str | None = None,
) -> DataFrame:
    """``(id, distance)`` of every vertex reached from ``source`` (itself at 0).

    Each level joins the frontier with the arcs and drops vertices already reached.
    Stops on an empty frontier, at ``max_depth``, or once ``stop_at`` is reached.
    Without ``work`` the graph is first written to a fresh work folder; with it, ``g``
    is taken as already written there.
    """
    spark = g.vertices.sparkSession
    if work is None:
        work = new_work_dir(spark, "bfs")
        g = written(g, work)
    _require_vertex(g, source, "source")
    arcs = arcs_both_ways(g)
    frontier = _materialize(spark, g.vertices.where(F.col("id") == F.lit(source)).select("id"), f"{work}/level=0")
    levels = [frontier.withColumn("distance", F.lit(0))]
    size, depth = 1, 0
    while size > 0 and (max_depth is None or depth < max_depth):
        if stop_at is not None and any(
            lv.where(F.col("id") == F.lit(stop_at)).limit(1).count() for lv in levels[-1:]
        ):
            break
        side = F.broadcast(frontier) if size <= broadcast_rows else frontier
        # edges go both ways, so a neighbour of this level lies in it, in the one before or in the next
        reached = frontier if depth == 0 else frontier.unionByName(levels[-2].select("id"))
        step = (
            arcs.join(side.withColumnRenamed("id", "src"), "src")
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(reached, "id", "left_anti")
        )
        depth += 1
        frontier = _materialize(spark, step, f"{work}/level={depth}")
        size = frontier.count()
        levels.append(frontier.withColumn("distance", F.lit(depth)))
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("id", F.col("distance").cast("int"))


def bfs_distances(g: Graph, source: int, max_depth: int | None = None) -> DataFrame:
    """``(id, distance)`` for every vertex: hops from ``source``, NULL when unreachable."""
    work = new_work_dir(g.vertices.sparkSession, "bfs")
    g = written(g, work)
    reached = bfs_levels(g, source, max_depth, work=work)
    return g.vertices.join(reached, "id", "left").select("id", "distance")


def degrees_of_separation(g: Graph, source: int, target: int) -> DataFrame:
    """One row ``(source, target, distance)``: NULL distance when not connected."""
    spark = g.vertices.sparkSession
    work = new_work_dir(spark, "separation")
    g = written(g, work)
    _require_vertex(g, target, "target")
    reached = bfs_levels(g, source, stop_at=target, work=work)
    ask = spark.createDataFrame([(source, target)], "source long, target long")
    hit = reached.where(F.col("id") == F.lit(target)).select(F.col("id").alias("target"), "distance")
    return ask.join(hit, "target", "left").select("source", "target", "distance")


def pair_distances(g: Graph, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``distance``: hops between ``source`` and ``target``.

    All sources are searched at once, a level at a time; each level is written and compared
    with the two before it only.  NULL for unconnected pairs, and for NULLs and ids that are
    no vertices.
    """
    spark = g.vertices.sparkSession
    work = new_work_dir(spark, "pair-distances")
    g = written(g, work)
    arcs = arcs_both_ways(g)
    sources = pairs.select(F.col("source").alias("id")).distinct().join(g.vertices, "id")
    last = _materialize(spark, sources.select(F.col("id").alias("source"), "id"), f"{work}/level=0")
    before, depth = last.limit(0), 0
    asked = pairs.select("source", F.col("target").alias("id")).distinct()
    found = [asked.join(last, ["source", "id"]).withColumn("distance", F.lit(0))]
    while last.limit(1).count():
        depth += 1
        step = (
            last.withColumnRenamed("id", "src").join(arcs, "src").select("source", F.col("dst").alias("id")).distinct()
            .join(last.unionByName(before), ["source", "id"], "left_anti")
        )
        before, last = last, _materialize(spark, step, f"{work}/level={depth}")
        found.append(asked.join(last, ["source", "id"]).withColumn("distance", F.lit(depth)))
    known = reduce(DataFrame.unionByName, found).withColumnRenamed("id", "target")
    return pairs.join(known, ["source", "target"], "left").select(*pairs.columns, F.col("distance").cast("int").alias("distance"))


def component_labels(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every vertex that has an edge in ``edges(a, b)``: the smallest id connected to it.

    Alternates two steps until the edges stay the same.  The large star links each vertex's
    larger neighbours to the smallest vertex it knows; the small star does so for the vertex
    itself and its smaller neighbours.  Both keep components connected and flatten them into
    stars around their smallest ids, in a number of rounds that grows with the logarithm of
    the size and not with the length of a path.  Self-loops and nulls are ignored.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")
    star = _materialize(
        spark,
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{work}/round=0",
    )
    state, rounds = None, 0
    while state != (state := star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        rounds += 1
        arcs = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # a vertex that is smaller than all its neighbours keeps them, so only the others are looked up
        least = arcs.groupBy("a").agg(F.min("b").alias("least")).where("least < a")
        large = _materialize(
            spark,
            star.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a", "left")
            .select(F.col("v").alias("a"), F.coalesce("least", "a").alias("b")).distinct(),
            f"{work}/large={rounds}",
        )
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        star = _materialize(
            spark, small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), f"{work}/round={rounds}"
        )
    roots = star.select(F.col("b").alias("id")).distinct()
    return star.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )


def connected_components(g: Graph) -> DataFrame:
    """``(id, component)``: the smallest vertex id of each vertex's component; isolated vertices are their own."""
    labels = component_labels(g.edges)
    return g.vertices.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
