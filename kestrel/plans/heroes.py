"""The hero co-appearance graph (``hero_graph_lines``) and hero names (``hero_name_lines``).

Graph lines are ``ID N1 N2 ... ``: a hero and heroes it appears with; a hero may start
several lines.  Name lines are ``ID "NAME"``, space-separated with double-quote quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.fields import field_count
from kestrel.operators import analyses, graph, graph_measures, pairs
from kestrel.operators.graph import Graph
from kestrel.sources.tables import read_table
from kestrel.sources.workspace import materialize, new_work_dir

DEFAULT_SOURCE = 1


def _graph_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hero_graph_lines")


def hero_graph(spark: SparkSession, data_dir: str, parse_once: bool = False) -> Graph:
    """The undirected hero graph: vertices are all ids on any line; self-links dropped.

    Traversals read the graph many times, so they ask for the lines to be parsed once
    into a written arc table (``parse_once``)."""
    parsed = new_work_dir(spark, "hero-arcs") if parse_once else None
    return graph.graph_from_adjacency(_graph_lines(spark, data_dir), parsed_dir=parsed)


def parse_names(lines: DataFrame) -> DataFrame:
    """``(line_no, id, name)`` of non-blank name lines read as space-separated fields with
    double-quote quoting: a quoted name keeps its spaces, an unquoted one ends at the next
    space, and an unclosed quote runs to the end of the line.  ``id`` is NULL unless an
    integer."""
    fields = F.from_csv(F.col("value"), "id string, name string", {"sep": " ", "quote": '"'})
    return (
        lines.where(F.trim(F.col("value")) != "")
        .select("line_no", fields.alias("_f"))
        .select("line_no", F.col("_f.id").try_cast("long").alias("id"), F.col("_f.name").alias("name"))
    )


def hero_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_names(read_table(spark, data_dir, "hero_name_lines"))


def hero_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directed arc per listed neighbour: a multiset with repeats and self-arcs."""
    return graph.parse_adjacency(_graph_lines(spark, data_dir))


HERO_ARCS_SQL = """
WITH p AS (SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS f FROM hero_graph_lines)
SELECT CAST(f[1] AS BIGINT) AS src, CAST(unnest(f[2:]) AS BIGINT) AS dst FROM p WHERE len(f) > 1
"""


def hero_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed neighbours per hero summed over the lines it starts; 0 when none listed."""
    return graph.adjacency_degree(_graph_lines(spark, data_dir))


HERO_CONNECTIONS_SQL = """
WITH p AS (SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS f FROM hero_graph_lines)
SELECT CAST(f[1] AS BIGINT) AS id, CAST(sum(len(f) - 1) AS BIGINT) AS connections FROM p WHERE len(f) > 0 GROUP BY 1
"""


def hero_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heroes per number of listed connections."""
    degrees = graph.adjacency_degree(_graph_lines(spark, data_dir))
    return degrees.groupBy("connections").agg(F.count(F.lit(1)).alias("heroes"))


HERO_DEGREE_DISTRIBUTION_SQL = f"SELECT connections, count(*) AS heroes FROM ({HERO_CONNECTIONS_SQL}) GROUP BY connections"


def adjacency_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: its first piece and the raw estimate ``pieces - 2`` (empty pieces count)."""
    lines = _graph_lines(spark, data_dir)
    return lines.select(
        "line_no",
        F.get(F.split(F.col("value"), " ", -1), 0).alias("first"),
        field_count("value", " ", 2).alias("count"),
    )


ADJACENCY_TOKEN_COUNT_SQL = """
SELECT line_no, string_split(value, ' ')[1] AS first, CAST(len(string_split(value, ' ')) - 2 AS INTEGER) AS count
FROM hero_graph_lines
"""


def named_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, name, line_no, connections)``: each hero's connections joined to every name
    row of its id.  Both sides grow with the graph, so the optimizer picks the join."""
    degrees = graph.adjacency_degree(_graph_lines(spark, data_dir))
    names = hero_names(spark, data_dir).where(F.col("id").isNotNull())
    return degrees.join(names, "id")


def most_popular_heroes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k named heroes with the most connections, ties by id then name line."""
    top = analyses.most_connected(_graph_lines(spark, data_dir), hero_names(spark, data_dir), k)
    return top.select("rank", "id", "name", "connections")


def most_obscure_heroes(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The k named heroes with the fewest connections, exactly k even when more tie."""
    low = analyses.least_connected(_graph_lines(spark, data_dir), hero_names(spark, data_dir), k)
    return low.select("rank", "id", "name", "connections")


def hero_adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hero's distinct neighbours ascending, empty for isolated heroes."""
    return graph.adjacency_lists(hero_graph(spark, data_dir))


HERO_ADJACENCY_LISTS_SQL = """
WITH p AS (SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS f FROM hero_graph_lines),
arcs AS (SELECT CAST(f[1] AS BIGINT) AS src, CAST(unnest(f[2:]) AS BIGINT) AS dst FROM p WHERE len(f) > 1),
v AS (SELECT CAST(f[1] AS BIGINT) AS id FROM p WHERE len(f) > 0 UNION SELECT dst FROM arcs),
e AS (SELECT src, dst FROM arcs WHERE src <> dst UNION SELECT dst, src FROM arcs WHERE src <> dst)
SELECT v.id, coalesce(list_sort(list(e.dst) FILTER (WHERE e.dst IS NOT NULL)), []) AS neighbors
FROM v LEFT JOIN e ON v.id = e.src GROUP BY v.id
"""


def hero_bfs_distances(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """Hops from ``source`` to every hero, NULL when unreachable; fails if not a vertex."""
    return graph.bfs_distances(hero_graph(spark, data_dir, parse_once=True), source)


def degrees_of_separation(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE, target: int | None = None) -> DataFrame:
    """Hops between two heroes (default target: the greatest vertex id), NULL if apart."""
    g = hero_graph(spark, data_dir, parse_once=True)
    if target is None:
        target = g.vertices.agg(F.max("id")).first()[0]
    return graph.degrees_of_separation(g, source, target)


def hero_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hero's connected component, labelled by its smallest member id."""
    return graph.connected_components(hero_graph(spark, data_dir, parse_once=True))


HERO_BFS_DISTANCES_SQL = """
WITH RECURSIVE p AS (SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS f FROM hero_graph_lines),
arcs AS (SELECT CAST(f[1] AS BIGINT) AS src, CAST(unnest(f[2:]) AS BIGINT) AS dst FROM p WHERE len(f) > 1),
v AS (SELECT CAST(f[1] AS BIGINT) AS id FROM p WHERE len(f) > 0 UNION SELECT dst FROM arcs),
e AS (SELECT src, dst FROM arcs WHERE src <> dst UNION SELECT dst, src FROM arcs WHERE src <> dst),
walk(id, d) AS (SELECT 1::BIGINT, 0 UNION SELECT e.dst, walk.d + 1 FROM walk JOIN e ON e.src = walk.id WHERE walk.d < 40)
SELECT v.id, CAST(min(walk.d) AS INTEGER) AS distance FROM v LEFT JOIN walk ON v.id = walk.id GROUP BY v.id
"""


DEGREES_OF_SEPARATION_SQL = HERO_BFS_DISTANCES_SQL.replace(
    "SELECT v.id, CAST(min(walk.d) AS INTEGER) AS distance FROM v LEFT JOIN walk ON v.id = walk.id GROUP BY v.id",
    "SELECT 1::BIGINT AS source, (SELECT max(id) FROM v) AS target, "
    "(SELECT CAST(min(d) AS INTEGER) FROM walk WHERE id = (SELECT max(id) FROM v)) AS distance",
)


def hero_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each connected component of the hero graph (labelled by its smallest member id)
    with its number of heroes, largest first, ties by label."""
    components = graph.connected_components(hero_graph(spark, data_dir, parse_once=True))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("heroes"))
    return sizes.orderBy(F.col("heroes").desc(), F.col("component").asc())


HERO_NAMES_SQL = r"""
WITH l AS (SELECT line_no, value, strpos(value, ' ') AS sp FROM hero_name_lines WHERE trim(value) <> ''),
f AS (SELECT line_no, CASE WHEN sp = 0 THEN value ELSE value[1:sp - 1] END AS f0,
             CASE WHEN sp = 0 THEN NULL ELSE value[sp + 1:] END AS rest FROM l)
SELECT line_no, TRY_CAST(f0 AS BIGINT) AS id,
       CASE WHEN rest IS NULL THEN NULL
            WHEN rest[1:1] = '"' AND strpos(rest[2:], '"') > 0 THEN rest[2:strpos(rest[2:], '"')]
            WHEN rest[1:1] = '"' THEN rest[2:]
            WHEN split_part(rest, ' ', 1) = '' THEN NULL
            ELSE split_part(rest, ' ', 1) END AS name
FROM f
"""


def _ranked_heroes_sql(direction: str, k: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY c.connections {direction}, c.id, n.line_no) AS INTEGER) AS rank,
       c.id, n.name, c.connections
FROM ({HERO_CONNECTIONS_SQL}) c JOIN ({HERO_NAMES_SQL}) n ON c.id = n.id
ORDER BY rank LIMIT {k}
"""


MOST_POPULAR_HEROES_SQL = _ranked_heroes_sql("DESC", 10)
MOST_OBSCURE_HEROES_SQL = _ranked_heroes_sql("ASC", 25)


HERO_COMPONENTS_SQL = """
WITH RECURSIVE p AS (SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS f FROM hero_graph_lines),
arcs AS (SELECT CAST(f[1] AS BIGINT) AS src, CAST(unnest(f[2:]) AS BIGINT) AS dst FROM p WHERE len(f) > 1),
v AS (SELECT CAST(f[1] AS BIGINT) AS id FROM p WHERE len(f) > 0 UNION SELECT dst FROM arcs),
e AS (SELECT src, dst FROM arcs WHERE src <> dst UNION SELECT dst, src FROM arcs WHERE src <> dst),
reach(id, member) AS (SELECT id, id FROM v UNION SELECT e.dst, reach.member FROM reach JOIN e ON e.src = reach.id)
SELECT id, min(member) AS component FROM reach GROUP BY id
"""

HERO_COMPONENT_SIZES_SQL = f"""
SELECT component, count(*) AS heroes FROM ({HERO_COMPONENTS_SQL}) GROUP BY component
ORDER BY heroes DESC, component
"""


def hero_degree_of_separation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hops between the heroes of each requested pair, NULL when apart, unknown or missing."""
    pairs = read_table(spark, data_dir, "hero_pairs")
    return graph.pair_distances(hero_graph(spark, data_dir, parse_once=True), pairs)


def hero_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tight-knit each hero's circle is: the share of its neighbours' pairs that are linked."""
    return graph_measures.clustering(hero_graph(spark, data_dir, parse_once=True))


_UNDIRECTED_SQL = """
WITH p AS (SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS f FROM hero_graph_lines),
arcs AS (SELECT CAST(f[1] AS BIGINT) AS src, CAST(unnest(f[2:]) AS BIGINT) AS dst FROM p WHERE len(f) > 1),
v AS (SELECT CAST(f[1] AS BIGINT) AS id FROM p WHERE len(f) > 0 UNION SELECT dst FROM arcs),
e AS (SELECT src, dst FROM arcs WHERE src <> dst UNION SELECT dst, src FROM arcs WHERE src <> dst)"""

HERO_CLUSTERING_SQL = f"""{_UNDIRECTED_SQL},
d AS (SELECT src AS id, count(*) AS degree FROM e GROUP BY 1),
t AS (SELECT x.src AS id, count(*) AS triangles FROM e x JOIN e y ON x.src = y.src AND x.dst < y.dst JOIN e z ON z.src = x.dst AND z.dst = y.dst GROUP BY 1)
SELECT v.id, coalesce(degree, 0) AS degree, coalesce(triangles, 0) AS triangles,
       CASE WHEN degree > 1 THEN coalesce(triangles, 0) / (degree * (degree - 1) / 2) END AS clustering
FROM v LEFT JOIN d ON v.id = d.id LEFT JOIN t ON v.id = t.id
"""


def hero_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each hero sits in the tightly linked core of the graph."""
    return graph_measures.core_numbers(hero_graph(spark, data_dir, parse_once=True))


def hero_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heroes ranked by who lists them: being listed by influential heroes counts for more."""
    arcs = materialize(
        graph.adjacency_pieces(_graph_lines(spark, data_dir)).select(F.col("id").alias("src"), F.explode_outer("neighbors").alias("dst")).distinct(), "hero-arcs"
    )
    listed = arcs.where("dst IS NOT NULL")
    vertices = materialize(arcs.select(F.col("src").alias("id")).unionByName(listed.select(F.col("dst").alias("id"))).distinct(), "heroes")
    return graph_measures.influence(vertices, listed.where("src <> dst"))


def hero_link_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k heroes that each hero is not linked to but shares the most neighbours with."""
    g = hero_graph(spark, data_dir, parse_once=True)
    edges = materialize(g.edges, "hero-edges")
    members = graph.arcs_both_ways(Graph(g.vertices, edges)).select(F.col("src").alias("shared_neighbor"), F.col("dst").alias("id"))
    return pairs.most_shared(members, "shared_neighbor", "id", edges, k)


HERO_LINK_SUGGESTIONS_SQL = f"""{_UNDIRECTED_SQL},
s AS (SELECT x.dst AS id, y.dst AS suggested, count(*) AS shared FROM e x JOIN e y ON x.src = y.src AND x.dst <> y.dst GROUP BY ALL),
r AS (SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY shared DESC, suggested) AS INTEGER) AS rank, suggested, shared
      FROM s WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.src = s.id AND e.dst = s.suggested))
SELECT * FROM r WHERE rank <= 10
"""
