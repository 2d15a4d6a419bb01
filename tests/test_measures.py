"""Pairs, graph measures, sessions, histories, releases and cross-validation against plain Python on small made-up rows."""

import glob
import math
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from kestrel.operators import graph, history, joins, sessions
from kestrel.plans import heroes, publish, ratings, search

RNG = np.random.default_rng(11)
#: User 0 rates everything, most others little.
RATED = [(u, i, int(RNG.integers(1, 6)) if u % 5 else 3) for u in range(60) for i in range(40) if u == 0 or (u * 7 + i * 3) % 11 < 3]
#: Vertex 0 is linked to all others but the last one, which is alone.
EDGES = sorted({(0, i) for i in range(1, 50)} | {(a, b) for a, b in combinations(range(1, 50), 2) if (a * b) % 7 == 1 and b - a < 20} | {(60, 61)})


@pytest.fixture()
def small_graph(spark):
    ids = {v for e in EDGES for v in e} | {99}
    return graph.Graph(spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(EDGES, "a long, b long"))


def neighbours():
    near = defaultdict(set)
    for a, b in EDGES:
        near[a].add(b)
        near[b].add(a)
    return near


@pytest.mark.parametrize("stretch, crowd", [(100, 0), (5_000, 0), (sessions.STRETCH, 0), (100, 50), (sessions.STRETCH, joins.CROWD)])
def test_sessions_do_not_depend_on_stretches(spark, stretch, crowd):
    events = [(1, int(t), int(t) % 4) for t in np.cumsum(RNG.choice([0, 5, 30, 31, 90, 400], 600))]  # most events are user 1's
    events += [(2, 50, 1), (2, 80, 1), (2, 111, 2), (3, None, 5), (4, -20, 1), (4, 10, None), (4, 10, None)]
    events += [(None, 50, 1), (None, 90, 1)]
    want = []
    for u, t, i in sorted((e for e in events if None not in e[:2]), key=lambda e: e[:2]):
        if not want or want[-1]["user"] != u or t - want[-1]["end"] > 30:
            want.append({"user": u, "start": t, "n": 0, "items": set()})
        want[-1].update(end=t, n=want[-1]["n"] + 1)
        want[-1]["items"] |= {i} - {None}
    got = sessions.sessions(spark.createDataFrame(events, "u long, t long, i long").repartition(4), "u", "t", "i", 30, "items", stretch, crowd=crowd).collect()
    assert Counter(tuple(r) for r in got) == Counter((s["user"], s["start"], s["end"], s["n"], len(s["items"])) for s in want)


@pytest.mark.parametrize("stretch, crowd", [(10, 0), (history.STRETCH, 0), (10, 100), (history.STRETCH, joins.CROWD)])
def test_running_means_use_earlier_rows_only(spark, stretch, crowd):
    rows = [(i, int(RNG.integers(0, 3)), int(RNG.integers(0, 60)), int(RNG.integers(1, 6))) for i in range(300)]
    odd = [(300, None, 5, 1), (301, 0, None, 1)]
    got = history.running_means(spark.createDataFrame(rows + odd, "i int, k int, t long, v int"), "k", "t", "v", "p", stretch, crowd).collect()
    assert len(got) == len(rows)
    for r in got:
        earlier = [v for _, k, t, v in rows if k == r.k and t < r.t]
        assert (r.p_n, r.p_mean) == (len(earlier), sum(earlier) / len(earlier) if earlier else None)


def test_sessions_move_each_row_once(spark):
    df = spark.range(1000).selectExpr("id % 7 AS u", "id AS t", "id % 5 AS i")
    plan = sessions.sessions(df, "u", "t", "i", 30, "items")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan


def test_running_means_move_each_row_once(spark):
    df = spark.range(1000).selectExpr("id % 7 AS k", "id AS t", "1 AS v")
    plan = history.running_means(df, "k", "t", "v", "p")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan


def test_released_files_agree(spark, data_root, scratch):
    rows = publish.publish_rating_dataset(spark, os.path.join(data_root, "sf0.01"), scratch).collect()
    files = {name: [line.rstrip("\n") for p in sorted(glob.glob(f"{scratch}/{name}/part-*")) for line in open(p, encoding="utf-8")] for name in ("ratings", "users", "movies", "info")}
    written = [tuple(int(v) if v else None for v in line.split("\t")) for line in files["ratings"]]
    assert Counter(written) == Counter((r.user_no, r.movie_no, r.rating, r.rated_at) for r in rows)
    assert written != sorted(written, key=lambda r: (r[0], r[1]))
    users, movies = ([int(line.split("|")[0]) for line in files[name]] for name in ("users", "movies"))
    assert users == list(range(1, len({r.user_no for r in rows}) + 1)) and movies == list(range(1, len({r.movie_no for r in rows}) + 1))
    assert files["info"] == [f"{len(users)} users", f"{len(movies)} items", f"{len(rows)} ratings"]
    assert min(Counter(r.user_no for r in rows).values()) >= 20


def test_search_index_finds_lines(spark, scratch):
    lines = [(1, "The cat, the CAT!"), (2, "a dog"), (3, "The dog and the cat"), (4, ""), (5, "a dog")]
    search.write_index(search.index_words(spark.createDataFrame(lines, "line_no long, value string")), f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    got = {(r.word, r.line_no): (r.n, r.line_count, r.weight) for r in index.collect()}
    want = {}
    for line, text in lines:
        for word, n in Counter(re.findall(r"\w+", text.lower())).items():
            held = sum(word in re.findall(r"\w+", t.lower()) for _, t in lines)
            want[word, line] = n, held, n * math.log(5 / held)
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert all(math.isclose(got[k][2], want[k][2]) for k in want)
    assert [r.line_no for r in search.search(index, ["Cat", "dog"]).collect()] == [3, 1, 2, 5]


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    for path in glob.glob(f"{data_root}/sf0.001/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con
