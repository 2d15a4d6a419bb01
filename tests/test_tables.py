"""Jobs against their SQL statements over the given tables: the small copy with nulls,
repeated rows and repeated keys, and the smallest scale.
"""

import glob
import os
import re
from collections import Counter

import duckdb
import pytest

from kestrel.plans import heroes, ingest, orders, ratings, words


def _norm(v):
    # values are compared exactly, floating-point ones included
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return Counter(repr(tuple(_norm(x) for x in r)) for r in rows)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return folder, con


def _log(spark, folder, rows):
    """Write made-up ratings as a log folder."""
    df = spark.createDataFrame(rows, "seq long, user_id long, movie_id long, rating int, rated_at long")
    df.write.mode("overwrite").parquet(os.path.join(folder, "ratings.parquet"))


def _latest(rows):
    best = {}
    for seq, user, movie, rating, at in rows:
        if at is not None and rating is not None and 1 <= rating <= 5:
            best[user, movie] = max(best.get((user, movie), (-1,)), (at, seq, rating))
    return {k: (v[2], v[0], v[1]) for k, v in best.items()}


def test_upsert_merges_batches_in_any_order_and_survives_a_stop(spark, scratch, monkeypatch):
    rows = [(i * 3, i % 7, i % 5, i % 7, None if i % 11 == 0 else 1000 - i * (i % 3)) for i in range(160)]
    folder, target = os.path.join(scratch, "log"), os.path.join(scratch, "latest")

    def check(part, known, batches):
        _log(spark, folder, part)
        got = ingest.upsert_latest_ratings(spark, folder, target, batches=batches)
        assert {(r.user_id, r.movie_id): (r.rating, r.rated_at, r.seq) for r in got.collect()} == _latest(known)

    check(rows[80:120], rows[80:120], 3)
    check(rows[:40], rows[:40] + rows[80:120], 2)  # a late batch of lower positions
    check(rows[:41:40] + rows[1:40], rows[:41] + rows[80:120], 2)  # one row more
    versions = len(os.listdir(os.path.join(target, "tables")))
    check(rows[:41:40] + rows[1:40], rows[:41] + rows[80:120], 2)
    assert len(os.listdir(os.path.join(target, "tables"))) == versions  # nothing is merged twice

    # stop after a version is written and before its batches are listed
    complete, calls = ingest._complete, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        complete(*args)

    _log(spark, folder, rows)
    monkeypatch.setattr(ingest, "_complete", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.upsert_latest_ratings(spark, folder, target, batches=4)
    monkeypatch.setattr(ingest, "_complete", complete)
    check(rows, rows, 4)


def test_sorted_results_keep_their_order(spark, tables):
    folder, con = tables
    for job, sql in [
        (ratings.movie_popularity, ratings.MOVIE_POPULARITY_SQL),
        (ratings.movie_popularity_descending, ratings.MOVIE_POPULARITY_DESCENDING_SQL),
        (ratings.rating_histogram, ratings.RATING_HISTOGRAM_SQL),
        (ratings.users_by_occupation, ratings.USERS_BY_OCCUPATION_SQL),
        (orders.customer_spend, orders.CUSTOMER_SPEND_SQL),
        (words.word_count_raw, words.WORD_COUNT_RAW_SQL),
    ]:
        got = [tuple(_norm(x) for x in r) for r in job(spark, folder).collect()]
        assert got == [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def test_genre_profiles_keep_no_row_for_each_user_and_movie(spark, scratch):
    spark.createDataFrame(
        [(i, i % 2, i % 3, r, i) for i, r in enumerate([5, 4, 3, 2, 1, 9, None, 5])], "seq long, user_id long, movie_id long, rating int, rated_at long"
    ).write.parquet(f"{scratch}/ratings.parquet")
    spark.createDataFrame(
        [(m, f"m{m}", None, None, [int(g == m) for g in range(19)], m) for m in range(3)],
        "movie_id long, title string, release_date string, video_release_date string, genre_flags array<int>, line_no long",
    ).write.parquet(f"{scratch}/movies.parquet")
    got = ratings.user_genre_profile(spark, scratch)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in got.collect()} == {(0, 1, 1, 5.0), (0, 2, 1, 1.0), (0, 3, 1, 3.0), (1, 1, 1, 2.0), (1, 2, 2, 4.5)}
    assert not re.search(r"hashpartitioning\(user_id#\d+L?, movie_id", plan)
