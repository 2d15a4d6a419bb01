"""Streaming jobs on small invented logs that arrive in several files, with a restart
between arrivals: results equal the batch answers and nothing is counted twice.

Every row and line in this file is made up for the tests.
"""

import os
import time

from pyspark.sql import functions as F

from kestrel.streaming import jobs

RATINGS = "seq long, user_id long, movie_id long, rating int, rated_at long"
DAY = 86400


def arrive(spark, rows, schema, folder, stamp):
    """Append one file to the growing log, with a modification time that orders it."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    for name in os.listdir(folder):
        full = os.path.join(folder, name)
        if name.endswith(".parquet") and os.path.getmtime(full) > time.time() - 600:
            os.utime(full, (stamp, stamp))


def test_ingest_and_histogram_survive_restart(spark, scratch):
    log = os.path.join(scratch, "log")
    first = [(1, 1, 10, 5, 100), (2, 1, 10, 5, 100), (3, 2, 11, None, 100)]
    second = [(4, 2, 12, 7, 200), (5, 3, 10, 3, None), (6, 3, 11, 1, 300)]
    base = time.time() - 1000
    arrive(spark, first, RATINGS, log, base)
    jobs.ingest_rating_stream(spark, log, os.path.join(scratch, "ingest"), files_per_batch=1)
    jobs.rating_histogram_stream(spark, log, os.path.join(scratch, "hist"), files_per_batch=1)
    arrive(spark, second, RATINGS, log, base + 1)
    clean = jobs.ingest_rating_stream(spark, log, os.path.join(scratch, "ingest"), files_per_batch=1)
    hist = jobs.rating_histogram_stream(spark, log, os.path.join(scratch, "hist"), files_per_batch=1)
    assert sorted(r.seq for r in clean.collect()) == [1, 2, 6]
    quarantined = spark.read.parquet(os.path.join(scratch, "ingest", "quarantine"))
    assert sorted(r.seq for r in quarantined.collect()) == [3, 4, 5]
    assert {r.rating: r.n for r in hist.collect()} == {5: 2, None: 1, 7: 1, 3: 1, 1: 1}


def test_daily_counts_drop_rows_later_than_two_days(spark, scratch):
    log = os.path.join(scratch, "log")
    rows = [
        (1, 1, 1, 5, 10 * DAY),
        (2, 1, 2, 5, 9 * DAY),  # one day older than the newest so far: kept
        (3, 1, 3, 5, 7 * DAY),  # three days older: dropped
        (4, 1, 4, 5, None),  # no time: dropped
        (5, 1, 5, 5, 8 * DAY + 1),  # within two days of 10 * DAY: kept
        (6, 1, 6, 5, 12 * DAY),
        (7, 1, 7, 5, 10 * DAY - 1),  # more than two days before 12 * DAY: dropped
    ]
    base = time.time() - 1000
    arrive(spark, rows[:3], RATINGS, log, base)
    jobs.daily_rating_stream(spark, log, os.path.join(scratch, "daily"), files_per_batch=1)
    arrive(spark, rows[3:], RATINGS, log, base + 1)
    got = jobs.daily_rating_stream(spark, log, os.path.join(scratch, "daily"), files_per_batch=1)
    counts = {r.day.toordinal(): r.n for r in got.collect()}
    epoch = 719163  # date(1970, 1, 1).toordinal()
    assert counts == {epoch + 10: 1, epoch + 9: 1, epoch + 8: 1, epoch + 12: 1}


def test_spend_minimum_and_words_streams(spark, scratch):
    lines = "line_no long, value string"
    base = time.time() - 1000
    orders = os.path.join(scratch, "orders")
    arrive(spark, [(1, "7,x,0.10"), (2, "07,y,5.00"), (3, "")], lines, orders, base)
    jobs.customer_spend_stream(spark, orders, os.path.join(scratch, "spend"), files_per_batch=1)
    arrive(spark, [(4, "7,z,0.205"), (5, "8,w,bad")], lines, orders, base + 1)
    spend = jobs.customer_spend_stream(spark, orders, os.path.join(scratch, "spend"), files_per_batch=1)
    assert {r.customer: r.total for r in spend.collect()} == {"7": 0.30, "07": 5.0}

    weather = os.path.join(scratch, "weather")
    arrive(spark, [(1, "A,1,TMIN,-5"), (2, "A,1,TMIN,x"), (3, "B,1,tmin,-9")], lines, weather, base)
    arrive(spark, [(4, "A,2,TMIN,-7"), (5, "B,2,TMIN,3")], lines, weather, base + 1)
    low = jobs.station_minimum_stream(spark, weather, os.path.join(scratch, "low"))
    assert {r.station: r.min_reading for r in low.collect()} == {"A": -7.0, "B": 3.0}
    skipped = spark.read.parquet(os.path.join(scratch, "low", "quarantine"))
    assert [r.line_no for r in skipped.collect()] == [2]

    book = os.path.join(scratch, "book")
    arrive(spark, [(1, "The cat"), (2, "")], lines, book, base)
    words = os.path.join(scratch, "words")
    jobs.word_count_stream(spark, book, words, files_per_batch=1)
    arrive(spark, [(3, "the CAT's")], lines, book, base + 1)
    got = {r.word: r.n for r in jobs.word_count_stream(spark, book, words, files_per_batch=1).collect()}
    assert got == {"the": 2, "cat": 2, "": 1, "s": 1}


def test_popularity_stream_attaches_titles(spark, scratch):
    log = os.path.join(scratch, "log")
    movies = spark.createDataFrame(
        [(10, "Old", 1), (10, "New", 3), (11, "Other", 2)], "movie_id long, title string, line_no long"
    )
    arrive(spark, [(1, 1, 10, 5, 1), (2, 2, 10, 1, 2), (3, 2, 12, 3, 3)], RATINGS, log, time.time() - 1000)
    got = jobs.movie_popularity_stream(spark, log, os.path.join(scratch, "pop"), movies)
    assert {(r.movie_id, r.n, r.title) for r in got.collect()} == {(10, 2, "New"), (12, 1, None)}


def test_results_compact_into_snapshots(spark, scratch):
    from kestrel.streaming.state import latest_per_key, merged_result, write_batch

    root = os.path.join(scratch, "state")
    schema = "k string, n long"

    def latest(rows):
        return latest_per_key(rows, ["k"], ["n"])

    def total(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7), ("a", 3)], [("c", 6)]]
    for i, rows in enumerate(batches[:3]):
        write_batch(spark.createDataFrame(rows, schema), f"{root}/updates", i)
    assert {r.k: r.n for r in merged_result(spark, root, schema, latest, compact_every=2).collect()} == {"a": 2, "b": 1, "c": 5}
    assert os.path.isdir(os.path.join(root, "snapshot", "upto=2"))
    for i, rows in enumerate(batches[3:], start=3):
        write_batch(spark.createDataFrame(rows, schema), f"{root}/updates", i)
    assert {r.k: r.n for r in merged_result(spark, root, schema, latest, compact_every=2).collect()} == {"a": 3, "b": 7, "c": 6}
    assert os.path.isdir(os.path.join(root, "snapshot", "upto=4"))
    assert {r.k: r.n for r in merged_result(spark, root, schema, latest, compact_every=2).collect()} == {"a": 3, "b": 7, "c": 6}

    sums = os.path.join(scratch, "sums")
    for i, rows in enumerate(batches):
        write_batch(spark.createDataFrame(rows, schema), f"{sums}/updates", i)
        got = {r.k: r.n for r in merged_result(spark, sums, schema, total, compact_every=2).collect()}
    assert got == {"a": 6, "b": 8, "c": 11}


def test_late_ratings_join_sessions_once(spark, scratch):
    log, work = os.path.join(scratch, "log"), os.path.join(scratch, "sessions")
    base = time.time() - 1000
    arrive(spark, [(1, 1, 10, 5, 0), (2, 1, 11, 5, 3600), (3, 2, 10, None, 50), (4, 2, 10, 3, None)], RATINGS, log, base)
    first = jobs.rating_session_stream(spark, log, work, files_per_batch=1)
    assert sorted(map(tuple, first.collect())) == [(1, 0, 0, 1, 1), (1, 3600, 3600, 1, 1), (2, 50, 50, 1, 1)]
    arrive(spark, [(5, 1, 10, 4, 1800), (6, 1, 10, 4, 1800), (7, 1, 12, 1, 5401)], RATINGS, log, base + 1)
    for _ in range(2):  # the second run finds nothing new
        got = jobs.rating_session_stream(spark, log, work, files_per_batch=1)
        assert sorted(map(tuple, got.collect())) == [(1, 0, 3600, 4, 2), (1, 5401, 5401, 1, 1), (2, 50, 50, 1, 1)]
