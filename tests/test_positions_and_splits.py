"""Positions, per-key ordinals, holdouts and folds, including the bucketed paths used
on large inputs (forced here with tiny buckets) against brute force.

Every row and line in this file is made up for the tests.
"""

import random
from kestrel.operators.latest import first_occurrences, merge_latest, repeated_rows

RNG = random.Random(11)


def keyed(spark, keys):
    return spark.createDataFrame([(i + 1, k) for i, k in enumerate(keys)], "pos long, key string")


def _random_log(spark, n=400, seed=3):
    rnd = random.Random(seed)
    seqs = sorted(rnd.sample(range(1, 5 * n), n))
    users = [1 if rnd.random() < 0.35 else rnd.randint(2, 30) for _ in range(n)]
    times = [None if rnd.random() < 0.05 else rnd.randint(0, 1000) for _ in range(n)]
    rows = list(zip(seqs, users, times))
    return rows, spark.createDataFrame(rows, "seq long, user_id long, t long")


def test_first_occurrences_and_repeats_treat_nulls_as_equal(spark):
    df = spark.createDataFrame(
        [(1, 1, None), (2, 1, None), (3, 2, 5), (4, 2, 6), (5, 2, 5)], "seq long, u long, r int"
    )
    kept = sorted(r.seq for r in first_occurrences(df, ["u", "r"], "seq").collect())
    assert kept == [1, 3, 4]
    assert repeated_rows(df, ["u", "r"]).first().repeats == 2


def test_merge_latest_is_order_independent(spark):
    schema = "u long, m long, rating int, t long, seq long"
    a = spark.createDataFrame([(1, 1, 3, 10, 1), (1, 2, 4, 10, 2)], schema)
    b = spark.createDataFrame([(1, 1, 5, 20, 3), (1, 2, 1, 5, 4)], schema)
    keys, order, values = ["u", "m"], ["t", "seq"], ["rating"]
    one = merge_latest(merge_latest(None, a, keys, order, values), b, keys, order, values)
    two = merge_latest(merge_latest(None, b, keys, order, values), a, keys, order, values)
    again = merge_latest(one, b, keys, order, values)
    want = {(1, 1, 5, 20, 3), (1, 2, 4, 10, 2)}
    for df in (one, two, again):
        assert {tuple(r) for r in df.collect()} == want


def test_sketches_within_their_bounds(spark):
    from kestrel.operators import sketches

    rnd = random.Random(5)
    rows = [(k, rnd.randint(0, 1000), f"w{min(int(rnd.paretovariate(1.2)), 5000)}") for k in range(3) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k int, v int, w string")
    medians = {r.k: r.m for r in sketches.approx_median_by_key(df, "k", "v", "m", accuracy=1000).collect()}
    for k, m in medians.items():
        vals = [v for kk, v, _ in rows if kk == k]
        assert sum(v < m for v in vals) <= 0.51 * len(vals) + 1
        assert sum(v > m for v in vals) <= 0.51 * len(vals) + 1
    distinct = {r.k: r.d for r in sketches.approx_distinct_by_key(df, "k", "v", "d").collect()}
    for k, d in distinct.items():
        exact = len({v for kk, v, _ in rows if kk == k})
        assert abs(d - exact) <= 0.05 * exact + 1
    total = len(rows)
    counts = {}
    for _, _, w in rows:
        counts[w] = counts.get(w, 0) + 1
    hitters = {r.item: r.n for r in sketches.heavy_hitters(df.repartition(7), "w", 0.01, 0.005).collect()}
    for w, c in counts.items():
        if c >= 0.01 * total:
            assert w in hitters
        if c < 0.005 * total:
            assert w not in hitters
    for w, n in hitters.items():
        assert abs(n - counts[w]) <= 0.005 * total
