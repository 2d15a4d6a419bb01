"""Readers, split writers, lookups and plan shapes.

Every row and line in this file is made up for the tests.
"""

import contextlib
import glob
import io
import os

import pytest
from pyspark.sql import functions as F
from kestrel.sources.sinks import write_splits


def test_write_splits_copies_rows_after_sorting_them(spark, scratch):
    plans = []

    def label(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return rows.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("copy"))

    write_splits(spark.range(1000).select((-F.col("id")).alias("key")), scratch, ["copy"], ["key"], label=label)
    assert plans[0].startswith("Sort [key")
    for copy in (1, 2):
        files = sorted(glob.glob(f"{scratch}/copy={copy}/part-*"))
        assert [int(line) for f in files for line in open(f)] == list(range(-999, 1))


def test_write_splits_sorted_outputs(spark, scratch):
    rows = [(u, m, s, "test" if s % 3 == 0 else "base") for s, (u, m) in enumerate(
        [(3, 1), (1, 9), (2, 2), (1, 1), (3, 0), (2, 5), (1, 3), (10, 1), (2, 1)])]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, seq long, split string")
    out = os.path.join(scratch, "splits")
    write_splits(df.repartition(4), out, ["split"], ["user_id", "movie_id", "seq"])
    for split in ("base", "test"):
        folder = os.path.join(out, f"split={split}")
        text = []
        for name in sorted(os.listdir(folder)):
            if name.startswith("part-"):
                with open(os.path.join(folder, name)) as f:
                    text += [tuple(int(x) for x in line.split("\t")) for line in f.read().splitlines()]
        want = sorted((u, m, s) for u, m, s, sp in rows if sp == split)
        assert text == want


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
