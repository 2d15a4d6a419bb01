"""Every stage of the corpus pipeline on made-up rows with nulls, repeated rows and clashing columns."""

import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

DOC = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that the stages also use as names of their own.
CLASH = ", key string, row string, size string, copies string, component_id string, component string, shard string"


def prose(seed, n=60):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 900, n))


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def docs(spark):
    near = prose(1) + " one more"
    rows = [(1, prose(1), "en", "a", 1), (2, near, None, "b", 2), (2, near, None, "b", 2), (3, None, None, None, None), (4, "", "en", "a", 0), (5, "short", "en", None, 5)]
    rows += [(1, prose(1), "en", "a", 1), (6, "x" * 100_000, "en", "b", 3)] + [(10 + i, prose(10 + i), "en", "ab"[i % 2], 9) for i in range(30)]
    return spark.createDataFrame([(*r, *"abcdefg") for r in rows], DOC + CLASH)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_return_documents(spark, folder, docs, name, stage):
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns
    known = {repr(tuple(r)) for r in docs.collect()}
    rows = Counter(repr(tuple(r)) for r in got.collect())
    assert rows and rows.keys() <= known
    ids = Counter(r.doc_id for r in got.collect())
    if name == "near duplicates":
        assert ids == {i: 1 for i in [1, 3, 4, 5, 6, *range(10, 40)]}
    elif name != "source mix":
        assert ids == Counter(r.doc_id for r in docs.collect())  # clean documents stay
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_dropping_copies_moves_no_texts(spark, folder):
    texts = [prose(1), prose(1), prose(2), prose(3)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], DOC)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # like tables that are too large for it
    try:
        got = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in got.collect()) == [0, 2, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Exchange hashpartitioning" not in plan


def test_last_stage_assigns_every_row(spark, folder, docs):
    got = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in docs.collect())
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1
