"""Prepare the documents table for language-model training, one stage after another.

Each stage takes ``(spark, docs, sf_dir)``, works on everything that the stage before it kept
and returns the documents that remain, in the columns of ``documents``.  The last stage
returns the shard and slot of each row.

Documents without text pass every filter: nothing in them is toxic, a copy or a leak.  Repeated
rows become one in the second stage.  Further columns, whatever their names, are handed on.
An empty table gives an empty result.

``run`` writes every stage's result to the shared work folder and reads it back, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import toxicity
from kestrel.llm.decontamination import drop_contaminated
from kestrel.llm.jaccard import link_near_duplicates
from kestrel.llm.mixing import mix_sources
from kestrel.llm.sharding import shard_documents
from kestrel.operators.joins import broadcast_if_bounded
from kestrel.sources.tables import read_table
from kestrel.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic language."""
    labels = read_table(spark, sf_dir, "labels")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(read_table(spark, sf_dir, "documents"), labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Of repeated rows of a document one stays.  Only the ids of copies travel, not the texts,
    unless there are too many ids to send them to all tasks.
    """
    copies = materialize(link_near_duplicates(docs, count_links=False).where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    kept = docs.join(broadcast_if_bounded(copies), "doc_id", "left_anti").select(*docs.columns)
    repeated = materialize(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated-ids")
    if not repeated.head(1):
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice."""
    copies = mix_sources(docs).where("copies > 0").select("doc_id", "source", "copies")
    same = docs["source"].eqNullSafe(copies["source"]) & docs["doc_id"].eqNullSafe(copies["doc_id"])
    own = [docs[c] for c in docs.columns]
    return docs.join(copies, same).select(*own, F.explode(F.array_repeat(F.lit(1), copies["copies"])).alias("_copy")).select(*own)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every row, copies of a text together where they fit."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
