"""A manifest that proves for each document that it is part of a data set and unchanged.

Every document's digest is a leaf.  The leaves of a source, in order of their ids, are hashed
three at a time into parents until one node is left, and the nodes of all sources are hashed
in the same way into one root.  Whoever knows the root can check a single document with the
few digests beside its path.

One window serves several levels.  Rows lie in the order of the leaves; a node is held by its
first row, and its siblings are found by lagging and leading over as many rows as a node of
that level covers.  First rows hash parents, and the rows behind them take over what they
found.  Windows span ``SPAN`` leaves each, so a source of any size is spread over many tasks;
the nodes that windows end with form a smaller forest that is treated alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.numbering import number_in_order
from kestrel.operators.joins import broadcast_if_bounded
from kestrel.sources.workspace import materialize

CHILDREN = 3
LEVELS = 7
SPAN = CHILDREN**LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_STEP = "struct<left: string, right: string>"


def digest(*parts: Column | str) -> Column:
    """SHA-256 of all parts, one after another, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column | str) -> Column:
    """The digest of a document's values; null and text that looks like it differ."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to, given the siblings on its path."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings on a path, level by level from the leaf, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _climb(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree, place, size, node``) with ``node`` some levels up and the ``proof`` that leads there."""
    part = Window.partitionBy("tree", "part").orderBy("place")
    so_far = part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = nodes.withColumn("part", F.floor(F.col("place") / SPAN)).withColumn("proof", F.array().cast(f"array<{_STEP}>"))
    for level in range(LEVELS):
        width = CHILDREN**level
        slot = F.floor(F.col("place") / width) % CHILDREN
        first, parent, more = F.col("place") % width == 0, F.col("place") % (width * CHILDREN) == 0, F.col("size") > width
        sides = {f"before{i}": F.lag("node", width * i).over(part) for i in range(1, CHILDREN)}
        sides |= {f"after{i}": F.lead("node", width * i).over(part) for i in range(1, CHILDREN)}
        # lags and leads that leave the run of siblings or the tree count as nothing
        left = F.concat(*[F.when(slot >= i, F.col(f"before{i}")).otherwise("") for i in reversed(range(1, CHILDREN))])
        right = F.concat(*[F.coalesce(F.when(slot + i < CHILDREN, F.col(f"after{i}")), F.lit("")) for i in range(1, CHILDREN)])
        rows = (
            rows.withColumns(sides)
            .withColumn("step", F.when(first, F.struct(left.alias("left"), right.alias("right"))))
            .withColumn("above", F.when(parent, digest("step.left", "node", "step.right")))
            .withColumns({"step": F.last("step", ignorenulls=True).over(so_far), "above": F.last("above", ignorenulls=True).over(so_far)})
            .withColumn("proof", F.when(more, F.concat("proof", F.array("step"))).otherwise(F.col("proof")))
            .withColumn("node", F.when(more, F.col("above")).otherwise(F.col("node")))
            .drop("step", "above", *sides)
        )
    return rows


def prove(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Paths to the top of each tree: ``(nodes with proof and top, (tree, top))``.

    ``nodes`` has ``tree, place, size, node``: places count from 0 in each tree, and ``size``
    is the number of the tree's nodes.
    """
    climbed = _climb(nodes)
    tops = materialize(
        climbed.where(F.col("place") % SPAN == 0)
        .select("tree", F.col("part").alias("place"), F.ceil(F.col("size") / SPAN).alias("size"), "node"), "manifest-nodes"
    )
    if not tops.where("size > 1").head(1):
        return climbed.withColumnRenamed("node", "top").drop("part"), tops.select("tree", F.col("node").alias("top"))
    upper, ends = prove(tops)
    upper = upper.select("tree", F.col("place").alias("part"), F.col("proof").alias("upper"), "top")
    joined = climbed.join(broadcast_if_bounded(upper, bound_by=tops), ["tree", "part"])
    return joined.withColumn("proof", F.concat("proof", "upper")).drop("upper", "part", "node"), ends


def build_manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, keep: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id, source, leaf, subroot, root, proof`` for every row of ``docs``, and the columns in ``keep``.

    A leaf is the digest of the values in ``columns``.  ``proof`` lists the siblings on the
    path to the root, as texts to put before and after a node.  Documents without a source
    form the first source; null ids come first in theirs, and rows that repeat an id are
    leaves of their own, ordered by their digests.  An empty table gives an empty manifest.
    """
    keep = keep or {}
    leaves = materialize(
        docs.select(
            F.col("doc_id").alias("id"), F.col("source").alias("group"), leaf_digest(*columns).alias("leaf"),
            F.struct(F.lit(0), *[c.alias(name) for name, c in keep.items()]).alias("kept"), F.monotonically_increasing_id().alias("row"),
        ),
        "manifest-leaves",
    )
    ordered = number_in_order(leaves, ["group", "id", "leaf", "row"], "at")
    groups = ordered.groupBy("group").agg(F.min("at").alias("start"), F.count("*").alias("size"))
    trees = number_in_order(groups, ["group"], "tree").withColumnRenamed("group", "name")
    nodes = ordered.join(broadcast_if_bounded(trees), F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("at") - F.col("start")).alias("place"), "size", F.col("leaf").alias("node"), "leaf", "id", "group", "kept"
    )
    below, subroots = prove(nodes)
    above, _ = prove(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(trees.count()).alias("size"), F.col("top").alias("node")))
    above = above.select(F.col("place").alias("tree"), F.col("proof").alias("upper"), F.col("top").alias("root"))
    return below.join(broadcast_if_bounded(above, bound_by=trees), "tree").select(
        F.col("id").alias("doc_id"), F.col("group").alias("source"), "leaf", F.col("top").alias("subroot"), "root",
        F.concat("proof", "upper").alias("proof"), *[F.col("kept")[name].alias(name) for name in keep],
    )
