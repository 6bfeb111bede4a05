"""A Merkle manifest of a dataset: one digest for all rows, one per source, and a proof for every row.

The rows of a source are the leaves of a tree. Three neighbouring nodes at a time
become their parent, whose digest is the SHA-256 of theirs written one after the
other in hexadecimal; the last run of a level may be shorter. The tops of the sources
are the leaves of one more tree, whose top is the root of the dataset.

The nodes of a level are cut into blocks of ``BLOCK`` neighbours, aligned so that no
run crosses two blocks. A block holds each of its levels as one string of digests:
fixed-width substrings of it are hashed to the next level, and what flanks a node in
its run are its siblings. The tops of the blocks are the next, 243 times smaller table
of nodes, and so on until each tree has one node left. So a task holds one block at a
time, however many rows a source has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logframe.llm.frames import saved
from logframe.operators.joins import join_lookup
from logframe.operators.ordering import sort_with_position

RUN, LEVELS, WIDTH = 3, 5, 64
BLOCK = RUN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_SIBLINGS = "array<struct<left:string, right:string>>"


def leaf_digest(fields: Sequence[str | Column] = FIELDS) -> Column:
    """SHA-256 over all fields, each as its number of bytes, a colon and its text, or ``-`` if it is NULL."""
    texts = [(F.col(field) if isinstance(field, str) else field).cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*written), 256)


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (RUN * WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(level.substr(i * RUN * WIDTH + 1, F.lit(RUN * WIDTH)), 256)), "")


def _siblings(level: Column, depth: Column, at: Column) -> Column:
    """What stands left and right of the ancestor of node ``at`` in its run of ``level``."""
    node = F.floor(at / F.pow(F.lit(RUN), depth)).cast("int")
    first = node - node % RUN
    return F.struct(
        level.substr(first * WIDTH + 1, (node - first) * WIDTH).alias("left"),
        level.substr((node + 1) * WIDTH + 1, (first + RUN - 1 - node) * WIDTH).alias("right"),
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """``tree, block, nodes, levels``: every block with its nodes in order and all its levels, the last one a single digest."""
    node = F.struct("position", "digest", "row")
    # Only the sole block of a small tree stops rising before the last level, as soon as one node is left.
    height = F.when((F.col("block") > 0) | (F.size("nodes") == BLOCK), LEVELS).otherwise(
        F.ceil(F.round(F.log(F.size("nodes")) / F.log(F.lit(RUN)), 9)).cast("int")
    )
    leaves = F.array(F.array_join(F.col("nodes.digest"), ""))
    rise = F.slice(F.array(*[F.lit(i) for i in range(LEVELS)]), F.lit(1), height)
    # Dealt out by block, so the nodes of a large tree never meet in one task.
    return (
        nodes.withColumn("block", F.floor(F.col("position") / BLOCK))
        .repartition("tree", "block")
        .groupBy("tree", "block")
        .agg(F.sort_array(F.collect_list(node)).alias("nodes"))
        .withColumn("levels", F.aggregate(rise, leaves, lambda up, _: F.concat(up, F.array(_parents(F.element_at(up, -1))))))
    )


def _proofs(nodes: DataFrame) -> DataFrame:
    """``tree, position, digest, row, top, proof`` for nodes ``tree, position, digest, row``.

    ``position`` counts from 0 without gaps in each tree; ``top`` is the digest that
    is left of the tree, and ``proof`` the siblings on the way there.
    """
    steps = []
    while True:
        steps.append(saved(_blocks(nodes)))
        tops = steps[-1].select("tree", F.col("block").alias("position"), F.element_at("levels", -1).alias("digest"))
        if steps[-1].where("block > 0").isEmpty():
            break
        nodes = tops.withColumn("row", F.lit(None).cast("string"))
    found = tops.select("tree", "position", F.col("digest").alias("top"), F.array().cast(NO_SIBLINGS).alias("above"))
    for step in reversed(steps):
        at = F.col("position") % BLOCK
        own = F.transform(F.expr("slice(levels, 1, size(levels) - 1)"), lambda level, depth: _siblings(level, depth, at))
        found = (
            step.join(found.withColumnRenamed("position", "block"), ["tree", "block"])
            .select("tree", "levels", "top", "above", F.inline("nodes"))
            .select("tree", "position", "digest", "row", "top", F.concat(own, "above").alias("above"))
        )
        if step is not steps[0]:
            found = found.select("tree", "position", "top", "above")
    return found.withColumnRenamed("above", "proof")


def merkle_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, keep: Column | None = None) -> DataFrame:
    """``doc_id, source, leaf, subroot, root, proof, kept`` of every row.

    ``proof`` lists what stands left and right of the row's ancestors, from the leaf to
    the root; :func:`fold_proof` computes the root from it. ``kept`` is the column
    ``keep`` of the row, which no digest covers. Leaves stand in the order of ``doc_id`` (NULL first), equal ids in
    the order of their digests; sources in the order of their UTF-8 bytes, NULL first as
    a source of its own. Repeated rows are leaves of their own. An empty table gives no
    rows. Other columns are not used.
    """
    # A source as text that is never NULL and sorts like the source.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    row = F.struct(F.col("doc_id").alias("doc_id"), (F.lit(None) if keep is None else keep).alias("kept"))
    leaves = docs.select(tree.alias("tree"), leaf_digest(fields).alias("digest"), row.alias("row"))
    order = [F.col("tree").asc(), F.col("row.doc_id").asc_nulls_first(), F.col("digest").asc()]
    leaves = sort_with_position(leaves, order)
    starts = saved(leaves.groupBy("tree").agg(F.min("position").alias("start")))
    leaves = join_lookup(leaves, starts, "tree", starts.count()).withColumn("position", F.col("position") - F.col("start"))
    sources = _proofs(leaves.select("tree", "position", "digest", "row"))
    subroots = sort_with_position(sources.where("position = 0").select("tree", F.col("top").alias("digest")), [F.col("tree").asc()])
    roots = saved(_proofs(
        subroots.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("position"), "digest", F.col("tree").alias("row"))
    ).select(F.col("row").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("above")))
    return join_lookup(sources, roots, "tree", roots.count()).select(
        "row.doc_id",
        F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("source"),
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.concat("proof", "above").alias("proof"),
        F.col("row.kept").alias("kept"),
    )


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, written one after the other."""
    return F.sha2(F.array_join(F.transform(proof, lambda side: F.concat(side["left"], side["right"])), ""), 256)
