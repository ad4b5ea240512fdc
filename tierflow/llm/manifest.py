"""A Merkle manifest of the documents: a tree of hashes that shows which document has changed.

Documents are the leaves of one tree per language, in ascending id order, and the
roots of these trees are the leaves of the last one. Eight consecutive nodes have
one parent.

The tree is persistent. A changed leaf makes a new version that shares all nodes
but the leaf's own ancestors, which are copied. Four levels at a time form aligned
blocks of 4096 nodes, each handled by one task. The nodes above a block are the
same for all its leaves, so they are worked out once and sent down to it; there
each version goes on to its own root. No task ever holds more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.tables import documents, prepare_workers, stored

FANOUT = 8
LEVELS = 4
BLOCK = FANOUT**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(**fields: Column) -> Column:
    """Hash of a row's fields in order, each with its length in bytes; null is a hyphen."""
    texts = [value.cast("string") for value in fields.values()]
    marked = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*marked), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the number of earlier rows in the same ``tree``, and ``size``, the number of all its rows."""
    ranged = stored(rows.repartitionByRange("tree", *order).withColumn("_range", F.spark_partition_id()), "ordered-leaves")
    parts = ranged.groupBy("tree", "_range").agg(F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "_range", before.alias("_before"), F.sum("_n").over(tree).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "_range").orderBy(*order)) - 1
    return ranged.withColumn("place", within).join(parts, ["tree", "_range"]).withColumn("place", F.col("place") + F.col("_before")).drop("_range", "_before")


def _blocks(nodes: DataFrame, *names: str) -> DataFrame:
    """One row per aligned block with its nodes' ``names`` as arrays in order."""
    members = F.array_sort(F.collect_list(F.struct("place", *names))).alias("m")
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.first("size").alias("size"), members)
    return grouped.select("tree", "block", "size", *(F.col(f"m.{name}").alias(name) for name in names))


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of a block, their parents and so on, in a tree that has ``size`` nodes beside these."""
    levels = [nodes]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def _parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The topmost node of each block, as a node of the tree that is left above."""
    for batch in batches:
        rows = batch.to_pylist()
        tops = [_levels(row["digest"], row["size"])[-1][0] for row in rows]
        sizes = [-(-row["size"] // BLOCK) for row in rows]
        yield pa.RecordBatch.from_arrays(
            [batch.column("tree"), batch.column("block"), pa.array(sizes, pa.int64()), pa.array(tops, pa.string())], ["tree", "place", "size", "digest"]
        )


def _sides(levels: list[list[str]]) -> list[list[tuple[str, str]]]:
    """For each node below the top: its siblings to the left and to the right."""
    found = []
    for nodes in levels[:-1]:
        runs = (nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT))
        found.append([("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))])
    return found


def _path(sides: list[list[tuple[str, str]]], place: int) -> list[tuple[str, str]]:
    """The siblings on the way from a node to the top of its block."""
    return [level[place // FANOUT**i] for i, level in enumerate(sides)]


_ABOVE = "before array<string>, after array<string>, subroot string, root string"


def _node_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole path of every node in blocks that know the path above them."""
    for batch in batches:
        for row in batch.to_pylist():
            sides = _sides(_levels(row["digest"], row["size"]))
            n = len(row["digest"])
            paths = [_path(sides, i) for i in range(n)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["tree"]] * n, pa.string()),
                    pa.array([row["block"] * BLOCK + i for i in range(n)], pa.int64()),
                    *(pa.array([[x[side] for x in path] + row[name] for path in paths], pa.list_(pa.string())) for side, name in enumerate(("before", "after"))),
                    *(pa.array([row[name]] * n, pa.string()) for name in ("subroot", "root")),
                ],
                ["tree", "place", "before", "after", "subroot", "root"],
            )


def _above(nodes: DataFrame, last: bool = False) -> DataFrame:
    """For the nodes that are left of all trees: ``tree``, ``block`` (their place) and the path up to the root.

    The path has the siblings before and after it on each level. ``last`` is set
    for the tree over all languages, which has no tree above it.
    """
    if (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        blocks = stored(_blocks(nodes, "digest"), "tree-blocks")
        upper = _above(stored(blocks.mapInArrow(_parents, "tree string, place long, size long, digest string"), "tree-nodes"), last)
        found = blocks.join(upper, ["tree", "block"]).mapInArrow(_node_paths, f"tree string, place long, {_ABOVE}")
        return stored(found.withColumnRenamed("place", "block"), "tree-paths")
    if last:
        none = F.array().cast("array<string>")
        return nodes.select("tree", F.col("place").alias("block"), none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    subroots = nodes.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest")
    subroots = stored(_numbered(subroots, ["language"]), "language-roots")
    upper = _above(subroots.select("tree", "place", "size", "digest"), last=True).drop("tree", "subroot")
    joined = subroots.join(upper, F.col("place") == F.col("block"))
    return joined.select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("block"), "before", "after", F.col("digest").alias("subroot"), "root")


def _versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Check every leaf of each block against the root, and copy the ancestors of changed ones."""
    for batch in batches:
        ids = batch.schema.field("doc_id").type.value_type
        for row in batch.to_pylist():
            sides = _sides(_levels(row["digest"], row["size"]))
            above = list(zip(row["before"], row["after"]))
            rows = []
            for i, (leaf, changed) in enumerate(zip(row["digest"], row["changed"])):
                path = _path(sides, i) + above
                node = leaf if changed is None else changed
                copied = [node := _hash(before + node + after) for before, after in path]
                rows.append((leaf, _hash("".join(map("".join, path))), node, None if changed is None or changed == leaf else copied))
            leaves, proofs, folded, copied = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_id"], ids),
                    pa.array(leaves),
                    *(pa.array([row[name]] * len(rows), pa.string()) for name in ("subroot", "root")),
                    pa.array(proofs),
                    pa.array(folded),
                    pa.array(copied, pa.list_(pa.string())),
                ],
                ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "copied_nodes"],
            )


def manifest(docs: DataFrame, received_text: Column | None = None) -> DataFrame:
    """Leaf, roots and proof of every document, and whether ``received_text`` still leads to the root.

    ``leaf`` is the hash of the fields ``FIELDS``, ``subroot`` the root of the
    language's tree and ``root`` that of the whole. ``proof_sha256`` is the hash of
    all siblings on the way up. ``folded_root`` follows from these siblings and the
    document with ``received_text`` instead of its text (null: the text itself), and
    ``copied_nodes`` are the new ancestors in the version of a changed document, from
    the lowest to the root.

    A null language has a tree of its own. Ids should be unique; rows that share
    one are ordered by their hash. The length of a text doesn't matter here, since
    only hashes leave the scan. An empty table has no rows.
    """
    prepare_workers(docs.sparkSession)
    fields = {name: F.col(name) for name in FIELDS}
    changed = F.lit(None).cast("string") if received_text is None else F.when(received_text.isNotNull(), leaf_digest(**fields | {"text": received_text}))
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))  # keeps the order, null first
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf_digest(**fields).alias("digest"), changed.alias("changed"))
    blocks = stored(_blocks(_numbered(leaves, ["doc_id", "digest"]), "doc_id", "digest", "changed"), "leaf-blocks")
    nodes = stored(blocks.select("tree", "block", "size", "digest").mapInArrow(_parents, "tree string, place long, size long, digest string"), "tree-nodes")
    kind = docs.schema["doc_id"].dataType.simpleString()
    hashes = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, copied_nodes array<string>"
    return blocks.join(_above(nodes), ["tree", "block"]).mapInArrow(_versions, f"doc_id {kind}, {hashes}")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check all documents against their manifest after a third of them arrived in lower case."""
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = manifest(documents(spark, tables_dir), F.when(third, lower)).drop("copied_nodes")
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
