"""The tree of hashes against one built leaf by leaf."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tests.llm.rows import ODD, SCHEMA, table
from tierflow.llm import manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    fields = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return _hash(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _path(levels, place):
    for nodes in levels[:-1]:
        first = place // 8 * 8
        yield nodes[first:place], nodes[place + 1 : first + 8]
        place //= 8


def _expected(rows, received):
    groups = {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        groups.setdefault(row.lang, []).append(row)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: _levels([_leaf(r, r.text) for r in groups[lang]]) for lang in langs}
    top = _levels([trees[lang][-1][0] for lang in langs])
    for at, lang in enumerate(langs):
        for place, row in enumerate(groups[lang]):
            path = [*_path(trees[lang], place), *_path(top, at)]
            text = received(row)
            node, copied = _leaf(row, row.text if text is None else text), []
            for before, after in path:
                node = _hash(*before, node, *after)
                copied.append(node)
            proof = _hash(*("".join(before + after) for before, after in path))
            changed = text is not None and text != row.text
            yield row.doc_id, (trees[lang][0][place], trees[lang][-1][0], top[-1][0], proof, node, copied if changed else None)


def test_versions_and_proofs_over_several_blocks(spark):
    # 8,300 documents in one language: two full blocks and a third with a few; the other languages have odd rows and single ones.
    many = spark.range(8300).select(F.col("id").alias("doc_id"), F.concat(F.lit("Text "), "id").alias("text"), F.lit("en").alias("lang"), F.lit("a").alias("source"), F.lit(5).cast("long").alias("n_chars"))
    few = table(spark, [(9000 + i, text, lang, None) for i, (text, lang) in enumerate(zip([*ODD, "B", "C"], [None] * 9 + ["", "é", "de"]))])
    docs = many.unionByName(few).withColumn("size", F.lit(1)).repartition(5)
    third = F.col("doc_id") % 3 == 0
    got = {r[0]: tuple(r[1:]) for r in manifest.manifest(docs, F.when(third, F.lower("text"))).collect()}
    want = dict(_expected(docs.collect(), lambda row: row.text.lower() if row.doc_id % 3 == 0 and row.text is not None else None))
    assert got == want


def test_small_manifests(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    (row,) = manifest.manifest(table(spark, [(1, "x")])).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == _hash() and row.copied_nodes is None
    again = manifest.manifest(table(spark, [(1, "y"), (1, "x"), (1, "x"), (None, "x")])).collect()
    assert len(again) == 4 and {r.folded_root for r in again} == {again[0].root}
