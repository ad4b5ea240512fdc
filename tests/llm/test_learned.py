"""Whitening against plain linear algebra, and learnt quality on held-out documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import ODD, SCHEMA, prose, table
from tierflow.llm import learned_quality, whitening


def _whole(rows):
    x = np.array(rows, dtype=np.float64)
    centred = x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-variances)
    return centred @ axes[:, order] / np.sqrt(np.maximum(variances[order], 1e-30)), variances[order] / variances.sum()


def test_whitening_equals_plain_algebra(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 64)
    pick = np.random.default_rng(3)
    rows = (pick.normal(size=(900, 6)) @ pick.normal(size=(6, 6)) * 50).round().astype(int).tolist()
    odd = [None, [], [1, None, 3, 4, 5, 6], [1, 2], rows[0]]  # the last is a repeated row and counts
    vectors = spark.createDataFrame([(i, row) for i, row in enumerate(rows + odd)], "vec_id long, vector array<long>").repartition(4)
    found, totals = whitening.whiten(vectors.withColumns({"row": F.lit("x"), "whitened": F.lit(1)}), components=4)
    used = rows + odd[-1:]
    want, shares = _whole(used)
    got = {r.vec_id: r.whitened for r in found.collect()}
    assert sorted(got) == [*range(900), 904] and totals["n"] == 901 and totals["sums"] == np.sum(used, axis=0).tolist()
    ours = np.array([got[i] for i in sorted(got)])
    signs = np.sign((ours * want[:, :4]).sum(axis=0))
    assert np.allclose(ours * signs, want[:, :4], atol=1e-8) and np.allclose(totals["explained"], shares[:4])
    assert totals["identity_error"] < 1e-9


def test_whitening_without_variance_or_rows(spark):
    kind = "vec_id long, vector array<long>"
    found, totals = whitening.whiten(spark.createDataFrame([(1, [2, 3]), (2, [2, 3])], kind))
    assert [r.whitened for r in found.collect()] == [[], []] and totals["explained"] == []
    found, totals = whitening.whiten(spark.createDataFrame([(1, [2, 3]), (2, [4, 3])], kind))
    assert sorted(abs(r.whitened[0]) for r in found.collect()) == [1, 1] and totals["explained"] == [1]
    assert whitening.whiten(spark.createDataFrame([], kind))[0].count() == 0


def test_embeddings_that_are_no_numbers_are_left_out(spark, tmp_path):
    rows = [(1, [0.5, -0.25]), (2, [1.0, 0.0]), (3, [-1.01, 0.3]), (4, [float("nan"), 0.0]), (5, [float("inf"), 0.0]), (6, None), (7, [None, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(64 * np.array([r[1] for r in rows[:3]], dtype=np.float32).astype(float)).astype(int) + 1_000_000
    apart = ((3 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert sorted((r.vec_id, r.component, r.n, r.deviation) for r in got) == [(i + 1, c, 3, apart[i]) for i in range(3) for c in (1, 2)]


def test_quality_of_held_out_documents(spark, sf001):
    found = learned_quality.document_scores(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    rows = found.select("quality", "predicted").collect()
    for quality in (0, 1):
        assert np.mean([r.predicted == quality for r in rows if r.quality == quality]) > 0.95


def test_quality_of_odd_texts(spark):
    texts = [*ODD, "again and again " * 30_000, *[prose(i, 90) for i in range(40)], *[prose(i, 60).replace(" ", " $% ") for i in range(40)]]
    measured = learned_quality.with_statistics(table(spark, enumerate(texts), "statistics good"))
    first = len(ODD) + 1
    # Half of the good texts are known; one has both labels, one label belongs to no document.
    labels = [(i, 1) for i in range(first, first + 20)] + [(first, 0), (None, 1), (5, None), (10**6, 1)]
    model = learned_quality.learn_quality(measured, spark.createDataFrame(labels, "doc_id long, quality int"), prior=0.5)
    scores = {r.doc_id: r.score for r in learned_quality.scored(measured, model).collect()}
    assert len(scores) == len(texts) and all(0 <= x <= 1 for x in scores.values())
    assert min(scores[i] for i in range(first, first + 40)) > 0.5 > max(scores[i] for i in range(first + 40, first + 80))
    nothing = learned_quality.learn_quality(measured, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in learned_quality.scored(measured, nothing).collect()} == {0.5}
    empty = learned_quality.with_statistics(spark.createDataFrame([], SCHEMA))
    assert learned_quality.scored(empty, learned_quality.learn_quality(empty, spark.createDataFrame(labels, "doc_id long, quality int"))).count() == 0


def test_risk_is_least_and_its_rest_not_negative():
    pick = np.random.default_rng(5)
    prior, bad, good = 0.5, pick.normal(size=(400, 2)), pick.normal(size=(400, 2)) + 2
    mean = lambda x: (y := np.hstack([np.ones((len(x), 1)), x])).T @ y / len(x)
    for known in (good, good[:12]):  # few examples make the plain minimum's rest negative
        of_good, of_all = mean(known), mean(np.concatenate([bad, good]))

        def risk(w):
            loss = lambda m, sign: w @ m @ w - 2 * sign * w @ m[0] + 1
            return prior * loss(of_good, 1) + max(0, loss(of_all, -1) - prior * loss(of_good, -1))

        found = learned_quality.least_risk(of_good, of_all, prior)
        assert all(risk(found) <= risk(found + step) + 1e-3 for step in pick.normal(size=(300, 3)) * 0.2)
