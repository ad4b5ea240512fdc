"""Language, quality, mixing and conversations, and the whole pipeline."""

from __future__ import annotations

import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD, SCHEMA, prose, table
from tierflow.llm import language, mixing, quality, quotes
from tierflow.llm.tables import with_running_sums


def test_running_sums_over_all_partitions(spark):
    rows = spark.range(1000).withColumn("n", F.col("id") % 7).repartition(5)
    got = with_running_sums(rows, [F.col("id")], {"before": F.col("n")}).orderBy("id").collect()
    assert [r.before for r in got] == [sum(j % 7 for j in range(i)) for i in range(1000)]


def test_language_on_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    docs = table(spark, [(i, text, "en" if i % 2 else None) for i, text in enumerate(["the cat and the dog", "le chat et le chien", *ODD])], "score")
    found = language.with_language(docs, language.learn_profiles(docs)).collect()
    for row in found:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or ""))) and 0 <= row.score <= 1
    nothing = language.learn_profiles(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in language.with_language(docs, nothing).collect()} == {"und"}


def test_copies_of_a_text_count_once_in_a_profile(spark):
    texts = [(prose(i, 60), "en") for i in range(20)]
    once, often = (language.learn_profiles(table(spark, [(i, *row) for i, row in enumerate(rows)]), 100) for rows in (texts, texts + [("zq " * 90, "en")] * 400))
    added = language.learn_profiles(table(spark, [(i, *row) for i, row in enumerate([*texts, ("zq " * 90, "en")])]), 100)
    assert often.languages == once.languages == ["en"]
    for text in ("zq", texts[0][0]):
        assert often.predict(text) == added.predict(text)


def test_text_statistics():
    text = "a b c x a b c\n# $é\n \n# $é\na b c"
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = list(zip(words, words[1:], words[2:]))
    repeated = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    assert quality.text_statistics(text) == (len(words), sum(map(len, words)), 4, 1, len(repeated), 4)
    assert quality.text_statistics(None) == quality.text_statistics(" \n") == (0, 0, 0, 0, 0, 0)


def _least_determinant(x, starts=300):
    """Squared distances by the smallest determinant over many starts, each followed until it stays the same."""
    least, pick, found = np.array(quality._LEAST_SPREAD), np.random.default_rng(5), []
    for _ in range(starts):
        core = x[pick.choice(len(x), 8, replace=False)]
        for _ in range(30):
            sizes, axes = np.linalg.eigh(np.cov(core.T, bias=True) * quality._CORE_SCALE / np.outer(least, least))
            apart = (x - core.mean(axis=0)) / least @ axes
            distances = (apart**2 / np.maximum(sizes, 1)).sum(axis=1)
            core = x[np.argsort(distances)[: int(quality.CORE * len(x))]]
        found.append((np.log(np.maximum(sizes, 1)).sum(), distances))
    return min(found, key=lambda f: f[0])[1]


def test_outliers_equal_those_of_a_search_from_many_starts(spark):
    # Made-up statistics: a fifth of the documents lies apart in a dense cloud.
    pick = np.random.default_rng(3)
    words = np.exp(np.append(pick.normal(6, 1.2, 400), pick.normal(9.5, 0.2, 100))).astype(int) + 60
    chars = (words * np.exp(np.append(pick.normal(1.6, 0.15, 400), pick.normal(2.9, 0.02, 100)))).astype(int)
    symbols = (chars * np.append(pick.uniform(0, 0.01, 400), pick.uniform(0.3, 0.35, 100))).astype(int)
    rows = [(i, "en", "a", *map(int, (words[i], chars[i], symbols[i], 0, 0, 10))) for i in range(500)]
    kinds = "".join(f", {name} long" for name in quality._STATISTICS)
    got = {r.doc_id: r.distance for r in quality.outlier_distances(spark.createDataFrame(rows, f"doc_id long, lang string, source string{kinds}")).collect()}
    want = _least_determinant(np.array([np.log(words), np.log(chars / words), np.sqrt(symbols / chars), words * 0, words * 0]).T)
    assert all(want[400:] > quality.MAX_DISTANCE) and sum(want[:400] > quality.MAX_DISTANCE) < 8
    assert all((got[i] > quality.MAX_DISTANCE) == (want[i] > quality.MAX_DISTANCE) for i in range(500) if abs(want[i] - quality.MAX_DISTANCE) > 2)


def test_outliers_are_found_within_their_group(spark):
    rows = [(i, prose(i, 150 + i % 40), "en", f"s{i % 2}") for i in range(400)]
    rows += [(1000 + i, re.sub(" ", " ## $$ ", prose(i, 150)), "en", "s1") for i in range(9)]
    rows += [(2000 + i, text, None, None) for i, text in enumerate([*ODD, prose(7, 200)])]
    got = {r.doc_id: r for r in quality.rated(table(spark, rows, "n d distance")).collect()}
    assert len(got) == len(rows) and all(got[i].kept for i in range(400)) and got[2000 + len(ODD)].kept
    assert not any(got[1000 + i].kept for i in range(9)) and all(got[2000 + i].base_failed for i in range(len(ODD)))
    assert quality.rated(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_without_language_and_source_are_a_group_of_their_own(spark):
    marked = [(i, prose(i, 150 + i % 40).replace(" ", " ## $$ "), None, None) for i in range(250)]
    small = [(1000 + i, prose(i, 150 + i % 40), "en", f"s{i % 15}") for i in range(120)]
    assert all(r.kept for r in quality.rated(table(spark, marked + small)).collect())


def test_repeated_lines_are_outliers_where_none_are_usual(spark):
    def lines(seed, again):
        short = [prose(seed * 100 + i, 2) for i in range(5)]
        return "\n".join([*short, prose(seed, 150 + seed % 40).replace(". ", ".\n", 5), *short[:again]])

    rows = [(i, lines(i, 0)) for i in range(200)] + [(1000 + i, lines(1000 + i, 5)) for i in range(5)]
    got = {r.doc_id: r for r in quality.rated(table(spark, rows)).collect()}
    assert all(got[i].kept for i in range(200))
    assert not any(got[1000 + i].kept or got[1000 + i].base_failed for i in range(5))


def test_mix_reaches_its_targets(spark):
    rows = [(i, prose(i, 20 + i % 60), "en", source) for i, source in enumerate((["a"] * 30 + ["b"] * 300 + ["c"] * 60 + [None] * 200))]
    docs = table(spark, [*rows, (5000, None, "en", "empty"), (5001, "", None, "empty")], "size rate target")
    sizes = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(mixing.n_words(F.col("text"))).alias("n")).collect()}
    weights = dict(zip(["a", "b", "c", "empty", None], [5, 2, 1, 5, 2]))
    targets, free, left = {}, set(sizes), sum(sizes.values())
    while over := {s for s in free if left * weights[s] / sum(weights[x] for x in free) > 3 * sizes[s]}:
        targets |= {s: 3 * sizes[s] for s in over}
        free, left = free - over, left - sum(3 * sizes[s] for s in over)
    targets |= {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
    mixed = mixing.mix(docs)
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.n_words(F.col("text"))).alias("n")).collect()}
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id").count().where("count > 3").count() == 0
    for source, target in targets.items():
        assert abs(taken.get(source, 0) - target) <= 0.02 * target
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_conversations_from_quotes(spark):
    # Made-up mails: 4 answers 2, which answers 1; 5 quotes something unknown; 3 is in another thread.
    mails = [
        (1, "t", "Shall we\nmeet?"), (2, "t", "> Shall we meet?\nYes, at noon."), (3, "u", "> Yes, at noon.\nWhy?"),
        (4, "t", "Good.\r\n> Yes, at  noon.\r\n>> shall we\r\n> > meet?"), (5, "t", "> Never said.\n\nHm."), (6, "t", None), (None, "t", "x"), (7, None, ">"), (7, None, ">"),
    ]
    got = quotes.link_quotes(spark.createDataFrame(mails, "message_id long, thread string, text string")).orderBy("conversation_id", "position").collect()
    assert [(r.conversation_id, r.position, r.message_id, r.reply_to, r.quote_levels, r.text) for r in got] == [
        (1, 0, 1, None, 0, "Shall we\nmeet?"), (1, 1, 2, 1, 1, "Yes, at noon."), (1, 2, 4, 2, 2, "Good."),
        (3, 0, 3, None, 1, "Why?"), (5, 0, 5, None, 1, "Hm."), (6, 0, 6, None, 0, ""), (7, 0, 7, None, 1, ""),
    ]


def test_parts_of_messages_are_linked(spark):
    # Made-up mails: 3 quotes one paragraph of 1, 4 answers between the lines of 2, 5 quotes a part of 4 and a greeting that 3 has as well.
    mails = [
        (1, "t", "Hello,\n\nthe first plan\nis too dear.\n\nThe second is late."), (2, "t", "Who comes?\nWho pays?"),
        (3, "t", "> The first plan is\n> too dear.\n\nHello,\nwhy?"), (4, "t", "> Who comes?\nAll of us.\n> Who pays?\nNobody does."),
        (5, "t", "> Hello,\n> Nobody does.\nGood."), (6, "t", "> ---\n> Unknown.\nNo.\n---"), (7, "t", "> ---\nYes."),
    ]
    got = quotes.link_quotes(spark.createDataFrame(mails, "message_id long, thread string, text string")).collect()
    assert {r.message_id: r.reply_to for r in got} == {1: None, 2: None, 3: 1, 4: 2, 5: 4, 6: None, 7: None}


def test_very_long_message_is_parsed_in_linear_time(spark):
    # Made-up mails: 2 answers every other line of 1, which has 100,000 lines.
    lines = [f"point {i}" for i in range(100_000)]
    mails = [(1, "t", "\n".join(lines)), (2, "t", "\n".join(f"> {line}\nyes {i}" for i, line in enumerate(lines[::2])))]
    started = time.monotonic()
    got = quotes.link_quotes(spark.createDataFrame(mails, "message_id long, thread string, text string")).orderBy("message_id").collect()
    assert time.monotonic() - started < 60
    assert [(r.conversation_id, r.reply_to) for r in got] == [(1, None), (1, 1)]
    assert got[1].text == "\n".join(f"yes {i}" for i in range(50_000))
    assert quotes.link_quotes(spark.createDataFrame([], "message_id long, thread string, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_stages_keep_the_columns(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(tables_dir):
        pytest.skip("no such table folder")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tables_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert 0.6 * before < docs.count() <= before
    assert corpus_pipeline.run(spark, tables_dir).count() > 0
