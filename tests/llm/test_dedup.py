"""Exact and near duplicates and repeated passages, against brute force."""

from __future__ import annotations

import hashlib
import re

from tests.llm.rows import ODD, SCHEMA, prose, table
from tierflow.llm import components, exact_dedup, near_dedup, sentences


def test_exact_duplicates(spark):
    rows = [(i, text) for i, text in enumerate([*ODD, *ODD[:4], "Same", "same", "Same", *["hot"] * 50])]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(table(spark, rows, "file keeper group_size")).collect()}
    for i, text in rows:
        same = [j for j, other in rows if (other or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(got[i]) == (i, max(same), len(same), i == max(same), digest)


def test_one_row_of_each_text_stays(spark):
    docs = table(spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, ""), (5, "b"), (5, "b")])
    assert sorted((r.doc_id, r.text) for r in exact_dedup.without_duplicates(docs).collect()) == [(2, "a"), (4, ""), (5, "b")]
    assert exact_dedup.without_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digest_state_goes_on_with_new_files(spark, tmp_path):
    digests = exact_dedup.F
    for ids in ([1, 2], [3]):
        rows = spark.createDataFrame([(i, "d", "f") for i in ids], "doc_id long, text_sha256 string, file string")
        rows.write.mode("append").parquet(str(tmp_path / "digests"))
        groups = exact_dedup.update_state(spark, str(tmp_path / "digests"), rows.schema, str(tmp_path))
    assert [(r.doc_id, r.group_size) for r in groups.select(digests.col("keeper.doc_id"), "group_size").collect()] == [(3, 3)]


def _shingles(text, width):
    words = [re.sub("[A-Z]", lambda x: x[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates_against_all_pairs(spark):
    texts, base = [*ODD, *ODD, "One two THREE", "one TWO three"], prose(1, 120).split()
    for i in range(60):  # copies with up to eight changed words, which link to some others only
        copy = list(base)
        for j in range(i % 9):
            copy[(i * 7 + j * 13) % 120] = f"new{i}x{j}"
        texts.append(" ".join(copy))
    texts += [prose(i, 40) + " " + prose(99, 30) for i in range(2, 12)]  # share a passage only
    for width, percent in ((3, 90), (5, 80)):
        sets = [_shingles(text, width) for text in texts]
        label = list(range(len(texts)))
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    old, new = sorted((label[a], label[b]), reverse=True)
                    label = [new if x == old else x for x in label]
        docs = table(spark, enumerate(texts), "n component digest")
        got = near_dedup.near_duplicates(docs, width, percent).collect()
        assert sorted(map(tuple, got)) == [(i, len(sets[i]), label[i]) for i in range(len(texts))]


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_dedup.without_near_duplicates(table(spark, [(1, None), (2, "")])).count() == 2


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(101, 100), (100, 102), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_repeated_passages_are_removed_once(spark):
    passage = prose(1, 60) + "."
    rows = [(3, f"{prose(2, 30)}. {passage} {prose(3, 30)}."), (5, f"{prose(4, 30)}.\n{passage.upper()}\n{prose(5, 30)}."), (9, passage), *enumerate(ODD, 10)]
    got = {r.doc_id: r for r in sentences.without_repeated_passages(table(spark, rows, "run first")).collect()}
    old = dict(rows)
    assert all(got[i].text == old[i] and not got[i].removed for i in old if i not in (5, 9))
    assert got[9].text == "" and got[5].text == f"{prose(4, 30)}.\n{prose(5, 30)}."
    (place,) = got[5].removed
    assert old[5][place.start : place.end].strip() == passage.upper()
    assert sentences.without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeats_without_sentence_ends_are_found_at_any_place(spark):
    passage = prose(1, 400).replace(".", "")
    rows = [(i, " ".join([prose(10 + i, 30 + i).replace(".", ""), passage, prose(50 + i, 40).replace(".", "")])) for i in range(12)]
    got = {r.doc_id: r for r in sentences.without_repeated_passages(table(spark, rows)).collect()}
    assert got[0].text == rows[0][1]
    for i, text in rows[1:]:
        gone = sum(len(text[place.start : place.end].split()) for place in got[i].removed)
        assert 300 <= gone <= 400
        assert len(sentences.sentences(text.encode())[3]) >= len(text.split()) / sentences.LONGEST


def test_short_last_sentence_of_a_repeat_is_removed(spark):
    passage = " ".join(" ".join(f"w{i}x{j}" for j in range(n)) + "." for i, n in enumerate([10, 10, 10, 5]))
    rows = [(1, f"{passage} One two three."), (2, f"Four five six. {passage} Seven eight nine.")]
    got = {r.doc_id: r.text for r in sentences.without_repeated_passages(table(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "Four five six. Seven eight nine."}


def test_texts_of_different_length_and_from_a_template(spark):
    base = prose(1, 300).split()
    texts = [" ".join(base[: 300 - i]) for i in range(0, 60, 3)]  # each contains the next
    texts += [" ".join([*base[:282], *prose(100 + i, 18).split()]) for i in range(12)]  # share 94 % of their words
    sets = [_shingles(text, 3) for text in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = sorted((label[a], label[b]), reverse=True)
                label = [new if x == old else x for x in label]
    got = near_dedup.near_duplicates(table(spark, enumerate(texts)), 3, 90).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == list(enumerate(label))
