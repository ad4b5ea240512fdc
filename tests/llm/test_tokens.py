"""Token counts, packed sequences and compressed shards, against the libraries and round trips."""

from __future__ import annotations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.rows import ODD, SCHEMA, prose, table
from tierflow.llm import grammar, packing, token_counts
from tierflow.llm.tokens import encoder, tokenizer_file

TEXTS = [*ODD, prose(1, 3000), " ".join(["again and again"] * 2000), "a\n b\n\nc \nd", " lead", "trail ", "it's 'll <b", "<|endoftext|>x"]


def _ids(name, text, end):
    found = Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids
    return [*found, end]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_library(name):
    got = [np.frombuffer(ids, "<u4").tolist() + [0] for ids in encoder(tokenizer_file(name)).encode(t or "" for t in TEXTS * 2)]
    assert got == [_ids(name, text, 0) for text in TEXTS] * 2


def test_packed_pieces_join_to_the_documents(spark):
    docs = table(spark, enumerate(TEXTS), "part start ids").repartition(3)
    pieces = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), length=512).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = _ids("byte_bpe_50k.json", text, packing.END_ID)
        assert np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist() == ids
        assert {p.doc_tokens for p in own} == {len(ids)}
    at = 0
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(at, 512) and piece.offset + piece.length <= 512
        at += piece.length
    assert packing.pack(spark.createDataFrame([], SCHEMA), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_compressed_shards_round_trip(spark, tmp_path, monkeypatch):
    docs = table(spark, [(100 - i, text) for i, text in enumerate(TEXTS)], "part place symbols").repartition(3)
    grammar.write_ids(docs, tokenizer_file("word_bpe_49k.json"), str(tmp_path / "ids"))
    at = 0
    for row in sorted(grammar.read_ids(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.doc_id):
        ids = _ids("word_bpe_49k.json", TEXTS[100 - row.doc_id], grammar.END_ID)
        assert (row.start, row.n_tokens) == (at, len(ids)) and np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)
    grammar.write_ids(spark.createDataFrame([], SCHEMA), tokenizer_file("word_bpe_49k.json"), str(tmp_path / "none"))
    assert grammar.read_ids(spark, str(tmp_path / "none")).count() == 0


def test_single_documents_are_read_from_their_own_symbols(spark, tmp_path):
    texts = {i: text for i, text in enumerate([*TEXTS, "again and again " * 500, None])}
    path, name = str(tmp_path / "ids"), "word_bpe_49k.json"
    grammar.write_ids(table(spark, [*texts.items(), (None, "x")]), tokenizer_file(name), path)
    wanted = [0, len(TEXTS), len(TEXTS) + 1, 10**6]
    for start, n in ((0, None), (0, 1), (7, 5), (333, 700), (10**9, 3)):
        got = {r.doc_id: r.ids for r in grammar.read_some_ids(spark, path, wanted, start, n).collect()}
        assert got == {i: _ids(name, texts[i], grammar.END_ID)[start:][:n] for i in wanted[:3]}
    assert grammar.read_some_ids(spark, path, []).count() == 0


def test_grammar_shortens_repetitive_ids():
    ids = np.array([5, 6, 7, 8, 2] * 4000 + [9, 9, 9] * 1000, dtype=np.uint32)
    symbols, rules = grammar.compress(ids, 2, 49408)
    lengths = grammar.expansion_lengths(rules, 49408)
    assert len(symbols) < len(ids) / 3 and np.array_equal(grammar.expand(symbols, rules, lengths, 49408), ids)


def test_grammar_covers_what_repeats_less_often():
    pick = np.random.default_rng(1)
    text = np.append(pick.integers(3, 49408, 2000), 2)
    ids = np.concatenate([part for _ in range(20) for part in (text, np.append(pick.integers(3, 49408, 100), 2))]).astype(np.uint32)
    symbols, rules = grammar.compress(ids, 2, 49408)
    lengths = grammar.expansion_lengths(rules, 49408)
    assert len(symbols) < len(ids) / 10 and np.array_equal(grammar.expand(symbols, rules, lengths, 49408), ids)


def test_grammar_keeps_wide_symbols_only_where_they_pay():
    pick = np.random.default_rng(2)
    for copies, wide in ((5, False), (30, True)):
        ids = np.tile(np.append(pick.integers(3, 49408, 30000), 2), copies).astype(np.uint32)
        symbols, rules = grammar.compress(ids, 2, 49408)
        lengths = grammar.expansion_lengths(rules, 49408)
        assert (49408 + len(rules) > 1 << 16) == wide and np.array_equal(grammar.expand(symbols, rules, lengths, 49408), ids)


def test_token_counts_equal_library(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    want = [len(x) for x in SentencePieceProcessor(model_file=path).encode([text or "" for text in TEXTS])]
    got = sorted(map(tuple, token_counts.with_token_counts(table(spark, enumerate(TEXTS), "n_tokens"), path).collect()))
    assert got == [(i, len((text or "").encode()), n, n > 4096) for i, (text, n) in enumerate(zip(TEXTS, want))]
    small = token_counts.TokenCounter(path, chunk=100, overlap=4)  # splices often, and widens in runs without a stable place
    assert small.counts([text or "" for text in TEXTS]) == want
