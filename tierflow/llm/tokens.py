"""Token ids of whole texts by the ``tokenizers`` library.

Byte-pair merges never cross a word, so the ids of a text are those of its words
in order, each taken with the white space before it and without the comma or full
stop after it. Each worker lets the library
encode a distinct piece once and keeps the ids of recent pieces in tables of fixed
size, looked up by a 64-bit hash for many pieces at a time. Texts with very long
words or unusual white space, and tokenizers with other rules, are encoded whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

from tierflow.llm.words import pieces, slices

# Places for pieces and for their ids: about 70 MB for each worker and tokenizer.
KEPT_PIECES = 1 << 21
KEPT_IDS = 1 << 23
LONGEST_PIECE = 1000
_BYTES_AT_ONCE = 1 << 20
_PIECES_AT_ONCE = 100


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Recent:
    """Ids of recent pieces. New ids overwrite the oldest, and a piece another one with the same place."""

    def __init__(self):
        self._hashes = np.zeros(KEPT_PIECES, dtype=np.uint64)
        self._firsts = np.full(KEPT_PIECES, -KEPT_IDS, dtype=np.int64)
        self._counts = np.zeros(KEPT_PIECES, dtype=np.int32)
        self._ids = np.zeros(KEPT_IDS, dtype="<u4")
        self._written = 0

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each piece begin, how many there are, and which pieces are unknown.

        What is found stays valid while fewer than half of ``KEPT_IDS`` are added.
        """
        places = (hashes % np.uint64(KEPT_PIECES)).astype(np.int64)
        firsts = self._firsts[places]
        unknown = (self._hashes[places] != hashes) | (self._written - firsts > KEPT_IDS // 2)
        return firsts, self._counts[places], np.flatnonzero(unknown)

    def add(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Keep the ids of new pieces; returns where each begins."""
        firsts = self._written + np.cumsum(counts) - counts
        self._ids[(self._written + np.arange(len(ids))) % KEPT_IDS] = ids
        self._written += len(ids)
        places = (hashes % np.uint64(KEPT_PIECES)).astype(np.int64)
        self._hashes[places], self._firsts[places], self._counts[places] = hashes, firsts, counts
        return firsts

    def forget(self, hashes: np.ndarray) -> None:
        self._firsts[(hashes % np.uint64(KEPT_PIECES)).astype(np.int64)] = -KEPT_IDS

    def joined(self, firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of successive pieces."""
        before = np.cumsum(counts) - counts
        return self._ids[(np.repeat(firsts - before, counts) + np.arange(counts.sum())) % KEPT_IDS]


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without added special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        rules = json.loads(self._library.to_str())
        self.size = self._library.get_vocab_size()
        self._spaces = _space_rule(rules)
        self._mark = next(((x["content"], x["id"]) for x in rules["added_tokens"] if x["special"]), None)
        # Punctuation after a letter always begins a new word, unless an added token spans both.
        self._cut = self._spaces == "leading" and not any(set(x["content"]) & set(".,;:!?") for x in rules["added_tokens"])
        self._line = self._encode("\n") if self._spaces == "leading" else []
        self._recent = _Recent() if self._spaces and self._mark else None

    def _encode(self, text: str) -> np.ndarray:
        (found,) = self._library.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, dtype="<u4")

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size >= _BYTES_AT_ONCE:
                yield from self._encoded(some)
                some, size = [], 0
        yield from self._encoded(some)

    def _encoded(self, texts: list[str]) -> Iterator[bytes]:
        """Encode by pieces, about a megabyte at a time; texts with a piece that can't stand alone go to the library."""
        found: list[list[bytes]] = [[] for _ in texts]
        whole = set(() if self._recent else range(len(texts)))
        group, size = [], 0
        for at, text in enumerate(texts if self._recent else []):
            for part in slices(text.encode()):
                if group and size + len(part) > _BYTES_AT_ONCE:
                    whole |= self._by_piece(group, found)
                    group, size = [], 0
                group.append((at, part))
                size += len(part)
        if group:
            whole |= self._by_piece(group, found)
        for at, text in enumerate(texts):
            yield self._encode(text).tobytes() if at in whole else b"".join(found[at])

    def _by_piece(self, group: list[tuple[int, bytes]], found: list[list[bytes]]) -> set[int]:
        """Add the ids of each part of a text to ``found``; returns the texts that must be encoded whole."""
        data = b"".join(part for _, part in group)
        borders = np.cumsum([len(part) for _, part in group])
        hashes, ends = pieces(data, borders, self._cut)
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        odd = np.flatnonzero(ends - starts > LONGEST_PIECE)
        firsts, counts, unknown = self._recent.find(hashes)
        unknown = np.setdiff1d(unknown, odd)
        counts[odd] = 0
        if len(unknown):
            new, example, same = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            example = unknown[example]
            texts = [data[start:end].decode() for start, end in zip(starts[example].tolist(), ends[example].tolist())]
            order, ids, counted = self._new_pieces(texts)
            begins, sizes = np.empty((2, len(new)), dtype=np.int64)
            begins[order], sizes[order] = self._recent.add(new[order], ids, counted), counted
            firsts[unknown], counts[unknown] = begins[same], sizes[same]
            if self._spaces == "leading":
                # White space other than the usual would join that of the next piece.
                joins = np.array([text[-1].isspace() and text[-1] not in " \t\n\v\f\r" for text in texts])
                self._recent.forget(new[joins])
                odd = np.concatenate([odd, unknown[joins[same]]])
        ids = self._recent.joined(firsts, counts)
        total = np.concatenate([[0], np.cumsum(counts)])
        stops = total[np.searchsorted(ends, borders, side="right")].tolist()
        for (at, _), start, stop in zip(group, [0, *stops], stops):
            found[at].append(ids[start:stop].tobytes())
        return {group[part][0] for part in np.searchsorted(borders, ends[odd]).tolist()}

    def _new_pieces(self, new: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The order in which pieces are encoded, their ids in it and how many each has.

        Many pieces are encoded as one string. Where white space matters, a line break
        tells those without one apart at the least cost; for others a special token does.
        """
        mark, mark_id = self._mark
        by_line, by_mark, alone = [], [], []
        for i, piece in enumerate(new):
            if "<" in piece:  # could be a special token itself
                alone.append(i)
            elif len(self._line) == 1 and (piece[0] == " " or not piece[0].isspace()) and not piece[1:2].isspace() and not piece[-1].isspace():
                by_line.append(i)
            else:
                by_mark.append(i)
        ids = [self._encode(new[i]) for i in alone]
        sizes = [np.array([len(x) for x in ids], dtype=np.int64)]
        for some, sign, sign_id in ((by_line, "\n", self._line[0] if len(self._line) else 0), (by_mark, mark, mark_id)):
            for at in range(0, len(some), _PIECES_AT_ONCE):
                joined = self._encode(sign.join([new[i] for i in some[at : at + _PIECES_AT_ONCE]]))
                signs = np.flatnonzero(joined == sign_id)
                ids.append(np.delete(joined, signs))
                sizes.append(np.diff(np.concatenate([[-1], signs, [len(joined)]])) - 1)
        order = np.array([*alone, *by_line, *by_mark])
        return order, np.concatenate(ids), np.concatenate(sizes)


def _space_rule(rules: dict) -> str | None:
    """How the tokenizer treats white space, where its pieces are known to be independent.

    ``leading``: a word is encoded with the one space before it. ``dropped``:
    white space only separates words. None: other rules.
    """
    first = rules.get("pre_tokenizer") or {}
    if first.get("type") == "ByteLevel" and first.get("use_regex") and not first.get("add_prefix_space") and not rules.get("normalizer"):
        return "leading"
    steps = first.get("pretokenizers") or [{}]
    if steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert") and "\\s" in str(steps[0].get("pattern")):
        return "dropped"
    return None


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(path)
