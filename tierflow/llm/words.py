"""Words and word shingles of whole texts as 64-bit hashes, vectorised.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. In UTF-8 these six bytes never occur inside
another character, so words are found and hashed on the encoded bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_EXACT = np.arange(1, 257, dtype=np.uint64)
_LOWER = _EXACT.copy()
_LOWER[65:91] += np.uint64(32)
_LETTER, _STOP = np.zeros((2, 256), dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP[list(b".,;:!?")] = True

_powers = np.ones(1, dtype=np.uint64)
_inverse = np.ones(1, dtype=np.uint64)


def n_words(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers, _inverse
    if len(_powers) < size:
        size = max(size, _SLICE + 4096)
        step = np.full(size, _BASE, dtype=np.uint64)
        back = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        step[0] = back[0] = 1
        _powers, _inverse = np.multiply.accumulate(step), np.multiply.accumulate(back)
    return _powers, _inverse


def slices(data: bytes) -> Iterator[bytes]:
    """Pieces of about 1 MB that end at white space, so that no word is cut."""
    at = 0
    while len(data) - at > _SLICE:
        end = at + _SLICE
        while end < len(data) and data[end] not in b" \t\n\v\f\r":
            end += 1
        yield data[at:end]
        at = end
    yield data[at:] if at else data


def words(data: bytes, ignore_case: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word of a UTF-8 text, A-Z taken as a-z if wished."""
    values = _LOWER if ignore_case else _EXACT
    found, at = [], 0
    for part in slices(data):
        codes = np.frombuffer(part, dtype=np.uint8)
        inside = np.zeros(len(codes) + 2, dtype=np.int8)
        inside[1:-1] = ~_SPACE[codes]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        powers, inverse = _power_tables(len(codes) + 1)
        total = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(values[codes] * powers[: len(codes)], out=total[1:])
        found.append((mix((total[ends] - total[starts]) * inverse[starts]), starts + at, ends + at))
        at += len(part)
    return found[0] if len(found) == 1 else tuple(map(np.concatenate, zip(*found)))


def pieces(data: bytes, borders: np.ndarray, cut: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash and end of every word with the white space before it, so that all bytes are covered.

    Words also end at ``borders``, where one text follows another. ``cut`` parts a
    word where one of ``. , ; : ! ?`` follows a letter from A to z.
    """
    codes = np.frombuffer(data, dtype=np.uint8)
    last = np.zeros(len(codes) + 1, dtype=bool)  # whether a piece ends before a byte
    space = _SPACE[codes]
    last[1:-1] = space[1:] & ~space[:-1]
    if cut:
        last[1:-1] |= _LETTER[codes[:-1]] & _STOP[codes[1:]]
    last[borders] = True
    last[0] = False
    ends = np.flatnonzero(last)
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    powers, inverse = _power_tables(len(codes) + 1)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_EXACT[codes] * powers[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts]), ends


def word_hashes(data: bytes, ignore_case: bool = True) -> np.ndarray:
    """One hash per word in order."""
    return words(data, ignore_case)[0]


def run_hashes(hashes: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of words, given by its first word and the one after its last."""
    powers, inverse = _power_tables(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=total[1:])
    return mix((total[ends] - total[firsts]) * inverse[firsts] ^ (ends - firsts).astype(np.uint64))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words."""
    n = max(0, len(hashes) - width + 1)
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(0xD6E8FEB86659FD93) + hashes[i : n + i])
    return total


def shingle_set(data: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words has its whole word sequence as one shingle, and one
    without words has none.
    """
    hashes = word_hashes(data)
    if not len(hashes):
        return hashes
    total = windows(hashes, min(width, len(hashes)))
    total.sort()
    keep = np.ones(len(total), dtype=bool)
    np.not_equal(total[1:], total[:-1], out=keep[1:])
    return total[keep]
