"""Whole texts of an Arrow column as bytes, and 64-bit hashes of their words.

The functions work on runs of texts at a time, so that memory follows the run
and not the record batch.  Only the letters A-Z are folded to lower case, and
words are told apart on the UTF-8 bytes; bytes of other letters never equal a
separator.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
RUN_BYTES = 1 << 21


def _table(separators: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(separators)] = True
    return out


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = _table(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Every ASCII character except letters and digits.
NOT_ALPHANUMERIC = _table(bytes(b for b in range(128) if not chr(b).isalnum()))

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
#: Odd multipliers, one for each place in a run of words.
PLACES = _random.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept between calls."""
    global _powers, _inverses
    if len(_powers) < n:
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, RUN_BYTES), base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: row of the first, their bytes, and where each starts and ends.

    A null text is an empty one.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of a run of texts, and the number of words before each text."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, inverses = _powers_to(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words of one text; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out += words[k : k + n] * PLACES[k]
    return mix(out)


class HashIndex:
    """Finds which of many hashes are among a fixed set, each with its place in the set."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes, kind="stable")
        self.sorted = hashes[self.order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[hashes >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``hashes``, place in the set) of equal hashes."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
        low = np.searchsorted(self.sorted, hashes[maybe], "left")
        n = np.searchsorted(self.sorted, hashes[maybe], "right") - low
        ranks = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(maybe, n), self.order[np.repeat(low, n) + ranks]
