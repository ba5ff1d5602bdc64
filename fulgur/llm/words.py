"""Words of many texts at once, as numbers.

A word is a run of ASCII letters, digits and all characters beyond ASCII; A-Z
count as a-z. Hashes come from running sums over the bytes, so no word is ever a
Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled together up to this many bytes; a longer one is handled alone.
CHUNK_BYTES = 1_000_000

_LETTER = np.zeros(256, np.uint8)
for _c in [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]:
    _LETTER[_c] = _c
_LETTER[65:91] = _LETTER[97:123]

_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly; different numbers stay different."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    """The first powers of the hash's base, and those of its inverse."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


@dataclass(frozen=True)
class Words:
    """The words of some texts; ``first[i]`` to ``first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    begins: np.ndarray  # in bytes of UTF-8, from the start of the text
    ends: np.ndarray
    first: np.ndarray

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words, and where the runs of each text begin.

        A text with fewer words has none.
        """
        n = max(len(self.hashes) - size + 1, 0)
        hashes = np.zeros(n, np.uint64)
        with np.errstate(over="ignore"):
            for k in range(size):
                hashes = hashes * np.uint64(_BASE) + self.hashes[k:k + n]
        inside = np.zeros(len(self.hashes) + 1, np.int64)
        lasts = np.maximum(self.first[1:] - size + 1, self.first[:-1])
        np.add.at(inside, self.first[:-1], 1)
        np.add.at(inside, lasts, -1)
        inside = np.cumsum(inside)[:n] > 0
        counts = lasts - self.first[:-1]
        return mix(hashes[inside]), np.concatenate([[0], np.cumsum(counts)])


def words_of(texts: list[bytes]) -> Words:
    """Words of UTF-8 texts."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    letters = _LETTER[data]
    edges = np.flatnonzero(np.diff(letters != 0)) + 1
    begins, ends = edges[::2], edges[1::2]
    with np.errstate(over="ignore"):
        sums = np.zeros(len(data) + 1, np.uint64)
        powers, inverse = _powers(len(data))
        np.cumsum(letters.astype(np.uint64) * powers[:len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[begins]) * inverse[begins])
    starts = np.cumsum([1] + [len(x) + 1 for x in texts])
    first = np.searchsorted(begins, starts)
    base = np.repeat(starts[:-1], np.diff(first))
    return Words(hashes, begins - base, ends - base, first)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the texts in each fit CHUNK_BYTES, unless a single one is longer."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch[column].cast(pa.large_binary())).fill_null(0))
        at = 0
        while at < batch.num_rows:
            n = max(1, int(np.searchsorted(np.cumsum(sizes[at:at + 4000]), CHUNK_BYTES)))
            yield batch.slice(at, n)
            at += n


def utf8(column: pa.Array) -> list[bytes]:
    return column.cast(pa.large_binary()).to_pylist()
