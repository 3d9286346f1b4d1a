"""Word and shingle hashes of whole texts, computed for many texts at once with numpy.

Words are runs of bytes other than the ASCII white space characters, with A-Z
in lower case. A word's hash is a polynomial over its bytes modulo 2**64, taken
from running sums, so its cost does not depend on how long the word is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
# Bytes of text worked on together; bounds the memory of one step. A longer text is one step by itself.
BYTES_PER_STEP = 2_000_000

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of consecutive texts: their bytes' positions, hashes, and where each text's words begin and end."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


@lru_cache(maxsize=1)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(1 << log_size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(BASE), powers(pow(BASE, -1, 1 << 64))


def powers(size: int) -> np.ndarray:
    """At least ``size`` powers of the hashes' base, from 0."""
    return _powers(max(21, size.bit_length()))[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def steps(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of ``texts`` (nulls as empty texts) of bounded size, in order."""
    texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "")
    total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + BYTES_PER_STEP)))
        yield texts.slice(at, to - at)
        at = to


def words_of(texts: pa.Array) -> Words:
    """The words of a slice of texts given by ``steps``."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    edges = np.concatenate([[0], np.cumsum(lengths)])
    n = int(edges[-1])
    first = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset] if n else 0
    data = LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[first : first + n]] if n else np.zeros(0, np.uint8)
    solid = ~SPACE[data]
    text_start = np.zeros(n + 1, bool)
    text_start[edges] = True
    before, after = np.concatenate([[False], solid[:-1]]), np.concatenate([solid[1:], [False]])
    if not n:
        before = after = solid
    starts = np.flatnonzero(solid & (~before | text_start[:-1]))
    ends = np.flatnonzero(solid & (~after | text_start[1:])) + 1
    power, inverse = _powers(max(21, n.bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:n], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, edges))


def shingles_of(words: Words, size: int) -> list[np.ndarray]:
    """Each text's set of ``size``-word shingles as sorted hashes.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    runs = words.hashes.copy()
    n = len(runs)
    for k in range(1, size):
        runs[: n - k] = runs[: n - k] * np.uint64(BASE) + words.hashes[k:]
    runs = mixed(runs)
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            short = np.uint64(b - a)
            for h in words.hashes[a:b]:
                short = mixed(np.array([short ^ h]))[0]
            out.append(np.array([short], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
