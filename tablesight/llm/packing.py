"""Packing documents into fixed training windows by best-fit decreasing.

Every document becomes token ids followed by an end id. Documents longer than
the window are first cut into full windows; the remainders and the shorter
documents go, longest first, each into the open window it fills best. Open
windows are found with a segment tree indexed by remaining capacity. Each task
packs the rows of its own partition, a bounded pool of tokens at a time, so
nothing is shuffled and memory does not depend on the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.llm.tokens import encoder

PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"""
# Tokens packed together: windows left partly open at the end of a pool are about one in a thousand.
POOL_TOKENS = 8_000_000


class OpenWindows:
    """Open windows by remaining capacity; finds the tightest one with room for a piece."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, capacity: int, n: int) -> None:
        node = self.leaves + capacity
        while node:
            self.counts[node] += n
            node >>= 1

    def put(self, window_no: int, capacity: int) -> None:
        self.at[capacity].append(window_no)
        self._add(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (window, capacity) with the least capacity of at least ``need``, or None."""
        node = self.leaves + need
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.at[capacity].pop(), capacity


def best_fit_decreasing(lengths: list[int], window: int) -> tuple[list[int], list[int], int]:
    """Window number and offset of each piece, and how many windows were opened. Lengths are 1 to ``window``."""
    windows, offsets = [0] * len(lengths), [0] * len(lengths)
    open_windows, opened = OpenWindows(window), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_windows.take(lengths[i])
        if found is None:
            found, opened = (opened, window), opened + 1
        windows[i], offsets[i] = found[0], window - found[1]
        if found[1] > lengths[i]:
            open_windows.put(found[0], found[1] - lengths[i])
    return windows, offsets, opened


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    Returns one row per piece: ``start`` counts the document's ids before the
    piece, ``doc_tokens`` all its ids with the end id, ``offset`` the ids before
    the piece in its sequence, and ``token_ids`` holds the piece's ids as
    little-endian unsigned 32-bit integers. A null text counts as empty and is
    a piece of one end id; repeated rows are packed each on their own; other
    columns of ``docs`` are ignored; an empty table gives no rows. Sequence ids
    are unique across tasks.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        base, pool, held = TaskContext.get().partitionId() << 36, [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal base
            lengths = [len(ids) for *_, ids in pool]
            windows, offsets, opened = best_fit_decreasing(lengths, window)
            for a in range(0, len(pool), 4096):
                part = pool[a : a + 4096]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([p[0] for p in part], pa.int64()),
                        pa.array([p[1] for p in part], pa.int64()),
                        pa.array(lengths[a : a + 4096], pa.int64()),
                        pa.array([p[2] for p in part], pa.int64()),
                        pa.array([base + w for w in windows[a : a + 4096]], pa.int64()),
                        pa.array(offsets[a : a + 4096], pa.int64()),
                        pa.array([p[3].astype("<u4").tobytes() for p in part], pa.binary()),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"],
                )
            base += opened
            pool.clear()

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1), end_id)):
                pool.extend((doc_id, a, len(ids), ids[a : a + window]) for a in range(0, len(ids), window))
                held += len(ids)
                if held >= pool_tokens:
                    yield from flush()
                    held = 0
        yield from flush()
        encoder(tokenizer).trim()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(packed, PIECE_SCHEMA)
