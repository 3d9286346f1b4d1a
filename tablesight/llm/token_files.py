"""Compressed token files: range asymmetric numeral coding with a static table per file.

Documents go into files in ascending order of their ids. A file holds blocks of
whole documents, coded independently with the file's frequency table. Within a
block, many coder states take turns (lane i codes tokens i, i + lanes, ...), so
numpy advances all of them together. Checkpoints keep the states and the
position in the stream at regular steps: a reader decodes all stretches between
checkpoints at once, or starts at any of them. Every block carries a checksum of
its ids.

A file is one Parquet part whose rows are blocks, so Spark writes and commits
it, and any store that Spark reaches can hold it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesight.llm.tokens import encoder

# Frequencies of a table sum to 2**SCALE; states stay in [2**31, 2**63) and move 32 bits at a time.
SCALE = 20
LOW = np.uint64(1 << 31)
LANES = 4096
# Steps between checkpoints, and tokens per block (the last document may pass it).
STRETCH = 256
BLOCK_TOKENS = 1 << 20
# Tokens of one frequency table; a task with more rows begins another table.
TABLE_TOKENS = 1 << 23

BLOCK_SCHEMA = """file long, block int, symbols binary, frequencies binary, doc_ids binary, no_id binary, lengths binary,
    n_tokens long, states binary, positions binary, stream binary, crc32 long"""


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols in ascending order and their frequencies, at least 1 each, summing to 2**SCALE."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    shares = np.maximum(1, counts * (1 << SCALE) // counts.sum())
    while (left := (1 << SCALE) - int(shares.sum())) != 0:
        # Hand the rest to (or take it from) the most frequent symbols, which it changes least.
        order = np.argsort(-shares, kind="stable")[: abs(left)]
        step = np.sign(left) if left > 0 else -(shares[order] > 1).astype(np.int64)
        shares[order] += step
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def encode_block(places: np.ndarray, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code ``places`` (positions in the symbol table); returns states and stream positions at checkpoints, and the stream."""
    freq = frequencies.astype(np.uint64)
    begin = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
    rest, limit = np.uint64(1 << SCALE) - freq, freq << np.uint64(63 - SCALE)
    steps = -(-len(places) // LANES)
    state = np.full(LANES, LOW, np.uint64)
    words: list[np.ndarray] = []
    saved, positions, written = [], [], 0
    for step in range(steps - 1, -1, -1):
        part = places[step * LANES : (step + 1) * LANES]
        x = state[: len(part)]
        full = np.flatnonzero(x >= limit[part])
        out = x[full].astype(np.uint32)
        words.append(out[::-1])
        written += len(out)
        x[full] >>= np.uint64(32)
        # (x // f << SCALE) + x % f + begin
        x += x // freq[part] * rest[part] + begin[part]
        if step % STRETCH == 0:
            saved.append(state.copy())
            positions.append(written)
    stream = np.concatenate(words)[::-1] if words else np.zeros(0, np.uint32)
    # Readers go forwards: positions count from the stream's beginning.
    return np.array(saved[::-1], np.uint64), written - np.array(positions[::-1], np.int64), stream


def decode_block(n: int, states: np.ndarray, positions: np.ndarray, stream: np.ndarray, frequencies: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Places of a block's ``n`` tokens; all stretches between checkpoints advance together."""
    freq = frequencies.astype(np.uint64)
    begin = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
    width = states.shape[1]
    out = np.zeros((len(positions), STRETCH, width), slots.dtype)
    x, at = states.copy(), positions.copy()
    stream = np.concatenate([stream, np.zeros(1, np.uint32)])
    mask = np.uint64((1 << SCALE) - 1)
    lanes = np.arange(width)
    for step in range(STRETCH):
        # In a block's last stretch, and its last step, fewer lanes hold tokens.
        held = n - (np.arange(len(x)) * STRETCH + step) * width
        live = held[:, None] > lanes
        slot = x & mask
        place = slots[slot]
        out[:, step] = place
        moved = freq[place] * (x >> np.uint64(SCALE)) + slot - begin[place]
        need = (moved < LOW) & live
        ahead = np.cumsum(need, axis=1)
        took = stream[np.minimum(at[:, None] + ahead - 1, len(stream) - 1) * need]
        x = np.where(live, np.where(need, (moved << np.uint64(32)) | took, moved), x)
        at += ahead[:, -1]
    return out.reshape(-1)[:n]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Write the ids of ``docs`` (doc_id, text), each document followed by ``end_id``, to a new folder of token files.

    Documents are in ascending order of doc_id, those without one first, those
    with the same one by text. A null text counts as empty. Other columns are
    ignored; an empty table writes no blocks.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer).encode, TaskContext.get().partitionId()
        pool, held, tables = [], 0, 0

        def flush() -> Iterator[pa.RecordBatch]:
            every = np.concatenate([ids for _, ids in pool])
            symbols, frequencies = frequency_table(every)
            place_of = np.zeros(int(symbols[-1]) + 1, np.uint32)
            place_of[symbols] = np.arange(len(symbols))
            lengths = np.array([len(ids) for _, ids in pool])
            ends = np.cumsum(lengths)
            at = block = 0
            while at < len(pool):
                begin = int(ends[at] - lengths[at])
                to = max(at + 1, int(np.searchsorted(ends, begin + BLOCK_TOKENS, "right")))
                ids = every[begin : ends[to - 1]]
                states, positions, stream = encode_block(place_of[ids], frequencies)
                names = [d for d, _ in pool[at:to]]
                row = {
                    "file": (task << 24) + tables, "block": block,
                    "symbols": b"" if block else symbols.tobytes(), "frequencies": b"" if block else frequencies.tobytes(),
                    "doc_ids": np.array([d or 0 for d in names], "<i8").tobytes(), "no_id": np.array([d is None for d in names]).tobytes(),
                    "lengths": lengths[at:to].astype("<i8").tobytes(), "n_tokens": len(ids), "states": states.tobytes(),
                    "positions": positions.tobytes(), "stream": stream.tobytes(), "crc32": zlib.crc32(ids.tobytes()),
                }
                yield pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)
                at, block = to, block + 1
            pool.clear()

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1), end_id)):
                pool.append((doc_id, ids))
                held += len(ids)
                if held >= TABLE_TOKENS:
                    yield from flush()
                    held, tables = 0, tables + 1
        if pool:
            yield from flush()
        encoder(tokenizer).trim()

    # Text breaks ties, so that many rows without an id, or with the same one, still spread over files.
    tie = F.xxhash64("text")
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(coded, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


BLOCK_ARROW = pa.schema(
    [("file", pa.int64()), ("block", pa.int32())]
    + [(name, pa.binary()) for name in ("symbols", "frequencies", "doc_ids", "no_id", "lengths")]
    + [("n_tokens", pa.int64()), ("states", pa.binary()), ("positions", pa.binary()), ("stream", pa.binary()), ("crc32", pa.int64())]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: doc_id, start (ids of all documents before it), n_tokens, token_ids (little-endian unsigned 32-bit).

    Blocks are decoded independently and in parallel; a block whose ids do not
    match its checksum stops the read with an error.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per block: the place of each block's first token among all tokens.
    in_order = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    first = blocks.select("file", "block", "n_tokens").withColumn("first", F.coalesce(F.sum("n_tokens").over(in_order), F.lit(0))).drop("n_tokens")
    tables = blocks.where("block = 0").select("file", F.col("symbols").alias("table"), F.col("frequencies").alias("shares"))
    placed = blocks.drop("symbols", "frequencies").join(F.broadcast(first), ["file", "block"]).join(tables, "file")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, slots = None, None
        for batch in batches:
            for row in batch.to_pylist():
                frequencies = np.frombuffer(row["shares"], np.uint32)
                symbols = np.frombuffer(row["table"], np.uint32)
                if known != row["file"]:
                    known, slots = row["file"], np.repeat(np.arange(len(symbols), dtype=np.uint32), frequencies)
                positions, stream = np.frombuffer(row["positions"], np.int64), np.frombuffer(row["stream"], np.uint32)
                states = np.frombuffer(row["states"], np.uint64).reshape(len(positions), -1)
                ids = symbols[decode_block(row["n_tokens"], states, positions, stream, frequencies, slots)]
                if zlib.crc32(ids.tobytes()) != row["crc32"]:
                    raise ValueError(f"damaged block {row['block']} of token file {row['file']}")
                lengths = np.frombuffer(row["lengths"], "<i8")
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=np.frombuffer(row["no_id"], bool)),
                        pa.array(row["first"] + ends - lengths),
                        pa.array(lengths),
                        pa.array([ids[b - n : b].tobytes() for b, n in zip(ends.tolist(), lengths.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "token_ids"],
                )

    return placed.mapInArrow(decoded, "doc_id long, start long, n_tokens long, token_ids binary")
