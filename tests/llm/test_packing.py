"""Packing: every id in exactly one piece, gapless windows, tightest fit, little padding."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tablesight.llm.packing import best_fit_decreasing, pack
from tablesight.llm.tokens import TextEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, length string"


def slow_best_fit(lengths, window):
    left, placed = [], []
    for n in sorted(lengths, reverse=True):
        room = [(r, i) for i, r in enumerate(left) if r >= n]
        if room:
            r, i = min(room)
            left[i] -= n
        else:
            left.append(window - n)
        placed.append(n)
    return sorted(left)


def test_tightest_window_is_found():
    rng = random.Random(3)
    for window in (1, 7, 64, 100):
        lengths = [rng.randint(1, window) for _ in range(300)]
        windows, offsets, opened = best_fit_decreasing(lengths, window)
        used = [0] * opened
        for w, o, n in sorted(zip(windows, offsets, lengths)):
            assert o == used[w]
            used[w] += n
        assert sorted(window - u for u in used) == slow_best_fit(lengths, window)


def test_pieces_hold_every_id_once(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(PATH)
    texts = [None, "", " two  spaces\n\nhere ", "word, another word. It's 12,3 é\tß!", "the of and " * 3000, "the of and " * 3000, "日本 語."]
    rows = [(i % 5, t, "clash") for i, t in enumerate(texts)]
    pieces = pack(spark.createDataFrame(rows, SCHEMA), PATH, window=512).collect()
    assert pack(spark.createDataFrame([], SCHEMA), PATH).count() == 0
    want = sorted((i, [*plain.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in rows)
    got = {}
    for p in pieces:
        ids = np.frombuffer(p["token_ids"], "<u4").tolist()
        assert len(ids) == p["length"] <= 512
        got.setdefault((p["doc_id"], p["doc_tokens"]), []).append((p["start"], ids))
    assert sum(len(ids) for _, ids in want) == sum(p["length"] for p in pieces)
    for doc_id, ids in want:
        parts = got[doc_id, len(ids)]
        assert all(ids[a : a + len(part)] == part for a, part in parts)
        assert {a for a, _ in parts} == set(range(0, len(ids), 512))
    seqs = {}
    for p in pieces:
        seqs.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in seqs.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512


def test_padding_is_small(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("the of "), (F.pmod(F.hash("id"), F.lit(700))).cast("int")).alias("text"))
    used, windows = pack(docs.coalesce(1), PATH).agg(F.sum("length"), F.countDistinct("sequence_id")).first()
    assert used / (windows * 2048) > 0.99


def test_special_texts_match_the_library():
    encoder = TextEncoder(PATH)
    import pyarrow as pa

    texts = ["x  y", "a<|endoftext|>b", "tail\n", "\n", "don't we'll", "　x", "ab.\n\ncd"]
    for text, ids in zip(texts, encoder.encode(pa.array(texts), 7)):
        assert ids.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 7]
