"""Token files: exact round trips, order and offsets, damage found."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesight.llm import token_files
from tablesight.llm.token_files import SCALE, decode_block, encode_block, frequency_table, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("n", [1, 2, 511, 512, 513, 200_000])
@pytest.mark.parametrize("kinds", [1, 2, 50_000])
def test_blocks_decode_to_what_was_coded(n, kinds):
    ids = (np.random.default_rng(n).zipf(1.2, n) % kinds).astype(np.uint32)
    symbols, frequencies = frequency_table(ids)
    assert frequencies.sum() == 1 << SCALE and frequencies.min() >= 1
    places = np.searchsorted(symbols, ids)
    states, positions, stream = encode_block(places, frequencies)
    slots = np.repeat(np.arange(len(symbols), dtype=np.uint32), frequencies)
    assert (decode_block(n, states, positions, stream, frequencies, slots) == places).all()


@pytest.mark.parametrize("width", [512, 8192])
def test_blocks_coded_with_another_number_of_states_decode(width, monkeypatch):
    places = np.random.default_rng(3).integers(0, 50, 300_000).astype(np.uint32)
    symbols, frequencies = frequency_table(places)
    slots = np.repeat(np.arange(len(symbols), dtype=np.uint32), frequencies)
    with monkeypatch.context() as m:
        m.setattr(token_files, "LANES", width)
        states, positions, stream = encode_block(places, frequencies)
    assert (decode_block(len(places), states, positions, stream, frequencies, slots) == places).all()


def test_documents_come_back_in_order(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(PATH)
    rows = [(9, "the last one", 1), (2, "of the and " * 2000, 1), (5, None, 1), (5, "", 1), (None, "no id", 1), (1, "é ß\n\n12.", 1), (2, "again", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, start int")
    write_token_files(table, PATH, str(tmp_path / "files"))
    got = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, 1, 2, 2, 5, 5, 9]
    at, texts = 0, {}
    for r in got:
        assert r["start"] == at
        at += r["n_tokens"]
        texts.setdefault(r["doc_id"], []).append(np.frombuffer(r["token_ids"], "<u4").tolist())
    for doc_id, text, _ in rows:
        assert [*plain.encode(text or "", add_special_tokens=False).ids, 2] in texts[doc_id]


def test_empty_table_and_damage(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), PATH, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some words here").alias("text"))
    write_token_files(docs, PATH, str(tmp_path / "whole"))
    blocks = spark.read.schema(token_files.BLOCK_SCHEMA).parquet(str(tmp_path / "whole"))
    blocks.withColumn("crc32", F.col("crc32") + 1).write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(Exception, match="damaged block"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()
