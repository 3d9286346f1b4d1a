"""Named jobs over the tables of documents, pages and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tablesight.llm.mixing import mix
from tablesight.llm.near_duplicates import near_duplicates
from tablesight.llm.packing import pack
from tablesight.llm.page_text import extract_text
from tablesight.llm.personal_data import KINDS, find_personal_data
from tablesight.llm.quality import fit, score
from tablesight.llm.quality_rules import MEASURES, apply_rules
from tablesight.llm.token_files import read_token_files, write_token_files
from tablesight.plans.tables import read_table
from tablesight.session import new_run_dir


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, by weights 1, 2, 3 and at most three epochs."""
    mixed = mix(read_table(spark, tables_dir, "documents"))
    taken = F.col("size") * F.col("copies") + F.col("part")
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", taken.alias("taken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048, with a checksum of each piece's ids."""
    pieces = pack(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles, and which of each group stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=2, percent=80)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to compressed token files and read back, with a checksum of each document's ids."""
    path = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_path(), path)
    return read_token_files(spark, path).withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def held_out(parts: int) -> Column:
    """Whether a document is kept out of training: one in ``parts``, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0, F.lit(False))


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, label): quality labels without the held-out fifth of the documents."""
    labels = read_table(spark, tables_dir, "labels").where("quality is not null")
    return labels.where(~held_out(5)).groupBy("doc_id").agg(F.max("quality").alias("label"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score(docs, fit(docs, quality_labels(spark, tables_dir)))
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data: counts by kind, and a digest of the places found by pattern."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, KINDS), F.sha2(places(base).cast("binary"), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether it passes the rules of its language and source."""
    judged = apply_rules(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")
