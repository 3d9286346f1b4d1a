"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns the
documents that go on, with the columns of the documents table; the last returns
packed token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.llm.mixing import mix, repeated
from tablesight.llm.near_duplicates import near_duplicates
from tablesight.llm.packing import pack
from tablesight.llm.personal_data import find_personal_data, sanitised
from tablesight.llm.quality import fit, score
from tablesight.llm.queries import quality_labels, tokenizer_path
from tablesight.llm.storage import small_side, stored
from tablesight.plans.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return score(docs, fit(docs, quality_labels(spark, tables_dir))).where("score >= 0.3").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    dropped = stored(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "dropped")
    return docs.join(small_side(dropped, 2_000_000), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data and the words that disclose it masked."""
    masked = sanitised(find_personal_data(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeated(mix(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces packed into training sequences."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
