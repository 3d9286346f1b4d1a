"""Reading the service's tables from a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.functions.joins import broadcast_if_small

CONTENT_TABLES = ("staff", "products", "houses")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def uploaded_rows(spark: SparkSession, tables_dir: str, datasets: Sequence[int] | None = None) -> dict[str, DataFrame]:
    """The uploads' rows by content table; a dataset's rows are those in the first table that has any.

    ``datasets`` restricts the rows to some uploads.
    """
    out, seen = {}, None
    for name in CONTENT_TABLES:
        rows = read_table(spark, tables_dir, name)
        if datasets is not None:
            rows = rows.where(F.col("dataset_id").isin(list(datasets)))
        ids = rows.select("dataset_id").distinct()
        out[name] = rows if seen is None else rows.join(broadcast_if_small(seen), "dataset_id", "left_anti").select(*rows.columns)
        seen = ids if seen is None else seen.union(ids).distinct()
    return out
