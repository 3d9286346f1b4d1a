"""Intermediate tables of the operators, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and continue from the written table.

    Later steps then read the same rows however often they run again, and lost
    executors cost no recomputation of what came before.
    """
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """Mark a narrow stored table for broadcast if it has at most ``max_rows`` rows; else joins shuffle it."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
