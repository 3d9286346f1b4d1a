"""Restartable incremental loading of a landing folder into a stored table.

New files in the landing folder are loaded in increments of a bounded size, oldest
first. Progress (which files are loaded) and the store's own commit log are
kept in the checkpoint and sink folders, so the loader can be stopped at any
moment and restarted: every file is loaded exactly once. A file arriving late,
even one whose rows carry older ingestion times than rows already loaded, is
still loaded because progress is tracked by file, not by a time high-water mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablesight.functions.types import nan_to_null

# Files read together, by size: each increment has a fixed cost.
BATCH_BYTES = 512 << 20


def load_increments(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    store: str,
    checkpoint: str,
    bytes_per_increment: int = BATCH_BYTES,
) -> int:
    """Load every landing file not loaded yet; returns the number of increments run now."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_increment)
        .parquet(landing)
    )
    q = (
        nan_to_null(stream)
        .writeStream.format("parquet")
        .option("path", store)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return len(q.recentProgress)


def read_store(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """The stored table: only files committed by the loader are read."""
    return spark.read.schema(schema).parquet(store)
