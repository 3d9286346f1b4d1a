"""Streaming versions of the ingest, run-log and scoring-request jobs.

Sources are folders of Parquet files read with a declared schema; every query
keeps its progress and state in a checkpoint folder, so a stopped job resumes
where it stopped without losing or doubling rows. Stateful results (latest
record per key, counts per key) are kept by streaming aggregations in update
mode; each micro-batch appends its changed keys, tagged with the batch id, to
a changelog table, and the current state is the latest changelog row per key.
Replaying a batch after a failure appends identical rows, which the view
absorbs, so the changelog sink is idempotent without deleting anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesight.functions.types import nan_to_null
from tablesight.operators import score
from tablesight.plans.tables import table_path
from tablesight.sources.incremental import BATCH_BYTES


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """A table's files as a stream, oldest file first, up to ``bytes_per_batch`` (at least one file) per micro-batch.

    Every micro-batch commits all state partitions, however few rows it has, so
    its size is set in bytes: a table of many small files needs no more of them.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(path.rsplit("/", 1)[0])


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as needed, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def append_files(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append every row of the stream to a Parquet table (exactly once through the sink's commit log)."""
    run_to_end(stream.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def changelog_sink(out: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out)

    return write


def keep_changes(updates: DataFrame, out: str, checkpoint: str) -> None:
    """Append the changed keys of every micro-batch of an update-mode aggregation to a changelog."""
    run_to_end(updates.writeStream.outputMode("update").foreachBatch(changelog_sink(out)), checkpoint)


def current_state(spark: SparkSession, changelog: str, keys: list[str], order: list[str]) -> DataFrame:
    """Latest changelog row per key by ``order`` (the newest batch's value wins on ties)."""
    log = spark.read.parquet(changelog)
    others = [c for c in log.columns if c not in (*keys, "batch_id")]
    rec = F.struct(*others)
    return log.groupBy(*keys).agg(
        F.max_by(rec, F.struct(*[F.col(c) for c in order], F.col("batch_id"))).alias("_r")
    ).select(*keys, "_r.*")


def ingest_stream(stream: DataFrame, store: str, checkpoint: str) -> None:
    """Keep a stored copy of a stream of rows (NaN stored as NULL)."""
    append_files(nan_to_null(stream), store, checkpoint)


def upload_counts(stored: DataFrame) -> DataFrame:
    """Per upload: rows (repeats counted), distinct ids and the latest ingestion time."""
    return stored.groupBy("dataset_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("id").cast("long").alias("employees"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def latest_task_runs(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the newest record of every run (greatest event_at, then status)."""
    rec = F.struct("dataset_id", "task_type", "status", "model_key", "event_at")
    order = F.struct("event_at", "status", "dataset_id", "task_type", "model_key")
    return stream.groupBy("run_id").agg(F.max_by(rec, order).alias("r")).select("run_id", "r.*")


def latest_upload_status(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the current status and kind of every dataset."""
    rec = F.struct("content_kind", "status", "updated_at")
    order = F.struct("updated_at", "status", "content_kind")
    return stream.groupBy("dataset_id").agg(F.max_by(rec, order).alias("r")).select("dataset_id", "r.*")


def request_outcomes(stream: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Streaming aggregation: distinct requests per (model, validation status).

    Re-delivered copies are dropped by request id with state kept in the
    checkpoint, so a copy arriving after a restart is still counted once.
    """
    parsed = score.parse_requests(stream, saved_models)
    return parsed.groupBy("model_key", "status").agg(F.count(F.lit(1)).cast("long").alias("requests"))
