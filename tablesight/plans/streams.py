"""Streaming jobs over the service's tables read as streams of files.

Each job keeps what it has stored, its state and its progress in the folder
``run``. Called again with the same folder, it reads only files that have come
since; without one it starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.plans.ingest import STAFF_SCHEMA
from tablesight.plans.scoring import SCORE_REQUESTS_PARSE_SQL
from tablesight.plans.tables import read_table
from tablesight.session import new_run_dir
from tablesight.streaming import jobs


def stream_staff_ingest(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Read staff as a stream into a stored copy; the per-upload counts of the stored rows."""
    run = run or new_run_dir(spark, "streams/staff_ingest")
    stream = jobs.stream_table(spark, tables_dir, "staff", STAFF_SCHEMA)
    jobs.ingest_stream(stream, f"{run}/store", f"{run}/checkpoint")
    return jobs.upload_counts(spark.read.parquet(f"{run}/store"))


def stream_task_runs_latest(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Current status of every task run, maintained from the task log read as a stream."""
    run = run or new_run_dir(spark, "streams/task_runs_latest")
    schema = read_table(spark, tables_dir, "task_runs").schema
    stream = jobs.stream_table(spark, tables_dir, "task_runs", schema)
    jobs.keep_changes(jobs.latest_task_runs(stream), f"{run}/changes", f"{run}/checkpoint")
    state = jobs.current_state(spark, f"{run}/changes", ["run_id"], ["event_at", "status"])
    return state.select(
        "run_id",
        "dataset_id",
        "task_type",
        "status",
        "model_key",
        "event_at",
        F.col("status").isin("completed", "failed").alias("finished"),
    )


def stream_upload_status(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Live number of datasets in each current upload status, from the upload log read as a stream."""
    run = run or new_run_dir(spark, "streams/upload_status")
    schema = read_table(spark, tables_dir, "uploads").schema
    stream = jobs.stream_table(spark, tables_dir, "uploads", schema)
    jobs.keep_changes(jobs.latest_upload_status(stream), f"{run}/changes", f"{run}/checkpoint")
    state = jobs.current_state(spark, f"{run}/changes", ["dataset_id"], ["updated_at", "status"])
    return state.groupBy("content_kind", "status").agg(F.count(F.lit(1)).cast("long").alias("datasets"))


def stream_score_requests(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Per model and validation outcome, the number of distinct requests seen on the request stream."""
    run = run or new_run_dir(spark, "streams/score_requests")
    schema = read_table(spark, tables_dir, "score_requests").schema
    stream = jobs.stream_table(spark, tables_dir, "score_requests", schema)
    saved = read_table(spark, tables_dir, "saved_models")
    jobs.keep_changes(jobs.request_outcomes(stream, saved), f"{run}/changes", f"{run}/checkpoint")
    return jobs.current_state(spark, f"{run}/changes", ["model_key", "status"], ["batch_id"]).select(
        "model_key", "status", "requests"
    )


STREAM_STAFF_INGEST_SQL = """
SELECT dataset_id, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS employees, max(ingested_at) AS last_ingested_at
FROM staff GROUP BY dataset_id
"""

STREAM_TASK_RUNS_LATEST_SQL = """
SELECT run_id, dataset_id, task_type, status, model_key, event_at, status IN ('completed', 'failed') AS finished
FROM task_runs
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, status DESC, dataset_id DESC, task_type DESC,
                                                      model_key DESC NULLS LAST) = 1
"""

STREAM_UPLOAD_STATUS_SQL = """
WITH c AS (SELECT dataset_id, content_kind, status FROM uploads
           QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY updated_at DESC, status DESC, content_kind DESC) = 1)
SELECT content_kind, status, count(*)::BIGINT AS datasets FROM c GROUP BY ALL
"""

STREAM_SCORE_REQUESTS_SQL = (
    "SELECT model_key, status, count(*)::BIGINT AS requests FROM (" + SCORE_REQUESTS_PARSE_SQL + ") GROUP BY ALL"
)
