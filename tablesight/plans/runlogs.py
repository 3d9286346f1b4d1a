"""Run-log jobs: current upload state, per-dataset task reports, model reuse and record dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.operators import runlog
from tablesight.operators.quantiles import exact_quantiles, pivot_probs
from tablesight.plans.advice import latest_uploads
from tablesight.plans.tables import read_table


def runlog_latest_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record of every uploaded dataset, with its number of distinct records."""
    uploads = read_table(spark, tables_dir, "uploads")
    return latest_uploads(uploads).select(
        "dataset_id",
        "status",
        "original_filename",
        "file_format",
        "content_kind",
        "created_at",
        "updated_at",
        F.col("records").cast("long"),
    )


def latest_tasks(task_runs: DataFrame) -> DataFrame:
    """Latest record of every (dataset, task type) with the number of distinct runs."""
    rec = F.struct("status", "model_key", "error", "event_at")
    order = F.struct("event_at", "status", "model_key", "error", "run_id")
    return task_runs.groupBy("dataset_id", "task_type").agg(
        F.max_by(rec, order).alias("r"), F.count_distinct("run_id").alias("runs")
    ).select("dataset_id", "task_type", F.col("runs").cast("long"), "r.*")


def runlog_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result report of each dataset: file information and the latest record of every task type."""
    runs = read_table(spark, tables_dir, "task_runs")
    uploads = read_table(spark, tables_dir, "uploads")
    files = latest_uploads(uploads).select("dataset_id", "original_filename")
    return latest_tasks(runs).join(files, "dataset_id", "left").select(
        "dataset_id", "task_type", "original_filename", "runs", "status", "model_key", "error", "event_at"
    )


def reuse_key(features: F.Column, target: F.Column) -> F.Column:
    """Key of a trained model: model_<features joined by _>_<target or None>."""
    return F.concat(F.lit("model_"), F.array_join(features, "_"), F.lit("_"), F.coalesce(target, F.lit("None")))


def model_reuse_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model to reuse for each dataset, feature list and target."""
    runs = read_table(spark, tables_dir, "task_runs").where(
        (F.col("status") == "completed") & F.col("model_key").isNotNull()
    )
    keyed = runs.select("dataset_id", reuse_key(F.col("features"), F.col("target")).alias("reuse_key"), "model_key", "event_at")
    return keyed.groupBy("dataset_id", "reuse_key").agg(
        F.max_by(F.struct("model_key", "event_at"), F.struct("event_at", "model_key")).alias("m")
    ).select("dataset_id", "reuse_key", "m.model_key", "m.event_at")


def dedupe_staff_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record of each employee: the latest loaded row per id, and how many versions it had."""
    staff = read_table(spark, tables_dir, "staff")
    latest = runlog.latest_per_key(staff, ["id"], ["ingested_at"], count_as="versions")
    return latest.select(
        "id", "dataset_id", "name", "salary", "department", "ingested_at", F.col("versions").cast("long")
    )


RUNLOG_LATEST_UPLOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM uploads)
SELECT dataset_id, status, original_filename, file_format, content_kind, created_at, updated_at,
       (count(*) OVER (PARTITION BY dataset_id))::BIGINT AS records
FROM d QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY updated_at DESC, status DESC,
    original_filename DESC NULLS LAST, file_format DESC NULLS LAST, content_kind DESC NULLS LAST, created_at DESC NULLS LAST,
    collection_name DESC NULLS LAST, columns DESC NULLS LAST, size_bytes DESC NULLS LAST) = 1
"""

RUNLOG_REPORT_SQL = """
WITH u AS (SELECT dataset_id, original_filename FROM uploads
           QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY updated_at DESC, status DESC,
    original_filename DESC NULLS LAST, file_format DESC NULLS LAST, content_kind DESC NULLS LAST, created_at DESC NULLS LAST,
    collection_name DESC NULLS LAST, columns DESC NULLS LAST, size_bytes DESC NULLS LAST) = 1),
t AS (SELECT dataset_id, task_type, status, model_key, error, event_at,
             count(DISTINCT run_id) OVER (PARTITION BY dataset_id, task_type) AS runs
      FROM task_runs
      QUALIFY row_number() OVER (PARTITION BY dataset_id, task_type ORDER BY event_at DESC, status DESC,
              model_key DESC NULLS LAST, error DESC NULLS LAST, run_id DESC) = 1)
SELECT t.dataset_id, t.task_type, u.original_filename, t.runs::BIGINT AS runs, t.status, t.model_key, t.error, t.event_at
FROM t LEFT JOIN u USING (dataset_id)
"""

MODEL_REUSE_LOOKUP_SQL = """
SELECT dataset_id, 'model_' || array_to_string(features, '_') || '_' || coalesce(target, 'None') AS reuse_key,
       model_key, event_at
FROM task_runs WHERE status = 'completed' AND model_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset_id, reuse_key ORDER BY event_at DESC, model_key DESC) = 1
"""


def run_durations(task_runs: DataFrame) -> DataFrame:
    """Per task type: runs, final outcomes and exact median / 90th percentile run time in minutes.

    A run's final record is its record with the greatest (event_at, status);
    its duration runs from its earliest ``running`` record to the final record
    when that record is completed or failed. Durations per task type go through
    the distributed exact quantiles, so a busy task type is not one task.
    """
    per_run = task_runs.groupBy("run_id").agg(
        F.min("task_type").alias("task_type"),
        F.min(F.when(F.col("status") == "running", F.col("event_at"))).alias("started"),
        F.max_by(F.struct("status", "event_at"), F.struct("event_at", "status")).alias("final"),
    )
    finished = F.col("final.status").isin("completed", "failed")
    minutes = (F.unix_micros(F.col("final.event_at").cast("timestamp")) - F.unix_micros(F.col("started").cast("timestamp"))) / 6e7
    runs = per_run.select("task_type", F.col("final.status").alias("final_status"), F.when(finished, minutes).alias("value"))
    counts = runs.groupBy("task_type").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count(F.when(F.col("final_status") == "completed", F.lit(1))).cast("long").alias("completed"),
        F.count(F.when(F.col("final_status") == "failed", F.lit(1))).cast("long").alias("failed"),
        F.count(F.when(~F.col("final_status").isin("completed", "failed"), F.lit(1))).cast("long").alias("unfinished"),
    )
    q = exact_quantiles(runs.where(F.col("value").isNotNull()).select("task_type", "value"), ["task_type"], [0.5, 0.9])
    wide = pivot_probs(q, ["task_type"], [0.5, 0.9], ["median_minutes", "p90_minutes"])
    return counts.join(wide, "task_type", "left")


def task_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long analysis tasks take and how they end, per task type, from the task log."""
    return run_durations(read_table(spark, tables_dir, "task_runs"))


TASK_DURATIONS_SQL = """
WITH r AS (SELECT run_id, min(task_type) AS task_type,
                  min(event_at) FILTER (WHERE status = 'running') AS started,
                  arg_max(status, (event_at, status)) AS final_status,
                  max(event_at) AS ended
           FROM task_runs GROUP BY run_id),
d AS (SELECT task_type, final_status,
             CASE WHEN final_status IN ('completed', 'failed')
                  THEN (epoch_us(ended) - epoch_us(started)) / 6e7 END AS value FROM r)
SELECT task_type, count(*)::BIGINT AS runs, count(*) FILTER (WHERE final_status = 'completed')::BIGINT AS completed,
       count(*) FILTER (WHERE final_status = 'failed')::BIGINT AS failed,
       count(*) FILTER (WHERE final_status NOT IN ('completed', 'failed'))::BIGINT AS unfinished,
       quantile_cont(value, 0.5) AS median_minutes, quantile_cont(value, 0.9) AS p90_minutes
FROM d GROUP BY task_type
"""
