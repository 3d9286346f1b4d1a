"""Curated tables: the current state of every employee, and how far every dataset got."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.functions.joins import broadcast_if_small
from tablesight.plans.ingest import RECORD_FIELDS, STAFF_BATCH_SCHEMA
from tablesight.plans.quality import DAY_FIRST_DATE, ISO_DATE
from tablesight.plans.tables import read_table, table_path
from tablesight.session import new_run_dir
from tablesight.sources.readers import read_upload

TRIMMED = ("name", "department", "education_level", "last_promotion")


def trimmed(column: str) -> Column:
    """A text without white space at its ends; null if nothing is left."""
    return F.nullif(F.regexp_replace(column, r"^\s+|\s+$", ""), F.lit(""))


def written_date(column: str) -> Column:
    """The date that a text gives as year-month-day or day/month/year; null for other texts and days that don't exist."""
    text = F.col(column)
    iso = F.when(text.rlike(DAY_FIRST_DATE), F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)))
    return F.coalesce(iso, F.when(text.rlike(ISO_DATE), text)).try_cast("date")


def common_spelling(df: DataFrame, column: str) -> DataFrame:
    """Give texts that differ only in case the spelling most rows have, the least text among equals."""
    spellings = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n"))
    # The most rows first, then the least text.
    chosen = spellings.groupBy(F.lower(column).alias("_folded")).agg(
        F.min(F.struct((-F.col("_n")).alias("n"), F.col(column).alias("spelling")))["spelling"].alias("_spelling")
    )
    joined = df.join(broadcast_if_small(chosen), F.lower(df[column]) == F.col("_folded"), "left")
    return joined.withColumn(column, F.col("_spelling")).drop("_folded", "_spelling")


def clean_records(records: DataFrame) -> DataFrame:
    """Staff records with trimmed texts, one spelling per department, real dates and no NaN salaries."""
    clean = records.withColumns({c: trimmed(c) for c in TRIMMED} | {"salary": F.nanvl("salary", F.lit(None).cast("double"))})
    return common_spelling(clean.withColumn("last_promotion", written_date("last_promotion")), "department")


def current_records(records: DataFrame, key: str, newest: list[str]) -> DataFrame:
    """The record of every ``key`` that comes last by ``newest``, and how many ``records`` the key has.

    Ties that ``newest`` leaves go to the greatest values, so the order of the
    rows never matters. Rows without a key are left out.
    """
    others = [c for c in records.columns if c not in (key, *newest)]
    last = F.max(F.struct(*newest, *others)).alias("_last")
    grouped = records.where(F.col(key).isNotNull()).groupBy(key).agg(last, F.count("*").alias("records"))
    return grouped.select(key, "records", "_last.*")


def staff_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All staff records of flat uploads (position 0) and of nested exports (position from 1) as given."""
    flat = read_table(spark, tables_dir, "staff").select(
        F.lit("upload").alias("source"), F.col("ingested_at").alias("loaded_at"), F.lit(0).alias("position"), *RECORD_FIELDS
    )
    batches = read_upload(spark, table_path(tables_dir, "staff_batches"), "parquet", STAFF_BATCH_SCHEMA)
    entries = batches.select("received_at", F.posexplode("data").alias("at", "r"))
    exports = entries.select(
        F.lit("export").alias("source"), F.col("received_at").alias("loaded_at"), (F.col("at") + 1).alias("position"),
        *[F.col("r")[c].alias(c) for c in RECORD_FIELDS],
    )
    return flat.unionByName(exports)


def curate_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated employee table: one current, cleaned row per employee from flat uploads and nested exports.

    It is written to a new folder and returned as read back; records without an
    id are written beside it under ``without_id``.
    """
    run = new_run_dir(spark, "curated/staff")
    records = clean_records(staff_records(spark, tables_dir))
    records.where("id is null").write.parquet(f"{run}/without_id")
    current = current_records(records, "id", ["loaded_at", "position"])
    columns = ["id", "source", "loaded_at", "records", *[c for c in RECORD_FIELDS if c != "id"]]
    current.select(columns).write.parquet(f"{run}/employees")
    return spark.read.parquet(f"{run}/employees")


def dataset_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every dataset got, from upload over analysis, tasks and saved models to scoring, and when.

    Each log is reduced to one row per dataset before they meet, and a request
    counts once per dataset, however many of its models and copies it names.
    """
    uploads, runs, saved, asked = (read_table(spark, tables_dir, t) for t in ("uploads", "task_runs", "saved_models", "score_requests"))
    keys = runs.select("dataset_id", "model_key").union(saved.select("dataset_id", "model_key")).distinct()
    models = keys.where("model_key is not null")
    requests = (
        asked.where("request_id is not null").groupBy("model_key", "request_id").agg(F.min("requested_at").alias("at"))
        .join(broadcast_if_small(models), "model_key")
        .groupBy("dataset_id", "request_id").agg(F.min("at").alias("at"))
    )
    facts = [
        uploads.groupBy("dataset_id").agg(
            F.min("created_at").alias("uploaded_at"), F.min(F.when(F.col("status") == "analyzed", F.col("updated_at"))).alias("analyzed_at")
        ),
        runs.groupBy("dataset_id").agg(
            F.count_distinct("run_id").alias("runs"), F.min(F.when(F.col("status") == "completed", F.col("event_at"))).alias("completed_at")
        ),
        keys.groupBy("dataset_id").agg(F.count("model_key").alias("models")),
        requests.groupBy("dataset_id").agg(F.count("*").alias("requests"), F.min("at").alias("requested_at")),
    ]
    together = facts[0]
    for fact in facts[1:]:
        together = together.unionByName(fact, allowMissingColumns=True)
    # One row of each kind per dataset: the only value that is not null.
    out = together.groupBy("dataset_id").agg(*[F.max(c).alias(c) for c in together.columns if c != "dataset_id"])
    out = out.fillna(0, ["runs", "models", "requests"])
    stage = (
        F.when(F.col("requests") > 0, "scored").when(F.col("models") > 0, "trained")
        .when(F.col("completed_at").isNotNull(), "completed").when(F.col("analyzed_at").isNotNull(), "analyzed").otherwise("uploaded")
    )
    return out.select(
        "dataset_id", "uploaded_at", "analyzed_at", "runs", "completed_at", "models", "requests", "requested_at", stage.alias("stage")
    )


_FIELDS = ", ".join(c for c in RECORD_FIELDS if c not in (*TRIMMED, "salary"))

CURATE_STAFF_SQL = rf"""
WITH raw AS (
  SELECT 'upload' AS source, ingested_at AS loaded_at, 0 AS position, {", ".join(RECORD_FIELDS)} FROM staff
  UNION ALL
  SELECT 'export', received_at, pos, {", ".join("r." + c for c in RECORD_FIELDS)}
  FROM (SELECT received_at, unnest(data) AS r, unnest(generate_series(1, len(data))) AS pos FROM staff_batches WHERE len(data) > 0)),
c AS (SELECT source, loaded_at, position, {_FIELDS}, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary,
             {", ".join(rf"nullif(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '') AS {c}" for c in TRIMMED)} FROM raw),
d AS (SELECT lower(department) AS folded, department AS spelling, count(*) AS n FROM c GROUP BY department
      QUALIFY row_number() OVER (PARTITION BY lower(department) ORDER BY count(*) DESC, department) = 1),
e AS (SELECT id, source, loaded_at, position, name, age, salary, spelling AS department, performance_score, years_experience,
             projects_completed, education_level, skills, attendance_rate, remote_work_days, training_completed,
             CASE WHEN regexp_matches(last_promotion, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_cast(last_promotion AS DATE)
                  WHEN regexp_matches(last_promotion, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
                  THEN try_cast(last_promotion[7:10] || '-' || last_promotion[4:5] || '-' || last_promotion[1:2] AS DATE) END AS last_promotion
      FROM c LEFT JOIN d ON lower(c.department) = d.folded WHERE id IS NOT NULL)
SELECT * EXCLUDE (position), (count(*) OVER (PARTITION BY id))::BIGINT AS records FROM e
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC NULLS LAST, position DESC, source DESC,
                           {", ".join(c + " DESC NULLS LAST" for c in RECORD_FIELDS if c != "id")}) = 1
"""

DATASET_LIFECYCLE_SQL = """
WITH ids AS (SELECT dataset_id FROM uploads UNION SELECT dataset_id FROM task_runs UNION SELECT dataset_id FROM saved_models),
u AS (SELECT dataset_id, min(created_at) AS uploaded_at, min(updated_at) FILTER (WHERE status = 'analyzed') AS analyzed_at
      FROM uploads GROUP BY ALL),
r AS (SELECT dataset_id, count(DISTINCT run_id) AS runs, min(event_at) FILTER (WHERE status = 'completed') AS completed_at
      FROM task_runs GROUP BY ALL),
k AS (SELECT dataset_id, model_key FROM task_runs WHERE model_key IS NOT NULL
      UNION SELECT dataset_id, model_key FROM saved_models WHERE model_key IS NOT NULL),
m AS (SELECT dataset_id, count(*) AS models FROM k GROUP BY ALL),
q AS (SELECT dataset_id, count(DISTINCT request_id) AS requests, min(requested_at) AS requested_at
      FROM k JOIN score_requests USING (model_key) WHERE request_id IS NOT NULL GROUP BY ALL)
SELECT i.dataset_id, uploaded_at, analyzed_at, coalesce(runs, 0)::BIGINT AS runs, completed_at, coalesce(models, 0)::BIGINT AS models,
       coalesce(requests, 0)::BIGINT AS requests, requested_at,
       CASE WHEN requests > 0 THEN 'scored' WHEN models > 0 THEN 'trained' WHEN completed_at IS NOT NULL THEN 'completed'
            WHEN analyzed_at IS NOT NULL THEN 'analyzed' ELSE 'uploaded' END AS stage
FROM ids i LEFT JOIN u ON i.dataset_id IS NOT DISTINCT FROM u.dataset_id LEFT JOIN r ON i.dataset_id IS NOT DISTINCT FROM r.dataset_id
LEFT JOIN m ON i.dataset_id IS NOT DISTINCT FROM m.dataset_id LEFT JOIN q ON i.dataset_id IS NOT DISTINCT FROM q.dataset_id
"""
