"""Ingest jobs: uploads into the dataset store, nested exports, publishing and round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesight.functions.types import nan_to_null
from tablesight.operators import profile, runlog
from tablesight.plans.tables import read_table, table_path
from tablesight.session import new_run_dir, work_root
from tablesight.sources.readers import flatten_records, read_upload
from tablesight.sources.store import DatasetStore, publish, read_published

STAFF_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("department", T.StringType()),
        T.StructField("performance_score", T.DoubleType()),
        T.StructField("years_experience", T.IntegerType()),
        T.StructField("projects_completed", T.IntegerType()),
        T.StructField("education_level", T.StringType()),
        T.StructField("last_promotion", T.StringType()),
        T.StructField("skills", T.ArrayType(T.StringType())),
        T.StructField("attendance_rate", T.DoubleType()),
        T.StructField("remote_work_days", T.IntegerType()),
        T.StructField("training_completed", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

RECORD_FIELDS = [
    "id",
    "name",
    "age",
    "salary",
    "department",
    "performance_score",
    "years_experience",
    "projects_completed",
    "education_level",
    "last_promotion",
    "skills",
    "attendance_rate",
    "remote_work_days",
    "training_completed",
]

_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("department", T.StringType()),
        T.StructField("performance_score", T.DoubleType()),
        T.StructField("years_experience", T.IntegerType()),
        T.StructField("projects_completed", T.IntegerType()),
        T.StructField("last_promotion", T.StringType()),
        T.StructField("skills", T.ArrayType(T.StringType())),
        T.StructField("attendance_rate", T.DoubleType()),
        T.StructField("remote_work_days", T.IntegerType()),
        T.StructField("training_completed", T.BooleanType()),
        T.StructField("education_level", T.StringType()),
    ]
)

STAFF_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("data", T.ArrayType(_RECORD)),
        T.StructField(
            "metadata",
            T.StructType(
                [
                    T.StructField("total_records", T.IntegerType()),
                    T.StructField("departments", T.ArrayType(T.StringType())),
                    T.StructField("version", T.StringType()),
                    T.StructField("data_generated", T.StringType()),
                ]
            ),
        ),
    ]
)


def staff_store(spark: SparkSession) -> DatasetStore:
    """The staff dataset store: one place, so a re-run replaces the uploads it loads and keeps the others."""
    return DatasetStore(spark, f"{work_root(spark)}/store/staff")


def ingest_staff_upload(spark: SparkSession, tables_dir: str, file_format: str = "parquet") -> DataFrame:
    """Load the staff uploads with their declared schema into the dataset store and the run log.

    NaN salaries are stored as NULL. Each upload gets one table (its partition of
    the store), an initial column profile and one upload
    record in the run log. Returns the stored rows as read back.
    """
    rows = nan_to_null(read_upload(spark, table_path(tables_dir, "staff"), file_format, STAFF_SCHEMA))
    store = staff_store(spark)
    version = store.write(rows, "dataset_id")
    stored = store.read(version=version)

    log = runlog.log_dir(spark)
    profiles = profile.grouped_profile(stored, "dataset_id")
    runlog.append(
        runlog.to_records(profiles, "profile", dataset_id=F.col("dataset_id"), key=F.col("column"), run_id=version),
        log,
    )
    uploads = stored.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("rows")).select(
        "dataset_id", "rows", F.lit(version).alias("store_version"), F.lit(file_format).alias("file_format")
    )
    runlog.append(
        runlog.to_records(uploads, "upload", dataset_id=F.col("dataset_id"), status="uploaded", run_id=version), log
    )
    return stored


def ingest_staff_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the nested staff export files into one row per employee record.

    The files are read with their declared nested schema; records keep their
    file (batch_id, source_file) and 0-based position. The flat table is written
    and returned as read back.
    """
    batches = read_upload(spark, table_path(tables_dir, "staff_batches"), "parquet", STAFF_BATCH_SCHEMA)
    flat = nan_to_null(flatten_records(batches, "data", ["batch_id", "source_file"], RECORD_FIELDS))
    out = new_run_dir(spark, "flat/staff_exports")
    flat.write.mode("errorifexists").parquet(out)
    return spark.read.schema(flat.schema).parquet(out)


def union_staff_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows from flat uploads and nested exports in one table, columns matched by name."""
    cols = ["id", "name", "age", "salary", "department", "education_level", "training_completed"]
    staff = read_table(spark, tables_dir, "staff").select(F.lit("upload").alias("source"), *cols)
    batches = read_upload(spark, table_path(tables_dir, "staff_batches"), "parquet", STAFF_BATCH_SCHEMA)
    exports = flatten_records(batches, "data", [], cols).select(F.lit("export").alias("source"), *cols)
    return nan_to_null(staff.unionByName(exports))


def dataset_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the house rows to the dataset store, one table per upload, and read them back unchanged."""
    houses = read_table(spark, tables_dir, "houses")
    store = DatasetStore(spark, new_run_dir(spark, "store/houses"))
    store.write(houses, "dataset_id")
    return store.read()


def publish_overwrite(spark: SparkSession, tables_dir: str, dataset_id: int = 8, file_format: str = "parquet") -> DataFrame:
    """Publish one product upload to a folder, replacing its contents, and read the folder back."""
    products = read_table(spark, tables_dir, "products")
    folder = new_run_dir(spark, "published/products")
    publish(products.where(F.col("dataset_id") == dataset_id), folder, file_format)
    return read_published(spark, folder, products.schema, file_format)


STAFF_COLUMNS_SQL = (
    "id, dataset_id, name, age, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary, department, "
    "performance_score, years_experience, projects_completed, education_level, last_promotion, skills, "
    "attendance_rate, remote_work_days, training_completed, ingested_at"
)

INGEST_STAFF_UPLOAD_SQL = f"SELECT {STAFF_COLUMNS_SQL} FROM staff"

INGEST_STAFF_ENVELOPES_SQL = """
SELECT batch_id, source_file, (pos - 1)::INT AS pos, r.id, r.name, r.age,
       CASE WHEN isnan(r.salary) THEN NULL ELSE r.salary END AS salary, r.department, r.performance_score,
       r.years_experience, r.projects_completed, r.education_level, r.last_promotion, r.skills, r.attendance_rate,
       r.remote_work_days, r.training_completed
FROM (SELECT batch_id, source_file, unnest(data) AS r, unnest(generate_series(1, len(data))) AS pos
      FROM staff_batches WHERE len(data) > 0)
"""

UNION_STAFF_SOURCES_SQL = """
SELECT 'upload' AS source, id, name, age, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary, department,
       education_level, training_completed FROM staff
UNION ALL
SELECT 'export', r.id, r.name, r.age, CASE WHEN isnan(r.salary) THEN NULL ELSE r.salary END, r.department,
       r.education_level, r.training_completed
FROM (SELECT unnest(data) AS r FROM staff_batches)
"""

DATASET_ROUNDTRIP_SQL = "SELECT * FROM houses"

PUBLISH_OVERWRITE_SQL = "SELECT * FROM products WHERE dataset_id = 8"
