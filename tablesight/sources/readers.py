"""Reading uploaded tables by format, with a declared schema wherever one is known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("csv", "json", "parquet")


def read_upload(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: T.StructType | str | None = None,
    trim_text: bool = False,
    multiline_json: bool = False,
    multiline_csv: bool = True,
) -> DataFrame:
    """Read one uploaded table.

    CSV has a header row, and a declared schema is matched to it by name: columns
    may come in any order, one that is missing is NULL, as are empty fields and
    values that do not fit their type. Text is kept as written unless
    ``trim_text`` (surrounding blanks removed, as a CSV option). Quoted fields may
    hold line breaks, so one task reads a whole file; for very large files without
    such breaks set ``multiline_csv`` to False, which lets Spark split them. JSON is read as
    JSON lines, or as whole documents with ``multiline_json``. Without a schema
    CSV and JSON types are inferred. Any other format is an error.
    """
    fmt = file_format.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported file format: {file_format}")
    reader = spark.read
    if schema is not None and fmt != "csv":
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", multiline_csv)
        if schema is None:
            reader = reader.option("inferSchema", True)
        reader = reader.option("ignoreLeadingWhiteSpace", trim_text).option("ignoreTrailingWhiteSpace", trim_text)
        rows = reader.csv(path)
        return rows if schema is None else _typed_by_name(rows, schema)
    if fmt == "json":
        return reader.option("multiLine", multiline_json).json(path)
    return reader.parquet(path)


def _typed_by_name(rows: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Text columns of ``rows`` under the names, order and types of ``schema``."""
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    given = {c.strip().lower(): c for c in rows.columns}

    def typed(field: T.StructField):
        name = given.get(field.name.lower())
        value = F.lit(None) if name is None else F.col("`" + name.replace("`", "``") + "`")
        return value.try_cast(field.dataType).alias(field.name)

    return rows.select(*map(typed, fields))


def flatten_records(
    df: DataFrame, array_col: str, carry: list[str], record_fields: list[str], position: str = "pos"
) -> DataFrame:
    """One row per element of an array of records, keeping ``carry`` columns of the enclosing row.

    ``position`` is the element's 0-based position. Rows whose array is empty or
    NULL give no rows.
    """
    exploded = df.select(*carry, F.posexplode(F.col(array_col)).alias(position, "_r"))
    return exploded.select(*carry, F.col(position).cast("int").alias(position), *[F.col(f"_r.{f}").alias(f) for f in record_fields])
