"""Data-quality report of uploads: repeated rows, corrected ids, spelling variants, date formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.functions.types import nan_to_null
from tablesight.plans.tables import read_table

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def upload_quality(df: DataFrame, group: str = "dataset_id", key: str = "id") -> DataFrame:
    """Per upload: rows, exact repeats, ids loaded again with other values, department variants
    that differ only by case or surrounding blanks, and last-promotion date formats.

    Every count is a grouped aggregation (repeats and corrections group by the
    whole record first), so a hot upload is combined map-side.
    """
    rows = nan_to_null(df)
    record = F.struct(*[F.col(c) for c in rows.columns if c != group])
    distinct_records = rows.select(group, key, record.alias("_r")).distinct()
    repeats = distinct_records.groupBy(group).agg(F.count(F.lit(1)).alias("_distinct_rows"))
    corrected = (
        distinct_records.groupBy(group, key)
        .agg(F.count(F.lit(1)).alias("_versions"))
        .groupBy(group)
        .agg(F.count(F.when(F.col("_versions") > 1, F.lit(1))).alias("corrected_ids"))
    )
    dept = rows.where(F.col("department").isNotNull()).select(group, "department").distinct()
    variants = dept.groupBy(group).agg(
        (
            F.count(F.lit(1))
            - F.count_distinct(F.lower(F.regexp_replace("department", r"^\s+|\s+$", "")))
        ).alias("department_variants")
    )
    p = F.col("last_promotion")
    base = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(p.rlike(ISO_DATE), F.lit(1))).alias("promotion_iso"),
        F.count(F.when(p.rlike(DAY_FIRST_DATE), F.lit(1))).alias("promotion_day_first"),
        F.count(F.when(p == "", F.lit(1))).alias("promotion_empty"),
        F.count(F.when(p.isNull(), F.lit(1))).alias("promotion_null"),
    )
    return (
        base.join(repeats, group)
        .join(corrected, group)
        .join(variants, group, "left")
        .select(
            group,
            F.col("rows").cast("long"),
            (F.col("rows") - F.col("_distinct_rows")).cast("long").alias("exact_repeats"),
            F.col("corrected_ids").cast("long"),
            F.coalesce("department_variants", F.lit(0)).cast("long").alias("department_variants"),
            F.col("promotion_iso").cast("long"),
            F.col("promotion_day_first").cast("long"),
            F.col("promotion_empty").cast("long"),
            F.col("promotion_null").cast("long"),
        )
    )


def staff_upload_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality report of every staff upload."""
    return upload_quality(read_table(spark, tables_dir, "staff"))


STAFF_UPLOAD_QUALITY_SQL = r"""
WITH s AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary,
    CASE WHEN isnan(performance_score) THEN NULL ELSE performance_score END AS performance_score,
    CASE WHEN isnan(attendance_rate) THEN NULL ELSE attendance_rate END AS attendance_rate) FROM staff),
d AS (SELECT DISTINCT * FROM s),
r AS (SELECT dataset_id, count(*) AS distinct_rows FROM d GROUP BY ALL),
c AS (SELECT dataset_id, count(*) FILTER (WHERE v > 1) AS corrected_ids
      FROM (SELECT dataset_id, id, count(*) AS v FROM d GROUP BY ALL) GROUP BY ALL),
v AS (SELECT dataset_id, count(DISTINCT department) - count(DISTINCT lower(regexp_replace(department, '^\s+|\s+$', '', 'g')))
             AS department_variants FROM s WHERE department IS NOT NULL GROUP BY ALL),
b AS (SELECT dataset_id, count(*) AS rows,
             count(*) FILTER (WHERE regexp_matches(last_promotion, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')) AS promotion_iso,
             count(*) FILTER (WHERE regexp_matches(last_promotion, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')) AS promotion_day_first,
             count(*) FILTER (WHERE last_promotion = '') AS promotion_empty,
             count(*) FILTER (WHERE last_promotion IS NULL) AS promotion_null
      FROM s GROUP BY ALL)
SELECT b.dataset_id, b.rows::BIGINT AS rows, (b.rows - r.distinct_rows)::BIGINT AS exact_repeats,
       c.corrected_ids::BIGINT AS corrected_ids, coalesce(v.department_variants, 0)::BIGINT AS department_variants,
       promotion_iso::BIGINT AS promotion_iso, promotion_day_first::BIGINT AS promotion_day_first,
       promotion_empty::BIGINT AS promotion_empty, promotion_null::BIGINT AS promotion_null
FROM b JOIN r USING (dataset_id) JOIN c USING (dataset_id) LEFT JOIN v USING (dataset_id)
"""
