"""Profiling jobs over the uploaded tables: profiles, summaries, value counts, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.functions.types import as_double, canonical_text, field_types, is_numeric
from tablesight.operators import distribution, profile, runlog
from tablesight.operators.quantiles import approx_quantiles as approx_quantiles_op
from tablesight.operators.quantiles import exact_quantiles
from tablesight.plans.tables import read_table
from tablesight.session import new_run_dir

STAFF_NUMERIC = [
    "age",
    "salary",
    "performance_score",
    "years_experience",
    "projects_completed",
    "attendance_rate",
    "remote_work_days",
]
HOUSE_COLUMNS = ["area_sqft", "lot_sqm", "bedrooms", "bathrooms", "age_years", "has_balcony", "price"]


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial profile of the staff upload table, one row per column."""
    staff = read_table(spark, tables_dir, "staff")
    return profile.profile_columns(staff).drop("position")


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, stddev, min, quartiles and max of the staff numeric columns."""
    staff = read_table(spark, tables_dir, "staff")
    return profile.describe_numeric(staff, STAFF_NUMERIC).drop("position")


def missing_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing values in every product column."""
    products = read_table(spark, tables_dir, "products")
    return profile.missing_pct(products).drop("position")


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls of every house column in one aggregation."""
    houses = read_table(spark, tables_dir, "houses")
    return profile.null_counts(houses).select("column", "null_count")


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values of every staff column."""
    staff = read_table(spark, tables_dir, "staff")
    return profile.distinct_counts(staff).select("column", "distinct_count")


def distinct_with_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of every staff column, a missing value counting as one more."""
    staff = read_table(spark, tables_dir, "staff")
    return profile.distinct_counts(staff).select("column", "distinct_with_null")


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct counts for very large tables (HLL sketches, mergeable)."""
    staff = read_table(spark, tables_dir, "staff")
    columns = ["id", "dataset_id", "name", "department", "salary", "last_promotion"]
    types = field_types(staff)
    agg = staff.agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(canonical_text(c, types[c]), 14)).alias(f"_d{i}")
            for i, c in enumerate(columns)
        ]
    )
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").cast("long").alias("approx_distinct"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of salary, age and attendance rate within a small rank error, one pass."""
    staff = read_table(spark, tables_dir, "staff")
    values = profile.long_numeric(staff, ["salary", "age", "attendance_rate"])
    return approx_quantiles_op(values, ["column"], [0.25, 0.5, 0.75]).select(
        "column", "p", F.col("quantile").alias("value")
    )


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent values of each categorical staff column."""
    staff = read_table(spark, tables_dir, "staff")
    cols = ["name", "department", "education_level", "last_promotion", "training_completed"]
    return profile.top_values(staff, cols, 10)


def most_least_common(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most and least common value of department, education level and training flag."""
    staff = read_table(spark, tables_dir, "staff")
    cols = ["department", "education_level", "training_completed"]
    return profile.most_least_common(staff, cols).drop("position")


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per department value, null being its own group."""
    staff = read_table(spark, tables_dir, "staff")
    return profile.group_sizes(staff, "department").select("department", F.col("count").cast("long"))


def variance_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample variance of every numeric house column in one pass."""
    houses = read_table(spark, tables_dir, "houses")
    return profile.variance_by_column(houses, HOUSE_COLUMNS)


def histogram_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic-bin histogram of staff salaries."""
    staff = read_table(spark, tables_dir, "staff")
    return distribution.histogram_auto(staff, "salary")


def sample_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five reproducible example values of each staff text column."""
    staff = read_table(spark, tables_dir, "staff")
    return profile.sample_values(staff, ["name", "department", "education_level", "last_promotion"], 5).drop(
        "position"
    )


def table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-statistic summary of product columns, text columns included."""
    products = read_table(spark, tables_dir, "products")
    return profile.table_summary(products, ["price", "stock_quantity", "rating", "weight_kg", "category", "color"])


def complex_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value counts of the skills lists, each list counted by its JSON text."""
    staff = read_table(spark, tables_dir, "staff")
    return profile.value_counts(staff, ["skills"]).select("value", F.col("count").cast("long"))


def trimmed_value_counts(df: DataFrame, column: str, trim: bool = True) -> DataFrame:
    """Value counts of a text column, optionally after trimming surrounding white space."""
    c = F.col(column)
    value = F.regexp_replace(c, r"^\s+|\s+$", "") if trim else c
    return df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("count"))


def category_trim_counts(spark: SparkSession, tables_dir: str, trim: bool = True) -> DataFrame:
    """Department value counts after the optional trimming offered for CSV uploads."""
    staff = read_table(spark, tables_dir, "staff")
    return trimmed_value_counts(staff, "department", trim)


def schema_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric, categorical and other columns of the staff table, from its schema alone."""
    staff = read_table(spark, tables_dir, "staff")
    return profile.columns_frame(staff, staff.columns).select("column", "position", "data_type", "kind")


def profile_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each house column's profile as one JSON document; undefined numbers are JSON null."""
    houses = read_table(spark, tables_dir, "houses")
    prof = profile.profile_columns(houses)
    doc = F.to_json(
        F.struct(
            F.col("column").alias("name"),
            F.col("data_type").alias("type"),
            F.col("null_count").alias("nulls"),
            F.col("distinct_count").alias("distinct"),
            "min",
            "max",
            "mean",
            F.col("stddev").alias("std"),
        ),
        {"ignoreNullFields": "false"},
    )
    return prof.select("column", doc.alias("doc"))


def per_dataset_profile(df: DataFrame, group: str, id_col: str, value: str, category: str) -> DataFrame:
    """Per group: rows, distinct ids, value nulls, mean, stddev, median and distinct categories.

    Distinct counts are two-level groupings (group, item) then group, so a hot
    group is combined map-side instead of landing whole in one task.
    """
    types = field_types(df)
    x = as_double(value, types[value])
    base = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(x.isNull(), F.lit(1))).alias(f"{value}_nulls"),
        F.avg(x).alias(f"{value}_mean"),
        F.stddev_samp(x).alias(f"{value}_stddev"),
    )
    ids = df.select(group, id_col).distinct().groupBy(group).agg(F.count(F.lit(1)).alias("_ids"))
    cats = (
        df.where(F.col(category).isNotNull())
        .select(group, category)
        .distinct()
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("_cats"))
    )
    med = exact_quantiles(
        df.select(group, x.alias("value")).where(F.col("value").isNotNull()), [group], [0.5]
    ).select(group, F.col("quantile").alias(f"{value}_median"))
    return (
        base.join(ids, group, "left")
        .join(cats, group, "left")
        .join(med, group, "left")
        .select(
            group,
            F.col("rows").cast("long"),
            F.coalesce("_ids", F.lit(0)).cast("long").alias("employees"),
            F.col(f"{value}_nulls").cast("long"),
            f"{value}_mean",
            f"{value}_stddev",
            f"{value}_median",
            F.coalesce("_cats", F.lit(0)).cast("long").alias("departments"),
        )
    )


def profile_per_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary profile of every uploaded staff dataset."""
    staff = read_table(spark, tables_dir, "staff")
    return per_dataset_profile(staff, "dataset_id", "id", "salary", "department")


def exploratory(df: DataFrame, features: list[str]) -> DataFrame:
    """Exploratory report: one row per feature with missing share, distincts, numeric summary
    (with the automatic histogram's bin count) or the top category.

    Three passes: value counts (rows, missing, distinct, top value), numeric
    moments, and the distributed quartiles; the bin count is derived from them.
    """
    types = field_types(df)
    numeric = [c for c in features if is_numeric(types[c])]
    text = [c for c in features if c not in numeric]
    counts = profile.value_counts(df, features)
    stats = profile.value_stats(counts).select("column", "rows", "null_count", "distinct", "most", "most_count")
    out = profile.columns_frame(df, features).select("column", "position").join(stats, "column", "left")
    if numeric:
        d = profile.describe_numeric(df, numeric).select(
            "column", "count", "mean", F.col("stddev").alias("std"), "min", "q25", "q50", "q75", "max"
        )
        d = d.withColumn(
            "bins", distribution.auto_bins(F.col("count"), F.col("min"), F.col("max"), F.col("q25"), F.col("q75"))
        ).drop("count")
        out = out.join(d, "column", "left")
    else:
        out = out.select(
            "*",
            *[F.lit(None).cast("double").alias(n) for n in ("mean", "std", "min", "q25", "q50", "q75", "max")],
            F.lit(None).cast("int").alias("bins"),
        )
    is_text = F.col("column").isin(text) if text else F.lit(False)
    return out.select(
        F.col("column").alias("feature"),
        F.col("rows").cast("long"),
        F.col("null_count").cast("long").alias("missing"),
        F.try_divide(F.lit(100.0) * F.col("null_count"), F.col("rows")).alias("missing_pct"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
        F.col("bins").cast("int"),
        F.when(is_text, F.col("most")).alias("top"),
        F.when(is_text, F.col("most_count")).cast("long").alias("top_count"),
    )


EXPLORATORY_SCHEMA = (
    "feature string, rows bigint, missing bigint, missing_pct double, distinct bigint, mean double, "
    "std double, min double, q25 double, q50 double, q75 double, max double, bins int, top string, "
    "top_count bigint"
)


def exploratory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploratory analysis of age, salary, department and education level, kept in the run log.

    The report is computed once, appended to the run log as one record per
    feature, and returned as read back from the log.
    """
    staff = read_table(spark, tables_dir, "staff")
    report = exploratory(staff, ["age", "salary", "department", "education_level"])
    log_path = runlog.log_dir(spark)
    run = new_run_dir(spark, "exploratory").rsplit("/", 1)[-1]
    records = runlog.to_records(report, "exploratory", key=F.col("feature"), run_id=run)
    runlog.append(records, log_path)
    stored = runlog.read_log(spark, log_path).where((F.col("kind") == "exploratory") & (F.col("run_id") == run))
    return stored.select(F.from_json("payload", EXPLORATORY_SCHEMA).alias("r")).select("r.*")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of numeric house columns."""
    houses = read_table(spark, tables_dir, "houses")
    return distribution.correlation_matrix(houses, HOUSE_COLUMNS)


def correlations_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of price with each other numeric house column."""
    houses = read_table(spark, tables_dir, "houses")
    return distribution.correlations_of(houses, "price", HOUSE_COLUMNS[:-1])


def chart_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat-map cells: full square correlation matrix of the house columns."""
    houses = read_table(spark, tables_dir, "houses")
    return distribution.correlation_square(houses, HOUSE_COLUMNS)



# Reference SQL (DuckDB dialect) stating what each job returns, over views named
# after the tables. Tests compare the jobs with these statements.

_STAFF_TYPES = [
    ("id", "bigint"),
    ("dataset_id", "bigint"),
    ("name", "string"),
    ("age", "int"),
    ("salary", "double"),
    ("department", "string"),
    ("performance_score", "double"),
    ("years_experience", "int"),
    ("projects_completed", "int"),
    ("education_level", "string"),
    ("last_promotion", "string"),
    ("skills", "array<string>"),
    ("attendance_rate", "double"),
    ("remote_work_days", "int"),
    ("training_completed", "boolean"),
    ("ingested_at", "timestamp_ntz"),
]
_NUMERIC_NAMES = ("bigint", "int", "double")

_STAFF_CLEAN = """
WITH s AS (
  SELECT * REPLACE (
    CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary,
    CASE WHEN isnan(performance_score) THEN NULL ELSE performance_score END AS performance_score,
    CASE WHEN isnan(attendance_rate) THEN NULL ELSE attendance_rate END AS attendance_rate)
  FROM staff)
"""

_HOUSES_CLEAN = """
WITH h AS (
  SELECT * REPLACE (
    CASE WHEN isnan(lot_sqm) THEN NULL ELSE lot_sqm END AS lot_sqm,
    CASE WHEN isnan(bathrooms) THEN NULL ELSE bathrooms END AS bathrooms)
  FROM houses)
"""

_PRODUCTS_CLEAN = """
WITH p AS (
  SELECT * REPLACE (
    CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
    CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
    CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg)
  FROM products)
"""


def _profile_sql() -> str:
    parts = []
    for c, t in _STAFF_TYPES:
        if t in _NUMERIC_NAMES:
            stats = (
                f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, avg({c})::DOUBLE AS mean, "
                f"stddev_samp({c})::DOUBLE AS stddev"
            )
        else:
            stats = "NULL::DOUBLE AS min, NULL::DOUBLE AS max, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev"
        parts.append(
            f"SELECT '{c}' AS \"column\", '{t}' AS data_type, count(*)::BIGINT AS rows, "
            f"(count(*) - count({c}))::BIGINT AS null_count, count(DISTINCT {c})::BIGINT AS distinct_count, "
            f"{stats} FROM s"
        )
    return _STAFF_CLEAN + "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql()

DESCRIBE_NUMERIC_SQL = _STAFF_CLEAN + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean,
       stddev_samp({c})::DOUBLE AS stddev, min({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25)::DOUBLE AS q25, quantile_cont({c}, 0.5)::DOUBLE AS q50,
       quantile_cont({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max FROM s"""
    for c in STAFF_NUMERIC
)

_PRODUCT_COLUMNS = [
    "id",
    "dataset_id",
    "product_name",
    "price",
    "category",
    "stock_quantity",
    "last_restock_date",
    "is_active",
    "rating",
    "weight_kg",
    "dimensions",
    "color",
    "manufacturer",
    "country_of_origin",
]

MISSING_PCT_SQL = _PRODUCTS_CLEAN + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", (count(*) - count({c}))::BIGINT AS missing,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * (count(*) - count({c})) / count(*) END AS missing_pct,
       count(*)::BIGINT AS rows, 14::INT AS n_columns FROM p"""
    for c in _PRODUCT_COLUMNS
)

_HOUSE_ALL = ["id", "dataset_id", *HOUSE_COLUMNS[:-1], "price"]

NULL_COUNTS_SQL = _HOUSES_CLEAN + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", (count(*) - count({c}))::BIGINT AS null_count FROM h""" for c in _HOUSE_ALL
)

DISTINCT_COUNTS_SQL = _STAFF_CLEAN + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(DISTINCT {c})::BIGINT AS distinct_count FROM s""" for c, _ in _STAFF_TYPES
)

DISTINCT_WITH_NULL_SQL = _STAFF_CLEAN + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column",
       (count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END)::BIGINT AS distinct_with_null FROM s"""
    for c, _ in _STAFF_TYPES
)

_TOP_COLUMNS = ["name", "department", "education_level", "last_promotion", "training_completed"]

TOP_VALUES_SQL = (
    "WITH v AS (\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", CAST({c} AS VARCHAR) AS value FROM staff WHERE {c} IS NOT NULL"""
        for c in _TOP_COLUMNS
    )
    + """),
c AS (SELECT "column", value, count(*) AS cnt FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY cnt DESC, value ASC) AS rnk,
             sum(cnt) OVER (PARTITION BY "column") AS nn FROM c)
SELECT "column", rnk::INT AS rank, value, cnt::BIGINT AS count, 100.0 * cnt / nn AS pct FROM r WHERE rnk <= 10"""
)

MOST_LEAST_COMMON_SQL = (
    "WITH v AS (\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", CAST({c} AS VARCHAR) AS value FROM staff"""
        for c in ["department", "education_level", "training_completed"]
    )
    + """),
c AS (SELECT "column", value, count(*) AS cnt FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY cnt DESC, value ASC) AS up,
             row_number() OVER (PARTITION BY "column" ORDER BY cnt ASC, value DESC) AS down
      FROM c WHERE value IS NOT NULL),
t AS (SELECT "column", sum(cnt) AS rows, sum(cnt) FILTER (WHERE value IS NULL) AS nulls FROM c GROUP BY ALL)
SELECT t."column",
       max(value) FILTER (WHERE up = 1) AS most, max(cnt) FILTER (WHERE up = 1)::BIGINT AS most_count,
       max(value) FILTER (WHERE down = 1) AS least, max(cnt) FILTER (WHERE down = 1)::BIGINT AS least_count,
       count(value)::BIGINT AS "distinct", coalesce(any_value(t.nulls), 0)::BIGINT AS null_count,
       100.0 * coalesce(any_value(t.nulls), 0) / any_value(t.rows) AS null_pct
FROM t LEFT JOIN r USING ("column") GROUP BY t."column\""""
)

CLASS_DISTRIBUTION_SQL = "SELECT department, count(*)::BIGINT AS count FROM staff GROUP BY department"

VARIANCE_BY_COLUMN_SQL = _HOUSES_CLEAN + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c})::BIGINT AS n, var_samp({c})::DOUBLE AS variance FROM h"""
    for c in HOUSE_COLUMNS
)

HISTOGRAM_AUTO_SQL = """
WITH v AS (SELECT salary AS x FROM staff WHERE salary IS NOT NULL AND NOT isnan(salary)),
st AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi,
              quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v),
w AS (SELECT *, (hi - lo) / (log2(n) + 1) AS sturges, 2 * iqr * pow(n, -1.0 / 3) AS fd FROM st WHERE n > 0),
b AS (SELECT n,
             CASE WHEN hi > lo THEN lo ELSE lo - 0.5 END AS first,
             CASE WHEN hi > lo THEN hi ELSE hi + 0.5 END AS last,
             CASE WHEN hi > lo THEN greatest(ceil((hi - lo) / CASE WHEN iqr > 0 THEN least(fd, sturges) ELSE sturges END), 1)
                  ELSE 1 END::INT AS bins
      FROM w),
e AS (SELECT i::INT AS bin, first + i * ((last - first) / bins) AS "left",
             CASE WHEN i + 1 = bins THEN last ELSE first + (i + 1) * ((last - first) / bins) END AS "right",
             i + 1 = bins AS is_last
      FROM b, range(0, b.bins) t(i))
SELECT bin, "left", "right",
       (SELECT count(*) FROM v WHERE x >= "left" AND (x < "right" OR (is_last AND x <= "right")))::BIGINT AS count
FROM e
"""

SAMPLE_VALUES_SQL = (
    "WITH v AS (\n"
    + "\nUNION ALL\n".join(
        f"""SELECT DISTINCT '{c}' AS "column", {c} AS value FROM staff WHERE {c} IS NOT NULL"""
        for c in ["name", "department", "education_level", "last_promotion"]
    )
    + """),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY value) AS k FROM v)
SELECT "column", list(value ORDER BY value) AS samples FROM r WHERE k <= 5 GROUP BY "column\""""
)

TABLE_SUMMARY_SQL = (
    _PRODUCTS_CLEAN
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", s.statistic, s.value, NULL::VARCHAR AS text_value FROM (
  SELECT unnest([{{'statistic': 'count', 'value': count({c})::DOUBLE}}, {{'statistic': 'mean', 'value': avg({c})::DOUBLE}},
                 {{'statistic': 'stddev', 'value': stddev_samp({c})::DOUBLE}}, {{'statistic': 'min', 'value': min({c})::DOUBLE}},
                 {{'statistic': '25%', 'value': quantile_cont({c}, 0.25)::DOUBLE}},
                 {{'statistic': '50%', 'value': quantile_cont({c}, 0.5)::DOUBLE}},
                 {{'statistic': '75%', 'value': quantile_cont({c}, 0.75)::DOUBLE}},
                 {{'statistic': 'max', 'value': max({c})::DOUBLE}}]) AS s FROM p) t"""
        for c in ["price", "stock_quantity", "rating", "weight_kg"]
    )
    + "\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", s.statistic, s.value, s.text_value FROM (
  SELECT unnest([{{'statistic': 'count', 'value': count({c})::DOUBLE, 'text_value': NULL::VARCHAR}},
                 {{'statistic': 'mean', 'value': NULL::DOUBLE, 'text_value': NULL::VARCHAR}},
                 {{'statistic': 'stddev', 'value': NULL::DOUBLE, 'text_value': NULL::VARCHAR}},
                 {{'statistic': 'min', 'value': NULL::DOUBLE, 'text_value': min({c})}},
                 {{'statistic': '25%', 'value': NULL::DOUBLE, 'text_value': NULL::VARCHAR}},
                 {{'statistic': '50%', 'value': NULL::DOUBLE, 'text_value': NULL::VARCHAR}},
                 {{'statistic': '75%', 'value': NULL::DOUBLE, 'text_value': NULL::VARCHAR}},
                 {{'statistic': 'max', 'value': NULL::DOUBLE, 'text_value': max({c})}}]) AS s FROM p) t"""
        for c in ["category", "color"]
    )
)

COMPLEX_VALUE_COUNTS_SQL = """
SELECT CASE WHEN skills IS NULL THEN NULL ELSE to_json(skills)::VARCHAR END AS value, count(*)::BIGINT AS count
FROM staff GROUP BY 1
"""

CATEGORY_TRIM_COUNTS_SQL = r"""
SELECT regexp_replace(department, '^\s+|\s+$', '', 'g') AS value, count(*)::BIGINT AS count
FROM staff GROUP BY 1
"""

SCHEMA_TYPES_SQL = """
SELECT column_name AS "column", (column_index)::INT AS position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR[]' THEN 'array<string>'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       CASE WHEN data_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT') OR data_type LIKE 'DECIMAL%'
            THEN 'numeric'
            WHEN data_type IN ('VARCHAR', 'BOOLEAN', 'DATE', 'TIMESTAMP') THEN 'categorical' ELSE 'other' END AS kind
FROM duckdb_columns() WHERE table_name = 'staff'
"""

PROFILE_PER_DATASET_SQL = (
    _STAFF_CLEAN
    + """
SELECT dataset_id, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS employees,
       (count(*) - count(salary))::BIGINT AS salary_nulls, avg(salary)::DOUBLE AS salary_mean,
       stddev_samp(salary)::DOUBLE AS salary_stddev, quantile_cont(salary, 0.5)::DOUBLE AS salary_median,
       count(DISTINCT department)::BIGINT AS departments
FROM s GROUP BY dataset_id
"""
)

EXPLORATORY_REPORT_SQL = (
    _STAFF_CLEAN
    + """,
num AS (
  SELECT f AS feature, count(*)::BIGINT AS rows, (count(*) - count(x))::BIGINT AS missing,
         100.0 * (count(*) - count(x)) / count(*) AS missing_pct, count(DISTINCT x)::BIGINT AS "distinct",
         avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q25,
         quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max, count(x) AS n
  FROM (SELECT 'age' AS f, age::DOUBLE AS x FROM s UNION ALL SELECT 'salary', salary FROM s) GROUP BY f),
txt AS (
  SELECT f AS feature, value, count(*) AS cnt FROM
    (SELECT 'department' AS f, department AS value FROM s UNION ALL SELECT 'education_level', education_level FROM s)
  GROUP BY ALL),
tops AS (
  SELECT feature, sum(cnt)::BIGINT AS rows, coalesce(sum(cnt) FILTER (WHERE value IS NULL), 0)::BIGINT AS missing,
         count(value)::BIGINT AS "distinct", arg_min(value, (-cnt, value)) FILTER (WHERE value IS NOT NULL) AS top,
         max(cnt) FILTER (WHERE value IS NOT NULL)::BIGINT AS top_count
  FROM txt GROUP BY feature)
SELECT feature, rows, missing, missing_pct, "distinct", mean, std, min, q25, q50, q75, max,
       CASE WHEN n = 0 THEN NULL WHEN max > min THEN greatest(ceil((max - min) /
            CASE WHEN q75 - q25 > 0 THEN least(2 * (q75 - q25) * pow(n, -1.0 / 3), (max - min) / (log2(n) + 1))
                 ELSE (max - min) / (log2(n) + 1) END), 1) ELSE 1 END::INT AS bins,
       NULL::VARCHAR AS top, NULL::BIGINT AS top_count
FROM num
UNION ALL
SELECT feature, rows, missing, 100.0 * missing / rows, "distinct", NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       top, top_count
FROM tops
"""
)


def _pair_sql(a: str, b: str) -> str:
    m = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"count(*) FILTER (WHERE {m})::BIGINT AS n, "
        f"CASE WHEN count(*) FILTER (WHERE {m}) >= 2 AND var_pop({a}) FILTER (WHERE {m}) > 0 "
        f"AND var_pop({b}) FILTER (WHERE {m}) > 0 THEN greatest(-1.0, least(1.0, covar_pop({a}, {b}) FILTER (WHERE {m}) / "
        f"sqrt(var_pop({a}) FILTER (WHERE {m}) * var_pop({b}) FILTER (WHERE {m})))) END AS corr"
    )


CORRELATION_MATRIX_SQL = _HOUSES_CLEAN + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_pair_sql(a, b)} FROM h"
    for i, a in enumerate(HOUSE_COLUMNS)
    for b in HOUSE_COLUMNS[i + 1 :]
)

CORRELATIONS_OF_SQL = _HOUSES_CLEAN + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS "column", {_pair_sql(a, "price")} FROM h""" for a in HOUSE_COLUMNS[:-1]
)

CHART_CORRELATION_SQL = _HOUSES_CLEAN + "\nUNION ALL\n".join(
    (
        f"SELECT '{a}' AS row_col, '{b}' AS col_col, CASE WHEN count({a}) >= 2 AND var_pop({a}) > 0 THEN 1.0 END AS corr FROM h"
        if a == b
        else f"SELECT '{a}' AS row_col, '{b}' AS col_col, c FROM (SELECT {_pair_sql(a, b)} FROM h) t(n, c)"
    )
    for a in HOUSE_COLUMNS
    for b in HOUSE_COLUMNS
)
