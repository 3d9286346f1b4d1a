"""Preparation jobs: imputation, scaling, encoding, PCA, outliers, labels, splits and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.functions.hashing import split_label
from tablesight.operators import prepare
from tablesight.plans.tables import read_table

HOUSE_FEATURES = ["area_sqft", "lot_sqm", "bedrooms", "bathrooms", "age_years", "has_balcony"]


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House features with missing values replaced by the column mean."""
    houses = read_table(spark, tables_dir, "houses")
    return prepare.impute(houses, HOUSE_FEATURES, "mean", keep=["id"])


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff measures with missing values replaced by an approximate median."""
    staff = read_table(spark, tables_dir, "staff")
    return prepare.impute(staff, ["age", "salary", "performance_score", "attendance_rate"], "median", keep=["id"])


def scale_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House features scaled to unit sample deviation, as one feature array per row."""
    houses = read_table(spark, tables_dir, "houses")
    return prepare.scale_std(houses, ["area_sqft", "bedrooms", "bathrooms", "age_years"], keep=["id"])


def encode_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department replaced by its frequency index."""
    staff = read_table(spark, tables_dir, "staff")
    return prepare.encode_index(staff, "department", keep=["id"])


def pca_explained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance share and loadings of the first two principal components of house features."""
    houses = read_table(spark, tables_dir, "houses")
    return prepare.pca_explained(houses, ["area_sqft", "bedrooms", "bathrooms", "age_years"], 2)


def outliers_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows whose salary or performance score is more than three deviations from the mean."""
    staff = read_table(spark, tables_dir, "staff")
    return prepare.zscore_outliers(staff, ["salary", "performance_score"], ["id", "dataset_id"], 3.0)


def label_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performance score truncated to an integer class label."""
    staff = read_table(spark, tables_dir, "staff")
    return prepare.truncate_label(staff, "performance_score", keep=["id"])


def drop_null_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House rows with a price, price renamed label."""
    houses = read_table(spark, tables_dir, "houses")
    return prepare.drop_null_label(houses, "price")


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows where age, salary and attendance rate are all present."""
    staff = read_table(spark, tables_dir, "staff")
    cols = ["age", "salary", "attendance_rate"]
    return prepare.complete_cases(staff, cols).select("id", *cols)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 80/20 split of the house rows by a hash of the id."""
    houses = read_table(spark, tables_dir, "houses")
    return houses.select("id", split_label(F.col("id")).alias("split"))


def select_features(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = ("price", "rating", "category")) -> DataFrame:
    """Product rows projected on a list of column names."""
    products = read_table(spark, tables_dir, "products")
    return prepare.select_columns(products, list(names))


def sample_limit(spark: SparkSession, tables_dir: str, dataset_id: int = 9, n: int = 1000) -> DataFrame:
    """The first n house rows of one upload by id, for quick advice."""
    houses = read_table(spark, tables_dir, "houses").where(F.col("dataset_id") == dataset_id)
    return prepare.first_rows(houses, "id", n).select("id", "price", "area_sqft")


def prepare_ml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input frame for predicting training completion from department, education, age and experience."""
    staff = read_table(spark, tables_dir, "staff")
    text = ["department", "education_level"]
    numeric = ["age", "years_experience"]
    _, frame = prepare.ml_frame(staff, text, numeric, "training_completed", keep=["id"])
    return frame.select(
        "id",
        "department_index",
        "education_level_index",
        "age",
        "years_experience",
        prepare.features_array(frame).alias("features"),
        "label",
    )


IMPUTE_MEAN_SQL = """
WITH h AS (SELECT id, area_sqft::DOUBLE AS area_sqft, CASE WHEN isnan(lot_sqm) THEN NULL ELSE lot_sqm END AS lot_sqm,
                  bedrooms::DOUBLE AS bedrooms, CASE WHEN isnan(bathrooms) THEN NULL ELSE bathrooms END AS bathrooms,
                  age_years::DOUBLE AS age_years, has_balcony::DOUBLE AS has_balcony FROM houses)
SELECT id, coalesce(area_sqft, avg(area_sqft) OVER ()) AS area_sqft, coalesce(lot_sqm, avg(lot_sqm) OVER ()) AS lot_sqm,
       coalesce(bedrooms, avg(bedrooms) OVER ()) AS bedrooms, coalesce(bathrooms, avg(bathrooms) OVER ()) AS bathrooms,
       coalesce(age_years, avg(age_years) OVER ()) AS age_years, coalesce(has_balcony, avg(has_balcony) OVER ()) AS has_balcony
FROM h
"""

SCALE_STD_SQL = """
WITH h AS (SELECT id, area_sqft::DOUBLE AS a, bedrooms::DOUBLE AS b, bathrooms AS c, age_years::DOUBLE AS d FROM houses
           WHERE area_sqft IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL AND NOT isnan(bathrooms)
             AND age_years IS NOT NULL),
s AS (SELECT stddev_samp(a) AS sa, stddev_samp(b) AS sb, stddev_samp(c) AS sc, stddev_samp(d) AS sd FROM h)
SELECT id, [CASE WHEN sa > 0 THEN a / sa ELSE 0.0 END, CASE WHEN sb > 0 THEN b / sb ELSE 0.0 END,
            CASE WHEN sc > 0 THEN c / sc ELSE 0.0 END, CASE WHEN sd > 0 THEN d / sd ELSE 0.0 END] AS features
FROM h, s
"""

ENCODE_INDEX_SQL = """
WITH c AS (SELECT department AS value, count(*) AS n FROM staff WHERE department IS NOT NULL GROUP BY 1),
r AS (SELECT value, (row_number() OVER (ORDER BY n DESC, value ASC) - 1)::DOUBLE AS idx FROM c)
SELECT s.id, coalesce(r.idx, (SELECT count(*) FROM c)::DOUBLE) AS department_index
FROM staff s LEFT JOIN r ON s.department = r.value
"""

OUTLIERS_ZSCORE_SQL = """
WITH s AS (SELECT id, dataset_id, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary,
                  CASE WHEN isnan(performance_score) THEN NULL ELSE performance_score END AS performance_score FROM staff),
m AS (SELECT avg(salary) AS ms, stddev_samp(salary) AS ss, avg(performance_score) AS mp,
             stddev_samp(performance_score) AS sp FROM s),
z AS (SELECT 'salary' AS "column", id, dataset_id, salary AS value,
             CASE WHEN ss > 0 THEN (salary - ms) / ss END AS zscore FROM s, m
      UNION ALL
      SELECT 'performance_score', id, dataset_id, performance_score,
             CASE WHEN sp > 0 THEN (performance_score - mp) / sp END FROM s, m)
SELECT * FROM z WHERE abs(zscore) > 3
"""

LABEL_CAST_SQL = """
SELECT id, performance_score,
       CASE WHEN performance_score IS NULL OR isnan(performance_score) THEN NULL
            ELSE trunc(performance_score)::INT END AS label
FROM staff
"""

DROP_NULL_LABEL_SQL = """
SELECT id, dataset_id, area_sqft, lot_sqm, bedrooms, bathrooms, age_years, has_balcony, price AS label
FROM houses WHERE price IS NOT NULL
"""

COMPLETE_CASES_SQL = """
SELECT id, age, salary, attendance_rate FROM staff
WHERE age IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)
  AND attendance_rate IS NOT NULL AND NOT isnan(attendance_rate)
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT id, CASE WHEN ('0x' || substr(md5(id::VARCHAR), 1, 8))::BIGINT % 10 < 8 THEN 'train' ELSE 'test' END AS split
FROM houses
"""

SELECT_FEATURES_SQL = "SELECT price, rating, category FROM products"

SAMPLE_LIMIT_SQL = "SELECT id, price, area_sqft FROM houses WHERE dataset_id = 9 ORDER BY id LIMIT 1000"

PREPARE_ML_SQL = """
WITH d AS (SELECT department AS value, count(*) AS n FROM staff WHERE department IS NOT NULL GROUP BY 1),
di AS (SELECT value, (row_number() OVER (ORDER BY n DESC, value ASC) - 1)::DOUBLE AS idx FROM d),
e AS (SELECT education_level AS value, count(*) AS n FROM staff WHERE education_level IS NOT NULL GROUP BY 1),
ei AS (SELECT value, (row_number() OVER (ORDER BY n DESC, value ASC) - 1)::DOUBLE AS idx FROM e),
ds AS (SELECT s.id, coalesce(di.idx, (SELECT count(*) FROM d)::DOUBLE) AS department_index,
              coalesce(ei.idx, (SELECT count(*) FROM e)::DOUBLE) AS education_level_index,
              s.age::DOUBLE AS age, s.years_experience::DOUBLE AS years_experience,
              CASE WHEN s.training_completed THEN 1.0 ELSE 0.0 END AS label
       FROM staff s LEFT JOIN di ON s.department = di.value LEFT JOIN ei ON s.education_level = ei.value
       WHERE s.training_completed IS NOT NULL AND s.age IS NOT NULL AND s.years_experience IS NOT NULL)
SELECT id, department_index, education_level_index, age, years_experience,
       [department_index, education_level_index, age, years_experience] AS features, label
FROM ds
"""
