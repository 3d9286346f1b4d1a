"""Feature-selection jobs over the staff and house uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesight.operators import select
from tablesight.plans.tables import read_table

HOUSE_FEATURES = ["area_sqft", "lot_sqm", "bedrooms", "bathrooms", "age_years", "has_balcony"]
STAFF_FEATURES = [
    "age",
    "salary",
    "performance_score",
    "years_experience",
    "projects_completed",
    "attendance_rate",
    "remote_work_days",
]


def filter_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff measures whose population variance exceeds 0.01."""
    staff = read_table(spark, tables_dir, "staff")
    return select.filter_variance(staff, STAFF_FEATURES, 0.01).drop("position")


def filter_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House features that are not near copies (r > 0.95) of a later feature."""
    houses = read_table(spark, tables_dir, "houses")
    return select.filter_correlation(houses, HOUSE_FEATURES, 0.95)


def f_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F-test score of each house feature against the price."""
    houses = read_table(spark, tables_dir, "houses")
    return select.f_scores(houses, HOUSE_FEATURES, "price").drop("position")


def select_k_best(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k house features with the highest F-scores against the price."""
    houses = read_table(spark, tables_dir, "houses")
    return select.select_k_best(houses, HOUSE_FEATURES, "price", k)


def rfe_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recursive least-squares elimination of house features down to five."""
    houses = read_table(spark, tables_dir, "houses")
    return select.rfe_support(houses, HOUSE_FEATURES, "price", 5).drop("position")


def feature_selection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance filter, correlation filter and F-scores of the house features in one report."""
    houses = read_table(spark, tables_dir, "houses")
    return select.selection_report(houses, HOUSE_FEATURES, "price").drop("position")


_FEATURES_CLEAN = """
WITH h AS (SELECT area_sqft::DOUBLE AS area_sqft, CASE WHEN isnan(lot_sqm) THEN NULL ELSE lot_sqm END AS lot_sqm,
                  bedrooms::DOUBLE AS bedrooms, CASE WHEN isnan(bathrooms) THEN NULL ELSE bathrooms END AS bathrooms,
                  age_years::DOUBLE AS age_years, has_balcony::DOUBLE AS has_balcony, price::DOUBLE AS price
           FROM houses)
"""


def _r_sql(a: str, b: str) -> str:
    m = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {m}) >= 2 AND var_pop({a}) FILTER (WHERE {m}) > 0 "
        f"AND var_pop({b}) FILTER (WHERE {m}) > 0 THEN greatest(-1.0, least(1.0, covar_pop({a}, {b}) FILTER (WHERE {m}) / "
        f"sqrt(var_pop({a}) FILTER (WHERE {m}) * var_pop({b}) FILTER (WHERE {m})))) END"
    )


_PAIRS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, {i + 1} AS pa, '{b}' AS b, {_r_sql(a, b)} AS r FROM h"
    for i, a in enumerate(HOUSE_FEATURES)
    for b in HOUSE_FEATURES[i + 1 :]
)

_F_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS feature, {i + 1} AS position, count(*) FILTER (WHERE {a} IS NOT NULL AND price IS NOT NULL)::BIGINT AS n,
       {_r_sql(a, "price")} AS r FROM h"""
    for i, a in enumerate(HOUSE_FEATURES)
)

FILTER_CORRELATION_SQL = (
    _FEATURES_CLEAN
    + f""", pr AS ({_PAIRS_SQL}),
pos AS (SELECT * FROM (VALUES {", ".join(f"('{f}', {i + 1})" for i, f in enumerate(HOUSE_FEATURES))}) t(feature, position))
SELECT pos.feature, pos.position::INT AS position, NOT coalesce(max(pr.r) > 0.95, false) AS kept, max(pr.r) AS max_later_corr
FROM pos LEFT JOIN pr ON pr.a = pos.feature GROUP BY pos.feature, pos.position
"""
)

F_SCORES_SQL = (
    _FEATURES_CLEAN
    + f""", f AS ({_F_SQL})
SELECT feature, n, r, CASE WHEN r * r < 1 THEN r * r / (1 - r * r) * (n - 2) END AS f_score FROM f
"""
)

SELECT_K_BEST_SQL = (
    _FEATURES_CLEAN
    + f""", f AS ({_F_SQL}),
s AS (SELECT feature, CASE WHEN r * r < 1 THEN r * r / (1 - r * r) * (n - 2) END AS f_score FROM f)
SELECT row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature ASC)::INT AS rank, feature, f_score
FROM s QUALIFY rank <= 3
"""
)

FILTER_VARIANCE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, var_pop(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END) AS variance,
       coalesce(var_pop(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END) > 0.01, false) AS kept FROM staff"""
    for c in STAFF_FEATURES
)

FEATURE_SELECTION_REPORT_SQL = (
    _FEATURES_CLEAN
    + f""", pr AS ({_PAIRS_SQL}),
f AS ({_F_SQL}),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, var_pop({c}) AS variance FROM h" for c in HOUSE_FEATURES)}),
c AS (SELECT f.feature, NOT coalesce(max(pr.r) > 0.95, false) AS corr_ok FROM f LEFT JOIN pr ON pr.a = f.feature GROUP BY f.feature)
SELECT v.feature, v.variance, coalesce(v.variance > 0.01, false) AS variance_ok, c.corr_ok,
       CASE WHEN f.r * f.r < 1 THEN f.r * f.r / (1 - f.r * f.r) * (f.n - 2) END AS f_score,
       coalesce(v.variance > 0.01, false) AND c.corr_ok AS selected
FROM v JOIN c USING (feature) JOIN f USING (feature)
"""
)
