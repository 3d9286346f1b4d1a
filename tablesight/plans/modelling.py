"""Modelling jobs: default analyses, cross-validated models, clustering and chart data."""

from __future__ import annotations


from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.functions.constants import one_row
from tablesight.functions.hashing import is_train
from tablesight.operators import evaluate, models, prepare, runlog
from tablesight.plans.tables import read_table
from tablesight.session import new_run_dir

HOUSE_FEATURES = ["area_sqft", "lot_sqm", "bedrooms", "bathrooms", "age_years", "has_balcony"]
STAFF_FEATURES = [
    "department",
    "education_level",
    "age",
    "years_experience",
    "projects_completed",
    "performance_score",
    "attendance_rate",
    "remote_work_days",
]


def linear_regression_analysis(df: DataFrame, features: list[str], target: str, key: str):
    """Ordinary least squares with intercept on the hash-selected training part.

    Returns (fitted pipeline, one row per term with coefficient and the test
    metrics, train and test row counts on every row).
    """
    frame = prepare.complete_cases(df, [*features, target]).select(
        key, *[F.col(c).cast("double").alias(c) for c in features], F.col(target).cast("double").alias("label")
    )
    train = frame.where(is_train(F.col(key)))
    test = frame.where(~is_train(F.col(key)))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features"),
            LinearRegression(regParam=0.0, elasticNetParam=0.0, solver="normal", fitIntercept=True),
        ]
    )
    model = pipeline.fit(train)
    lr = model.stages[-1]
    terms = [(f, float(c)) for f, c in zip(features, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]
    metrics = one_row(evaluate.regression_metrics(model.transform(test)))
    counts = one_row(
        frame.agg(
            F.count(F.when(is_train(F.col(key)), F.lit(1))).alias("train_rows"),
            F.count(F.when(~is_train(F.col(key)), F.lit(1))).alias("test_rows"),
        )
    )
    rows = [
        (t, c, metrics.get("rmse"), metrics.get("mae"), metrics.get("r2"), counts["train_rows"], counts["test_rows"])
        for t, c in terms
    ]
    result = df.sparkSession.createDataFrame(
        rows,
        "term string, coefficient double, rmse double, mae double, r2 double, train_rows bigint, test_rows bigint",
    )
    return model, result


def regression_analysis(spark: SparkSession, tables_dir: str, dataset_id: int = 9) -> DataFrame:
    """Default linear regression of house price on area, bedrooms, bathrooms and age for one upload.

    The fitted model is saved with its input schema, and the result is recorded
    in the run log; the returned rows are the recorded result.
    """
    houses = read_table(spark, tables_dir, "houses").where(F.col("dataset_id") == dataset_id)
    features = ["area_sqft", "bedrooms", "bathrooms", "age_years"]
    model, result = linear_regression_analysis(houses, features, "price", "id")
    run = new_run_dir(spark, "models/regression")
    models.save_model(spark, model, run, models.input_schema(houses, [], features, "price"))
    result = result.persist()
    runlog.append(
        runlog.to_records(result, "regression", dataset_id=F.lit(dataset_id), key=F.col("term"), run_id=run),
        runlog.log_dir(spark),
    )
    return result


def logistic_analysis(df: DataFrame, text: list[str], numeric: list[str], target: str, key: str):
    """Unregularized logistic regression; categories indexed on all rows, fit on the training part.

    Returns (fitted pipeline, one-row result: test_rows, correct, accuracy,
    train_auc, warning).
    """
    frame, _ = models.labelled_frame(df, text, numeric, None, keep=[key, target], task="classification")
    frame = frame.withColumn("label", prepare.label_column(F.col(target), df.schema[target].dataType))
    indexers = models.feature_stages(text, numeric)
    prep = Pipeline(stages=indexers).fit(frame)
    data = prep.transform(frame.where(F.col("label").isNotNull())).select(key, "features", "label")
    train = data.where(is_train(F.col(key)))
    test = data.where(~is_train(F.col(key)))
    lr = LogisticRegression(regParam=0.0, elasticNetParam=0.0, maxIter=100, tol=1e-8, fitIntercept=True)
    fitted = lr.fit(train)
    model = PipelineModel(stages=[*prep.stages, fitted])
    m = one_row(evaluate.classification_metrics(fitted.transform(test)))
    labels = one_row(test.agg(F.count_distinct("label").alias("labels")))["labels"]
    train_scored = fitted.transform(train).select(
        vector_to_array("probability")[1].alias("score"), (F.col("label") == 1.0).alias("positive")
    )
    auc = one_row(evaluate.auc_rank(train_scored, "score", "positive")).get("auc")
    result = df.sparkSession.createDataFrame(
        [(m["total"], m["correct"], m["accuracy"], auc, m["total"] < 10 or labels < 2)],
        "test_rows bigint, correct bigint, accuracy double, train_auc double, warning boolean",
    )
    return model, result


def classification_analysis(spark: SparkSession, tables_dir: str, dataset_id: int = 7) -> DataFrame:
    """Default logistic regression of training completion for one staff upload; model saved with its inputs."""
    staff = read_table(spark, tables_dir, "staff").where(F.col("dataset_id") == dataset_id)
    text, numeric = ["department"], ["age", "years_experience", "attendance_rate"]
    model, result = logistic_analysis(staff, text, numeric, "training_completed", "id")
    run = new_run_dir(spark, "models/classification")
    models.save_model(spark, model, run, models.input_schema(staff, text, numeric, "training_completed"))
    return result


def clustering_analysis(spark: SparkSession, tables_dir: str, dataset_id: int = 9) -> DataFrame:
    """Default k-means (k = 3) on area and price of one house upload; sizes and centres; model saved."""
    houses = read_table(spark, tables_dir, "houses").where(F.col("dataset_id") == dataset_id)
    features = ["area_sqft", "price"]
    model, scored = models.fit_clusters(houses, features, "kmeans", 3, restarts=10)
    run = new_run_dir(spark, "models/clustering")
    models.save_model(spark, model, run, models.input_schema(houses, [], features, None))
    return models.cluster_summary(scored, features).select(
        "cluster", F.col("size").cast("long"), "area_sqft", "price"
    )


def _clustering(spark: SparkSession, tables_dir: str, table: str, features: list[str], algorithm: str, restarts: int = 1):
    df = read_table(spark, tables_dir, table)
    model, scored = models.fit_clusters(df, features, algorithm, 3, restarts=restarts)
    centres = None
    if algorithm == "gaussian_mixture":
        centres = [list(g.mean.toArray()) for g in model.stages[-1].gaussians]
    return models.clustering_report(scored.persist(), features, 2, centres)


def cluster_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means (k = 3, best of several seeds) on staff salary and age: sizes, centres, silhouette."""
    return _clustering(spark, tables_dir, "staff", ["salary", "age"], "kmeans", restarts=10)


def cluster_bisecting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bisecting k-means with three clusters on staff salary and age."""
    return _clustering(spark, tables_dir, "staff", ["salary", "age"], "bisecting_kmeans")


def cluster_gmm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian mixture with three components on house area and price: sizes, component means, silhouette."""
    return _clustering(spark, tables_dir, "houses", ["area_sqft", "price"], "gaussian_mixture")


def _classify(spark: SparkSession, tables_dir: str, algorithm: str, target: str = "training_completed") -> DataFrame:
    staff = read_table(spark, tables_dir, "staff")
    return models.cross_validated(staff, STAFF_FEATURES, target, "id", "classification", algorithm)


def classify_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest for training completion, 3-fold grid over trees and depth."""
    return _classify(spark, tables_dir, "random_forest")


def classify_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees for training completion, 3-fold grid over depth and iterations."""
    return _classify(spark, tables_dir, "gbt")


def classify_logistic_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net logistic classifier for training completion, 3-fold grid."""
    return _classify(spark, tables_dir, "logistic")


def classify_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision tree for training completion, 3-fold grid over depth and impurity."""
    return _classify(spark, tables_dir, "decision_tree")


def classify_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multilayer perceptron (hidden 10 and 5) for the education level, one output per class."""
    staff = read_table(spark, tables_dir, "staff")
    features = [f for f in STAFF_FEATURES if f != "education_level"]
    return models.cross_validated(staff, features, "education_level", "id", "classification", "neural_network")


def _regress(spark: SparkSession, tables_dir: str, algorithm: str) -> DataFrame:
    houses = read_table(spark, tables_dir, "houses")
    return models.cross_validated(houses, HOUSE_FEATURES, "price", "id", "regression", algorithm)


def regress_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest regressor of house price, 3-fold grid, best by RMSE."""
    return _regress(spark, tables_dir, "random_forest")


def regress_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted tree regressor of house price, 3-fold grid, best by RMSE."""
    return _regress(spark, tables_dir, "gbt")


def regress_elastic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net linear regressor of house price, 3-fold grid, best by RMSE."""
    return _regress(spark, tables_dir, "linear")


def regress_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision tree regressor of house price, 3-fold grid over depth, best by RMSE."""
    return _regress(spark, tables_dir, "decision_tree")


def cross_validate_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generic 3-fold grid search: average metric per grid point, best parameters, refit and test metric."""
    return _regress(spark, tables_dir, "linear")


IMPORTANCE_SCHEMA = "model string, rank int, feature string, importance double"


def importance_rows(spark: SparkSession, df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Importances by feature name of a random forest and a linear model (the latter has none)."""
    frame = prepare.complete_cases(df, [*features, target]).select(
        *[F.col(c).cast("double").alias(c) for c in features], F.col(target).cast("double").alias("label")
    )
    rows = []
    for name, est in (("random_forest", RandomForestRegressor(numTrees=20, maxDepth=5, seed=42)), ("linear", LinearRegression())):
        model = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), est]).fit(frame)
        imp = models.feature_importances(model.stages[-1], features)
        ordered = sorted(imp, key=lambda t: (-(t[1] if t[1] is not None else float("-inf")), t[0]))
        rows += [(name, i + 1, f, v) for i, (f, v) in enumerate(ordered)]
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature importances of a tree model on house prices, sorted descending; NULL for a linear model."""
    houses = read_table(spark, tables_dir, "houses")
    return importance_rows(spark, houses, HOUSE_FEATURES, "price")


def chart_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of the tree model's importances, sorted descending, labelled to three decimals."""
    houses = read_table(spark, tables_dir, "houses")
    imp = importance_rows(spark, houses, HOUSE_FEATURES, "price").where(F.col("model") == "random_forest")
    return imp.select("rank", "feature", "importance", F.format_number("importance", 3).alias("label"))


def chart_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scatter of staff salary against age coloured by k-means cluster, plus one point per centre."""
    staff = read_table(spark, tables_dir, "staff")
    features = ["salary", "age"]
    _, scored = models.fit_clusters(staff, features, "kmeans", 3, restarts=3)
    scored = scored.persist()
    points = scored.select(
        F.lit("point").alias("kind"),
        F.col("prediction").cast("int").alias("cluster"),
        F.col("salary").alias("x"),
        F.col("age").alias("y"),
    )
    centres = models.cluster_summary(scored, features).select(
        F.lit("centre").alias("kind"), "cluster", F.col("salary").alias("x"), F.col("age").alias("y")
    )
    return points.unionByName(centres)


def auc_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of the performance score as a ranking of who completed training."""
    staff = read_table(spark, tables_dir, "staff")
    rows = staff.where(F.col("performance_score").isNotNull() & ~F.isnan("performance_score") & F.col("training_completed").isNotNull())
    return evaluate.auc_rank(rows, "performance_score", "training_completed")


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the balcony / no-balcony grouping of houses in (bathrooms, age) space."""
    houses = read_table(spark, tables_dir, "houses")
    rows = prepare.complete_cases(houses, ["bathrooms", "age_years", "has_balcony"])
    return evaluate.silhouette(rows, ["bathrooms", "age_years"], "has_balcony", 4)


AUC_RANK_SQL = """
WITH r AS (SELECT training_completed AS pos, rank() OVER (ORDER BY performance_score) AS lo,
                  count(*) OVER (PARTITION BY performance_score) AS ties
           FROM staff WHERE performance_score IS NOT NULL AND NOT isnan(performance_score)
             AND training_completed IS NOT NULL),
a AS (SELECT count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS q,
             sum(CASE WHEN pos THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rs FROM r)
SELECT p::BIGINT AS positives, q::BIGINT AS negatives,
       CASE WHEN p > 0 AND q > 0 THEN (rs - p * (p + 1) / 2.0) / (p * q) END AS auc FROM a
"""

SILHOUETTE_SCORE_SQL = """
WITH p AS (SELECT row_number() OVER () AS i, bathrooms AS x, age_years::DOUBLE AS y, has_balcony AS k FROM houses
           WHERE bathrooms IS NOT NULL AND NOT isnan(bathrooms) AND age_years IS NOT NULL AND has_balcony IS NOT NULL),
c AS (SELECT k, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x + y * y) AS s2 FROM p GROUP BY k),
d AS (SELECT p.i, p.k, c.k AS ck, c.n, x * x + y * y + c.s2 / c.n - 2 * (x * c.sx + y * c.sy) / c.n AS md
      FROM p, c),
s AS (SELECT i, max(CASE WHEN ck = k THEN md END) AS a, min(CASE WHEN ck <> k THEN md END) AS b,
             max(CASE WHEN ck = k THEN n END) AS own FROM d GROUP BY i)
SELECT round(avg(CASE WHEN own <= 1 OR b IS NULL THEN 0.0 ELSE (b - a) / greatest(a, b) END), 4) AS silhouette FROM s
"""
