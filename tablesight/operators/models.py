"""Training, cross-validation and clustering with Spark ML.

Folds and train/test parts come from a hash of a row key, so results do not
depend on partitioning; every fit and metric is a distributed Spark ML job, and
only model parameters (coefficients, centres, importances) reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from tablesight.functions.constants import one_row
from tablesight.functions.hashing import hash_bucket, is_train
from tablesight.functions.types import as_double, field_types, is_numeric, is_text, require_columns
from tablesight.operators import prepare
from tablesight.operators.evaluate import silhouette
from tablesight.operators.kmeans import best_centres, nearest_centre_model
from tablesight.session import new_run_dir

CLASSIFIERS = ("random_forest", "gbt", "logistic", "decision_tree", "neural_network")

# Tree learning setting that changes speed, not results: more nodes are split
# per pass over the data, so deep trees need fewer passes.
TREE_SPEED = {"maxMemoryInMB": 512}
REGRESSORS = ("random_forest", "gbt", "linear", "decision_tree")
CLUSTERERS = ("kmeans", "bisecting_kmeans", "gaussian_mixture")


def input_schema(df: DataFrame, text_features: Sequence[str], numeric_features: Sequence[str], target: str | None) -> list[dict]:
    """The model's inputs in order (indexed text first, then numbers), the target last."""
    types = field_types(df)
    entries = [
        {"name": c, "original_type": types[c].simpleString(), "processed_name": f"{c}_index", "is_indexed": True, "is_target": False}
        for c in text_features
    ]
    entries += [
        {"name": c, "original_type": types[c].simpleString(), "processed_name": c, "is_indexed": False, "is_target": False}
        for c in numeric_features
    ]
    if target:
        entries.append(
            {"name": target, "original_type": types[target].simpleString(), "processed_name": "label", "is_indexed": is_text(types[target]), "is_target": True}
        )
    return entries


def save_model(spark: SparkSession, model: PipelineModel, path: str, schema: list[dict]) -> None:
    """Save a fitted pipeline with its input schema beside it (``input_schema.json``, one JSON record per input).

    The schema is a few hundred bytes, written through the Hadoop file system
    API rather than as a Spark job.
    """
    model.write().save(f"{path}/model")
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{path}/input_schema.json")
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray("".join(json.dumps(e) + "\n" for e in schema).encode("utf-8")))
    finally:
        out.close()


def load_input_schema(spark: SparkSession, path: str) -> list[dict]:
    return [json.loads(r["value"]) for r in spark.read.text(f"{path}/input_schema.json").collect()]


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")


def split_features(df: DataFrame, features: Sequence[str]) -> tuple[list[str], list[str]]:
    """Features split into text (to be indexed) and numeric (booleans count as 0/1 numbers)."""
    types = field_types(df)
    text = [c for c in features if is_text(types[c])]
    numeric = [c for c in features if c not in text]
    return text, numeric


def labelled_frame(
    df: DataFrame,
    text_features: Sequence[str],
    numeric_features: Sequence[str],
    target: str | None,
    keep: Sequence[str] = (),
    task: str = "regression",
) -> tuple[DataFrame, list]:
    """Columns ready for a pipeline: kept keys, text features, numeric features as double, ``label``.

    Regression labels are the target as double. Classification labels are 0/1
    for booleans, the number truncated toward zero for numbers, and a frequency
    index (a pipeline stage) for text. Rows without a label are dropped;
    rows with a missing numeric feature are skipped by the assembler later.
    """
    require_columns(df, [*keep, *text_features, *numeric_features, *([target] if target else [])])
    types = field_types(df)
    cols = [F.col(c) for c in keep if c not in (*text_features, *numeric_features)]
    cols += [F.col(c) for c in text_features]
    cols += [as_double(c, types[c]).alias(c) if not isinstance(types[c], T.BooleanType) else F.col(c).cast("double").alias(c) for c in numeric_features]
    stages: list = []
    if target:
        t = types[target]
        if isinstance(t, T.BooleanType):
            lab = F.col(target).cast("double")
        elif is_numeric(t):
            x = as_double(target, t)
            lab = x if task == "regression" else F.when(x.isNotNull(), x.cast("long").cast("double"))
        elif task == "classification":
            lab = F.col(target)
            stages.append(StringIndexer(inputCol="_target", outputCol="label", stringOrderType="frequencyDesc"))
        else:
            raise ValueError(f"target {target} is not numeric; regression needs a numeric target")
        name = "_target" if stages else "label"
        cols.append(lab.alias(name))
    out = df.select(*cols)
    if target:
        out = out.where(F.col("_target" if stages else "label").isNotNull())
    return out, stages


def feature_stages(text_features: Sequence[str], numeric_features: Sequence[str]) -> list:
    stages: list = [
        StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep", stringOrderType="frequencyDesc")
        for c in text_features
    ]
    inputs = [f"{c}_index" for c in text_features] + list(numeric_features)
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="skip"))
    return stages


def assembled_names(text_features: Sequence[str], numeric_features: Sequence[str]) -> list[str]:
    return [*text_features, *numeric_features]


def classifier(algorithm: str, n_inputs: int, n_classes: int):
    """Estimator and the parameter grid searched for it."""
    if algorithm == "random_forest":
        m = RandomForestClassifier(numTrees=10, seed=42, **TREE_SPEED)
        grid = ParamGridBuilder().addGrid(m.numTrees, [10, 20, 30]).addGrid(m.maxDepth, [5, 10, 15]).build()
    elif algorithm == "gbt":
        m = GBTClassifier(seed=42, **TREE_SPEED)
        grid = ParamGridBuilder().addGrid(m.maxDepth, [5, 10, 15]).addGrid(m.maxIter, [10, 20, 30]).build()
    elif algorithm == "logistic":
        m = LogisticRegression()
        grid = ParamGridBuilder().addGrid(m.regParam, [0.01, 0.1, 0.3]).addGrid(m.elasticNetParam, [0.0, 0.5, 1.0]).build()
    elif algorithm == "decision_tree":
        m = DecisionTreeClassifier(seed=42, **TREE_SPEED)
        grid = ParamGridBuilder().addGrid(m.maxDepth, [5, 10, 15]).addGrid(m.impurity, ["gini", "entropy"]).build()
    elif algorithm == "neural_network":
        m = MultilayerPerceptronClassifier(layers=[n_inputs, 10, 5, n_classes], seed=42)
        grid = ParamGridBuilder().addGrid(m.maxIter, [100, 200]).addGrid(m.blockSize, [64, 128]).build()
    else:
        raise ValueError(f"unsupported classification algorithm: {algorithm}")
    return m, grid


def regressor(algorithm: str):
    if algorithm == "random_forest":
        m = RandomForestRegressor(seed=42, **TREE_SPEED)
        grid = ParamGridBuilder().addGrid(m.numTrees, [10, 20, 30]).addGrid(m.maxDepth, [5, 10, 15]).build()
    elif algorithm == "gbt":
        m = GBTRegressor(seed=42, **TREE_SPEED)
        grid = ParamGridBuilder().addGrid(m.maxDepth, [5, 10, 15]).addGrid(m.maxIter, [10, 20, 30]).build()
    elif algorithm == "linear":
        m = LinearRegression()
        grid = ParamGridBuilder().addGrid(m.regParam, [0.01, 0.1, 0.3]).addGrid(m.elasticNetParam, [0.0, 0.5, 1.0]).build()
    elif algorithm == "decision_tree":
        m = DecisionTreeRegressor(seed=42, **TREE_SPEED)
        grid = ParamGridBuilder().addGrid(m.maxDepth, [5, 10, 15]).build()
    else:
        raise ValueError(f"unsupported regression algorithm: {algorithm}")
    return m, grid


def feature_importances(model, names: Sequence[str]) -> list[tuple[str, float | None]]:
    """Importance per input name; NULL for models without importances."""
    imp = getattr(model, "featureImportances", None)
    if imp is None:
        return [(n, None) for n in names]
    arr = imp.toArray()
    return [(n, float(arr[i])) for i, n in enumerate(names)]


GRID_SCHEMA = (
    "algorithm string, grid_point int, params string, metric string, cv_metric double, best boolean, "
    "test_metric double, test_rows bigint, importances map<string,double>, test_r2 double, "
    "coefficients map<string,double>, model_path string"
)


def _params_json(pm) -> str:
    return json.dumps({p.name: v for p, v in sorted(pm.items(), key=lambda kv: kv[0].name)}, sort_keys=True)


def staged_metrics(model, rows: DataFrame, iterations: Sequence[int]) -> list[float]:
    """Metric of a boosted model on ``rows`` after each number of ``iterations``: RMSE, or accuracy for a classifier."""
    if isinstance(model, GBTRegressionModel):
        errors = model.evaluateEachIteration(rows, "squared")
        return [errors[n - 1] ** 0.5 for n in iterations]
    for i, tree in enumerate(model.trees):
        rows = tree.setPredictionCol(f"_tree{i}").transform(rows)

    def right(n: int):
        votes = sum(F.col(f"_tree{i}") * w for i, w in enumerate(model.treeWeights[:n]))
        return F.avg(((votes > 0).cast("double") == F.col("label")).cast("double"))

    return list(rows.agg(*[right(n).alias(str(n)) for n in iterations]).first())


def metrics_by_depth(model, rows: DataFrame, depths: Sequence[int]) -> list[float]:
    """Metric of a decision tree on ``rows`` if it ended at each of ``depths``: RMSE, or accuracy for a classifier."""
    spark = rows.sparkSession
    path = f"{new_run_dir(spark, 'models')}/tree"
    model.write().save(path)
    # Parents come before their children, and leaves are numbered in this order.
    nodes = spark.read.parquet(f"{path}/data").select("id", "prediction", "leftChild", "rightChild").orderBy("id").collect()
    level, values = [0] * len(nodes), [[n["prediction"]] * len(depths) for n in nodes]
    for i, node in enumerate(nodes):
        for child in (node["leftChild"], node["rightChild"]):
            if child > 0:
                level[child] = level[i] + 1
                values[child] = [above if level[child] > d else own for above, own, d in zip(values[i], values[child], depths)]
    names = [f"_ends{k}" for k in range(len(depths))]
    leaves = [v for node, v in zip(nodes, values) if node["leftChild"] < 0]
    table = spark.createDataFrame([(float(k), *v) for k, v in enumerate(leaves)], ", ".join(f"{c} double" for c in ("_leaf", *names)))
    scored = model.setLeafCol("_leaf").transform(rows).join(F.broadcast(table), "_leaf")
    if isinstance(model, DecisionTreeRegressionModel):
        found = [F.sqrt(F.avg((F.col(c) - F.col("label")) ** 2)) for c in names]
    else:
        found = [F.avg((F.col(c) == F.col("label")).cast("double")) for c in names]
    return [float("nan") if v is None else v for v in scored.agg(*[f.alias(c) for f, c in zip(found, names)]).first()]


def leaf_values(nodes: pd.DataFrame, depths: Sequence[int], regression: bool) -> np.ndarray:
    """What each leaf of one tree (first axis) says if the tree ended at each of ``depths``: class shares, or one number.

    ``nodes`` are in the order of their ids. As in any fitted tree, two sibling
    leaves with the same prediction are one leaf.
    """
    left, right, says = (nodes[c].to_numpy() for c in ("leftChild", "rightChild", "prediction"))
    shares = says[:, None] if regression else np.stack(nodes["impurityStats"].to_numpy())
    shares = shares if regression else shares / np.maximum(shares.sum(1, keepdims=True), 1e-300)
    inner, level = np.flatnonzero(left >= 0), np.zeros(len(nodes), np.int64)
    for i in inner:
        level[[left[i], right[i]]] = level[i] + 1
    values = []
    for depth in depths:
        ends, source = (left < 0) | (level >= depth), np.arange(len(nodes))
        for i in inner[::-1]:
            ends[i] |= ends[left[i]] and ends[right[i]] and says[left[i]] == says[right[i]]
        for i in inner:
            if ends[i]:
                ends[[left[i], right[i]]] = True
                source[[left[i], right[i]]] = source[i]
        values.append(shares[source[left < 0]])
    return np.stack(values, 1)


def forest_metrics(model, rows: DataFrame, trees: Sequence[int], depths: Sequence[int]) -> list[float]:
    """Metric of a random forest on ``rows`` if it had only its first ``trees[i]`` trees, ended at ``depths[i]``: RMSE, or accuracy.

    One pass over the rows serves all points.
    """
    spark, regression = rows.sparkSession, isinstance(model, RandomForestRegressionModel)
    path = f"{new_run_dir(spark, 'models')}/forest"
    model.write().save(path)
    kinds = sorted(set(depths))

    def valued(nodes: pd.DataFrame) -> pd.DataFrame:
        values = leaf_values(nodes.sort_values("id"), kinds, regression)
        return pd.DataFrame({"tree": [nodes["treeID"].iloc[0]], "said": [values.tobytes()], "width": [values.shape[2]]})

    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = nodes.select("treeID", "id", "prediction", "impurityStats", "leftChild", "rightChild")
    said = nodes.groupBy("treeID").applyInPandas(valued, "tree int, said binary, width int").orderBy("tree").collect()
    shared = spark.sparkContext.broadcast([np.frombuffer(r["said"]).reshape(-1, len(kinds), r["width"]) for r in said])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = batch.column(0).flatten().to_numpy().reshape(len(batch), -1).astype(np.int64)
            label, total, sums = batch.column(1).to_numpy(), 0.0, np.zeros(len(trees))
            for n, values in enumerate(shared.value, 1):
                total = total + values[leaves[:, n - 1]]
                for i in [i for i, wanted in enumerate(trees) if wanted == n]:
                    votes = total[:, kinds.index(depths[i])]
                    sums[i] = ((votes[:, 0] / n - label) ** 2).sum() if regression else (votes.argmax(1) == label).sum()
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), *[pa.array([x]) for x in sums]], names=["n", *names])

    names = [f"_point{i}" for i in range(len(trees))]
    found = model.setLeafCol("_leaves").transform(rows).select(vector_to_array("_leaves"), F.col("label").cast("double"))
    found = found.mapInArrow(compared, ", ".join(["n long", *[f"{c} double" for c in names]]))
    means = found.agg(*[(F.sum(c) / F.sum("n")).alias(c) for c in names]).first()
    return [float("nan") if v is None else v**0.5 if regression else v for v in means]


def grid_metrics(est, grid, evaluator, train: DataFrame, folds: int, parallelism: int) -> list[float]:
    """Average metric of every grid point over the folds in column ``_fold``.

    Fits run at the same time, each with its own copy of Spark's thread
    properties. A boosted model's first trees do not depend on how many follow,
    a tree's upper levels do not depend on how deep it grows, and the trees of
    a forest are independent. So points that differ only in iterations, in a
    tree's depth, or in a forest's depth and number of trees share one fit per
    fold.
    """
    shared, metrics = (), None
    if isinstance(est, (GBTClassifier, GBTRegressor)):
        shared, metrics = (est.maxIter,), staged_metrics
    elif isinstance(est, (DecisionTreeClassifier, DecisionTreeRegressor)):
        shared, metrics = (est.maxDepth,), metrics_by_depth
    elif isinstance(est, (RandomForestClassifier, RandomForestRegressor)):
        shared, metrics = (est.numTrees, est.maxDepth), forest_metrics
    steps = [[point.get(p, est.getOrDefault(p)) for p in shared] for point in grid]
    groups: dict[str, list[int]] = {}
    for i, point in enumerate(grid):
        rest = {p.name: v for p, v in point.items() if p not in shared}
        # A forest of one tree is fitted in another way: on all rows and features.
        alone = metrics is forest_metrics and steps[i][0] == 1
        groups.setdefault(json.dumps([rest, alone, None if shared else i], sort_keys=True), []).append(i)

    def evaluated(fold: int, points: list[int]) -> list[tuple[int, float]]:
        fit_on, held = train.where(F.col("_fold") != fold), train.where(F.col("_fold") == fold)
        if not shared:
            return [(i, evaluator.evaluate(est.fit(fit_on, grid[i]).transform(held))) for i in points]
        values = list(zip(*[steps[i] for i in points]))
        model = est.fit(fit_on, {**grid[points[0]], **dict(zip(shared, map(max, values)))})
        return list(zip(points, metrics(model, held, *values)))

    totals = [0.0] * len(grid)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        session = train.sparkSession
        waiting = [pool.submit(inheritable_thread_target(session)(evaluated), fold, points) for fold in range(folds) for points in groups.values()]
        for done in waiting:
            for i, value in done.result():
                totals[i] += value / folds
    return totals


def cross_validated(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    key: str,
    task: str,
    algorithm: str,
    folds: int = 3,
    parallelism: int = 8,
    grid=None,
) -> DataFrame:
    """Grid search with k-fold cross-validation on the hash-selected 80 % training part.

    Folds are hash buckets of ``key``. The best point (accuracy max or RMSE
    min) is refit on the whole training part, evaluated on the held-out 20 %
    and saved. One row per grid point: parameters, average CV metric, best flag;
    the best row also carries the test metric (and R² for regression), the
    importances or linear coefficients by feature name, and the model's path.
    """
    text, numeric = split_features(df, features)
    frame, label_stages = labelled_frame(df, text, numeric, target, keep=[key], task=task)
    prep = Pipeline(stages=[*label_stages, *feature_stages(text, numeric)]).fit(frame)
    data = prep.transform(frame).select(key, "features", "label")
    data = data.withColumn("_fold", hash_bucket(F.col(key), folds)).persist()
    try:
        train = data.where(is_train(F.col(key)))
        test = data.where(~is_train(F.col(key)))
        if task == "classification":
            n_classes = int(data.agg(F.max("label")).first()[0] or 0) + 1
            est, default_grid = classifier(algorithm, len(features), max(n_classes, 2))
            evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
            metric, larger = "accuracy", True
        else:
            est, default_grid = regressor(algorithm)
            evaluator = RegressionEvaluator(metricName="rmse")
            metric, larger = "rmse", False
        grid = grid or default_grid
        averages = grid_metrics(est, grid, evaluator, train, folds, parallelism)
        best_i = max(range(len(grid)), key=lambda i: averages[i] if larger else -averages[i])
        best = est.fit(train, grid[best_i])
        scored = best.transform(test)
        test_metric = evaluator.evaluate(scored)
        test_r2 = None if larger else float(RegressionEvaluator(metricName="r2").evaluate(scored))
        test_rows = test.count()
        names = assembled_names(text, numeric)
        importances = dict((n, v) for n, v in feature_importances(best, names) if v is not None) or None
        linear = isinstance(best, LinearRegressionModel)
        coefficients = {**dict(zip(names, map(float, best.coefficients))), "intercept": float(best.intercept)} if linear else None
        path = f"{new_run_dir(df.sparkSession, 'models')}/{algorithm}"
        save_model(df.sparkSession, PipelineModel(stages=[*prep.stages, best]), path, input_schema(df, text, numeric, target))
        refit = (float(test_metric), int(test_rows), importances, test_r2, coefficients, path)
        rows = [
            (algorithm, i, _params_json(pm), metric, float(averages[i]), i == best_i, *(refit if i == best_i else [None] * len(refit)))
            for i, pm in enumerate(grid)
        ]
    finally:
        data.unpersist()
    return df.sparkSession.createDataFrame(rows, GRID_SCHEMA)


def fit_clusters(df: DataFrame, features: Sequence[str], algorithm: str = "kmeans", k: int = 3, seed: int = 42, restarts: int = 1):
    """Fit a clusterer on complete rows of raw numeric features; returns (pipeline model, scored rows).

    K-means runs from ``restarts`` starts at once, and the clustering with the
    smallest within-cluster sum of squares is kept.
    """
    types = field_types(df)
    rows = df.select(*[as_double(c, types[c]).alias(c) for c in features]).dropna()
    if algorithm == "kmeans":
        held = rows.persist()
        try:
            model = nearest_centre_model(features, best_centres(held, k, restarts, seed))
        finally:
            held.unpersist()
        return model, model.transform(rows)
    if algorithm == "bisecting_kmeans":
        est = BisectingKMeans(k=k, seed=seed)
    elif algorithm == "gaussian_mixture":
        est = GaussianMixture(k=k, seed=seed)
    else:
        raise ValueError(f"unsupported clustering algorithm: {algorithm}")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), est]).fit(rows)
    return model, model.transform(rows)


def _indexed(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``df`` with each text feature replaced by its frequency index."""
    for c in split_features(df, features)[0]:
        df = prepare.encode_index(df, c, keep=[other for other in df.columns if other != c], output=c)
    return df


def is_cluster_fault(error: Exception) -> bool:
    """Whether a failed fit is down to the cluster (lost executors, full disks, no memory) rather than to its data."""
    signs = ("ExecutorLostFailure", "FetchFailed", "No space left on device", "OutOfMemoryError", "SparkContext was shut down", "cancelled")
    # Only messages tell: the lines of a Java stack trace name Spark's classes for any error.
    messages = [line for line in str(error).splitlines() if not line.lstrip().startswith("at ")]
    return any(sign in line for sign in signs for line in messages)


def run_analysis(
    df: DataFrame,
    kind: str,
    features: Sequence[str] | None = None,
    target: str | None = None,
    key: str = "id",
    n_clusters: int = 3,
) -> DataFrame:
    """Run one analysis on chosen features: exploratory, regression, classification or clustering.

    An empty feature list means every column except the target (and key).
    Regression and clustering use text features by their frequency index.
    Any other kind is an error.
    """
    from tablesight.plans import modelling, profiling

    feats = list(features) if features else [c for c in df.columns if c not in (target, key)]
    if kind == "exploratory":
        return profiling.exploratory(df, feats)
    if kind == "regression":
        return modelling.linear_regression_analysis(_indexed(df, feats), feats, target, key)[1]
    if kind == "classification":
        text, numeric = split_features(df, feats)
        return modelling.logistic_analysis(df, text, numeric, target, key)[1]
    if kind == "clustering":
        _, scored = fit_clusters(_indexed(df, feats), feats, "kmeans", n_clusters)
        return cluster_summary(scored, feats)
    raise ValueError(f"unsupported analysis type: {kind}")


def cluster_summary(scored: DataFrame, features: Sequence[str], decimals: int | None = None) -> DataFrame:
    """Per cluster: size and the mean of its rows per feature (the centre)."""
    out = scored.groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in features]
    )
    if decimals is not None:
        out = out.select("cluster", "size", *[F.round(c, decimals).alias(c) for c in features])
    return out


def clustering_report(
    scored: DataFrame, features: Sequence[str], decimals: int = 2, centres: list[list[float]] | None = None
) -> DataFrame:
    """Sizes, centres rounded to ``decimals`` (named 'Cluster i') and the silhouette on every row.

    Centres are the means of each cluster's rows unless ``centres`` (for
    example a mixture's component means, one list per cluster) is given.
    """
    summary = cluster_summary(scored, features, decimals)
    if centres is not None:
        sizes = {r["cluster"]: r["size"] for r in summary.collect()}
        rows = [
            (i, int(sizes.get(i, 0)), *[round(float(v), decimals) for v in centre]) for i, centre in enumerate(centres)
        ]
        schema = "cluster int, size bigint, " + ", ".join(f"{c} double" for c in features)
        summary = scored.sparkSession.createDataFrame(rows, schema)
    sil = one_row(silhouette(scored, features, "prediction", 4, others_only=True)).get("silhouette")
    return summary.select(
        F.concat(F.lit("Cluster "), F.col("cluster").cast("string")).alias("cluster"),
        F.col("size").cast("long"),
        *[F.col(c).alias(f"centre_{c}") for c in features],
        F.lit(sil).cast("double").alias("silhouette"),
    )


