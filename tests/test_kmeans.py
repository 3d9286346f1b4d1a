"""K-means whose starts advance together: against Spark ML's, saved and read again, and on odd rows."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from tablesight.operators import kmeans, models


def cost(points, centres):
    return kmeans.distances(points, np.asarray(centres)).min(1).sum()


def test_as_good_as_the_best_of_separate_fits(spark):
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(rng.uniform(-9, 9, 2), 1.5, (60, 2)) for _ in range(7)])
    df = spark.createDataFrame(points.tolist(), "u double, v double")
    vectors = VectorAssembler(inputCols=["u", "v"], outputCol="features").transform(df).persist()
    separate = min(KMeans(k=5, seed=s, tol=1e-9, maxIter=100).fit(vectors).summary.trainingCost for s in range(5))
    assert cost(points, kmeans.best_centres(df, 5, restarts=10)) <= 1.01 * separate


def test_all_rows_count_beyond_the_sample(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SAMPLE_ROWS", 5)
    points = np.array([[float(i % 3 * 100 + i % 7)] for i in range(300)])
    df = spark.createDataFrame(points.tolist(), "u double")
    centres = kmeans.best_centres(df, 3, restarts=8)
    near = kmeans.distances(points, centres).argmin(1)
    assert np.allclose([points[near == c].mean(0) for c in range(3)], centres)
    assert np.bincount(near).tolist() == [100, 100, 100]


def test_fewer_values_than_clusters_and_no_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0)] * 4 + [(3.0, None), (5.0, 6.0)], "u double, `v w` double")
    _, scored = models.fit_clusters(df, ["u", "v w"], "kmeans", 3)
    assert sorted(r["size"] for r in models.cluster_summary(scored, ["u", "v w"]).collect()) == [1, 4]
    with pytest.raises(ValueError, match="no complete rows"):
        models.fit_clusters(df.where("u > 9"), ["u"], "kmeans", 3)


def test_saved_model_gives_the_same_clusters(spark, tmp_path):
    df = spark.createDataFrame([(float(i % 4), float(-i)) for i in range(40)], "u double, v double")
    model, scored = models.fit_clusters(df, ["u", "v"], "kmeans", 3, restarts=4)
    model.save(f"{tmp_path}/model")
    again = PipelineModel.load(f"{tmp_path}/model").transform(df)
    assert sorted(again.collect()) == sorted(scored.collect())
