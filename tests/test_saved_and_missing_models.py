"""Saved models scored by hand for each algorithm; missing models against plain least squares."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tablesight.operators.saved_models import SavedModel, Trial, metrics, predict_requests, try_models
from tablesight.plans import saved


def leaf(tree, node, value):
    return {"tree": tree, "node": node, "input": None, "threshold": None, "left": None, "right": None, "value": value}


def split(tree, node, at, threshold, left, right):
    return {"tree": tree, "node": node, "input": at, "threshold": threshold, "left": left, "right": right, "value": None}


def vector(layer, bias, weights, scales=()):
    return {"layer": layer, "bias": bias, "weights": list(weights), "scales": list(scales)}


def model(task, algorithm, vectors=(), nodes=(), labels=(), key="m", target="y"):
    """A model with the inputs colour (known: red, blue) and size."""
    schema = [("colour", True, False), ("size", False, False), *([(target, False, True)] if target else [])]
    entry = {
        "model_key": key, "dataset_id": 1, "task_type": task, "algorithm": algorithm, "target": target,
        "input_schema": [{"name": n, "is_indexed": text, "is_target": last} for n, text, last in schema],
    }
    known = [{"input": "colour", "values": ["red", "blue"]}]
    return SavedModel(entry, {"categories": known, "labels": list(labels), "vectors": list(vectors), "nodes": list(nodes)})


# Rows as the model sees them: red is 0, blue 1, anything else 2.
X = np.array([[0.0, 1.0], [1.0, 5.0], [2.0, 3.0]])
STUMPS = [split(0, 0, 1, 3.0, 1, 2), leaf(0, 1, 1.0), leaf(0, 2, -2.0), split(1, 0, 0, 0.5, 1, 2), leaf(1, 1, 0.5), leaf(1, 2, 1.5)]
CLASSES = [split(t, 0, 1, at, 1, 2) for t, at in enumerate((2.0, 3.0, 9.0))]
CLASSES += [leaf(t, 1, 0.0) for t in range(3)] + [leaf(t, 2, 2.0) for t in range(3)]


def logistic(z):
    return 1 / (1 + math.exp(-z))


@pytest.mark.parametrize(
    ("m", "want"),
    [
        (model("regression", "linear", [vector(0, 10, [2, -1])]), [9, 7, 11]),
        (model("regression", "decision_tree", nodes=STUMPS[:3]), [1, -2, 1]),
        (model("regression", "random_forest", nodes=STUMPS), [0.75, -0.25, 1.25]),
        (model("regression", "gbt", nodes=STUMPS), [1.5, -0.5, 2.5]),
        (model("classification", "gbt", nodes=STUMPS), [1, 0, 1]),
        (model("classification", "random_forest", nodes=CLASSES), [0, 2, 0]),
        (model("classification", "logistic", [vector(0, 0, [1, 0]), vector(0, 1, [0, 0]), vector(0, -4, [0, 1])]), [1, 0, 0]),
        (model("classification", "logistic", [vector(0, -3, [0, 1])]), [0, 1, 0]),
        (model("Clustering", "kmeans", [vector(0, 0, [0, 0], [1, 1]), vector(0, 0, [1, 4], [1, 1])]), [0, 1, 1]),
        (model("clustering", "gaussian_mixture", [vector(0, 0, [0, 1], [1, 9]), vector(0, -1, [1, 4], [1, 1])]), [0, 0, 1]),
    ],
)
def test_predictions_worked_out_by_hand(m, want):
    assert m.predict(X).tolist() == want


def test_network_passes_through_its_hidden_layer():
    m = model("classification", "neural_network", [vector(0, 0, [1, 0]), vector(0, -3, [0, 1]), vector(1, 0, [1, 0]), vector(1, 0.1, [0, 1])])
    hidden = [(logistic(a), logistic(b - 3)) for a, b in X]
    assert m.predict(X).tolist() == [float(b + 0.1 > a) for a, b in hidden]


def test_requests_get_their_models_answer(spark):
    m = model("classification", "logistic", [vector(0, 0, [1, 0]), vector(0, 1.5, [0, 0])], labels=["no", "yes"], key="a")
    rows = [(1, "a", [None, 1.0], ["red", None]), (2, "a", [None, 1.0], [" red", None]), (3, "gone", [1.0], [None])]
    typed = spark.createDataFrame(rows, "request_id long, model_key string, numbers array<double>, texts array<string>")
    got = {r["request_id"]: (r["prediction"], r["label"]) for r in predict_requests(typed, [m]).collect()}
    assert got == {1: (1.0, "yes"), 2: (0.0, "no"), 3: (None, None)}


def test_metrics_of_usable_rows(spark):
    """Rows without a size or a target don't count, an unknown colour does; repeats count."""
    m = model("regression", "linear", [vector(0, 0, [1, 1])])
    rows = [(1, "red", 1.0, 2.0), (1, "red", 1.0, 2.0), (1, None, 1.0, 6.0), (1, "red", None, 1.0), (1, "red", 1.0, float("nan")), (2, "red", 1.0, 9.0)]
    table = spark.createDataFrame(rows, "dataset_id long, colour string, size double, y double").repartition(3)
    own = metrics(try_models(table, [Trial(m), Trial(m, "colour", "blue")])).collect()
    got = {r["input"]: r for r in own}
    assert (got[None]["rows"], got[None]["mae"]) == (3, pytest.approx(5 / 3))
    assert got[None]["rmse"] == pytest.approx(math.sqrt(11 / 3))
    assert got[None]["r2"] == pytest.approx(1 - 11 / (32 / 3))
    assert got["colour"]["mae"] == pytest.approx(4 / 3)
    every = metrics(try_models(table, [Trial(m)], own=False)).collect()
    assert {r["dataset_id"]: r["rows"] for r in every} == {1: 3, 2: 1}
    assert next(r for r in every if r["dataset_id"] == 2)["r2"] is None


def first_holding(tables, dataset):
    for name in ("staff", "products", "houses"):
        rows = tables[name][tables[name]["dataset_id"] == dataset]
        if len(rows):
            return rows
    return None


def plain_frames(folder):
    return {n: pd.read_parquet(f"{folder}/{n}.parquet") for n in ("staff", "products", "houses", "task_runs")}


def plain_index(column):
    counts = column.value_counts()
    order = sorted(counts.index, key=lambda v: (-counts[v], v.encode()))
    place = {v: i for i, v in enumerate(order)}
    return column.map(lambda v: place.get(v, len(place)))


def test_jobs_list_every_saved_model(spark, small_tables):
    models = spark.read.parquet(f"{small_tables}/saved_models.parquet")
    tested = saved.backtest_saved_models(spark, small_tables)
    assert tested.count() == models.where("target is not null").count()
    assert tested.where("rows > 0 and rmse is null and accuracy is null").count() == 0
    inputs = models.select("model_key", F.explode("input_schema").alias("e")).where("not e.is_target")
    drift = saved.score_input_drift(spark, small_tables)
    assert drift.count() == inputs.count()
    importance = saved.model_input_importance(spark, small_tables)
    assert importance.count() == inputs.join(models.where("target is not null").select("model_key"), "model_key").count()
    base = importance.select("model_key", "base").distinct().join(tested, "model_key")
    assert base.where("abs(base - coalesce(rmse, accuracy)) > 1e-9 * base").count() == 0
    segments = saved.segment_profiles(spark, small_tables)
    assert segments.groupBy("model_key", "input").agg(F.sum("share").alias("total")).where("abs(total - 1) > 1e-9").count() == 0
    best = saved.best_model_per_upload(spark, small_tables)
    assert best.where("guess is null or beats_guess is null").count() == 0


def test_unknown_text_counts_as_last(spark):
    m = model("regression", "linear", [vector(0, 0, [1, 0])])
    column = {0: pa.array(["blue", "red", "green", None]), 1: pa.array([1.0, None, 1.0, 1.0])}
    x = m.encode(lambda i: column[i], 4)
    assert x[:, 0].tolist() == [1, 0, 2, 2] and np.isnan(x[1, 1])
