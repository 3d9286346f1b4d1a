"""Preparation operators on small made-up frames."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesight.functions.hashing import split_label
from tablesight.operators import prepare

def test_impute_mean_of_whole_and_broken_numbers(spark):
    df = spark.createDataFrame([("p", 4, 0.5), ("q", None, 1.5), ("r", 8, None), ("s", None, 4.0)], "sku string, stock long, weight double")
    out = {r["sku"]: (r["stock"], r["weight"]) for r in prepare.impute(df, ["stock", "weight"], "mean", keep=["sku"]).collect()}
    assert out == {"p": (4.0, 0.5), "q": (6.0, 1.5), "r": (8.0, 2.0), "s": (6.0, 4.0)}


def test_impute_median_uses_a_column_value(spark):
    df = spark.createDataFrame([(i, x) for i, x in enumerate([1.0, 100.0, 2.0, None, 3.0, 50.0])], "n int, x double")
    assert prepare.impute(df, ["x"], "median", keep=["n"]).where("n = 3").first()["x"] == 3.0


def test_impute_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError):
        prepare.impute(spark.range(3), ["id"], "mode")


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, x double")
    assert [r["x"] for r in prepare.impute(df, ["x"], "mean", keep=["id"]).collect()] == [None, None]


def test_scale_without_centring_drops_incomplete_rows(spark):
    df = spark.createDataFrame([("a", 3.0, 1.0), ("b", 5.0, None), ("c", 9.0, 2.0)], "k string, x double, y double")
    rows = {r["k"]: list(r["features"]) for r in prepare.scale_std(df, ["x", "y"], keep=["k"]).collect()}
    assert set(rows) == {"a", "c"}
    assert rows["a"] == pytest.approx([3 / np.std([3, 9], ddof=1), 1 / np.std([1, 2], ddof=1)])


def test_encode_index_frequency_then_text_and_null_last(spark):
    colours = ["teal", "red", "blue", "red", None, "blue", "grey", "blue"]
    df = spark.createDataFrame(list(enumerate(colours)), "n int, colour string")
    out = {r["n"]: r["colour_index"] for r in prepare.encode_index(df, "colour", keep=["n"]).collect()}
    order = {"blue": 0.0, "red": 1.0, "grey": 2.0, "teal": 3.0, None: 4.0}
    assert out == {n: order[c] for n, c in enumerate(colours)}


def test_zscore_outliers(spark):
    vals = [10.0] * 20 + [100.0, None, float("nan")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, x double")
    out = prepare.zscore_outliers(df, ["x"], ["id"], 3.0).collect()
    assert [r["id"] for r in out] == [20]
    const = spark.createDataFrame([(1, 5.0), (2, 5.0)], "id int, x double")
    assert prepare.zscore_outliers(const, ["x"], ["id"], 3.0).count() == 0


def test_label_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, 3.9), (2, -1.5), (3, None), (4, float("nan"))], "id int, s double")
    assert [r["label"] for r in prepare.truncate_label(df, "s", ["id"]).orderBy("id").collect()] == [3, -1, None, None]


def test_drop_null_label_fails_when_nothing_left(spark):
    df = spark.createDataFrame([(1, None)], "id int, y double")
    with pytest.raises(ValueError):
        prepare.drop_null_label(df, "y")


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in df.repartition(1).select("k", split_label(F.col("k")).alias("split")).collect()}
    b = {r["k"]: r["split"] for r in df.repartition(13).select("k", split_label(F.col("k")).alias("split")).collect()}
    assert a == b
    assert 0.75 < sum(v == "train" for v in a.values()) / len(a) < 0.85


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3)) @ np.array([[3, 1, 0], [0, 1, 0], [0, 0, 0.2]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    out = prepare.pca_explained(df, ["a", "b", "c"], 2).orderBy("component").collect()
    w, v = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(w)[::-1]
    assert out[0]["explained_variance"] == pytest.approx(w[order[0]] / w.sum())
    top = v[:, order[0]]
    top = top if abs(top).max() == top.max() else -top
    assert np.allclose(out[0]["loadings"], top, atol=1e-6)


def test_select_columns_names_missing(spark):
    df = spark.range(2).withColumn("price", F.lit(1))
    with pytest.raises(ValueError, match="Price"):
        prepare.select_columns(df, ["Price"])
    assert prepare.select_columns(df, []).columns == ["id", "price"]
