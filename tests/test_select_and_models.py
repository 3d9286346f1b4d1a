"""Feature selection and models checked against brute force on made-up data."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesight.operators import evaluate, models, select
from tablesight.plans import modelling


@pytest.fixture(scope="module")
def regression_frame(spark):
    rng = np.random.default_rng(7)
    n = 300
    a = rng.normal(size=n)
    b = 2 * a + 1 + rng.normal(scale=1e-3, size=n)
    c = rng.normal(size=n)
    d = -a + rng.normal(scale=0.01, size=n)
    e = rng.normal(size=n)
    y = 3 * a + 0.5 * c - 2 * e + rng.normal(scale=0.1, size=n)
    rows = [(i, *map(float, r)) for i, r in enumerate(zip(a, b, c, d, e, y))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, d double, e double, y double")


def test_correlation_filter_is_signed_and_later_wins(regression_frame):
    out = {r["feature"]: r["kept"] for r in select.filter_correlation(regression_frame, ["a", "b", "c", "d"]).collect()}
    assert out == {"a": False, "b": True, "c": True, "d": True}


def test_f_scores_formula(regression_frame):
    pdf = regression_frame.toPandas()
    got = {r["feature"]: r["f_score"] for r in select.f_scores(regression_frame, ["a", "c"], "y").collect()}
    r = np.corrcoef(pdf["a"], pdf["y"])[0, 1]
    assert got["a"] == pytest.approx(r * r / (1 - r * r) * (len(pdf) - 2))


def test_rfe_matches_repeated_least_squares(regression_frame):
    feats = ["a", "b", "c", "d", "e"]
    out = {r["feature"]: r["ranking"] for r in select.rfe_support(regression_frame, feats, "y", 2).collect()}
    pdf = regression_frame.toPandas()
    remaining = list(feats)
    removed = []
    while len(remaining) > 2:
        x = np.column_stack([pdf[remaining].to_numpy(), np.ones(len(pdf))])
        beta = np.linalg.lstsq(x, pdf["y"].to_numpy(), rcond=None)[0][:-1]
        sq = beta * beta
        drop = max(i for i, v in enumerate(sq) if v == sq.min())
        removed.append(remaining.pop(drop))
    expect = {f: 1 for f in remaining}
    for k, f in enumerate(reversed(removed)):
        expect[f] = k + 2
    assert out == expect


def test_linear_analysis_equals_normal_equations(regression_frame):
    model, result = modelling.linear_regression_analysis(regression_frame, ["a", "c", "e"], "y", "id")
    got = {r["term"]: r["coefficient"] for r in result.collect()}
    pdf = regression_frame.toPandas()
    train = pdf[[s == "train" for s in _split(regression_frame)]]
    x = np.column_stack([train[["a", "c", "e"]].to_numpy(), np.ones(len(train))])
    beta = np.linalg.lstsq(x, train["y"].to_numpy(), rcond=None)[0]
    assert [got["a"], got["c"], got["e"], got["intercept"]] == pytest.approx(list(beta), rel=1e-6, abs=1e-9)


def _split(df):
    from tablesight.functions.hashing import split_label

    return [r["s"] for r in df.select(split_label(F.col("id")).alias("s")).collect()]


def test_silhouette_matches_all_pairs(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(0, 1, (15, 2)), rng.normal(5, 1, (10, 2)), [[20.0, 20.0]]])
    lab = [0] * 15 + [1] * 10 + [2]
    df = spark.createDataFrame([(float(x), float(y), k) for (x, y), k in zip(pts, lab)], "x double, y double, k int")
    got = evaluate.silhouette(df, ["x", "y"], "k", None).first()["silhouette"]
    s = []
    for i, p in enumerate(pts):
        d = {k: np.mean([((p - q) ** 2).sum() for q, kk in zip(pts, lab) if kk == k]) for k in set(lab)}
        own = lab.count(lab[i])
        if own == 1:
            s.append(0.0)
            continue
        a = d[lab[i]]
        b = min(v for k, v in d.items() if k != lab[i])
        s.append((b - a) / max(a, b))
    assert got == pytest.approx(np.mean(s))


def test_auc_matches_pair_counting(spark):
    rng = np.random.default_rng(9)
    score = rng.integers(0, 6, 200).astype(float)
    pos = rng.random(200) < 0.3 + score / 20
    df = spark.createDataFrame([(float(s), bool(p)) for s, p in zip(score, pos)], "s double, p boolean")
    got = evaluate.auc_rank(df, "s", "p").first()
    ps, ns = score[pos], score[~pos]
    pairs = sum((a > b) + 0.5 * (a == b) for a, b in itertools.product(ps, ns))
    assert got["auc"] == pytest.approx(pairs / (len(ps) * len(ns)))
    empty = spark.createDataFrame([(1.0, True)], "s double, p boolean")
    assert evaluate.auc_rank(empty, "s", "p").first()["auc"] is None


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    m = evaluate.regression_metrics(df).first()
    assert m["rmse"] == pytest.approx(np.sqrt((1 + 0 + 4) / 3))
    assert m["r2"] == pytest.approx(1 - 5 / 2)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "label double, prediction double")
    assert evaluate.regression_metrics(const).first()["r2"] is None


def test_kmeans_result_is_a_fixed_point(spark):
    rng = np.random.default_rng(11)
    pts = np.vstack([rng.normal(c, 0.5, (40, 2)) for c in (0, 5, 10)])
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "u double, v double")
    _, scored = models.fit_clusters(df, ["u", "v"], "kmeans", 3, restarts=3)
    summary = models.cluster_summary(scored, ["u", "v"]).collect()
    assert sum(r["size"] for r in summary) == len(pts)
    centres = {r["cluster"]: np.array([r["u"], r["v"]]) for r in summary}
    for r in scored.collect():
        p = np.array([r["u"], r["v"]])
        own = ((p - centres[r["prediction"]]) ** 2).sum()
        assert all(own <= ((p - c) ** 2).sum() + 1e-9 for c in centres.values())


def test_cross_validation_reports_every_grid_point(regression_frame):
    out = models.cross_validated(regression_frame, ["a", "c", "e"], "y", "id", "regression", "linear", parallelism=2)
    rows = out.collect()
    assert len(rows) == 9 and sum(r["best"] for r in rows) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["cv_metric"] == min(r["cv_metric"] for r in rows)
    assert best["test_rows"] > 0


@pytest.mark.parametrize("kind", ["regression", "classification"])
def test_one_decision_tree_per_fold_scores_every_depth(regression_frame, monkeypatch, kind):
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor
    from pyspark.ml.tuning import ParamGridBuilder

    label = F.col("y") if kind == "regression" else (F.col("y") > 0).cast("double")
    rows = VectorAssembler(inputCols=["a", "c", "e"], outputCol="features").transform(regression_frame)
    rows = rows.select("features", label.alias("label"), (F.col("id") % 2).alias("_fold")).persist()
    tree = DecisionTreeRegressor if kind == "regression" else DecisionTreeClassifier
    evaluator = RegressionEvaluator() if kind == "regression" else MulticlassClassificationEvaluator(metricName="accuracy")
    est, depths = tree(seed=1), [4, 1, 2]

    def metric(fold, depth):
        model = est.fit(rows.where(F.col("_fold") != fold), {est.maxDepth: depth})
        return evaluator.evaluate(model.transform(rows.where(F.col("_fold") == fold)))

    expected = [(metric(0, d) + metric(1, d)) / 2 for d in depths]
    fits, fit = [], tree._fit
    monkeypatch.setattr(tree, "_fit", lambda self, df: fits.append(1) or fit(self, df))
    grid = ParamGridBuilder().addGrid(est.maxDepth, depths).build()
    assert models.grid_metrics(est, grid, evaluator, rows, 2, 2) == pytest.approx(expected)
    assert len(fits) == 2


@pytest.mark.parametrize("kind", ["regression", "classification"])
def test_one_forest_per_fold_scores_every_depth_and_number_of_trees(regression_frame, monkeypatch, kind):
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor
    from pyspark.ml.tuning import ParamGridBuilder

    label = F.col("y") if kind == "regression" else (F.col("y") > 0).cast("double")
    rows = VectorAssembler(inputCols=["a", "c", "e"], outputCol="features").transform(regression_frame)
    rows = rows.select("features", label.alias("label"), (F.col("id") % 2).alias("_fold")).persist()
    forest = RandomForestRegressor if kind == "regression" else RandomForestClassifier
    evaluator = RegressionEvaluator() if kind == "regression" else MulticlassClassificationEvaluator(metricName="accuracy")
    est, depths = forest(seed=1, numTrees=5), [4, 1, 2]

    def fitted(fold, depth):
        return est.fit(rows.where(F.col("_fold") != fold), {est.maxDepth: depth})

    def metric(fold, depth):
        return evaluator.evaluate(fitted(fold, depth).transform(rows.where(F.col("_fold") == fold)))

    def metric_of_two_trees(fold):
        held = rows.where(F.col("_fold") == fold)
        scored = [tree.transform(held).collect() for tree in fitted(fold, 4).trees[:2]]
        y = np.array([r["label"] for r in scored[0]])
        if kind == "regression":
            return np.sqrt(np.mean((np.mean([[r["prediction"] for r in s] for s in scored], axis=0) - y) ** 2))
        return np.mean(np.sum([[r["probability"].toArray() for r in s] for s in scored], axis=0).argmax(1) == y)

    expected = [(metric(0, d) + metric(1, d)) / 2 for d in depths]
    fewer = (metric_of_two_trees(0) + metric_of_two_trees(1)) / 2
    fits, fit = [], forest._fit
    monkeypatch.setattr(forest, "_fit", lambda self, df: fits.append(1) or fit(self, df))
    grid = ParamGridBuilder().addGrid(est.numTrees, [5, 2]).addGrid(est.maxDepth, depths).build()
    found = {(p[est.numTrees], p[est.maxDepth]): m for p, m in zip(grid, models.grid_metrics(est, grid, evaluator, rows, 2, 2))}
    assert [found[5, d] for d in depths] == pytest.approx(expected)
    assert found[2, 4] == pytest.approx(fewer)
    assert len(fits) == 2


def test_feature_importances_named_or_null(regression_frame):
    from pyspark.ml.regression import LinearRegression

    assert models.feature_importances(LinearRegression(), ["a"]) == [("a", None)]


def test_logistic_analysis_matches_maximum_likelihood(spark):
    rng = np.random.default_rng(21)
    n = 600
    dept = rng.choice(["Ops", "IT", "HR", None], size=n, p=[0.5, 0.3, 0.15, 0.05])
    age = rng.normal(40, 10, n)
    att = rng.uniform(0.6, 1.0, n)
    logit = -6 + 0.05 * age + 5 * att + np.where(dept == "IT", 0.8, 0.0)
    y = rng.random(n) < 1 / (1 + np.exp(-logit))
    rows = [(i, d, float(a), float(t), bool(v)) for i, (d, a, t, v) in enumerate(zip(dept, age, att, y))]
    df = spark.createDataFrame(rows, "id long, dept string, age double, att double, done boolean")
    _, result = modelling.logistic_analysis(df, ["dept"], ["age", "att"], "done", "id")
    got = result.first()

    # Frequency index over all rows, null last; then Newton's method on the training rows.
    counts = {}
    for d in dept:
        if d is not None:
            counts[d] = counts.get(d, 0) + 1
    order = sorted(counts, key=lambda k: (-counts[k], k))
    index = np.array([order.index(d) if d is not None else len(order) for d in dept], dtype=float)
    x = np.column_stack([index, age, att, np.ones(n)])
    split = np.array(_split(df)) == "train"
    w = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[split] @ w))
        grad = x[split].T @ (y[split] - p)
        hess = (x[split] * (p * (1 - p))[:, None]).T @ x[split]
        w += np.linalg.solve(hess, grad)
    pred = (1 / (1 + np.exp(-x[~split] @ w))) > 0.5
    assert got["test_rows"] == (~split).sum()
    assert got["accuracy"] == pytest.approx(np.mean(pred == y[~split]), abs=0.01)
    score = x[split] @ w
    pos, neg = score[y[split]], score[~y[split]]
    auc = np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg])
    assert got["train_auc"] == pytest.approx(auc, abs=0.01)


def test_run_analysis_dispatches_and_rejects_unknown(regression_frame):
    assert models.run_analysis(regression_frame, "exploratory", ["a", "c"]).count() == 2
    assert models.run_analysis(regression_frame, "regression", ["a", "c"], "y").count() == 3
    assert models.run_analysis(regression_frame, "clustering", ["a", "c"]).count() == 3
    with pytest.raises(ValueError):
        models.run_analysis(regression_frame, "forecast", ["a"], "y")


def test_saved_model_round_trip(spark, regression_frame):
    import tempfile

    path = tempfile.mkdtemp(prefix="tablesight-model-")
    model, _ = modelling.linear_regression_analysis(regression_frame, ["a", "c"], "y", "id")
    schema = models.input_schema(regression_frame, [], ["a", "c"], "y")
    models.save_model(spark, model, path, schema)
    assert models.load_input_schema(spark, path) == schema
    again = models.load_model(path)
    x = regression_frame.select(F.col("a"), F.col("c"))
    p1 = [r["prediction"] for r in model.transform(x).collect()]
    p2 = [r["prediction"] for r in again.transform(x).collect()]
    assert p1 == p2


def test_regression_and_clustering_use_text_features(spark):
    # Pay depends on the department and on age, so both must get a coefficient.
    rows = [(i, "sales" if i % 3 else "lab", 20 + i % 17, 100.0 * (i % 3 == 0) + 2 * (20 + i % 17)) for i in range(90)]
    df = spark.createDataFrame(rows, "id bigint, department string, age int, pay double")
    found = {r["term"]: r["coefficient"] for r in models.run_analysis(df, "regression", ["department", "age"], "pay").collect()}
    assert found["department"] == pytest.approx(100) and found["age"] == pytest.approx(2)
    assert "department" in models.run_analysis(df, "clustering", ["department", "age"]).columns
