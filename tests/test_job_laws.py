"""Jobs whose result is not a single exact table, checked by the laws their results must obey."""

import json
import math
import os

import numpy as np
import pytest

from tablesight.plans import modelling, preparation, profiling, runlogs, selection
from tablesight.plans.tables import read_table
from tests.oracle import duck_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_counts_within_five_percent(spark, tables):
    got = {r["column"]: r["approx_distinct"] for r in profiling.approx_distinct_counts(spark, tables).collect()}
    exact = {r["column"]: r["distinct_count"] for r in profiling.distinct_counts(spark, tables).collect()}
    for c, v in got.items():
        if exact[c] < 100:
            assert v == exact[c], c
        else:
            assert abs(v - exact[c]) <= 0.05 * exact[c], c


def test_approx_quartiles_within_one_percent_rank(spark, tables):
    staff = read_table(spark, tables, "staff").toPandas()
    for r in profiling.approx_quantiles(spark, tables).collect():
        x = staff[r["column"]].astype(float).dropna().to_numpy()
        n = len(x)
        assert (x < r["value"]).sum() <= (r["p"] + 0.01) * n
        assert (x > r["value"]).sum() <= (1 - r["p"] + 0.01) * n
        assert r["value"] in set(x)


def test_median_fill_within_one_percent_rank(spark, tables):
    staff = read_table(spark, tables, "staff").toPandas()
    out = preparation.impute_median(spark, tables).toPandas()
    assert len(out) == len(staff)
    for c in ["age", "salary", "performance_score", "attendance_rate"]:
        x = staff[c].astype(float).dropna().to_numpy()
        fill = out[c][staff[c].astype(float).isna().to_numpy()].unique()
        assert len(fill) <= 1
        if len(fill):
            m = fill[0]
            assert (x < m).sum() <= 0.51 * len(x) and (x > m).sum() <= 0.51 * len(x)


def test_dedupe_keeps_latest_row_per_id(spark, tables):
    out = runlogs.dedupe_staff_latest(spark, tables).toPandas()
    cols, rows = duck_rows(
        "SELECT id, max(ingested_at) AS m, count(*) AS v FROM (SELECT DISTINCT * FROM staff) GROUP BY id", tables
    )
    expect = {r[0]: (r[1], r[2]) for r in rows}
    assert out["id"].is_unique and set(out["id"]) == set(expect)
    for r in out.itertuples():
        assert (r.ingested_at.to_pydatetime(), r.versions) == expect[r.id]


def test_profile_json_documents(spark, tables):
    docs = {r["column"]: json.loads(r["doc"]) for r in profiling.profile_json(spark, tables).collect()}
    assert set(docs) == set(read_table(spark, tables, "houses").columns)
    for d in docs.values():
        assert list(d) == ["name", "type", "nulls", "distinct", "min", "max", "mean", "std"]
        for k in ("min", "max", "mean", "std"):
            assert d[k] is None or math.isfinite(d[k])


def test_kmeans_job_is_a_converged_clustering(spark, tables):
    rows = modelling.cluster_kmeans(spark, tables).collect()
    staff = read_table(spark, tables, "staff").select("salary", "age").toPandas().astype(float).dropna()
    assert sum(r["size"] for r in rows) == len(staff)
    assert len({r["silhouette"] for r in rows}) == 1 and -1 <= rows[0]["silhouette"] <= 1


def test_clustering_analysis_centres_are_means(spark, tables):
    rows = modelling.clustering_analysis(spark, tables).collect()
    houses = read_table(spark, tables, "houses").where("dataset_id = 9").select("area_sqft", "price").toPandas().dropna()
    pts = houses.to_numpy(dtype=float)
    centres = np.array([[r["area_sqft"], r["price"]] for r in rows])
    assert sum(r["size"] for r in rows) == len(pts) and all(r["size"] > 0 for r in rows)
    nearest = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1).argmin(1)
    for j, r in enumerate(rows):
        assert (nearest == j).sum() == r["size"]
        assert np.allclose(pts[nearest == j].mean(0), centres[j], rtol=1e-6)


def test_pca_job_matches_numpy(spark, tables):
    cols = ["area_sqft", "bedrooms", "bathrooms", "age_years"]
    x = read_table(spark, tables, "houses").select(*cols).toPandas().astype(float).dropna().to_numpy()
    w = np.sort(np.linalg.eigvalsh(np.cov(x.T)))[::-1]
    got = preparation.pca_explained(spark, tables).orderBy("component").collect()
    assert [r["explained_variance"] for r in got] == pytest.approx(list(w[:2] / w.sum()), rel=1e-6)
    for r in got:
        load = np.array(r["loadings"])
        assert np.linalg.norm(load) == pytest.approx(1.0) and load[np.abs(load).argmax()] > 0


def test_rfe_job_matches_least_squares(spark, tables):
    feats = ["area_sqft", "lot_sqm", "bedrooms", "bathrooms", "age_years", "has_balcony"]
    pdf = read_table(spark, tables, "houses").select(*feats, "price").toPandas().astype(float).dropna()
    x = np.column_stack([pdf[feats].to_numpy(), np.ones(len(pdf))])
    beta = np.linalg.lstsq(x, pdf["price"].to_numpy(), rcond=None)[0][:-1]
    sq = beta * beta
    drop = feats[max(i for i, v in enumerate(sq) if v == sq.min())]
    got = {r["feature"]: r["ranking"] for r in selection.rfe_support(spark, tables).collect()}
    assert got[drop] == 2 and sum(v == 1 for v in got.values()) == 5


def test_batch_scoring_predicts_every_valid_request(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    from tablesight.plans import saved, scoring

    parsed = scoring.score_requests_parse(spark, tables).where("status = 'ok'").select("request_id", "model_key")
    out = saved.score_requests_predict(spark, tables)
    got = {(r["request_id"], r["model_key"]) for r in out.collect()}
    expect = {(r["request_id"], r["model_key"]) for r in parsed.collect()}
    assert got == expect and out.count() == len(expect)
    assert out.where("prediction IS NULL").count() == 0


def test_ingest_rerun_replaces_instead_of_doubling(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    from tablesight.plans import ingest

    first = ingest.ingest_staff_upload(spark, tables).count()
    second = ingest.ingest_staff_upload(spark, tables).count()
    stored = ingest.staff_store(spark).read()
    assert first == second == stored.count() == read_table(spark, tables, "staff").count()
