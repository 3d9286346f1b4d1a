"""Profiles on frames the tests build, with the awkward cases: empty, one row, all-null, constant, NaN, ties."""

import math

import numpy as np
import pytest

from tablesight.operators import distribution, profile
from tablesight.operators.quantiles import exact_quantiles
from tablesight.plans import profiling

def gauges(spark):
    """Readings of river gauges: two sites tie for the most readings."""
    rows = [("north", 3, 1.5), ("south", 7, 2.5), ("north", 7, None), ("south", None, 2.5), ("west", 11, 4.0), (None, 4, 9.5)]
    return spark.createDataFrame(rows, "site string, level int, flow float")


def by_column(df):
    return {r["column"]: r for r in df.collect()}


def test_profile_counts_and_moments(spark):
    p = by_column(profile.profile_columns(gauges(spark)))
    assert p["level"]["null_count"] == 1 and p["level"]["distinct_count"] == 4
    assert p["level"]["mean"] == pytest.approx(6.4)
    assert p["level"]["stddev"] == pytest.approx(np.std([3, 7, 7, 11, 4], ddof=1))
    assert p["site"]["min"] is None and p["site"]["data_type"] == "string"
    assert p["flow"]["data_type"] == "float"
    assert all(r["rows"] == 6 for r in p.values())


def test_ties_break_by_value(spark):
    m = by_column(profile.most_least_common(gauges(spark), ["site"]))["site"]
    assert (m["most"], m["most_count"], m["least"], m["least_count"]) == ("north", 2, "west", 1)
    assert m["null_count"] == 1 and m["distinct"] == 3


def test_empty_table_keeps_one_row_per_column(spark):
    empty = gauges(spark).where("false")
    p = by_column(profile.profile_columns(empty))
    assert set(p) == {"site", "level", "flow"}
    assert p["level"]["distinct_count"] == 0 and p["level"]["mean"] is None
    d = by_column(profile.describe_numeric(empty, ["level"]))
    assert d["level"]["count"] == 0 and d["level"]["q50"] is None
    assert distribution.histogram_auto(empty, "level").count() == 0
    assert by_column(profile.missing_pct(empty))["level"]["missing_pct"] is None


def test_nan_is_missing_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), 2.0), (None, 2.0), (3.0, 2.0)], "x double, c double")
    p = by_column(profile.profile_columns(df))
    assert p["x"]["null_count"] == 2 and p["x"]["distinct_count"] == 2
    assert p["c"]["stddev"] == 0.0
    corr = distribution.correlation_matrix(df, ["x", "c"]).first()
    assert corr["corr"] is None and corr["n"] == 2
    h = distribution.histogram_auto(df, "c").collect()
    assert [(r["left"], r["right"], r["count"]) for r in h] == [(1.5, 2.5, 4)]


def test_array_struct_map_columns_count_by_json(spark):
    df = spark.createDataFrame(
        [(["a", "b"], {"k": 1}), (["b", "a"], {"k": 1}), ([], None), (None, {"k": 2})],
        "tags array<string>, props map<string,int>",
    )
    d = by_column(profile.distinct_counts(df))
    assert d["tags"]["distinct_count"] == 3 and d["tags"]["distinct_with_null"] == 4
    assert d["props"]["distinct_count"] == 2
    counts = {r["value"]: r["count"] for r in profile.value_counts(df, ["tags"]).collect()}
    assert counts == {'["a","b"]': 1, '["b","a"]': 1, "[]": 1, None: 1}


def test_top_values_and_samples(spark):
    top = profile.top_values(gauges(spark), ["site"], 1).collect()
    assert [(r["value"], r["count"], r["pct"]) for r in top] == [("north", 2, 40.0)]
    s = by_column(profile.sample_values(gauges(spark), ["site"], 2))["site"]["samples"]
    assert s == ["north", "south"]


@pytest.mark.parametrize("n", [1, 2, 5, 101, 1000])
def test_exact_quantiles_match_numpy_with_a_hot_key(spark, n):
    rng = np.random.default_rng(n)
    hot = rng.integers(0, 50, size=n).astype(float)
    cold = rng.normal(size=max(1, n // 10))
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold]
    df = spark.createDataFrame(rows, "k string, value double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r["k"], r["p"]): r["quantile"] for r in exact_quantiles(df, ["k"], probs, partitions=7).collect()}
    for key, vals in (("hot", hot), ("cold", cold)):
        for p in probs:
            assert got[(key, p)] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)


def test_histogram_matches_numpy_with_the_auto_width(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.lognormal(10, 0.4, 500), [5e6]])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    h = sorted(distribution.histogram_auto(df, "x").collect(), key=lambda r: r["bin"])
    # The rule of NumPy 1.x 'auto' (NumPy 2 also caps the bin count): min of the two widths.
    q75, q25 = np.quantile(vals, [0.75, 0.25])
    fd = 2 * (q75 - q25) * len(vals) ** (-1 / 3)
    sturges = np.ptp(vals) / (np.log2(len(vals)) + 1)
    nbins = int(np.ceil(np.ptp(vals) / min(fd, sturges)))
    counts, edges = np.histogram(vals, bins=nbins)
    assert len(h) == len(counts)
    assert [r["count"] for r in h] == list(counts)
    assert h[0]["left"] == pytest.approx(edges[0]) and h[-1]["right"] == pytest.approx(edges[-1])


def test_pairwise_complete_correlation(spark):
    rows = [(1.0, 2.0), (2.0, 4.1), (3.0, None), (None, 1.0), (4.0, 8.3), (5.0, 9.9)]
    df = spark.createDataFrame(rows, "a double, b double")
    r = distribution.correlation_matrix(df, ["a", "b"]).first()
    x = np.array([1, 2, 4, 5.0])
    y = np.array([2, 4.1, 8.3, 9.9])
    assert r["n"] == 4
    assert r["corr"] == pytest.approx(float(np.corrcoef(x, y)[0, 1]))
    sq = {(c["row_col"], c["col_col"]): c["corr"] for c in distribution.correlation_square(df, ["a", "b"]).collect()}
    assert sq[("a", "a")] == 1.0 and sq[("a", "b")] == sq[("b", "a")]


def test_null_counts(spark):
    assert {r["column"]: r["null_count"] for r in profile.null_counts(gauges(spark)).collect()} == {"site": 1, "level": 1, "flow": 1}


def test_table_summary_text_min_max(spark):
    rows = profile.table_summary(gauges(spark), ["level", "site"]).collect()
    s = {(r["column"], r["statistic"]): (r["value"], r["text_value"]) for r in rows}
    assert s[("site", "min")] == (None, "north") and s[("site", "count")] == (5.0, None)
    assert s[("level", "50%")][0] == pytest.approx(7.0)
    assert not math.isnan(s[("level", "stddev")][0])


def test_grouped_profile_keeps_the_deviation_of_large_numbers(spark):
    df = spark.createDataFrame([(1, 10_000_000_000 + i) for i in range(5)] + [(None, 3)], "upload int, x bigint")
    found = {r["upload"]: r for r in profile.grouped_profile(df, "upload").collect()}
    assert found[1]["stddev"] == pytest.approx(2.5**0.5, rel=1e-9) and found[1]["distinct_count"] == 5
    assert found[None]["rows"] == 1 and found[None]["stddev"] is None


@pytest.mark.parametrize("job", [profiling.distinct_counts, profiling.profile_columns, profiling.distinct_with_null])
def test_distinct_values_of_columns_are_not_held_together(spark, small_tables, job):
    plan = job(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    # Every column is read and grouped by itself.
    assert plan.count("Relation [") >= 15


def test_distinct_values_of_each_type(spark):
    rows = [(1, 0.0, "a", [1]), (1, -0.0, "a ", [1]), (None, float("nan"), None, []), (2, None, "A", None)]
    df = spark.createDataFrame(rows, "i int, d double, s string, l array<int>")
    for table, expected in ((df, [(2, 3), (1, 2), (3, 4), (2, 3)]), (df.limit(0), [(0, 0)] * 4)):
        found = profile.distinct_counts(table).orderBy("position").collect()
        assert [(r["distinct_count"], r["distinct_with_null"]) for r in found] == expected
