"""Feature selection: variance filter, correlation filter, F-test scores, recursive elimination.

All statistics come from single-pass aggregations over the table; only
per-feature numbers (or a p x p covariance matrix for elimination) are small
enough to be combined afterwards.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesight.functions.types import as_double, field_types, is_numeric
from tablesight.operators.distribution import pair_correlations
from tablesight.operators.prepare import complete_cases
from tablesight.operators.profile import numeric_moments


def _positions(df: DataFrame, features: Sequence[str]) -> DataFrame:
    rows = [(f, i + 1) for i, f in enumerate(features)]
    return df.sparkSession.createDataFrame(rows, "feature string, position int")


def filter_variance(df: DataFrame, features: Sequence[str], threshold: float = 0.01) -> DataFrame:
    """``feature, variance, kept``: population variance of non-missing values > threshold."""
    m = numeric_moments(df, features, ("var_pop",)).select(
        F.col("column").alias("feature"), F.col("var_pop").alias("variance")
    )
    return _positions(df, features).join(m, "feature", "left").select(
        "feature", "position", "variance", F.coalesce(F.col("variance") > threshold, F.lit(False)).alias("kept")
    )


def filter_correlation(
    df: DataFrame,
    features: Sequence[str],
    threshold: float = 0.95,
    absolute: bool = False,
    keep_non_numeric: bool = False,
) -> DataFrame:
    """Drop a feature when its correlation with some later feature exceeds ``threshold``.

    Signed by default: a strong negative correlation never drops; an undefined
    correlation never drops; the last feature of a correlated group stays.
    Non-numeric features are dropped when at least one numeric feature exists
    (unless ``keep_non_numeric``). Output: ``feature, position, kept,
    max_later_corr`` (the greatest defined r with a later feature).
    """
    types = field_types(df)
    numeric = [f for f in features if is_numeric(types[f])]
    pos = _positions(df, features)
    if len(numeric) < 2:
        keep_text = keep_non_numeric or not numeric
        return pos.select(
            "feature",
            "position",
            (F.col("feature").isin(numeric) | F.lit(keep_text)).alias("kept"),
            F.lit(None).cast("double").alias("max_later_corr"),
        )
    pairs = list(itertools.combinations(numeric, 2))
    r = pair_correlations(df, pairs)
    score = F.abs(F.col("corr")) if absolute else F.col("corr")
    worst = r.groupBy(F.col("col_a").alias("feature")).agg(
        F.max("corr").alias("max_later_corr"), F.max(score).alias("_score")
    )
    is_num = F.col("feature").isin(numeric)
    return pos.join(worst, "feature", "left").select(
        "feature",
        "position",
        F.when(is_num, ~F.coalesce(F.col("_score") > threshold, F.lit(False)))
        .otherwise(F.lit(keep_non_numeric))
        .alias("kept"),
        "max_later_corr",
    )


def f_scores(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Univariate regression F-test per feature: ``feature, n, r, f_score``.

    f = r^2/(1-r^2)*(n-2) over rows where the feature and target are both
    present; NULL when r is undefined or r^2 = 1.
    """
    r = pair_correlations(df, [(f, target) for f in features])
    rr = F.col("r") * F.col("r")
    return _positions(df, features).join(
        r.select(F.col("col_a").alias("feature"), "n", F.col("corr").alias("r")), "feature", "left"
    ).select(
        "feature",
        "position",
        "n",
        "r",
        F.when(rr < 1, F.col("r") * F.col("r") / (1 - F.col("r") * F.col("r")) * (F.col("n") - 2)).alias("f_score"),
    )


def select_k_best(df: DataFrame, features: Sequence[str], target: str, k: int) -> DataFrame:
    """The k features with the highest F-scores: ``rank, feature, f_score``.

    Missing scores rank last; ties by feature name. The ranking runs over one
    row per feature.
    """
    s = f_scores(df, features, target)
    w = Window.orderBy(F.desc_nulls_last("f_score"), F.asc("feature"))
    return s.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "rank", "feature", "f_score"
    )


def covariance_stats(df: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, int]:
    """Population covariance matrix of complete rows, from one distributed aggregation."""
    types = field_types(df)
    rows = complete_cases(df, columns)
    vals = {c: as_double(c, types[c]) for c in columns}
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    agg = rows.agg(F.count(F.lit(1)).alias("_n"), *[F.covar_pop(vals[a], vals[b]).alias(f"_c{i}") for i, (a, b) in enumerate(pairs)])
    got = agg.first()
    p = len(columns)
    cov = np.zeros((p, p))
    idx = {c: i for i, c in enumerate(columns)}
    for i, (a, b) in enumerate(pairs):
        v = got[f"_c{i}"]
        v = float("nan") if v is None else float(v)
        cov[idx[a], idx[b]] = cov[idx[b], idx[a]] = v
    return cov, int(got["_n"])


def elimination_order(cov: np.ndarray, n_features: int, n_keep: int) -> list[int]:
    """Recursive elimination by least squares on a covariance matrix (target last).

    Each round solves the normal equations of the remaining features (centred,
    so the intercept drops out) and removes the feature with the smallest
    squared coefficient, ties going to the later position. Returns removed
    feature positions in removal order.
    """
    remaining = list(range(n_features))
    removed: list[int] = []
    t = n_features
    while len(remaining) > n_keep:
        sxx = cov[np.ix_(remaining, remaining)]
        sxy = cov[remaining, t]
        beta = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
        sq = beta * beta
        smallest = min(sq)
        drop = max(i for i, v in enumerate(sq) if v == smallest)
        removed.append(remaining.pop(drop))
    return removed


def rfe_support(df: DataFrame, features: Sequence[str], target: str, n_keep: int = 5) -> DataFrame:
    """``feature, selected, ranking`` of recursive feature elimination with ordinary least squares.

    The only pass over the data builds the covariance matrix of the complete
    rows; elimination rounds then solve p x p systems. Ranking is 1 for kept
    features and 2, 3 ... for removed ones, the last removed getting 2.
    """
    cov, _ = covariance_stats(df, [*features, target])
    removed = elimination_order(cov, len(features), n_keep)
    ranks = {f: 1 for f in features}
    for k, i in enumerate(reversed(removed)):
        ranks[features[i]] = k + 2
    rows = [(f, i + 1, ranks[f] == 1, ranks[f]) for i, f in enumerate(features)]
    return df.sparkSession.createDataFrame(rows, "feature string, position int, selected boolean, ranking int")


def selection_report(
    df: DataFrame, features: Sequence[str], target: str, var_threshold: float = 0.01, corr_threshold: float = 0.95
) -> DataFrame:
    """Variance filter, correlation filter and F-scores of a candidate feature set, one row per feature."""
    v = filter_variance(df, features, var_threshold).select("feature", "variance", F.col("kept").alias("variance_ok"))
    c = filter_correlation(df, features, corr_threshold).select("feature", "position", F.col("kept").alias("corr_ok"))
    f = f_scores(df, features, target).select("feature", "f_score")
    return c.join(v, "feature").join(f, "feature").select(
        "feature",
        "position",
        "variance",
        "variance_ok",
        "corr_ok",
        "f_score",
        (F.col("variance_ok") & F.col("corr_ok")).alias("selected"),
    )
