"""Model evaluation from prediction columns: error metrics, accuracy, ROC area, silhouette.

Every metric is one distributed aggregation over the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.functions.constants import one_row
from tablesight.functions.ranking import global_cumulative_sum


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n, rmse, mae, r2``; r2 = 1 - SSE/SST (SST about the label mean), NULL when SST is 0."""
    e = F.col(prediction).cast("double") - F.col(label).cast("double")
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(F.col(label).cast("double")) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        F.col("n").cast("long"),
        "rmse",
        "mae",
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``total, correct, accuracy`` (accuracy NULL for no rows)."""
    hit = (F.col(prediction).cast("double") == F.col(label).cast("double")).cast("long")
    agg = df.agg(F.count(F.lit(1)).alias("total"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct"))
    return agg.select(
        F.col("total").cast("long"),
        F.col("correct").cast("long"),
        F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double")).alias("accuracy"),
    )


def auc_rank(df: DataFrame, score: str, positive: str) -> DataFrame:
    """Area under the ROC curve by the rank-sum (Mann-Whitney) formula with average ranks for ties.

    Rows are collapsed to one row per distinct score with (rows, positives);
    a distributed cumulative count gives each score its average rank.
    ``positives, negatives, auc``; auc NULL when either class is empty.
    """
    per_score = df.groupBy(F.col(score).cast("double").alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(positive).cast("long")).alias("_p")
    )
    ranked = global_cumulative_sum(per_score, "_s", "_n", "_rank0")
    avg_rank = F.col("_rank0") + (F.col("_n") + 1) / 2.0
    agg = ranked.agg(
        F.sum("_p").cast("long").alias("positives"),
        (F.sum("_n") - F.sum("_p")).cast("long").alias("negatives"),
        F.sum(F.col("_p") * avg_rank).alias("_rsum"),
    )
    p = F.col("positives").cast("double")
    q = F.col("negatives").cast("double")
    return agg.select(
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        F.when((p > 0) & (q > 0), (F.col("_rsum") - p * (p + 1) / 2) / (p * q)).alias("auc"),
    )


def silhouette(df: DataFrame, features: Sequence[str], cluster: str, decimals: int | None = 4, others_only: bool = False) -> DataFrame:
    """Mean silhouette under squared Euclidean distance: one row ``silhouette``.

    For a point, a = mean squared distance to the points of its own cluster
    (itself included, divisor the cluster size) and b = the smallest mean
    squared distance to another cluster; s = (b - a)/max(a, b), 0 for a point
    alone in its cluster. With ``others_only``, a leaves the point itself out. Mean squared distances come from per-cluster sums
    (size, sum of coordinates, sum of squared norms), so the cost is one pass
    plus one summary per cluster, never all pairs of points.
    """
    xs = [F.col(c).cast("double") for c in features]
    pts = df.select(F.col(cluster).alias("_k"), *[x.alias(f"_x{i}") for i, x in enumerate(xs)])
    norm = sum((F.col(f"_x{i}") * F.col(f"_x{i}") for i in range(len(xs))), F.lit(0.0))
    pts = pts.withColumn("_nn", norm)
    stats = pts.groupBy("_k").agg(
        F.count(F.lit(1)).alias("_cn"),
        F.sum("_nn").alias("_cs2"),
        *[F.sum(f"_x{i}").alias(f"_cs{i}") for i in range(len(xs))],
    )
    # One summary per cluster (k rows), carried into the point pass as constants.
    summaries = [r.asDict() for r in stats.collect()]
    centres = F.array(
        *[
            F.struct(
                F.lit(c["_k"]).alias("_k"),
                F.lit(c["_cn"]).cast("double").alias("_cn"),
                F.lit(c["_cs2"]).cast("double").alias("_cs2"),
                *[F.lit(c[f"_cs{i}"]).cast("double").alias(f"_cs{i}") for i in range(len(xs))],
            )
            for c in summaries
        ]
    )
    joined = pts.withColumn("_clusters", centres)

    def mean_sq(c):
        dot = sum((F.col(f"_x{i}") * c[f"_cs{i}"] for i in range(len(xs))), F.lit(0.0))
        return F.col("_nn") + c["_cs2"] / c["_cn"] - 2.0 * dot / c["_cn"]

    dists = F.transform(F.col("_clusters"), lambda c: F.struct(c["_k"].alias("k"), c["_cn"].alias("n"), mean_sq(c).alias("d")))
    scored = joined.select("_k", dists.alias("_d"))
    own = F.get(F.filter(F.col("_d"), lambda s: s["k"] == F.col("_k")), 0)
    others = F.filter(F.col("_d"), lambda s: s["k"] != F.col("_k"))
    b = F.array_min(F.transform(others, lambda s: s["d"]))
    a = own["d"] * own["n"] / (own["n"] - 1) if others_only else own["d"]
    s = (
        F.when(own["n"] <= 1, F.lit(0.0))
        .when(b.isNull(), F.lit(0.0))
        .otherwise(F.try_divide(b - a, F.greatest(a, b)))
    )
    out = scored.select(F.coalesce(s, F.lit(0.0)).alias("_s")).agg(F.avg("_s").alias("silhouette"))
    if decimals is not None:
        out = out.select(F.round("silhouette", decimals).alias("silhouette"))
    return out


def truth_vs_prediction(df: DataFrame, keep: Sequence[str], truth: str, prediction: str) -> DataFrame:
    """Points of a truth-against-prediction chart with the diagonal's end points on every row."""
    b = one_row(
        df.agg(
            F.least(F.min(truth), F.min(prediction)).alias("line_min"),
            F.greatest(F.max(truth), F.max(prediction)).alias("line_max"),
        )
    )
    return df.select(
        *keep,
        truth,
        prediction,
        F.lit(b.get("line_min")).cast("double").alias("line_min"),
        F.lit(b.get("line_max")).cast("double").alias("line_max"),
    )
