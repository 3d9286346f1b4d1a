"""Histograms with automatic bins and pairwise-complete Pearson correlations."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.functions.constants import one_row
from tablesight.functions.types import as_double, field_types
from tablesight.operators.profile import quartiles

# Pairs aggregated by one pass; wider tables are split into several passes so
# the generated code of one aggregation stays small.
PAIRS_PER_PASS = 64


def histogram_auto(df: DataFrame, column: str) -> DataFrame:
    """Equal-width histogram with NumPy's ``bins='auto'`` rule: ``bin, left, right, count``.

    Width is the smaller of the Freedman-Diaconis width 2*IQR*n^(-1/3) and the
    Sturges width (max-min)/(log2(n)+1); with IQR 0 the Sturges width is used.
    Bin i spans [min + i*step, min + (i+1)*step) with step = (max-min)/bins and
    the last bin also holds max. A constant column gets one bin [v-0.5, v+0.5].
    The edges come from one-row statistics (count, range, quartiles) and enter
    the binning pass as constants; empty bins are included.
    """
    spark = df.sparkSession
    types = field_types(df)
    x = as_double(column, types[column])
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    empty = spark.createDataFrame([], "bin int, left double, right double, count bigint")
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    q = one_row(quartiles(df, [column]).select("q25", "q75"))
    q25 = F.lit(q.get("q25")).cast("double")
    q75 = F.lit(q.get("q75")).cast("double")
    span = F.col("hi") - F.col("lo")
    edges = one_row(
        stats.where(F.col("n") > 0).select(
            F.when(span > 0, F.col("lo")).otherwise(F.col("lo") - 0.5).alias("first"),
            F.when(span > 0, F.col("hi")).otherwise(F.col("hi") + 0.5).alias("last"),
            auto_bins(F.col("n"), F.col("lo"), F.col("hi"), q25, q75).alias("bins"),
        )
    )
    if not edges:
        return empty
    first, last, bins = edges["first"], edges["last"], int(edges["bins"])
    step = F.lit((last - first) / bins)

    def left_of(i: Column) -> Column:
        return F.when(i >= bins, F.lit(last)).otherwise(F.lit(first) + i * step)

    guess = F.least(
        F.greatest(F.floor((F.col("x") - F.lit(first)) / F.lit(last - first) * F.lit(bins)), F.lit(0)),
        F.lit(bins - 1),
    ).cast("int")
    placed = vals.withColumn("_g", guess)
    placed = placed.withColumn(
        "_g", F.when(F.col("x") < left_of(F.col("_g")), F.col("_g") - 1).otherwise(F.col("_g"))
    ).withColumn(
        "bin",
        F.when((F.col("x") >= left_of(F.col("_g") + 1)) & (F.col("_g") != bins - 1), F.col("_g") + 1).otherwise(
            F.col("_g")
        ),
    )
    counts = placed.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        left_of(F.col("bin")).alias("left"),
        left_of(F.col("bin") + 1).alias("right"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def auto_bins(n: Column, lo: Column, hi: Column, q25: Column, q75: Column) -> Column:
    """Number of automatic histogram bins from a column's count, range and quartiles."""
    nd = n.cast("double")
    span = hi - lo
    iqr = q75 - q25
    sturges = span / (F.log2(nd) + 1.0)
    fd = 2.0 * iqr * F.pow(nd, -1.0 / 3.0)
    width = F.when(iqr > 0, F.least(fd, sturges)).otherwise(sturges)
    return (
        F.when(n == 0, F.lit(None))
        .when(span > 0, F.greatest(F.ceil(span / width), F.lit(1)))
        .otherwise(F.lit(1))
        .cast("int")
    )


def _pair_aggs(a: Column, b: Column, i: int) -> list[Column]:
    both = a.isNotNull() & b.isNotNull()
    xa = F.when(both, a)
    xb = F.when(both, b)
    return [
        F.count(xa).alias(f"_n{i}"),
        F.covar_pop(xa, xb).alias(f"_c{i}"),
        F.var_pop(xa).alias(f"_va{i}"),
        F.var_pop(xb).alias(f"_vb{i}"),
    ]


def _pair_corr(i: int) -> Column:
    va, vb = F.col(f"_va{i}"), F.col(f"_vb{i}")
    r = F.try_divide(F.col(f"_c{i}"), F.sqrt(va * vb))
    defined = (F.col(f"_n{i}") >= 2) & (va > 0) & (vb > 0)
    return F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson r of each pair over the rows where both are present: ``col_a, col_b, n, corr``.

    Population covariance over the product of population standard deviations,
    all on the pair's complete rows; NULL when fewer than two rows or a constant
    side. Each pass aggregates up to PAIRS_PER_PASS pairs in one scan.
    """
    types = field_types(df)
    parts: list[DataFrame] = []
    for start in range(0, len(pairs), PAIRS_PER_PASS):
        chunk = pairs[start : start + PAIRS_PER_PASS]
        aggs: list[Column] = []
        for i, (a, b) in enumerate(chunk):
            aggs += _pair_aggs(as_double(a, types[a]), as_double(b, types[b]), i)
        one = df.agg(*aggs)
        parts.append(
            one.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(a).alias("col_a"),
                                F.lit(b).alias("col_b"),
                                F.col(f"_n{i}").cast("long").alias("n"),
                                _pair_corr(i).alias("corr"),
                            )
                            for i, (a, b) in enumerate(chunk)
                        ]
                    )
                )
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Upper triangle (a before b in the given order): ``col_a, col_b, n, corr``."""
    return pair_correlations(df, list(itertools.combinations(columns, 2)))


def correlations_of(df: DataFrame, target: str, others: Sequence[str]) -> DataFrame:
    """Correlation of ``target`` with each other column: ``column, n, corr``."""
    pc = pair_correlations(df, [(o, target) for o in others])
    return pc.select(F.col("col_a").alias("column"), "n", "corr")


def correlation_square(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Full square matrix including the diagonal, for a heat map: ``row_col, col_col, corr``.

    The diagonal is 1 for a column with at least two values and non-zero spread.
    """
    pairs = list(itertools.combinations(columns, 2)) + [(c, c) for c in columns]
    pc = pair_correlations(df, pairs)
    corr = F.when(F.col("col_a") == F.col("col_b"), F.when(F.col("corr").isNotNull(), F.lit(1.0))).otherwise(
        F.col("corr")
    )
    straight = F.struct(F.col("col_a").alias("row_col"), F.col("col_b").alias("col_col"), corr.alias("corr"))
    flipped = F.struct(F.col("col_b").alias("row_col"), F.col("col_a").alias("col_col"), corr.alias("corr"))
    cells = F.when(F.col("col_a") == F.col("col_b"), F.array(straight)).otherwise(F.array(straight, flipped))
    return pc.select(F.inline(cells))
