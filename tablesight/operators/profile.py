"""Column profiles computed by a few distributed passes.

Wide statistics (counts, nulls, moments) come from one aggregation over all
columns. Distinct counts group each column by itself. Top values and most and
least common ones come from one unpivot to ``(column, value)`` text pairs
followed by a two-level grouping: map-side combining ships each distinct value
once per task, and a single shuffle serves top-k and most/least common together.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesight.functions.types import (
    as_double,
    canonical_key,
    canonical_text,
    column_kind,
    field_types,
    is_missing,
    is_numeric,
    type_name,
)
from tablesight.operators.quantiles import exact_quantiles, pivot_probs

QUARTILES = (0.25, 0.5, 0.75)


def column_list(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    return list(df.columns) if not columns else list(columns)


def columns_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A small frame describing the chosen columns: name, position, type name and kind.

    Built from the schema, not the data, so every column has a row even when the
    table is empty.
    """
    types = field_types(df)
    rows = [
        (c, i + 1, type_name(types[c]), column_kind(types[c])) for i, c in enumerate(columns)
    ]
    schema = "column string, position int, data_type string, kind string"
    return df.sparkSession.createDataFrame(rows, schema)


def long_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one ``(column, value)`` row per input row and column; value is canonical text."""
    types = field_types(df)
    pairs = [
        F.struct(F.lit(c).alias("column"), canonical_text(c, types[c]).alias("value")) for c in columns
    ]
    return df.select(F.inline(F.array(*pairs)))


def long_numeric(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns to ``(keys..., column, value double)``, missing values dropped."""
    types = field_types(df)
    pairs = [
        F.struct(F.lit(c).alias("column"), as_double(c, types[c]).alias("value")) for c in columns
    ]
    return df.select(*keys, F.inline(F.array(*pairs))).where(F.col("value").isNotNull())


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, value, count`` for every distinct value as canonical text; missing values form the NULL group."""
    return long_text(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def distinct_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: distinct non-null values, nulls and rows.

    Each column is grouped by itself, under a typed key, so a task holds the
    distinct values of one column and not of all.
    """
    types = field_types(df)
    parts = []
    for c in columns:
        counts = df.groupBy(canonical_key(c, types[c]).alias("value")).agg(F.count(F.lit(1)).alias("count"))
        parts.append(value_stats(counts.select(F.lit(c).alias("column"), "value", "count"), extremes=False))
    return reduce(DataFrame.unionAll, parts)


def value_stats(counts: DataFrame, extremes: bool = True) -> DataFrame:
    """Per column from value counts: distinct non-null values, nulls, rows, and (with ``extremes``)
    the most and least common values.

    Order is count descending, then value ascending; most is the first value in
    that order and least the last.
    """
    nonnull = F.col("value").isNotNull()
    base = [
        F.count(F.when(nonnull, F.lit(1))).alias("distinct"),
        F.coalesce(F.sum(F.when(~nonnull, F.col("count"))), F.lit(0)).cast("long").alias("null_count"),
        F.sum("count").cast("long").alias("rows"),
    ]
    if not extremes:
        return counts.groupBy("column").agg(*base)
    order = F.struct((-F.col("count")).alias("k"), F.col("value").alias("v"))
    return counts.groupBy("column").agg(
        *base,
        F.min(F.when(nonnull, order)).alias("_most"),
        F.max(F.when(nonnull, order)).alias("_least"),
    ).select(
        "column",
        "distinct",
        "null_count",
        "rows",
        F.col("_most.v").alias("most"),
        (-F.col("_most.k")).alias("most_count"),
        F.col("_least.v").alias("least"),
        (-F.col("_least.k")).alias("least_count"),
    )


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column, distinct_count, distinct_with_null`` (a missing value counts as one more)."""
    columns = column_list(df, columns)
    stats = distinct_stats(df, columns)
    return (
        columns_frame(df, columns)
        .join(stats, "column", "left")
        .select(
            "column",
            "position",
            F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct_count"),
            (
                F.coalesce("distinct", F.lit(0))
                + F.when(F.col("null_count") > 0, F.lit(1)).otherwise(F.lit(0))
            )
            .cast("long")
            .alias("distinct_with_null"),
        )
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimate per column in one aggregation (no shuffle of values)."""
    columns = column_list(df, columns)
    types = field_types(df)
    agg = df.agg(
        *[F.approx_count_distinct(canonical_text(c, types[c]), rsd).alias(f"_d{i}") for i, c in enumerate(columns)]
    )
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").cast("long").alias("approx_distinct"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column, null_count, rows`` from one aggregation; NaN counts as null."""
    columns = column_list(df, columns)
    types = field_types(df)
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            F.count(F.when(is_missing(c, types[c]), F.lit(1))).alias(f"_n{i}")
            for i, c in enumerate(columns)
        ],
    )
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.lit(i + 1).alias("position"),
                        F.col(f"_n{i}").cast("long").alias("null_count"),
                        F.col("_rows").cast("long").alias("rows"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


MOMENTS = ("count", "mean", "stddev", "variance", "var_pop", "min", "max")
_MOMENT_AGGS = {
    "count": F.count,
    "mean": F.avg,
    "stddev": F.stddev_samp,
    "variance": F.var_samp,
    "var_pop": F.var_pop,
    "min": F.min,
    "max": F.max,
}


def numeric_moments(df: DataFrame, columns: Sequence[str], stats: Sequence[str] = MOMENTS) -> DataFrame:
    """``column`` and the chosen statistics of non-missing values (count, mean, stddev, variance,
    var_pop, min, max), all columns in one pass. Asking only for what is needed keeps the
    generated aggregation code small."""
    types = field_types(df)
    aggs: list[Column] = []
    for i, c in enumerate(columns):
        x = as_double(c, types[c])
        aggs += [_MOMENT_AGGS[st](x).alias(f"_{st}{i}") for st in stats]
    agg = df.agg(*aggs)
    cast = {"count": "long"}
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        *[F.col(f"_{st}{i}").cast(cast.get(st, "double")).alias(st) for st in stats],
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def quartiles(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Exact quartiles ``keys..., column, q25, q50, q75`` by linear interpolation."""
    q = exact_quantiles(long_numeric(df, columns, keys), [*keys, "column"], QUARTILES)
    return pivot_probs(q, [*keys, "column"], QUARTILES, ["q25", "q50", "q75"])


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min, quartiles, max per numeric column (NaN is missing)."""
    m = numeric_moments(df, columns, ("count", "mean", "stddev", "min", "max"))
    q = quartiles(df, columns)
    order = columns_frame(df, columns).select("column", "position")
    return (
        order.join(m, "column", "left")
        .join(q, "column", "left")
        .select(
            "column",
            "position",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "mean",
            "stddev",
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The k most frequent non-null values per column: ``column, rank, value, count, pct``.

    Ranking is count descending, value ascending. ``row_number() <= k`` lets
    Spark cut each column to k rows before the shuffle (window group limit).
    """
    counts = value_counts(df, columns).where(F.col("value").isNotNull())
    w = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value"))
    totals = Window.partitionBy("column")
    ranked = (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )
    nonnull = counts.groupBy("column").agg(F.sum("count").alias("_nn"))
    return ranked.join(nonnull, "column").select(
        "column",
        F.col("rank").cast("int").alias("rank"),
        "value",
        F.col("count").cast("long").alias("count"),
        (F.lit(100.0) * F.col("count") / F.col("_nn")).alias("pct"),
    )


def most_least_common(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most and least common value, distinct and null counts per column."""
    stats = value_stats(value_counts(df, columns))
    return (
        columns_frame(df, columns)
        .select("column", "position")
        .join(stats, "column", "left")
        .select(
            "column",
            "position",
            "most",
            F.col("most_count").cast("long").alias("most_count"),
            "least",
            F.col("least_count").cast("long").alias("least_count"),
            F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
            F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
            F.try_divide(F.lit(100.0) * F.col("null_count"), F.col("rows")).alias("null_pct"),
        )
    )


def sample_values(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """Up to k smallest distinct non-null values per column, ascending: ``column, samples``."""
    distinct = long_text(df, columns).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy("value")
    firsts = distinct.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    got = firsts.groupBy("column").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "value"))), lambda s: s["value"]).alias("samples")
    )
    return (
        columns_frame(df, columns)
        .select("column", "position")
        .join(got, "column", "left")
        .select("column", "position", F.coalesce("samples", F.array().cast("array<string>")).alias("samples"))
    )


def group_sizes(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of one column, NULL being its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def variance_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, n, variance`` (sample variance, NULL below two values) in one pass."""
    return numeric_moments(df, columns, ("count", "variance")).select("column", F.col("count").alias("n"), "variance")


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Initial profile: type, rows, nulls, distinct values, and numeric range, mean and spread.

    Each column's own value counts give its rows, nulls and distinct values; one
    aggregation gives the numeric moments.
    """
    columns = column_list(df, columns)
    types = field_types(df)
    numeric = [c for c in columns if is_numeric(types[c])]
    frame = columns_frame(df, columns)
    stats = distinct_stats(df, columns)
    out = frame.join(stats, "column", "left")
    if numeric:
        m = numeric_moments(df, numeric, ("min", "max", "mean", "stddev"))
        out = out.join(m, "column", "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(n) for n in ("min", "max", "mean", "stddev")])
    return out.select(
        "column",
        "position",
        "data_type",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct_count"),
        "min",
        "max",
        "mean",
        "stddev",
    )


def missing_pct(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column, missing, missing_pct, rows, n_columns``; NaN is missing, empty text is not."""
    columns = column_list(df, columns)
    return null_counts(df, columns).select(
        "column",
        "position",
        F.col("null_count").alias("missing"),
        F.try_divide(F.lit(100.0) * F.col("null_count"), F.col("rows")).alias("missing_pct"),
        "rows",
        F.lit(len(columns)).cast("int").alias("n_columns"),
    )


SUMMARY_STATISTICS = ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")


def table_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Eight statistics per column in long form: ``column, statistic, value, text_value``.

    Numeric columns get count, mean, sample stddev, min, exact quartiles and max;
    text columns get count and binary-order min and max (in ``text_value``).
    """
    columns = column_list(df, columns)
    types = field_types(df)
    numeric = [c for c in columns if is_numeric(types[c])]
    texts = [c for c in columns if c not in numeric]
    parts: list[DataFrame] = []
    if numeric:
        m = numeric_moments(df, numeric, ("count", "mean", "stddev", "min", "max")).join(
            quartiles(df, numeric), "column", "left"
        )
        parts.append(
            m.select(
                "column",
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(s).alias("statistic"),
                                F.col(src).cast("double").alias("value"),
                                F.lit(None).cast("string").alias("text_value"),
                            )
                            for s, src in zip(
                                SUMMARY_STATISTICS, ("count", "mean", "stddev", "min", "q25", "q50", "q75", "max")
                            )
                        ]
                    )
                ),
            )
        )
    if texts:
        agg = df.agg(
            *[
                x
                for i, c in enumerate(texts)
                for x in (
                    F.count(F.col(c)).alias(f"_c{i}"),
                    F.min(canonical_text(c, types[c])).alias(f"_lo{i}"),
                    F.max(canonical_text(c, types[c])).alias(f"_hi{i}"),
                )
            ]
        )
        rows = []
        for i, c in enumerate(texts):
            for s in SUMMARY_STATISTICS:
                value = F.col(f"_c{i}").cast("double") if s == "count" else F.lit(None).cast("double")
                text = (
                    F.col(f"_lo{i}") if s == "min" else F.col(f"_hi{i}") if s == "max" else F.lit(None).cast("string")
                )
                rows.append(
                    F.struct(
                        F.lit(c).alias("column"),
                        F.lit(s).alias("statistic"),
                        value.alias("value"),
                        text.alias("text_value"),
                    )
                )
        parts.append(agg.select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grouped_profile(df: DataFrame, group: str) -> DataFrame:
    """Initial column profile of every group (upload) at once.

    ``group, column, data_type, rows, null_count, distinct_count, min, max,
    mean, stddev``. Distinct values are counted from a (group, column, value)
    count, so a hot upload is combined map-side; moments come from a second
    aggregation of the same unpivoted rows.
    """
    types = field_types(df)
    cols = [c for c in df.columns if c != group]
    pairs = [
        F.struct(
            F.lit(c).alias("column"),
            canonical_text(c, types[c]).alias("value"),
            (as_double(c, types[c]) if is_numeric(types[c]) else F.lit(None).cast("double")).alias("x"),
        )
        for c in cols
    ]
    long = df.select(F.col(group), F.inline(F.array(*pairs)))
    counts = (
        long.groupBy(group, "column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(group, "column")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
            F.count("value").cast("long").alias("distinct_count"),
        )
    )
    moments = long.groupBy(F.col(group).alias("_group"), F.col("column").alias("_column")).agg(
        F.min("x").alias("min"), F.max("x").alias("max"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev")
    )
    prof = counts.join(moments, F.col(group).eqNullSafe(F.col("_group")) & (F.col("column") == F.col("_column")))
    type_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c].simpleString()))])
    return prof.select(
        group,
        "column",
        type_map[F.col("column")].alias("data_type"),
        "rows",
        "null_count",
        "distinct_count",
        "min",
        "max",
        "mean",
        "stddev",
    )
