"""Preparing tables for modelling: imputation, scaling, encoding, PCA, outliers, label handling.

Statistics are computed by one aggregation; the one-row result then enters the
row-level plan as constants, as a fitted scaler carries its statistics, and
the rows themselves never leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.functions.constants import one_row
from tablesight.functions.hashing import split_label
from tablesight.functions.joins import broadcast_if_small
from tablesight.functions.ranking import global_row_number
from tablesight.functions.types import as_double, field_types, is_numeric, require_columns
from tablesight.operators.profile import long_numeric
from tablesight.operators.quantiles import approx_quantiles


def impute(
    df: DataFrame,
    columns: Sequence[str],
    strategy: str = "mean",
    keep: Sequence[str] = (),
    relative_error: float = 0.001,
) -> DataFrame:
    """Fill missing values (NULL or NaN) of numeric columns, returned as double.

    ``mean`` uses the mean of the non-missing values; ``median`` an approximate
    median (a value of the column within ``relative_error`` rank error). A
    column with no value stays NULL. Returns ``keep`` columns, then the columns.
    """
    require_columns(df, [*keep, *columns])
    types = field_types(df)
    for c in columns:
        if not is_numeric(types[c]):
            raise ValueError(f"column {c} is not numeric")
    if strategy == "mean":
        fills = df.agg(*[F.avg(as_double(c, types[c])).alias(f"_fill{i}") for i, c in enumerate(columns)])
    elif strategy == "median":
        q = approx_quantiles(
            long_numeric(df, columns), ["column"], [0.5], accuracy=max(1, int(round(1.0 / relative_error)))
        )
        fills = q.agg(
            *[F.max(F.when(F.col("column") == c, F.col("quantile"))).alias(f"_fill{i}") for i, c in enumerate(columns)]
        )
    else:
        raise ValueError(f"unknown imputation strategy: {strategy}")
    values = one_row(fills)
    return df.select(
        *keep,
        *[
            F.coalesce(as_double(c, types[c]), F.lit(values.get(f"_fill{i}")).cast("double")).alias(c)
            for i, c in enumerate(columns)
        ],
    )


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where none of ``columns`` is NULL or NaN."""
    types = field_types(df)
    cond = F.lit(True)
    for c in columns:
        cond = cond & as_double(c, types[c]).isNotNull() if is_numeric(types[c]) else cond & F.col(c).isNotNull()
    return df.where(cond)


def scale_std(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Divide each value by its column's sample standard deviation, without centring.

    Rows with a missing value in any column are left out first; a column whose
    deviation is 0 or undefined gives 0. Output: ``keep`` columns and
    ``features``, the array of scaled values in column order.
    """
    types = field_types(df)
    rows = complete_cases(df, columns)
    sds = one_row(rows.agg(*[F.stddev_samp(as_double(c, types[c])).alias(f"_sd{i}") for i, c in enumerate(columns)]))
    scaled = [
        as_double(c, types[c]) / F.lit(sds[f"_sd{i}"]) if (sds.get(f"_sd{i}") or 0) > 0 else F.lit(0.0)
        for i, c in enumerate(columns)
    ]
    return rows.select(*keep, F.array(*scaled).alias("features"))


def category_index(df: DataFrame, column: str) -> DataFrame:
    """Index table of a text column: ``value, index`` with 0 for the most frequent value.

    Ties go to the smaller text (binary order). The ranking is global but
    distributed (range-partitioned), so a column with many categories never
    sorts in one task.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    ranked = global_row_number(counts, [F.desc("_n"), F.asc("value")], "_rank")
    return ranked.select("value", (F.col("_rank") - 1).cast("double").alias("index"))


def encode_index(df: DataFrame, column: str, keep: Sequence[str] = (), output: str | None = None) -> DataFrame:
    """Replace a text column by its frequency index (double); NULL gets the number of categories."""
    output = output or f"{column}_index"
    idx = category_index(df, column).toDF("_category", "_place")
    k = float(idx.count())
    # Categories are usually few: broadcast them (after a size check) so a very
    # frequent category does not skew a shuffle join.
    joined = df.join(broadcast_if_small(idx), df[column] == F.col("_category"), "left")
    return joined.select(*keep, F.coalesce(F.col("_place"), F.lit(k)).alias(output))


def pca_explained(df: DataFrame, columns: Sequence[str], k: int = 2) -> DataFrame:
    """Principal components of the (uncentred-scale) covariance of complete rows.

    Spark ML's PCA builds the covariance matrix with a distributed tree
    aggregation; only the p x p matrix reaches the driver. Output: ``component``
    (1-based), ``explained_variance`` (share of total variance) and ``loadings``
    (unit eigenvector, sign chosen so its largest-magnitude entry is positive).
    """
    types = field_types(df)
    vec = VectorAssembler(
        inputCols=[f"_x{i}" for i in range(len(columns))], outputCol="_v", handleInvalid="skip"
    ).transform(df.select(*[as_double(c, types[c]).alias(f"_x{i}") for i, c in enumerate(columns)]))
    model = PCA(k=k, inputCol="_v", outputCol="_pc").fit(vec)
    pc = model.pc.toArray()
    ev = model.explainedVariance.toArray()
    rows = []
    for j in range(k):
        load = [float(x) for x in pc[:, j]]
        big = max(range(len(load)), key=lambda i: abs(load[i]))
        if load[big] < 0:
            load = [-x for x in load]
        rows.append((j + 1, float(ev[j]), load))
    return df.sparkSession.createDataFrame(
        rows, "component int, explained_variance double, loadings array<double>"
    )


def zscore_outliers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """Rows whose value lies more than ``threshold`` sample deviations from the column mean.

    Output: ``column``, the ``keep`` columns, ``value`` and ``zscore``; one row
    per (input row, column) that qualifies. Missing values never qualify; a
    column with deviation 0 or undefined gives no rows.
    """
    types = field_types(df)
    stats = one_row(
        df.agg(
            *[
                x
                for i, c in enumerate(columns)
                for x in (
                    F.avg(as_double(c, types[c])).alias(f"_m{i}"),
                    F.stddev_samp(as_double(c, types[c])).alias(f"_s{i}"),
                )
            ]
        )
    )
    pairs = [
        F.struct(
            F.lit(c).alias("column"),
            as_double(c, types[c]).alias("value"),
            F.try_divide(
                as_double(c, types[c]) - F.lit(stats.get(f"_m{i}")).cast("double"),
                F.lit(stats.get(f"_s{i}")).cast("double"),
            ).alias("zscore"),
        )
        for i, c in enumerate(columns)
    ]
    long = df.select(*keep, F.inline(F.array(*pairs)))
    return long.where(F.abs(F.col("zscore")) > threshold).select("column", *keep, "value", "zscore")


def truncate_label(df: DataFrame, target: str, keep: Sequence[str] = ()) -> DataFrame:
    """Class label from a numeric target: truncated toward zero as int; NULL or NaN stays NULL."""
    types = field_types(df)
    x = as_double(target, types[target])
    return df.select(*keep, F.col(target), F.when(x.isNotNull(), x.cast("int")).alias("label"))


def drop_null_label(df: DataFrame, target: str, label: str = "label") -> DataFrame:
    """Rows with a present target, the target renamed ``label``; an error when none is left."""
    require_columns(df, [target])
    types = field_types(df)
    kept = df.where(as_double(target, types[target]).isNotNull() if is_numeric(types[target]) else F.col(target).isNotNull())
    if kept.limit(1).count() == 0:
        raise ValueError(f"no rows with a value in target column {target}")
    return kept.withColumnRenamed(target, label)


def hash_split(df: DataFrame, key: str) -> DataFrame:
    """Tag each row 'train' (80 %) or 'test' (20 %) by a hash of its key."""
    return df.withColumn("split", split_label(F.col(key)))


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project on a list of names in list order; an empty list keeps every column."""
    if not names:
        return df
    require_columns(df, list(names))
    return df.select(*names)


def first_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """The n rows with the smallest key (top-k: each task keeps n rows, then one merge)."""
    return df.orderBy(F.col(key).asc()).limit(n)


def ml_frame(
    df: DataFrame,
    text_features: Sequence[str],
    numeric_features: Sequence[str],
    target: str | None,
    keep: Sequence[str] = (),
    label_kind: str = "binary",
):
    """Model input frame built with a Spark ML pipeline.

    Text features are indexed by descending frequency (ties alphabetical),
    missing or unseen text getting the last index; numeric features are cast to
    double; the label is the target as double (booleans 0/1). Categories are
    ranked over all input rows; then rows with a missing label are dropped and
    rows with a missing numeric feature are skipped by the assembler. Returns the
    fitted pipeline model and the transformed frame with ``features`` (vector)
    and ``label``.
    """
    require_columns(df, [*text_features, *numeric_features, *([target] if target else [])])
    types = field_types(df)
    stages = [
        StringIndexer(
            inputCol=c, outputCol=f"{c}_index", handleInvalid="keep", stringOrderType="frequencyDesc"
        )
        for c in text_features
    ]
    inputs = [f"{c}_index" for c in text_features] + list(numeric_features)
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="skip"))
    cols: list[Column] = [F.col(c) for c in keep if c not in (*text_features, *numeric_features)]
    cols += [F.col(c) for c in text_features]
    cols += [as_double(c, types[c]).alias(c) for c in numeric_features]
    if target:
        cols.append(label_column(F.col(target), types[target]).alias("label"))
    base = df.select(*cols)
    model = Pipeline(stages=stages).fit(base)
    if target:
        base = base.where(F.col("label").isNotNull())
    return model, model.transform(base)


def label_column(c: Column, dt) -> Column:
    """A target as a double label: booleans 0/1, numbers as double (NaN missing)."""
    from pyspark.sql import types as T

    if isinstance(dt, T.BooleanType):
        return F.when(c, F.lit(1.0)).when(~c, F.lit(0.0))
    d = c.cast("double")
    return F.nanvl(d, F.lit(None).cast("double"))


def features_array(frame: DataFrame) -> Column:
    return vector_to_array(F.col("features"), "float64")
