"""Exact and approximate quantiles of many columns (and groups) at once.

Exact quantiles use linear interpolation between order statistics (position
h = p*(n-1)), the rule of pandas ``describe`` and NumPy's default.

Spark's exact ``percentile`` aggregate keeps a map of every distinct value of a
group and merges it in a single task, which does not survive a near-unique
column of billions of rows. Here the order statistics are found with a
distributed rank instead:

1. collapse the values to ``(key, value, multiplicity)``; map-side combining
   keeps low-cardinality columns tiny;
2. range-partition those rows by ``(key, value)``, so a hot key is spread over
   many tasks;
3. total each (partition, key) slice and prefix-sum the slice totals per key
   (a table of at most partitions + keys rows) to get each slice's rank offset;
4. within each slice a running sum of multiplicities gives every distinct
   value its rank interval; keep only the values covering the wanted ranks.

The range-partitioned table is checkpointed once, since steps 3 and 4 must
see identical slices.

No task ever holds more than one range slice, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesight.functions.lineage import cut_lineage
from tablesight.session import shuffle_partitions


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    value: str = "value",
    partitions: int | None = None,
) -> DataFrame:
    """Quantiles of ``value`` per ``keys``.

    ``values`` holds one row per observation with non-null ``value`` (double).
    Returns ``keys..., p, quantile`` for keys with at least one value.
    """
    keys = list(keys)
    spark = values.sparkSession
    nparts = partitions or shuffle_partitions(spark)
    key_cols = [F.col(k) for k in keys]

    counted = values.groupBy(*key_cols, F.col(value)).agg(F.count(F.lit(1)).alias("_cnt"))
    # Slices follow sampled range bounds; checkpoint them so the slice totals
    # and the in-slice ranks below read the very same slices.
    ranged = cut_lineage(
        counted.repartitionByRange(nparts, *key_cols, F.col(value)).withColumn("_part", F.spark_partition_id())
    )

    slices = ranged.groupBy("_part", *keys).agg(F.sum("_cnt").alias("_tot"))
    by_key = Window.partitionBy(*keys)
    slices = slices.withColumn(
        "_off",
        F.coalesce(
            F.sum("_tot").over(
                by_key.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).withColumn("_n", F.sum("_tot").over(by_key))

    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    h = F.col("p") * (F.col("_n") - 1)
    targets = (
        slices.select(*keys, "_part", "_off", "_tot", "_n", F.explode(prob_arr).alias("p"))
        .withColumn("_lo", F.floor(h).cast("long"))
        .withColumn("_frac", h - F.col("_lo"))
        .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1))
        .select(
            *keys,
            "_part",
            "_off",
            "_tot",
            "p",
            "_frac",
            F.inline(
                F.array(
                    F.struct(F.lit("lo").alias("_which"), F.col("_lo").alias("_rank")),
                    F.struct(F.lit("hi").alias("_which"), F.col("_hi").alias("_rank")),
                )
            ),
        )
        .where((F.col("_rank") >= F.col("_off")) & (F.col("_rank") < F.col("_off") + F.col("_tot")))
        .select(*keys, "_part", "p", "_frac", "_which", (F.col("_rank") - F.col("_off")).alias("_r"))
    )

    in_slice = Window.partitionBy("_part", *keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = ranged.withColumn("_cum", F.sum("_cnt").over(in_slice))
    hits = ranked.join(targets, on=["_part", *keys]).where(
        (F.col("_cum") - F.col("_cnt") <= F.col("_r")) & (F.col("_r") < F.col("_cum"))
    )
    picked = hits.groupBy(*keys, "p").agg(
        F.max(F.when(F.col("_which") == "lo", F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_which") == "hi", F.col(value))).alias("_vhi"),
        F.max("_frac").alias("_frac"),
    )
    return picked.select(
        *keys,
        "p",
        (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("quantile"),
    )


def approx_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    value: str = "value",
    accuracy: int = 10000,
) -> DataFrame:
    """Greenwald-Khanna quantiles (rank error about 1/accuracy); returns observed values."""
    keys = list(keys)
    agg = values.groupBy(*keys).agg(
        F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy).alias("_q")
    )
    return agg.select(
        *keys,
        F.posexplode(F.col("_q")).alias("_i", "quantile"),
    ).select(
        *keys,
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
        "quantile",
    )


def pivot_probs(q: DataFrame, keys: Sequence[str], probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row per key with one column per probability."""
    cols: list[Column] = [
        F.max(F.when(F.col("p") == float(p), F.col("quantile"))).alias(n) for p, n in zip(probs, names)
    ]
    return q.groupBy(*keys).agg(*cols)
