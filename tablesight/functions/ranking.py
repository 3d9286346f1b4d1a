"""Global ordinal ranks without funnelling all rows through one task.

``row_number()`` over a window with no partitioning sorts everything in one
task. Instead the rows are range-partitioned by the order (Spark samples the
bounds), each slice is counted, the slice counts (one row per partition) are
prefix-summed into offsets, and a row's rank is its offset plus its position
inside its slice. The range-partitioned rows are checkpointed once, because the
slice of a row depends on sampled bounds and both the slice totals and the
positions must see the same slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesight.functions.lineage import cut_lineage
from tablesight.session import shuffle_partitions


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... following ``order`` (ties broken by the order's own columns)."""
    nparts = shuffle_partitions(df.sparkSession)
    # The slice of a row depends on sampled range bounds: fix it once.
    ranged = cut_lineage(df.repartitionByRange(nparts, *order).withColumn("_slice", F.spark_partition_id()))
    sizes = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_slice",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    inside = Window.partitionBy("_slice").orderBy(*order)
    return (
        ranged.withColumn("_pos", F.row_number().over(inside))
        .join(F.broadcast(offsets), "_slice")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_slice", "_pos", "_offset")
    )


def global_cumulative_sum(df: DataFrame, order: str, weight: str, name: str = "cum") -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows ordered strictly before this row's ``order`` value.

    ``order`` values must be distinct. Same slicing idea as ``global_row_number``:
    range-partitioned slices, one total per slice, prefix-summed offsets.
    """
    nparts = shuffle_partitions(df.sparkSession)
    ranged = cut_lineage(df.repartitionByRange(nparts, F.col(order)).withColumn("_slice", F.spark_partition_id()))
    sizes = ranged.groupBy("_slice").agg(F.sum(weight).alias("_size"))
    offsets = sizes.select(
        "_slice",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    inside = Window.partitionBy("_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_before", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        .join(F.broadcast(offsets), "_slice")
        .withColumn(name, F.col("_offset") + F.col("_before"))
        .drop("_slice", "_before", "_offset")
    )
