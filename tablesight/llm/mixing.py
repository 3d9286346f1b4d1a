"""Mixing sources to target weights with a cap on how often a source may repeat.

Targets come from capped water-filling: every source gets its share of the
budget by weight, no source more than ``max_epochs`` times its own size, and
what capped sources leave is shared again by weight. A target of 2.4 times a
source's size takes every document twice, and a seeded selection of documents
a third time. Only built-in DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesight.llm.storage import small_side, stored

WORD = "[^\\x20\\x09-\\x0D]+"
# Slices of a source's documents in seeded order; one slice is sorted by one task.
SLICES = 4096


def cycled_weights(rank: Column) -> Column:
    """Weights 1, 2, 3, repeating, by the sources' order."""
    return (rank - 1) % 3 + 1


def water_fill(sources: DataFrame, weight=cycled_weights, max_epochs: float = 3.0) -> DataFrame:
    """Add each source's ``target`` to a table of (source, source_size); targets sum to the sum of the sizes.

    Sources are ordered by code point, null last. With sources sorted by the
    fill level at which each reaches its cap, running sums give the level that
    would spend the budget if all sources before a row were capped. It rises as
    long as the next source is capped too, so its maximum is the level at which
    resharing the excess again and again ends.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("_cap_level", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (
        sources.withColumn("weight", weight(F.row_number().over(by_name)).cast("double"))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_cap_level", F.col("_cap") / F.col("weight"))
        .withColumn("_budget", F.sum("source_size").over(everything).cast("double"))
        .withColumn("_capped", F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_weights", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", (F.col("_budget") - F.coalesce("_capped", F.lit(0.0))) / F.col("_weights"))
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("weight"), "_cap")))
        .select("source", "source_size", "weight", "target")
    )


def mix(docs: DataFrame, weight=cycled_weights, max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """Decide how many times the mix takes each document.

    Returns the columns of ``docs`` (which must include doc_id, text, source)
    and ``size`` (words in the text; 0 for a null text), ``source_size``,
    ``target``, ``copies`` (how often the whole document is taken, 0 to
    ``max_epochs``) and ``part`` (words taken once more from its start). The
    fractional repetition of a source takes its documents in a seeded order
    until the target is met; the last one may be taken in part. Rows equal in doc_id and text are taken alike.
    A null source is a source of its own, last in order. An empty table stays
    empty. Columns of ``docs`` named like the added ones are replaced.
    """
    added = ("size", "source_size", "target", "copies", "part")
    sized = docs.drop(*added).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    order = F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1))
    width = (1 << 62) // SLICES
    slim = stored(sized.select("source", "size", order.alias("_order")), "sizes")
    in_order = Window.partitionBy("source").orderBy("_slice")
    slices = slim.groupBy("source", F.floor(F.col("_order") / width).alias("_slice")).agg(F.sum("size").alias("_slice_size"))
    slices = stored(slices, "slices")
    targets = water_fill(slices.groupBy("source").agg(F.sum("_slice_size").alias("source_size")), weight, max_epochs)
    targets = targets.withColumn("_whole", F.least(F.floor(F.try_divide("target", "source_size")), F.lit(max_epochs))).withColumn(
        "_rest", F.when(F.col("_whole") < max_epochs, F.col("target") - F.col("_whole") * F.col("source_size")).otherwise(0.0)
    )
    # The slice of each source in which the running size passes what the fractional repetition needs.
    cut = (
        slices.withColumn("_before", F.sum("_slice_size").over(in_order) - F.col("_slice_size"))
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_slice_size") >= F.col("_rest")))
        .select("_source", "_slice", (F.col("_rest") - F.col("_before")).alias("_need"))
    )
    # Within it, documents up to the need are taken whole and the next one in part.
    ties = slim.groupBy("source", "_order").agg(F.sum("size").alias("size"), F.count("*").alias("_rows"))
    fits = F.col("_sum") <= F.col("_need")
    within = (
        ties.join(cut, F.col("source").eqNullSafe(F.col("_source")) & (F.floor(F.col("_order") / width) == F.col("_slice")))
        .withColumn("_sum", F.sum("size").over(Window.partitionBy("source").orderBy("_order")))
        .withColumn("_part", F.round((F.col("_need") - F.col("_sum") + F.col("size")) / F.col("_rows")).cast("long"))
        .groupBy(F.col("source").alias("_cut_source"))
        .agg(
            F.coalesce(F.max(F.when(fits, F.col("_order"))), F.first("_slice") * width - 1).cast("long").alias("_last"),
            F.min(F.when(~fits, F.struct("_order", "_part"))).alias("_next"),
        )
    )
    plan = targets.join(within, F.col("source").eqNullSafe(F.col("_cut_source")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "_whole", F.coalesce("_last", F.lit(-1)).alias("_last"), "_next"
    )
    below_cap = F.col("_whole") < max_epochs
    return (
        sized.join(small_side(stored(plan, "plan")), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_at", order)
        .withColumn("copies", (F.coalesce("_whole", F.lit(0)) + (below_cap & (F.col("_at") <= F.col("_last"))).cast("int")).cast("int"))
        .withColumn("part", F.when(below_cap & (F.col("_at") == F.col("_next._order")), F.col("_next._part")).otherwise(0))
        .drop("_source", "_whole", "_last", "_next", "_at")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, and the words of one taken in part."""
    some_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("part").cast("int")), " ")
    return (
        mixed.withColumn("_copy", F.explode(F.filter(F.sequence(F.lit(0), "copies"), lambda i: (i > 0) | (F.col("part") > 0))))
        .withColumn("text", F.when(F.col("_copy") == 0, some_words).otherwise(F.col("text")))
        .drop("_copy")
    )
