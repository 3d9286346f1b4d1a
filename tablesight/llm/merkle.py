"""Merkle manifest of a table: one digest for everything, and a short proof for every row.

Rows are leaves of one binary tree per group (such as a language); the groups'
roots are the leaves of a last tree, whose root stands for the whole table. A
level of an aligned block of leaves is one string of hex digests of fixed
width. Substrings of it, hashed, give the next level, and the substrings beside
a node are its siblings. A block's last level is one digest, a leaf of the next
round, so a tree of any size takes a few rounds of small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesight.llm.storage import small_side, stored

WIDTH = 64  # hex digits of a digest
# A block holds 2 ** LEVELS digests, 16 kB of text.
LEVELS = 8
STEP = "struct<before:string,after:string>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row's values, each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts))


def in_places(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0) within each ``tree`` by ``order``, and the tree's number of ``leaves``.

    Rows are dealt to tasks by ranges of (tree, order), so a large tree is
    spread over many of them; the rows' own numbering settles ties.
    """
    by = [F.col(tree), *map(F.col, order), F.col("_row")]
    dealt = leaves.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*by).withColumn("_part", F.spark_partition_id())
    dealt = stored(dealt, "ranges")
    parts = Window.partitionBy(tree)
    before = parts.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(tree, "_part").agg(F.count("*").alias("_rows"))
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).withColumn("leaves", F.sum("_rows").over(parts))
    within = F.row_number().over(Window.partitionBy(tree, "_part").orderBy(*map(F.col, order), "_row"))
    return (
        dealt.withColumn("_within", within)
        .join(small_side(stored(sizes.drop("_rows"), "sizes"), 500_000), [tree, "_part"])
        .withColumn("place", F.col("_before") + F.col("_within") - 1)
        .drop("_row", "_part", "_within", "_before")
    )


def levels(first: Column, count: Column) -> Column:
    """All levels of a block from its first one, each a string: pairs of digests hashed, an odd last one by itself."""

    def parents(level: Column) -> Column:
        nodes = F.sequence(F.lit(0), ((F.length(level) - 1) / (2 * WIDTH)).cast("int"))
        return F.array_join(F.transform(nodes, lambda i: digest(F.substring(level, i * 2 * WIDTH + 1, F.lit(2 * WIDTH)))), "")

    rounds = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), count)
    return F.aggregate(rounds, F.array(first), lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))


def siblings(levels: Column, at: Column) -> Column:
    """The text before and after the node over leaf ``at`` of the block within its pair, for every level but the last."""

    def beside(level: Column, k: Column) -> Column:
        node = F.floor(at / F.pow(F.lit(2), k)).cast("int")
        left = F.when(node % 2 == 1, F.substring(level, (node - 1) * WIDTH + 1, F.lit(WIDTH))).otherwise("")
        right = F.when(node % 2 == 0, F.substring(level, (node + 1) * WIDTH + 1, F.lit(WIDTH))).otherwise("")
        return F.struct(left.alias("before"), right.alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def rooted(leaves: DataFrame) -> DataFrame:
    """Add the ``root`` of its tree and the ``steps`` up to it to every row of (tree, place, leaves, digest, row)."""
    # Levels above the leaves: the binary digits of the last place.
    height = F.when(F.col("leaves") > 1, F.length(F.bin(F.col("leaves") - 1))).otherwise(0)
    place = F.col("place")
    members = F.collect_list(F.struct((place % (1 << LEVELS)).cast("int").alias("at"), "digest", "row"))
    members = F.array_sort(members, lambda a, b: a["at"] - b["at"])
    blocks = leaves.groupBy("tree", F.floor(place / (1 << LEVELS)).alias("block"), "leaves").agg(members.alias("members"))
    first = F.array_join(F.transform("members", lambda m: m["digest"]), "")
    blocks = stored(blocks.withColumn("levels", levels(first, F.least(height, F.lit(LEVELS)))), "blocks")
    top = F.element_at("levels", -1)
    if blocks.where("block > 0").limit(1).count():
        above = blocks.select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("leaves") / (1 << LEVELS)).cast("long").alias("leaves"),
            top.alias("digest"), F.struct("block").alias("row"),
        )
        above = rooted(above).select("tree", "row.block", "root", F.col("steps").alias("above"))
        blocks = blocks.join(above, ["tree", "block"])
    else:
        blocks = blocks.withColumn("root", top).withColumn("above", F.array().cast(f"array<{STEP}>"))
    each = blocks.select("tree", "root", "above", "levels", F.explode("members").alias("m"))
    return each.select("tree", "m.row", "m.digest", "root", F.concat(siblings(F.col("levels"), F.col("m.at")), "above").alias("steps"))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def manifest(rows: DataFrame, leaf: str, group: str, order: list[str]) -> DataFrame:
    """Add to every row its group's root ``subroot``, the table's ``root``, and ``steps``, the siblings on the way there.

    ``leaf`` names the column with the row's hex digest. A group's leaves
    ascend by ``order`` (nulls first), the groups by their text, byte by byte;
    null is the first group. A lone leaf is its own root. Repeated rows are
    leaves of their own. An empty table stays empty. Columns named like the
    added ones are replaced. To check a row, compare ``root`` with
    ``folded(digest, steps)``.
    """
    rows = rows.drop("subroot", "root", "steps")
    group_text = F.col(group).cast("string")
    # Null sorts before every text, and joins and groups like one.
    tree = F.when(group_text.isNull(), "").otherwise(F.concat(F.lit("="), group_text))
    keyed = rows.select(tree.alias("tree"), F.struct(*(F.col(f"`{c}`") for c in order)).alias("order"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    groups = rooted(in_places(keyed, "tree", ["order", "digest"]).drop("order"))
    groups = stored(groups, "groups")
    subroots = groups.groupBy("tree").agg(F.first("root").alias("digest"))
    subroots = subroots.select(F.lit("").alias("tree"), F.struct("tree").alias("row"), F.col("tree").alias("group"), "digest")
    table = rooted(in_places(subroots, "tree", ["group"]).drop("group"))
    table = stored(table.select("row.tree", F.col("root").alias("table_root"), F.col("steps").alias("last_steps")), "table")
    return groups.join(small_side(table), "tree").select(
        "row.*", F.col("root").alias("subroot"), F.col("table_root").alias("root"), F.concat("steps", "last_steps").alias("steps")
    )
