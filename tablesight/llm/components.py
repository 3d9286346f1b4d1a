"""Connected components of a large table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the component is its smallest node.

    Each round every node takes the smallest label among its neighbours, then
    the label of its label, so long chains halve per round. Labels are written
    each round; links never leave the executors.
    """
    # Each link in both directions, and each node linked to itself, so that its own label is among those it sees.
    ways = F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ("ab", "ba", "aa", "bb")))
    both = stored(links.where("a <> b").select(F.inline(ways)).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")), "labels")
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.max(F.when(F.col("a") == F.col("b"), F.col("component"))).alias("was"), F.min("component").alias("component"))
        )
        onward = labels.select(F.col("node").alias("to"), F.col("component").alias("onward"))
        new = stored(
            near.join(onward, F.col("component") == F.col("to"), "left").select(
                "node", "was", F.least("component", "onward").alias("component")
            ),
            "labels",
        )
        labels = new.select("node", "component")
        if not new.where("was <> component").limit(1).count():
            return labels
