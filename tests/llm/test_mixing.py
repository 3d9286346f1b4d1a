"""Capped water-filling against resharing by hand; mixes on skewed and odd sources."""

import pytest
from pyspark.sql import functions as F

from tablesight.llm.mixing import mix, repeated, water_fill


def reshared(sizes, cap=3.0):
    """Give out the whole budget by weight; whoever passes the cap keeps the cap, the rest is shared again."""
    weights = [i % 3 + 1 for i in range(len(sizes))]
    target, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        over = {i for i in free if left * weights[i] / total > cap * sizes[i]}
        if not over:
            for i in free:
                target[i] = left * weights[i] / total
            break
        for i in over:
            target[i] = cap * sizes[i]
            left -= target[i]
        free -= over
    return target


@pytest.mark.parametrize("sizes", [[100, 10, 5, 1000], [5, 5, 5], [0, 7, 900, 1, 1, 30, 2], [42], [1, 10_000, 1, 1]])
def test_targets_equal_repeated_resharing(spark, sizes):
    table = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in water_fill(table).collect()}
    assert [got[f"s{i}"] for i in range(len(sizes))] == pytest.approx(reshared(sizes))


def test_mix_meets_targets_and_the_cap(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("a b\tc\n"), (F.col("id") % 7).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
        F.lit(9).alias("size"),  # an extra column with a clashing name
    )
    mixed = mix(docs)
    rows = mixed.collect()
    assert len(rows) == 3000
    by = {}
    for r in rows:
        assert r["size"] == 3 * (r["doc_id"] % 7)
        taken = r["size"] * r["copies"] + r["part"]
        assert 0 <= taken <= 3 * r["size"]
        total = by.setdefault(r["source"], [0, r["target"]])
        total[0] += taken
    assert all(abs(taken - target) <= 1 for taken, target in by.values())
    assert {r["doc_id"]: r["copies"] for r in rows} == {r["doc_id"]: r["copies"] for r in mix(docs).collect()}
    words = repeated(mixed).select(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    assert words == sum(taken for taken, _ in by.values())


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    assert mix(spark.createDataFrame([], schema)).count() == 0
    rows = mix(spark.createDataFrame([(None, None, None), (1, "", None), (1, "x y", "a"), (1, "x y", "a")], schema)).collect()
    assert sorted(r["size"] for r in rows) == [0, 0, 2, 2]
    assert sum(r["size"] * r["copies"] + r["part"] for r in rows) == 4
