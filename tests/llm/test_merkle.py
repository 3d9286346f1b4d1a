"""Merkle manifests against a tree built by plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tablesight.llm import merkle
from tablesight.llm.merkle import folded, manifest, row_digest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and each leaf's siblings from the bottom up."""
    level, proofs, owners = list(leaves), [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(level) > 1:
        pairs = [(i, i + 1) if i + 1 < len(level) else (i,) for i in range(0, len(level), 2)]
        for pair in pairs:
            for i in pair:
                for leaf in owners[i]:
                    proofs[leaf] += [level[k] for k in pair if k != i]
        level, owners = [h(*(level[i] for i in p)) for p in pairs], [sum((owners[i] for i in p), []) for p in pairs]
    return level[0], proofs


def by_hand(rows):
    """Per id: its group's root, the table's root and its siblings."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = [tree([r[2] for r in groups[g]]) for g in names]
    root, above = tree([s[0] for s in subtrees])
    return {
        r[0]: (subtrees[k][0], root, "".join(subtrees[k][1][i] + above[k]))
        for k, g in enumerate(names)
        for i, r in enumerate(groups[g])
    }


@pytest.mark.parametrize("sizes", [[1], [2, 1], [3, 1, 5], [255, 256, 257, 513]])
@pytest.mark.parametrize("levels", [8, 2])
def test_roots_and_proofs_equal_a_plain_tree(spark, monkeypatch, sizes, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    names = [None, "", "é", "z", "Z"]
    rows = [(names[g], h(str(i), str(g))) for g, n in enumerate(sizes) for i in range(n)]
    rows = [(i * 7 % 100_003, *row) for i, row in enumerate(rows)]
    table = spark.createDataFrame(rows, "id long, part string, leaf string").withColumn("root", F.lit("an extra column"))
    found = manifest(table.repartition(5), "leaf", "part", ["id"])
    ok = folded(F.col("leaf"), F.col("steps")) == F.col("root")
    assert found.where(~ok).count() == 0
    proof = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    got = {r[0]: tuple(r)[1:] for r in found.select("id", "subroot", "root", proof).collect()}
    assert got == by_hand(rows)


def test_row_digest_tells_values_apart(spark):
    rows = [(1, None, "é"), (1, "-", "é"), (None, "1:é", ""), (1, "", None), (11, "", None)]
    table = spark.createDataFrame(rows, "a long, b string, c string")
    texts = ["".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row) for row in rows]
    assert [r[0] for r in table.select(row_digest("a", "b", "c")).collect()] == [h(t) for t in texts]


def test_odd_rows(spark):
    """Repeated rows and null ids are leaves of their own; an empty table has none."""
    schema = "id long, part string, leaf string"
    assert manifest(spark.createDataFrame([], schema), "leaf", "part", ["id"]).count() == 0
    rows = [(None, None, h("a")), (3, None, h("b")), (3, None, h("b")), (3, "x", h("c"))]
    found = manifest(spark.createDataFrame(rows, schema), "leaf", "part", ["id"])
    assert found.count() == 4 and found.select("root").distinct().count() == 1
    assert found.where(folded(F.col("leaf"), F.col("steps")) != F.col("root")).count() == 0
