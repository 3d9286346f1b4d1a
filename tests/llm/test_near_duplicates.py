"""Near-duplicate groups against comparing every pair; groups of many copies; odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tablesight.llm.components import connected_components
from tablesight.llm.near_duplicates import near_duplicates
from tablesight.llm.words import shingles_of, steps, words_of


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, size, percent=80):
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in sets}


def edited(rng, words, n):
    out = list(words)
    for _ in range(n):
        out[rng.randrange(len(out))] = f"w{rng.randrange(10**6)}"
    return " ".join(out)


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_comparing_all_pairs(spark, size):
    rng = random.Random(size)
    vocabulary = [f"v{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    rows = []
    for _ in range(30):  # families with a few edits each
        base = [rng.choice(vocabulary) for _ in range(rng.choice([8, 60, 150, 400]))]
        rows += [edited(rng, base, rng.randrange(1 + len(base) // 10)) for _ in range(rng.randrange(1, 6))]
    big = [rng.choice(vocabulary) for _ in range(120)]
    rows += [edited(rng, big, rng.randrange(8)) for _ in range(60)]
    rows += [" ".join(passage + [rng.choice(vocabulary) for _ in range(50)]) for _ in range(80)]  # a shared passage alone is no link
    rows += [rows[0]] * 20 + [rows[0].upper(), None, "", " \n", "one", "ONE", "two words", "é É", None]
    rows = list(enumerate(rows))
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, node string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(table, words=size).collect()}
    assert got == brute_force(rows, size)


def test_rows_without_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (2, "a b c d e f")], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [(0, 0, True), (2, 2, True), (4, 2, False), (4, 2, False)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (900, 901), (901, 900)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, 900: 900, 901: 900}


def test_equal_words_have_equal_hashes_anywhere():
    texts = pa.array(["the cat  The\tCAT", None, "", "x" * 50_000 + " the", " the cat", "cat"])
    hashes = []
    for part in steps(texts):
        words = words_of(part)
        hashes += [words.hashes[a:b].tolist() for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    the, cat = hashes[4]
    assert hashes[0] == [the, cat, the, cat] and hashes[1] == hashes[2] == [] and hashes[3][1] == the and hashes[5] == [cat]
    assert len(np.unique([h for row in hashes for h in row])) == 3
    assert [len(s) for s in shingles_of(words_of(next(steps(texts))), 2)] == [2, 0, 0, 1, 1, 1]
