"""Periodic runs against a search of every start and period."""

import random

import numpy as np
import pyarrow as pa

from tablesight.llm.periodic_runs import collapsed, find_runs


def by_hand(words):
    """All (start, length, period): for each period the stretches of equal words, unless a smaller period holds there too."""
    n, found = len(words), []
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i >= q and j + q - i >= 12:
                smaller = any(q % d == 0 and all(words[x] == words[x + d] for x in range(i, j + q - d)) for d in range(1, q))
                if not smaller:
                    found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def kept_words(words, runs):
    return [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]


def check(texts):
    runs, left = collapsed(pa.array(texts))
    for text, got, rest in zip(texts, runs.to_pylist(), left.to_pylist()):
        words = text.split()
        want = by_hand(words)
        assert [(r["start"], r["length"], r["period"]) for r in got] == want, text
        assert rest == " ".join(kept_words(words, want))


def test_repeats_of_all_periods():
    rng = random.Random(3)
    texts = ["", " \n ", "a", "a a a a a a a a a a a", "a a a a a a a a a a a a"]
    for period in [*range(1, 20), 31, 32, 33, 63, 64, 65, 100, 150]:
        unit = [f"w{rng.randrange(1000)}" for _ in range(period)]
        before = [f"x{i}" for i in range(rng.randrange(9))]
        for extra in (-1, 0, 1, period // 2):
            texts.append(" ".join(before + (unit * 4)[: 2 * period + extra] + ["end"] + before))
    check(texts)


def test_few_different_words():
    """Texts of two or three different words hold runs inside runs, and short periods that meet."""
    rng = random.Random(5)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(300))) for _ in range(60)]
    texts += [" ".join(rng.choice("aaaaaaab") for _ in range(250)) for _ in range(60)]
    for p in range(1, 8):
        unit = [rng.choice("abc") for _ in range(p)]
        for cut in range(1, p + 1):
            texts.append(" ".join((unit * 90)[: 90 + cut] + (unit * 90)[:110]))
            texts.append(" ".join(((unit * 90)[: 40 + cut] + unit[:1]) * 4))
    words = ["a", "b"]
    while len(words) < 300:  # each word list repeats the one before it
        words = words + words[: max(1, int(len(words) * 0.618))]
    check([*texts, " ".join(words)])


def test_rows_keep_their_columns(spark):
    rows = [(1, None, "x", 5), (2, "", None, 6), (3, "so it goes " * 6 + "on", "x", 7), (3, "so it goes " * 6 + "on", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, runs int")
    got = sorted(tuple(r) for r in find_runs(docs).select("doc_id", "source", "collapsed", "runs").collect())
    assert got == [(1, "x", "", []), (2, None, "", []), *[(3, "x", "so it goes on", [(0, 18, 3)])] * 2]
    assert find_runs(docs.limit(0)).count() == 0


def test_long_text():
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in rng.integers(0, 5000, 60_000)]
    text = " ".join(words[:50_000] + words[30_000:50_000] + words[50_000:])
    runs, _ = collapsed(pa.array(["a b c", text]))
    assert runs.to_pylist() == [[], [{"start": 30_000, "length": 40_000, "period": 20_000}]]
