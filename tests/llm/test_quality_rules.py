"""Text measures against plain Python; cutoffs that follow their group."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tablesight.llm.quality_rules import MEASURES, apply_rules, limits, measured


def by_hand(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_a_plain_count(spark):
    texts = [
        None,
        "",
        " \t\n\x0b\f\r",
        "one",
        "a b c",
        "a b c a b c",
        "a a a a a",
        "x a b c y a b c z q a b c",
        "  lead\ntwo  spaces\n\n \nlead\n  lead\nlead ",
        "# a|b <c> && 100%\n100%",
        "é ü 😀 é ü 😀 \x1c x",
        "ab c d a bc d",
        "w1 w2 w3 w4 " * 3000,
        " ".join(str(i * i % 37) for i in range(5000)),
    ]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r["doc_id"]: tuple(r[m] for m in MEASURES) for r in measured(docs).collect()}
    assert got == {i: by_hand(t) for i, t in enumerate(texts)}


def corpus(spark):
    """Made-up texts: one source writes a symbol after every fourth word, the others none; 1 in 50 texts has one after each word."""
    word = F.concat(F.lit("word"), (F.col("k") * 7 + F.col("doc_id") * 13) % 8000 + 1000)
    every = F.when(F.col("doc_id") % 50 == 0, 1).when(F.col("source") == "notes", 4).otherwise(1_000_000)
    return (
        spark.range(4000)
        .select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "notes").otherwise("news").alias("source"), F.lit("en").alias("lang"))
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(100))))
        .withColumn("word", F.when(F.col("k") % every == 0, F.concat(word, F.lit("#"))).otherwise(word))
        .groupBy("doc_id", "source", "lang")
        .agg(F.array_join(F.collect_list("word"), " ").alias("text"))
    )


def test_cutoffs_follow_the_source(spark):
    kept = apply_rules(corpus(spark))
    wrong = kept.where(F.col("kept") == (F.col("doc_id") % 50 == 0)).count()
    assert kept.count() == 4000 and wrong == 0


def test_small_groups_use_wider_sketches(spark):
    rows = spark.range(1000).select(
        F.when(F.col("id") < 990, "en").alias("lang"), F.when(F.col("id") % 2 == 0, F.col("id").cast("string")).alias("source"),
        F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"), F.lit(0).alias("n_symbols"), F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"),
    )
    found = limits(rows)
    assert found.count() == rows.select("lang", "source").distinct().count()
    assert found.select("length_low", "length_high").distinct().collect() == [(4.0, 6.0)]


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, source string, kept string, rows int"
    assert apply_rules(spark.createDataFrame([], schema)).count() == 0
    rows = apply_rules(spark.createDataFrame([(None, None, None, None, "x", 1), (1, "", "en", None, None, 2), (1, "", "en", None, None, 2)], schema)).collect()
    assert [(r["n_words"], r["base_failed"], r["kept"]) for r in rows] == [(0, True, False)] * 3
