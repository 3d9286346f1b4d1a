"""Quality rules whose cutoffs follow the corpus instead of being fixed.

Every text is measured once: words, symbols, repeated lines and repeated
phrases. The shares of these are summed up in mergeable quantile sketches, one
per language and source; small groups use the merged sketches of their
language, or of everything. A text far outside the middle half of its group is
rejected. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.llm.storage import small_side, stored

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
GROUP = ("lang", "source")

# What is compared between texts, and the least distance from the quartiles that counts as far:
# a group whose texts are all alike would otherwise reject any difference.
RATES = {
    "symbols": (("n_symbols", "n_words"), 0.05),
    "length": (("word_chars", "n_words"), 1.0),
    "repeats": (("n_repeat_words", "n_words"), 0.3),
    "lines": (("n_dup_lines", "n_words"), 0.02),
}
SKETCH_SIZE = 400


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a window of ``window`` words found twice or more in the text, the first time included.

    Windows are told apart by 64-bit hashes. Sorted with their places, equal
    ones are neighbours, so the cost grows as a sort of the text does.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        keyed = F.transform(h, lambda x, i: F.struct(F.xxhash64(x, *(F.get(h, i + k) for k in range(1, window))).alias("key"), i.alias("at")))
        return F.slice(keyed, 1, F.greatest(F.size(h) - (window - 1), F.lit(0)))

    def same(s: Column, i: Column, x: Column) -> Column:
        return F.coalesce(F.get(s, i)["key"] == x["key"], F.lit(False))

    def found_again(s: Column) -> Column:
        return F.transform(F.filter(s, lambda x, i: same(s, i - 1, x) | same(s, i + 1, x)), lambda x: x["at"])

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    places = let(F.sort_array(let(hashes, windows)), found_again)
    return let(F.sort_array(places), covered)


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` (with a column text) and its measures: words, their characters, symbols, repeated lines, words in repeated phrases.

    A null text counts as empty and has all measures 0. Columns named like the
    measures are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.drop(*MEASURES).select(
        "*",
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        let(words(text), lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), repeated_words(w).alias("n_repeat_words"))).alias("_words"),
    ).select("*", *(F.col(f"_words.{m}").cast("long").alias(m) for m in ("n_words", "word_chars", "n_repeat_words"))).drop("_words")


def rate(name: str) -> Column:
    (part, whole), _ = RATES[name]
    return F.try_divide(F.col(part).cast("double"), F.col(whole))


def limits(texts: DataFrame, reach: float = 3.0, least_rows: int = 200) -> DataFrame:
    """Allowed range of every rate per language and source: ``reach`` times the distance between the quartiles beyond them.

    ``texts`` has lang, source and the measures. A group with fewer than
    ``least_rows`` texts takes the range of its language, and a language with
    fewer that of all texts. Null is a language and a source of its own.
    Sketches of more than some hundred texts are approximate (rank error about
    1 %) and sampled anew in each run, so limits may differ a little between runs.
    Returns (lang, source, <rate>_low, <rate>_high); a rate without values has
    null limits, which reject nothing.
    """
    sketches = texts.groupBy(*GROUP).agg(
        F.count("*").alias("rows"), *(F.kll_sketch_agg_double(rate(r), F.lit(SKETCH_SIZE)).alias(r) for r in RATES)
    )
    sketches = stored(sketches, "sketches")
    merged = [F.sum("rows").alias("rows"), *(F.kll_merge_agg_double(r).alias(r) for r in RATES)]
    by_lang = sketches.groupBy(F.col("lang").alias("_lang")).agg(*merged).select("_lang", F.struct("rows", *RATES).alias("wide"))
    overall = sketches.agg(*merged).select(F.struct("rows", *RATES).alias("all"))
    chosen = F.when(F.col("rows") >= least_rows, F.struct("rows", *RATES)).when(F.col("wide.rows") >= least_rows, F.col("wide")).otherwise(F.col("all"))
    groups = (
        sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
        .join(F.broadcast(overall), F.lit(True))
        .select(*GROUP, chosen.alias("of"))
    )
    out = []
    for name, (_, slack) in RATES.items():
        sketch = F.when(F.kll_sketch_get_n_double(F.col("of")[name]) > 0, F.col("of")[name])
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        beyond = F.greatest((high - low) * reach, F.lit(slack))
        out += [(low - beyond).alias(f"{name}_low"), (high + beyond).alias(f"{name}_high")]
    return groups.select(*GROUP, *out)


def judged(texts: DataFrame, allowed: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """``texts`` with ``base_failed`` and ``kept``.

    A text fails the base rules if it has fewer than ``least_words`` words or
    more than ``most_repeated`` % of them in repeated phrases. Of the others
    those stay whose rates all lie within the limits of their language and source.
    """
    allowed = allowed.select(*(F.col(c).alias(f"_{c}") for c in allowed.columns))
    inside = F.lit(True)
    for name in RATES:
        inside &= F.coalesce(rate(name).between(F.col(f"_{name}_low"), F.col(f"_{name}_high")), F.lit(True))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return (
        texts.drop("base_failed", "kept")
        .join(small_side(allowed), same_group, "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & inside)
        .drop(*allowed.columns)
    )


def apply_rules(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but its text, with the measures, ``base_failed`` and ``kept`` (the verdict) for every row.

    ``docs`` has text, lang and source. Texts are read once; what is kept
    between the steps are the measures. Repeated rows are judged alike; an
    empty table stays empty.
    """
    texts = stored(measured(docs).drop("text"), "measures")
    return judged(texts, stored(limits(texts), "limits"))
