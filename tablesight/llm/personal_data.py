"""Personal data in texts, and the words that give it away.

Email addresses, IP addresses, card and phone numbers are found by pattern. A
word can reveal such an entity as well: if, over the whole corpus, the two are
in the same documents much more often than chance, the word carries most of the
information that identifies the entity. Words that disclose more than a
threshold share of it are generalised, and those that disclose nearly all of it
are removed, wherever they stand. Only built-in DataFrame operations are used.

A rare entity is judged like a common one, by how many words would keep it
company in as many documents by chance. Copies of a document are no evidence of
their own, since every word of theirs comes along.

Patterns are written so that matching takes time in proportion to the text:
possessive repeats, and starts only where an earlier start could not match too.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.llm.storage import small_side, stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What words consist of: letters with their marks, and digits.
LETTERS = r"\p{L}\p{M}\p{N}"
# Words expected to accompany any of the entities by chance, below which those that do count as related to one.
BY_CHANCE = 0.05
# Hashes that tell copies of a document: two that share any of them do not count as separate evidence.
MARKS = 16
# Share of an entity's information above which a word is generalised, and removed.
GENERALISE, REMOVE = 0.6, 0.9


def matches(text: Column, pattern: str | Column) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value), in code points."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("between"), found.alias("found"))
    return F.aggregate(pairs, first, add, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right doubled, the digits' sum divisible by 10."""
    backwards = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(
        backwards,
        lambda d, i: F.when(i % 2 == 0, F.try_to_number(d, F.lit("9")).cast("int")).otherwise(
            F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.coalesce(F.try_to_number(d, F.lit("9")).cast("int"), F.lit(0)) + 1)
        ),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])?(?:\.|$)){4}$"),
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}
# A character without which a text cannot hold a match.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}


def base_spans(text: Column) -> Column:
    """Entities found by pattern, by start and then kind: an array of (start, rank, end, kind, value)."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")

    def of_kind(rank: int, kind: str) -> Column:
        possible = text.rlike(PATTERNS[kind])
        if NEEDS[kind]:
            possible = text.contains(NEEDS[kind]) & possible
        kept = F.filter(matches(text, PATTERNS[kind]), lambda s: CHECKS[kind](s["value"]))
        marks = F.transform(
            kept,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")
            ),
        )
        return F.when(possible, marks).otherwise(none)

    return F.array_sort(F.concat(*(of_kind(rank, kind) for rank, kind in enumerate(KINDS))))


def _replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """``text`` with each of its ``spans``, given in order, replaced by its label."""
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        more = F.struct(s["end"].alias("at"), F.concat(done["parts"], F.array(before, label(s))).alias("parts"))
        # Where spans of two kinds overlap, the later one only extends the masked stretch.
        longer = F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["parts"].alias("parts"))
        return F.when(s["start"] < done["at"], longer).otherwise(more)

    return F.aggregate(spans, first, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def _words(text: Column) -> Column:
    """The words of a text in order, from three characters."""
    return F.filter(F.split(text, f"[^{LETTERS}]+"), lambda w: F.length(w).between(3, 40))


def _with_entities(found: DataFrame) -> DataFrame:
    """A row per document that holds entities: row, entities, the different words outside them, and marks that copies share."""
    outside = _replaced(F.col("text"), F.col("_base"), lambda s: F.lit(" "))
    entity = F.transform("_base", lambda e: F.xxhash64(e["kind"], F.lower(e["value"])))
    rows = found.where(F.size("_base") > 0).select(F.array_distinct(entity).alias("entities"), _words(F.lower(outside)).alias("all"))
    n = F.greatest(F.size("all"), F.lit(1))
    runs = F.arrays_zip(F.col("all").alias("a"), F.slice("all", F.lit(2), n).alias("b"), F.slice("all", F.lit(3), n).alias("c"))
    rows = rows.withColumn("runs", F.transform(F.slice(runs, F.lit(1), F.greatest(n - 2, F.lit(1))), lambda r: F.xxhash64(r["a"], r["b"], r["c"])))
    # The run nearest to a fixed number is as likely to be any of the document's; copies with half their runs in common agree on one.
    fixed = [int.from_bytes(hashlib.sha256(bytes([k])).digest()[:8], "big", signed=True) for k in range(MARKS)]

    def mark(x: int) -> Column:
        return F.coalesce(F.array_min(F.transform("runs", lambda r: r.bitwiseXOR(F.lit(x)))), F.lit(0))

    marks = map(mark, fixed)
    return rows.select(F.monotonically_increasing_id().alias("row"), "entities", F.array_distinct("all").alias("words"), F.array(*marks).alias("marks"))


def disclosing_terms(docs: DataFrame, held: DataFrame) -> DataFrame:
    """(term, action) for words that disclose an entity, from counts over all texts of ``docs``.

    With probabilities over documents, a term's pointwise mutual information with
    an entity is compared with the entity's own information content. ``held`` has
    the documents with entities.
    """
    each = held.select("row", F.explode("entities").alias("entity"), F.size("words").alias("n_words"), "marks")
    # Of documents that share a mark the first stands for all: it has to be the first by every mark of its own.
    first = each.select("entity", "row", "n_words", F.posexplode("marks").alias("k", "mark")).groupBy("entity", "k", "mark")
    first = first.agg(F.min(F.struct("row", "n_words")).alias("first")).groupBy("entity", "first.row", "first.n_words").count()
    apart = stored(first.where(F.col("count") == MARKS).select("entity", "row", "n_words"), "apart")
    entities = each.groupBy("entity").agg(F.count("*").alias("with_entity"))
    # One document alone holds all its words equally, so it says nothing about any of them.
    known = apart.groupBy("entity").agg(F.count("*").alias("n_apart"), F.avg("n_words").alias("n_words")).where("n_apart > 1")
    known = stored(known.join(entities, "entity"), "known")
    recurring = small_side(known.select("entity"), 500_000)
    apart = small_side(stored(apart.join(recurring, "entity").select("entity", "row", F.lit(1).alias("own")), "recurring"), 500_000)
    pairs = held.select("row", "words", F.explode("entities").alias("entity")).join(recurring, "entity").join(apart, ["entity", "row"], "left")
    together = (
        pairs.select("entity", "own", F.explode("words").alias("term"))
        .groupBy("entity", "term")
        .agg(F.count("*").alias("both"), F.count("own").alias("both_apart"))
        .where("both_apart > 1")
    )
    near_any = held.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("near_any"))
    total, n_entities = float(docs.count()), max(known.count(), 1)
    information = F.log2(F.lit(total) / F.col("with_entity"))

    def share(with_term: str) -> Column:
        shared = F.log2(F.col("both") * F.lit(total) / (F.col("with_entity") * F.greatest(with_term, "both")))
        return F.try_divide(shared, information)

    def by_chance(with_term: str) -> Column:
        """Logarithm of how many words as common as the term would be in as many documents of some entity by chance, at most."""
        n, k = F.col("n_apart").cast("double"), F.col("both_apart").cast("double")
        rest = F.when(n > k, (n - k) * F.log(n - k)).otherwise(0.0)
        ways = n * F.log(n) - k * F.log(k) - rest
        return math.log(n_entities) + F.log("n_words") + ways + (k - 1) * F.log((F.greatest(with_term, "both") - 1) / F.lit(max(total - 1, 1.0)))

    def related(with_term: str) -> Column:
        return (share(with_term) >= GENERALISE) & (by_chance(with_term) < math.log(BY_CHANCE))

    # A term is in at least as many documents as hold it with an entity: most common words drop out before counting.
    together = stored(together.join(known, "entity").join(near_any, "term").where(related("near_any")), "together")
    terms = small_side(together.select("term").distinct(), 500_000)
    words = F.explode(F.array_distinct(F.split(F.lower("text"), f"[^{LETTERS}]+"))).alias("term")
    counts = docs.select(words).join(terms, "term").groupBy("term").agg(F.count("*").alias("with_term"))
    judged = together.join(counts, "term").where(related("with_term")).groupBy("term").agg(F.max(share("with_term")).alias("share"))
    return judged.select("term", F.when(F.col("share") >= REMOVE, "remove").otherwise("generalise").alias("action"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (with doc_id and text) with ``spans``: an array of (start, rank, end, kind, action), in order.

    Kinds are email, ip, card, phone (action mask) and term (action generalise
    or remove); positions count code points from 0, ends exclusive. A null text
    has no spans. Rows equal in doc_id and text get the same spans. A column
    named spans is replaced; an empty table stays empty.
    """
    plain = docs.drop("spans")
    keyed = (
        plain.withColumn("_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
        .withColumn("_text_key", F.xxhash64("text"))
        .withColumn("_base", F.coalesce(base_spans(F.col("text")), F.array()))
    )
    terms = stored(disclosing_terms(plain, stored(_with_entities(keyed), "held")), "terms")
    written = F.explode(F.array_distinct(_words(F.col("text")))).alias("word")
    words = keyed.select("_id", "_text_key", written).join(small_side(terms, 500_000), F.lower("word") == F.col("term"))
    words = words.groupBy(F.col("_id").alias("_i"), F.col("_text_key").alias("_t")).agg(F.map_from_entries(F.collect_set(F.struct("word", "action"))).alias("_actions"))
    words = small_side(stored(words, "words"), 200_000)
    base = F.transform("_base", lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"], F.lit("mask").alias("action")))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,action:string>>")
    pattern = F.concat(F.lit(f"(?<![{LETTERS}])(?:"), F.array_join(F.map_keys("_actions"), "|"), F.lit(f")(?![{LETTERS}])"))
    outside = F.filter(
        matches(F.col("text"), pattern), lambda w: ~F.exists("_base", lambda b: (b["start"] < w["end"]) & (b["end"] > w["start"]))
    )
    found = F.transform(
        outside,
        lambda w: F.struct(
            w["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), w["end"].alias("end"), F.lit("term").alias("kind"),
            F.element_at("_actions", w["value"]).alias("action"),
        ),
    )
    return (
        keyed.join(words, (F.col("_id") == F.col("_i")) & (F.col("_text_key") == F.col("_t")), "left")
        .withColumn("spans", F.array_sort(F.concat(base, F.when(F.col("_actions").isNotNull(), found).otherwise(empty))))
        .drop("_id", "_text_key", "_base", "_i", "_t", "_actions")
    )


def sanitised(found: DataFrame) -> DataFrame:
    """The result of ``find_personal_data`` with every span in ``text`` replaced by its kind in brackets, or removed."""

    def label(s: Column) -> Column:
        return F.when(s["action"] == "remove", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))

    masked = _replaced(F.col("text"), F.col("spans"), label)
    return found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))).drop("spans")
