"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Texts with the same set of shingles count as one. Every distinct set gets a
signature of minimum hashes and is posted under its (coordinate, value) pairs.
A pair of texts that agrees in at least ``MATCHES`` coordinates must meet under
one of the first ``COORDINATES - MATCHES + 1`` pairs of both, in order of how
few texts hold them (the prefix); pairs held by one text are skipped. So values from
a passage that thousands of texts share are rarely posted at all.

Groups of copies are joined without listing all their pairs: first each text is
compared with the smallest and the largest text it meets most often, and only
texts that are still in different components are compared with all others they
meet, in blocks of bounded size. Texts are fetched only for pairs that agree in
enough coordinates, and links are decided on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.llm.components import connected_components
from tablesight.llm.storage import small_side, stored
from tablesight.llm.words import shingles_of, steps, words_of

COORDINATES = 40
# A pair with a similarity of 0.8 agrees in fewer coordinates about once in 5,000 cases, a closer one hardly ever.
MATCHES = 22
# Texts of a posting list compared with each other by one task.
BLOCK = 512


def _factors() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    return rng.integers(1, 1 << 63, COORDINATES, np.uint64) * 2 + 1, rng.integers(1, 1 << 63, COORDINATES, np.uint64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, a hash of the text, n_shingles, a 128-bit fingerprint of the shingle set (low, high), and its signature (empty for no words)."""
    factors, shifts = _factors()

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in steps(batch.column(2)):
                sets = shingles_of(words_of(part), words)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                minima = np.zeros((len(full), COORDINATES), np.int32)
                sums = np.zeros((2, len(sets)), np.uint64)
                if len(full):
                    every = np.concatenate(sets)
                    begins = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    for k in range(COORDINATES):
                        values = ((every * factors[k] + shifts[k]) >> np.uint64(32)).astype(np.uint32)
                        minima[:, k] = np.minimum.reduceat(values, begins).view(np.int32)
                    sums[0, full] = np.add.reduceat(every, begins)
                    sums[1, full] = np.add.reduceat(every * (every >> np.uint64(7)), begins)
                bounds = np.concatenate([[0], np.cumsum((sizes > 0) * COORDINATES)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(part)),
                        batch.column(1).slice(at, len(part)),
                        pa.array(sizes, pa.int64()),
                        pa.array(sums[0].view(np.int64)),
                        pa.array(sums[1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(minima.reshape(-1))),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "low", "high", "signature"],
                )
                at += len(part)

    schema = "doc_id long, text_key long, n_shingles long, low long, high long, signature array<int>"
    return bodies(docs).mapInArrow(signed, schema)


def bodies(docs: DataFrame) -> DataFrame:
    """doc_id, a hash of the text, and the text."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def shared_coordinates(texts: DataFrame) -> DataFrame:
    """node and the coordinate-value pairs it shares with other texts, rarest first, if they are enough for a match.

    ``prefix`` holds the pairs to post the text under, ``held`` a short hash of every pair, enough to tell candidates.
    """
    pairs = texts.select("node", F.posexplode("signature").alias("coordinate", "minimum")).select(
        "node", (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("minimum")).alias("value")
    )
    shared = pairs.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    held = pairs.join(shared, "value").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("texts", "value"))).alias("held"))
    prefix = F.slice("held.value", F.lit(1), F.size("held") - (MATCHES - 1))
    return held.where(F.size("held") >= MATCHES).select(
        "node", prefix.alias("prefix"), F.transform("held.value", lambda v: F.hash(v)).alias("held")
    )


def postings(held: DataFrame) -> DataFrame:
    """(value, node): each text under the pairs in its prefix; those that no other text holds come first there and post nothing."""
    return held.select("node", F.explode("prefix").alias("value"))


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for part in steps(texts):
        yield from shingles_of(words_of(part), words)


def _confirmed(pairs: DataFrame, full: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for left, right in zip(_sets(batch.column(2), words), _sets(batch.column(3), words)):
                both = len(np.intersect1d(left, right, assume_unique=True))
                near.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    left = full.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = full.select(F.col("node").alias("b"), F.col("text").alias("right"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right").mapInArrow(similar, "a long, b long")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with equal (value, i, j), the first three columns, of batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in range(3)])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:]):
            if a == b:
                continue
            key = tuple(keys[:, a])
            if held and key != last:
                yield held[0] if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield held[0] if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _overlaps(values: np.ndarray, sizes: np.ndarray, components: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For sets laid end to end: row, its number of elements in common with every row, and the place in it of the first of them.

    Most texts of a group of copies are in one component already: rows of the
    most common component are left out, as every other row is compared with them.
    """
    names, owner = np.unique(components, return_inverse=True)
    if len(names) == 1:
        return
    distinct, codes = np.unique(values, return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    none = len(codes)
    places = np.full(len(distinct), none)
    for i in np.flatnonzero(owner != np.bincount(owner).argmax()):
        own = codes[begins[i] : begins[i] + sizes[i]]
        places[own] = np.arange(len(own))
        met = places[codes]
        places[own] = none
        yield i, np.add.reduceat((met < none).astype(np.int32), begins), np.minimum.reduceat(met, begins)


def _meetings_apart(lists: DataFrame, labels: DataFrame, held: DataFrame) -> DataFrame:
    """(value, i, j, node, component): texts that agree in enough coordinates with one of another component.

    Lists are cut into blocks i, j, and every two blocks are compared by one
    task. A pair counts only in the list of its rarest common value.
    """
    member = lists.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_lists = (
        member.groupBy("value")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        .where("low <> high")
        .select("value", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    dealt = (
        member.join(open_lists, "value")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "component")
        .join(held.select("node", "held"), "node")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            own, components = rows.column("own").to_numpy(), rows.column("component").to_numpy()
            one_block = rows.column(1)[0] == rows.column(2)[0]
            values, sizes = rows.column("held").flatten().to_numpy(), rows.column("held").value_lengths().to_numpy()
            begins, value = np.cumsum(sizes) - sizes, rows.column("mark")[0].as_py()
            found = np.zeros(len(own), bool)
            for i, both, first in _overlaps(values, sizes, components):
                here = np.flatnonzero(values[begins[i] : begins[i] + sizes[i]] == value)[0]
                near = (both >= MATCHES) & (first == here) & (components != components[i]) & (one_block | (own != own[i]))
                found |= near
                found[i] |= near.any()
            if found.any():
                yield rows.select(["value", "i", "j", "node", "component"]).filter(pa.array(found))

    return _by_block(dealt.select("value", "i", "j", F.hash("value").alias("mark"), "own", "node", "component", "held")).mapInArrow(
        compared, "value long, i int, j int, node long, component long"
    )


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("value", "i", "j").sortWithinPartitions("value", "i", "j")


def _links_apart(meetings: DataFrame, full: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) among texts that meet, as many as join their components: components count as one once they are linked."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            nodes, components = rows.column("node").to_numpy(), rows.column("component").to_numpy().copy()
            sets = list(_sets(rows.column("text"), words))
            sizes = np.array([len(s) for s in sets])
            links = []
            for i, both, _ in _overlaps(np.concatenate(sets), sizes, components):
                near = np.flatnonzero((100 * both >= percent * (sizes[i] + sizes - both)) & (components != components[i]))
                joined, at = np.unique(components[near], return_index=True)
                links += [(nodes[i], nodes[near[k]]) for k in at]
                components[np.isin(components, joined)] = components[i]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(end, pa.int64()) for end in zip(*links)], names=["a", "b"])

    texts = _by_block(meetings.join(full, "node").select("value", "i", "j", "node", "component", "text"))
    return texts.mapInArrow(compared, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` / 100.

    Takes doc_id and text; other columns are ignored. Returns one row per row of
    ``docs``: doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links, itself included) and kept (whether that is its own). A text with fewer
    words is one shingle; a null text or one without words links with nothing.
    Rows without a doc_id link with nothing and are kept. Rows with the same
    doc_id are linked by their own texts. An empty table gives no rows.
    """
    signed = stored(signatures(docs, words), "signatures")
    key = ["n_shingles", "low", "high"]
    classes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*key)
        .agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.count("*").alias("rows"), F.any_value("signature").alias("signature"))
    )
    texts = stored(classes.select(F.xxhash64("first").alias("node"), "first.*", "rows", *key, "signature"), "texts")
    held = stored(shared_coordinates(texts), "held")
    lists = stored(postings(held), "postings")

    def full(nodes: DataFrame) -> DataFrame:
        """The texts of ``nodes``, each once."""
        wanted = stored(texts.join(nodes.distinct(), "node").select("node", "doc_id", "text_key"), "wanted")
        found = bodies(docs).join(small_side(wanted, 2_000_000), ["doc_id", "text_key"])
        return stored(found.select("node", "text").dropDuplicates(["node"]), "full")

    # Each text against the smallest and the largest text of the lists it is in: those that it meets most often.
    centres = lists.groupBy("value").agg(F.array_distinct(F.array(F.min("node"), F.max("node"))).alias("ends"))
    met = lists.join(centres.select("value", F.explode("ends").alias("b"), (F.col("b") == F.col("ends")[0]).alias("low")), "value")
    met = met.where("node <> b").groupBy("node", "b", "low").agg(F.count("*").alias("n"))
    pairs = met.groupBy(F.col("node").alias("a"), "low").agg(F.max_by("b", F.struct("n", "b")).alias("b")).select("a", "b").distinct()
    left, right = (held.select(F.col("node").alias(end), F.col("held").alias(f"held_{end}")) for end in "ab")
    pairs = pairs.join(left, "a").join(right, "b").where(F.size(F.array_intersect("held_a", "held_b")) >= MATCHES)
    pairs = stored(pairs.select("a", "b"), "pairs")
    links = stored(_confirmed(pairs, full(pairs.select(F.explode(F.array("a", "b")).alias("node"))), words, percent), "confirmed")
    labels = connected_components(links)
    meetings = stored(_meetings_apart(lists, labels, held), "meetings")
    more = stored(_links_apart(meetings, full(meetings.select("node")), words, percent), "confirmed")
    if more.limit(1).count():
        labels = connected_components(links.union(more))

    linked = texts.join(labels, "node").select(*key, "doc_id", F.col("component"))
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    grouped = linked.join(smallest, "component").select(*key, "smallest")
    alone = texts.where("rows > 1").join(labels, "node", "left_anti").select(*key, F.col("doc_id").alias("smallest"))
    return (
        signed.select("doc_id", *key)
        .join(grouped.union(alone), key, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.least("doc_id", "smallest")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
