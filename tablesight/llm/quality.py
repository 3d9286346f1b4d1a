"""Document quality by voting of the nearest labelled documents in a latent-semantic space.

A text's terms are three-character patterns of its writing (letters, capitals,
digits and every punctuation mark by kind) and repeats of recent words, so they
do not depend on language or topic. Term counts are weighted by rarity and
projected onto the leading singular directions of a bounded labelled sample.
Every document is compared with every labelled vector in exact blocked products,
and the labels of its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.llm.words import steps, words_of

# Terms are hashed to this many columns; the last ones count words equal to the one 1, 2, ... words before.
COLUMNS = 2048
REPEATS = 8
# At most so many labelled documents are fitted on and broadcast.
LABELLED = 4000
DIRECTIONS = 48
NEIGHBOURS = 15

# Kind of each byte: lower-case letters and bytes of other scripts alike, capitals, digits, white space, marks by themselves.
KIND = np.arange(256, dtype=np.int64)
KIND[97:123] = KIND[128:] = 97
KIND[65:91] = 65
KIND[48:58] = 48
KIND[[9, 11, 12, 13]] = 32


def term_counts(texts: pa.Array) -> np.ndarray:
    """A row of term counts per text, for a slice of texts given by ``steps``."""
    words = words_of(texts)
    counts = np.zeros((len(texts), COLUMNS), np.float32)
    raw = np.frombuffer(texts.buffers()[2], np.uint8) if len(words.data) else np.zeros(0, np.uint8)
    begin = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(words.data) else [0] * (len(texts) + 1)
    for i in range(len(texts)):
        kinds = KIND[raw[begin[i] : begin[i + 1]]]
        if len(kinds) > 2:
            patterns = ((kinds[:-2] * 131 + kinds[1:-1]) * 131 + kinds[2:]) * 2654435761 >> 12
            counts[i] = np.bincount(patterns % (COLUMNS - REPEATS), minlength=COLUMNS)
        own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        for k in range(1, REPEATS + 1):
            counts[i, -k] = (own[k:] == own[:-k]).sum()
    return counts


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Shares of the text's terms on a root scale, times rarity, scaled to length one."""
    x = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * rarity
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in steps(batch.column(0)):
            rows = [row.astype(np.float32).tobytes() for row in term_counts(part)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1).slice(at, len(part))], names=["terms", "label"])
            at += len(part)


def fitted(counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Rarity of terms, projection and labelled vectors from a row of term counts and a label per text."""
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    x = weighted(counts, rarity)
    values, directions = np.linalg.eigh(x.T @ x)
    directions = directions[:, np.argsort(-values)[:DIRECTIONS]]
    return {
        "rarity": rarity.astype(np.float32),
        "directions": directions.astype(np.float32),
        "vectors": unit(x @ directions).astype(np.float32),
        "labels": labels.astype(np.float32),
    }


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = list(batches)
    if held:
        rows = pa.Table.from_batches(held).sort_by("place")
        counts = np.stack([np.frombuffer(terms.as_py(), np.float32) for terms in rows.column("terms")])
        model = fitted(counts, rows.column("label").to_numpy())
        columns = [list(model), [part.tobytes() for part in model.values()], [part.shape[-1] for part in model.values()]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["name", "part", "width"])


def fit(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> dict[str, np.ndarray]:
    """Fit on the texts of at most ``most`` documents in ``labels`` (doc_id, label 0 or 1), chosen by a hash of doc_id.

    Returns the rarity of terms, the projection, and the labelled vectors with
    their labels: about 1 MB, whatever the input. The term counts of the chosen
    texts, at most 8 KB each, meet in one task, so that the driver holds only
    the result. Without labelled rows every score will be 0.5.
    """
    chosen = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int")).orderBy(F.xxhash64(F.lit(5), "doc_id"), "label").limit(most)
    chosen = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    counted = chosen.mapInArrow(_counted, "terms binary, label int").withColumn("place", F.monotonically_increasing_id())
    parts = counted.repartition(1).mapInArrow(_fitted, "name string, part binary, width long").collect()
    if not parts:
        return {"rarity": np.ones(COLUMNS), "directions": np.zeros((COLUMNS, 1)), "vectors": np.zeros((0, 1)), "labels": np.zeros(0)}
    model = {r["name"]: np.frombuffer(r["part"], np.float32) for r in parts}
    return model | {r["name"]: model[r["name"]].reshape(-1, r["width"]) for r in parts if r["name"] in ("directions", "vectors")}


def vote(model: dict[str, np.ndarray], counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Score of each row of term counts: the similarity-weighted share of label 1 among its nearest labelled vectors."""
    labels = model["labels"]
    if not len(labels):
        return np.full(len(counts), 0.5)
    similar = unit(weighted(counts, model["rarity"]) @ model["directions"]) @ model["vectors"].T
    k = min(neighbours, len(labels))
    nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    near = np.take_along_axis(similar, nearest, 1).astype(np.float64)
    # Distances, not angles, tell neighbours apart once all are close.
    weight = 1 / (1e-3 + np.maximum(0, 1 - near))
    return np.clip((weight * labels[nearest]).sum(1) / weight.sum(1), 0, 1)


def score(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with a column ``score`` (0 to 1, higher: label 1 is likelier), from the whole ``text`` alone.

    A null text counts as empty; an empty text has no terms and gets the labels'
    overall vote. A column named score is replaced; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")
    place = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in steps(batch.column(place)):
                scores = np.concatenate([vote(shared.value, term_counts(part.slice(a, 512))) for a in range(0, len(part), 512)])
                rows = batch.slice(at, len(part))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores)], names=[*batch.schema.names, "score"])
                at += len(part)

    from pyspark.sql.types import DoubleType, StructType

    return docs.mapInArrow(scored, StructType([*docs.schema.fields]).add("score", DoubleType()))
