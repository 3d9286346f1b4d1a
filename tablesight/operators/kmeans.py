"""K-means from several starts at once.

All starts advance together: one pass over the rows assigns each of them to its
nearest centre under every start and adds up the new centres, so ten starts
need no more passes than one. Starts are improved on a bounded sample first,
which leaves few passes over all rows, and starts that have met in the same
centres go on as one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows on which starts are chosen and improved; every later step uses all rows.
SAMPLE_ROWS = 10_000
# Centres that move by less than this share of their size stand still.
STILL = 1e-10


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``x`` to every centre, one feature at a time to save memory."""
    out = np.zeros((len(x), len(centres)))
    for f in range(x.shape[1]):
        out += (x[:, f, None] - centres[None, :, f]) ** 2
    return out


def totals(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per start and cluster: rows, squared distance to the centre, and the sum of every feature."""
    n, k, width = starts.shape
    out = np.zeros((n, k, width + 2))
    away = distances(x, starts.reshape(n * k, width)).reshape(len(x), n, k)
    for s in range(n):
        near = away[:, s].argmin(1)
        out[s, :, 0] = np.bincount(near, minlength=k)
        out[s, :, 1] = np.bincount(near, away[np.arange(len(x)), s, near], k)
        for f in range(width):
            out[s, :, f + 2] = np.bincount(near, x[:, f], k)
    return out


def moved(starts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The centres that ``sums`` give; a cluster without rows keeps its centre."""
    rows = sums[:, :, :1]
    return np.where(rows > 0, sums[:, :, 2:] / np.maximum(rows, 1), starts)


def first_centres(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Up to ``k`` different rows of ``x``, each chosen in proportion to its squared distance from those before it."""
    chosen = x[rng.integers(len(x))][None]
    while len(chosen) < k:
        away = distances(x, chosen).min(1)
        if not away.sum():
            break
        chosen = np.vstack([chosen, x[rng.choice(len(x), p=away / away.sum())]])
    return chosen


def distinct_starts(starts: np.ndarray) -> np.ndarray:
    """``starts`` without those that have the same centres as an earlier one, in whatever order."""
    kept: list[np.ndarray] = []
    for start in starts:
        start = start[np.lexsort(start.T[::-1])]
        if not any(np.allclose(start, other, rtol=STILL, atol=0) for other in kept):
            kept.append(start)
    return np.array(kept)


def pass_over(rows: DataFrame, starts: np.ndarray) -> np.ndarray:
    """``totals`` over all rows: one row per start and cluster reaches the driver."""
    n, k, width = starts.shape
    names = ["cell", "n", "cost", *(f"s{f}" for f in range(width))]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((n, k, width + 2))
        for batch in batches:
            out += totals(np.column_stack([c.to_numpy() for c in batch.columns]), starts)
        columns = [pa.array(np.arange(n * k)), *(pa.array(c) for c in out.reshape(n * k, width + 2).T)]
        yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = ", ".join(["cell long", *(f"{c} double" for c in names[1:])])
    found = rows.mapInArrow(added, schema).groupBy("cell").agg(*[F.sum(c) for c in names[1:]]).collect()
    out = np.zeros((n * k, width + 2))
    for r in found:
        out[r[0]] = r[1:]
    return out.reshape(n, k, width + 2)


def best_centres(rows: DataFrame, k: int, restarts: int = 1, seed: int = 42, passes: int = 100) -> np.ndarray:
    """Centres with the least within-cluster sum of squares among ``restarts`` runs of k-means.

    ``rows`` holds double columns without nulls; persist it if it is costly to
    compute. Rows with fewer than ``k`` different values get one centre for each;
    an empty table is an error.
    """
    sample = rows.orderBy(F.rand(seed)).limit(SAMPLE_ROWS).collect()
    if not sample:
        raise ValueError("no complete rows to cluster")
    x = np.array(sample, dtype=np.float64)
    firsts = [first_centres(x, k, np.random.default_rng(seed + r)) for r in range(restarts)]
    most = max(map(len, firsts))
    starts = np.array([f for f in firsts if len(f) == most])
    for _ in range(passes):
        before, starts = starts, moved(starts, totals(x, starts))
        if np.allclose(before, starts, rtol=STILL, atol=0):
            break
    starts = distinct_starts(starts)
    done: list[tuple[float, np.ndarray]] = []
    for _ in range(passes):
        sums = pass_over(rows, starts)
        after = moved(starts, sums)
        still = np.isclose(starts, after, rtol=STILL, atol=0).all((1, 2))
        done += [(float(cost), centres) for cost, centres in zip(sums[still, :, 1].sum(1), after[still])]
        if still.all():
            break
        starts = distinct_starts(after[~still])
    else:
        done += [(float(cost), centres) for cost, centres in zip(sums[~still, :, 1].sum(1), after[~still])]
    return min(done, key=lambda d: d[0])[1]


def nearest_centre_model(features: Sequence[str], centres: np.ndarray) -> PipelineModel:
    """A pipeline that can be saved and adds ``prediction``, the number of a row's nearest centre (the first of equals)."""

    def column(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    away = ", ".join(
        " + ".join(f"power({column(f)} - ({float(v)!r}D), 2)" for f, v in zip(features, centre)) for centre in centres
    )
    nearest = f"cast(array_position(array({away}), array_min(array({away}))) - 1 as int)"
    return PipelineModel(stages=[SQLTransformer(statement=f"SELECT *, {nearest} AS prediction FROM __THIS__")])
