"""Stretches of text that repeat themselves word for word, found whole whatever their period.

A run is a stretch of words whose smallest period fits into it at least twice
and that cannot be extended. Periods below ``SHORT`` are found by comparing the
text with itself at that distance. For longer ones there is a scale for each
doubling: of the hashes of some consecutive words, those least within a window
are selected, which picks the same places in every repetition, so two equal
ones a period apart mark a possible run, which is then extended both ways.

Where a text is already periodic at a smaller scale its hashes are no marks:
they repeat too often. There a longer period can only straddle the place where
two runs of the same short period meet, so these places are tried instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tablesight.llm.words import mixed, powers, steps

SHORT = 16
LEAST = 12
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())


def lag_runs(seq: np.ndarray, period: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches with ``period``, of ``least`` words and two periods or more."""
    equal = np.zeros(max(len(seq) - period, 0) + 2, np.int8)
    equal[1:-1] = seq[period:] == seq[: len(equal) - 2]
    edges = np.flatnonzero(np.diff(equal))
    starts, ends = edges[::2], edges[1::2] + period
    long = ends - starts >= max(least, 2 * period)
    return starts[long], ends[long]


def sliding(best, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` of every ``width`` neighbours; the width is a power of two."""
    step = 1
    while step < width:
        x = best(x[:-step], x[step:])
        step *= 2
    return x


def minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is least in a window of ``width`` places that holds them, ties included."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    edge = np.zeros(width - 1, np.uint64)
    least = np.concatenate([edge, sliding(np.minimum, values, width), edge])
    return np.flatnonzero((sliding(np.maximum, least, width) == values) & (values != NONE))


class Extender:
    """Extends equal words at two places both ways, for many pairs of places at once, by sums of hashes."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        self.power = powers(self.size + 1)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(hashes * self.power[: self.size], out=self.sums[1:])

    def _furthest(self, most: np.ndarray, equal) -> np.ndarray:
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = equal(middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def runs(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the stretch around words ``at`` and ``at + period`` that has this period."""
        onward, sums, power = at + period, self.sums, self.power[period]
        right = self._furthest(self.size - onward, lambda n: (sums[at + n] - sums[at]) * power == sums[onward + n] - sums[onward])
        left = self._furthest(at, lambda n: (sums[at] - sums[at - n]) * power == sums[onward] - sums[onward - n])
        return at - left, onward + right


class Runs:
    """The runs found so far, by period."""

    def __init__(self) -> None:
        self.by_period: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def add(self, period: int, starts: np.ndarray, ends: np.ndarray) -> None:
        """Add stretches with this period, but for those that have a smaller one: they lie in a run of a divisor."""
        new = np.ones(len(starts), bool)
        for d, (known, until) in self.by_period.items() if len(starts) else ():
            if d < period and period % d == 0 and len(known):
                before = np.searchsorted(known, starts, "right") - 1
                new &= (before < 0) | (until[before] < ends)
        if new.any():
            order = np.argsort(starts[new])
            self.by_period[period] = starts[new][order], ends[new][order]

    def up_to(self, period: int, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(period, starts, ends) of the runs with at most this period and at least this length."""
        for p, (starts, ends) in self.by_period.items():
            if p <= period:
                long = ends - starts >= length
                if long.any():
                    yield p, starts[long], ends[long]


def _marks(values: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances, from ``scale`` up to its double, of equal minimizers."""
    places = minimizers(values, scale // 2)
    order = np.argsort(values[places], kind="stable")
    places, values = places[order], values[places][order]
    found = []
    # Equal marks are over a quarter of the scale apart, so at most seven lie within twice the scale.
    for k in range(1, 9):
        same = values[k:] == values[:-k]
        if not same.any():
            break
        apart = places[k:] - places[:-k]
        near = same & (apart >= scale) & (apart < 2 * scale)
        found.append((places[:-k][near], apart[near]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _meetings(seq: np.ndarray, runs: Runs, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances to try where two runs of the same short period meet."""
    for _, starts, ends in runs.up_to(scale // 4, scale):
        for i in np.flatnonzero(starts[1:] <= ends[:-1]):
            end = ends[i]
            longest = min(end - starts[i], ends[i + 1] - starts[i + 1], 2 * scale - 1)
            periods = np.arange(scale, longest + 1)
            periods = periods[seq[end - periods] == seq[end]]
            yield end - periods, periods


def runs_of(seq: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs, ordered by start, then period; none has more than ``longest`` words."""
    runs = Runs()
    for period in range(1, min(SHORT, longest // 2 + 1)):
        runs.add(period, *lag_runs(seq, period, SHORT // 2))
    scale, size = SHORT, 1
    grams = hashes = mixed(seq.astype(np.uint64))
    extender = Extender(hashes) if 2 * scale <= longest else None
    while 2 * scale <= longest:
        while size < scale // 2:
            grams = mixed(grams[:-size] * np.uint64(0x9E3779B97F4A7C15) + grams[size:])
            size *= 2
        periodic = np.zeros(len(seq) + 1, np.int32)
        for _, starts, ends in runs.up_to(scale // 4, size):
            np.add.at(periodic, starts, 1)
            np.add.at(periodic, ends - size + 1, -1)
        values = np.where(np.cumsum(periodic)[: len(grams)] > 0, NONE, grams)
        tried = [_marks(values, scale), *_meetings(seq, runs, scale)]
        at, period = (np.concatenate(x) for x in zip(*tried))
        if len(at):
            starts, ends = extender.runs(at, period)
            long = ends - starts >= 2 * period
            for q in np.unique(period[long]):
                here = long & (period == q)
                found = np.unique(np.stack([starts[here], ends[here]]), axis=1)
                if not all(np.array_equal(seq[s : e - q], seq[s + q : e]) for s, e in found.T):
                    found = lag_runs(seq, int(q), 1)  # two hashes were equal by chance
                runs.add(int(q), *found)
        scale *= 2
    every = [(s, e, np.full(len(s), p)) for p, s, e in runs.up_to(len(seq), LEAST)]
    starts, ends, periods = (np.concatenate(x) for x in zip(*every)) if every else (np.zeros(0, np.int64),) * 3
    order = np.lexsort((periods, starts))
    return starts[order], ends[order], periods[order]


def collapsed(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text of a slice given by ``steps``, and its text with one period of each run left."""
    split = pc.split_pattern_regex(texts, "[ \\t-\\r]+")
    words = split.flatten()
    filled = pc.not_equal(words, "")
    counts = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    bounds = counts[split.offsets.to_numpy()]
    words = words.filter(filled)
    # One sequence for all texts, with a number of its own before each text, so that no run crosses over.
    first = bounds[:-1] + np.arange(1, len(bounds))
    place = np.arange(len(words)) + np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    seq = np.full(len(words) + len(texts), -1, np.int64)
    seq[first - 1] = -1 - np.arange(len(texts))
    seq[place] = words.dictionary_encode().indices.to_numpy()
    starts, ends, periods = runs_of(seq, int(np.diff(bounds).max(initial=0)))
    again = np.zeros(len(seq) + 1, np.int64)
    np.add.at(again, starts + periods, 1)
    np.add.at(again, ends, -1)
    stays = np.cumsum(again)[place] == 0
    left = np.concatenate([[0], np.cumsum(stays)])[bounds].astype(np.int32)
    text = pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(stays))), " ")
    owner = np.searchsorted(first, starts, "right") - 1
    rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (starts - first[owner], ends - starts, periods)], names=RUN.names)
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(bounds))).astype(np.int32), rows), text


def find_runs(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but ``text``, with its periodic ``runs`` and the text ``collapsed``.

    ``runs`` holds start (number of its first word, from 0), length and period
    in words, by start, then period; a run has at least 12 words. In
    ``collapsed`` the words of each run after its first period are left out and
    the others joined by one space. A null or empty text has no runs and gives
    an empty text; an empty table stays empty. Columns named runs or collapsed
    are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    place = docs.columns.index("text")
    others = [i for i in range(len(docs.columns)) if i != place]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in steps(batch.column(place)):
                columns = [batch.column(i).slice(at, len(part)) for i in others]
                names = [*(batch.schema.names[i] for i in others), "runs", "collapsed"]
                yield pa.RecordBatch.from_arrays([*columns, *collapsed(part)], names=names)
                at += len(part)

    schema = StructType([docs.schema.fields[i] for i in others]).add("runs", ArrayType(RUN)).add("collapsed", StringType())
    return docs.mapInArrow(found, schema)
