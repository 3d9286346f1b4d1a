"""Predictions from the stored parameters of saved models; nothing is fitted or loaded.

A model's parameters are lists of numbers: tree nodes, or weight vectors by
layer, or cluster centres with their spreads. Its inputs are numbers in the
order of its input schema; a text input counts as the position of the text
among the known ones, an unknown or missing text as the number of known ones.
Whole Arrow batches are scored at once with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The catalog is sent to every task, so it may not hold more models than this.
MOST_MODELS = 5000


class Tree(NamedTuple):
    """Nodes by position; a leaf has no node to its left."""

    input: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, nodes: list[dict]) -> Tree:
        place = {n["node"]: i for i, n in enumerate(nodes)}
        leaf = [n["left"] is None for n in nodes]
        return cls(
            np.array([0 if end else n["input"] for n, end in zip(nodes, leaf)]),
            np.array([0.0 if end else n["threshold"] for n, end in zip(nodes, leaf)]),
            np.array([-1 if end else place[n["left"]] for n, end in zip(nodes, leaf)]),
            np.array([-1 if end else place[n["right"]] for n, end in zip(nodes, leaf)]),
            np.array([n["value"] if end else 0.0 for n, end in zip(nodes, leaf)]),
        )

    def reach(self, x: np.ndarray) -> np.ndarray:
        """Value of the leaf that each row of ``x`` ends in."""
        rows, at = np.arange(len(x)), np.zeros(len(x), np.int64)
        while (inner := self.left[at] >= 0).any():
            onward = np.where(x[rows, self.input[at]] <= self.threshold[at], self.left[at], self.right[at])
            at = np.where(inner, onward, at)
        return self.value[at]


class SavedModel:
    """A saved model with its parameters as arrays."""

    def __init__(self, entry: dict, parameters: dict):
        self.key, self.dataset_id = entry["model_key"], entry["dataset_id"]
        self.task, self.algorithm, self.target = entry["task_type"].lower(), entry["algorithm"], entry["target"]
        inputs = [e for e in entry["input_schema"] if not e["is_target"]]
        self.inputs = [e["name"] for e in inputs]
        known = {c["input"]: c["values"] for c in parameters["categories"]}
        # Known texts by input position; None for a number.
        self.known = [pa.array(known.get(e["name"], []), pa.string()) if e["is_indexed"] else None for e in inputs]
        self.labels = list(parameters["labels"])
        trees: dict[int, list[dict]] = {}
        for node in parameters["nodes"]:
            trees.setdefault(node["tree"], []).append(node)
        self.trees = [Tree.of(sorted(t, key=lambda n: n["node"])) for _, t in sorted(trees.items())]
        layers: dict[int, list[dict]] = {}
        for vector in parameters["vectors"]:
            layers.setdefault(vector["layer"], []).append(vector)
        self.layers = [
            tuple(np.array([v[part] for v in layer], float) for part in ("weights", "bias", "scales")) for _, layer in sorted(layers.items())
        ]

    def encode(self, column: Callable[[int], pa.Array], rows: int) -> np.ndarray:
        """Input matrix; ``column(i)`` gives input i as numbers or texts. A missing number is NaN."""
        x = np.empty((rows, len(self.inputs)))
        for i, known in enumerate(self.known):
            values = column(i)
            if known is not None:
                values = pc.fill_null(pc.index_in(values, value_set=known), len(known)) if len(known) else np.zeros(rows)
            x[:, i] = np.asarray(values, float)
        return x

    def code(self, i: int, value: float | str | None) -> float:
        """One value of input i as the number that the model sees."""
        known = self.known[i]
        if known is None:
            return value
        place = pc.index_in(pa.scalar(value, pa.string()), value_set=known).as_py() if value is not None and len(known) else None
        return len(known) if place is None else place

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The predicted number, or the number of the class or cluster, for each row."""
        if self.trees:
            leaves = np.stack([t.reach(x) for t in self.trees])
            if self.task != "classification":
                return leaves.sum(0) if self.algorithm == "gbt" else leaves.mean(0)
            if self.algorithm == "gbt":  # boosted trees add up to the evidence for class 1
                return (leaves.sum(0) > 0).astype(float)
            votes = np.stack([(leaves == c).sum(0) for c in range(int(leaves.max(initial=0)) + 1)])
            return votes.argmax(0).astype(float)
        if self.task == "clustering":
            (centres, bias, spread), = self.layers
            score = [b - (((x - c) / s) ** 2).sum(1) / 2 for c, b, s in zip(centres, bias, spread)]
            return np.argmax(score, 0).astype(float)
        for weights, bias, _ in self.layers[:-1]:
            x = (1 + np.tanh((x @ weights.T + bias) / 2)) / 2  # the logistic function
        weights, bias, _ = self.layers[-1]
        out = x @ weights.T + bias
        if self.task != "classification":
            return out[:, 0]
        return (out[:, 0] > 0).astype(float) if out.shape[1] == 1 else out.argmax(1).astype(float)


def load_saved(saved_models: DataFrame, parameters: DataFrame) -> list[SavedModel]:
    """All saved models that have parameters, by key."""
    entries = saved_models.select("model_key", "dataset_id", "task_type", "algorithm", "target", "input_schema")
    rows = entries.join(parameters, "model_key").limit(MOST_MODELS + 1).collect()
    if len(rows) > MOST_MODELS:
        raise ValueError(f"more than {MOST_MODELS} saved models: score them in parts")
    rows = [r.asDict(recursive=True) for r in rows]
    return sorted((SavedModel(r, r) for r in rows), key=lambda m: m.key)


def predict_requests(typed: DataFrame, models: list[SavedModel], keep: bool = False) -> DataFrame:
    """(request_id, model_key, prediction, label) for typed requests (request_id, model_key, numbers, texts).

    ``numbers`` and ``texts`` hold the request's values by input position; the
    one that does not apply is null. ``label`` is the predicted class's value, null
    for other tasks. Requests of a model without parameters have null predictions.
    With ``keep`` the typed values follow.
    """
    shared = typed.sparkSession.sparkContext.broadcast({m.key: m for m in models})

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).dictionary_encode()
            which = keys.indices.to_numpy(zero_copy_only=False)
            prediction, labels = np.full(len(batch), np.nan), np.full(len(batch), None, object)
            for k, key in enumerate(keys.dictionary.to_pylist()):
                model = shared.value.get(key)
                if model is None:
                    continue
                rows = np.flatnonzero(which == k)
                numbers, texts = (batch.column(c).take(pa.array(rows)) for c in (2, 3))
                x = model.encode(lambda i: pc.list_element(numbers if model.known[i] is None else texts, i), len(rows))
                prediction[rows] = model.predict(x)
                if model.labels:
                    labels[rows] = [model.labels[int(p)] if p < len(model.labels) else None for p in prediction[rows]]
            found = [*batch.columns[:2], pa.array(prediction, from_pandas=True), pa.array(labels, pa.string())]
            yield pa.RecordBatch.from_arrays([*found, *(batch.columns[2:] if keep else [])], names=names)

    schema = "request_id long, model_key string, prediction double, label string" + (", numbers array<double>, texts array<string>" if keep else "")
    names = [c.split()[0] for c in schema.split(", ")]
    return typed.select("request_id", "model_key", "numbers", "texts").mapInArrow(scored, schema)


class Trial(NamedTuple):
    """A model to try, and the name of an input that has one ``value`` in all rows, if any."""

    model: SavedModel
    input: str | None = None
    value: float | str | None = None


PART = "dataset_id long, model_key string, input string, rows long, squared double, absolute double, right long, mean double, spread double, least double, most double"


def _parts(ids: np.ndarray, trial: Trial, prediction: np.ndarray, target: np.ndarray) -> Iterator[tuple]:
    """Sums of the errors by dataset, and the targets' mean and squared distances from it."""
    kinds, at = np.unique(ids, return_inverse=True)
    rows = np.bincount(at)
    error = prediction - target
    mean = np.bincount(at, target) / rows
    spread = np.bincount(at, (target - mean[at]) ** 2)
    least, most = np.full(len(kinds), np.inf), np.full(len(kinds), -np.inf)
    np.minimum.at(least, at, target)
    np.maximum.at(most, at, target)
    sums = [rows, np.bincount(at, error**2), np.bincount(at, np.abs(error)), np.bincount(at, error == 0).astype(int), mean, spread, least, most]
    for i, dataset_id in enumerate(kinds.tolist()):
        yield (dataset_id, trial.model.key, trial.input, *(s[i].item() for s in sums))


def try_models(table: DataFrame, trials: list[Trial], own: bool = True) -> DataFrame:
    """Error sums of every trial on the labelled rows of ``table``, in parts to be summed up by ``metrics``.

    With ``own`` a model is tried on its own dataset's rows, else on those of all
    datasets. Models whose inputs or target are not columns of the table are
    left out. A row counts if its target and numeric inputs are neither null nor
    NaN. All trials share one pass over the columns that they need.
    """
    names = set(table.columns)
    trials = [t for t in trials if t.model.target is not None and {*t.model.inputs, t.model.target} <= names]
    if own:
        table = table.where(F.col("dataset_id").isin(sorted({t.model.dataset_id for t in trials})))
    text = {n for t in trials for n, known in zip(t.model.inputs, t.model.known) if known is not None}
    number = {n for t in trials for n, known in zip(t.model.inputs, t.model.known) if known is None}
    number |= {t.model.target for t in trials if t.model.task == "regression"}
    label = {t.model.target for t in trials if t.model.task == "classification"}
    columns = [F.col("dataset_id").cast("long").alias("id")]
    for kind, wanted, cast in (("t", text, "string"), ("n", number, "double"), ("l", label, "string")):
        columns += [F.col(f"`{n}`").cast(cast).alias(f"{kind}:{n}") for n in sorted(wanted)]
    missing = {f.name for f in table.schema.fields if f.dataType.typeName() in ("double", "float")}
    shared = table.sparkSession.sparkContext.broadcast(trials)

    def tried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            parts, inputs = [], {}
            for trial in shared.value:
                m = trial.model
                if m.key not in inputs:  # trials of the same model follow each other
                    mine = np.flatnonzero(ids == m.dataset_id) if own else np.arange(len(ids))
                    rows = batch.take(pa.array(mine))
                    x = m.encode(lambda i: rows[("n:" if m.known[i] is None else "t:") + m.inputs[i]], len(mine))
                    if m.task == "regression":
                        y = np.asarray(rows["n:" + m.target], float)
                        usable = ~np.isnan(y)
                    else:
                        labels = rows["l:" + m.target]
                        usable = labels.is_valid().to_numpy(zero_copy_only=False)
                        if m.target in missing:
                            usable &= np.asarray(pc.not_equal(pc.fill_null(labels, ""), "NaN"))
                        y = np.asarray(pc.fill_null(pc.index_in(labels, value_set=pa.array(m.labels, pa.string())), -1), float)
                    usable &= ~np.isnan(x).any(1)
                    inputs = {m.key: (ids[mine][usable], x[usable], y[usable])}
                own_ids, x, y = inputs[m.key]
                if not len(y):
                    continue
                if trial.input is not None:
                    x = x.copy()
                    for i in (i for i, n in enumerate(m.inputs) if n == trial.input):
                        x[:, i] = m.code(i, trial.value)
                parts += _parts(own_ids, trial, m.predict(x), y)
            yield pa.RecordBatch.from_pylist([dict(zip(NAMES, p)) for p in parts], schema=SCHEMA)

    return table.select(*columns).mapInArrow(tried, PART)


NAMES = [c.split()[0] for c in PART.split(", ")]
SCHEMA = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[t]) for n, t in (c.split() for c in PART.split(", "))])


def metrics(parts: DataFrame) -> DataFrame:
    """Rows, rmse, mae, r2, the share of right classes and the error of guessing the mean, per dataset, model and input.

    ``parts`` is read twice, so it should be a stored table. r2 is null if the
    target is constant.
    """
    keys = ["dataset_id", "model_key", "input"]
    means = parts.groupBy(*keys).agg((F.sum(F.col("rows") * F.col("mean")) / F.sum("rows")).alias("centre"))
    means = means.select(*(F.col(k).alias(f"_{k}") for k in keys), "centre")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    total = parts.join(means, same).withColumn("spread", F.col("spread") + F.col("rows") * (F.col("mean") - F.col("centre")) ** 2)
    rows, spread = F.sum("rows"), F.sum("spread")
    return total.groupBy(*keys).agg(
        rows.alias("rows"),
        F.sqrt(F.sum("squared") / rows).alias("rmse"),
        (F.sum("absolute") / rows).alias("mae"),
        F.when(F.max("most") > F.min("least"), 1 - F.try_divide(F.sum("squared"), spread)).alias("r2"),
        (F.sum("right") / rows).alias("accuracy"),
        F.sqrt(spread / rows).alias("mean_error"),
    )
