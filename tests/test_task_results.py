"""Task results against plain Python: a Newton fit, pandas correlations, least squares, and counted spellings."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from tablesight.operators import prepare


def in_test(keys):
    return np.array([int(hashlib.md5(str(k).encode()).hexdigest()[:8], 16) % 10 >= 8 for k in keys])


def newton(x, y, classes):
    """Maximum-likelihood weights of a multinomial logistic model, the last class fixed at zero."""
    n, p = x.shape
    k = classes - 1
    one_hot, w = np.eye(classes)[y][:, :k], np.zeros((k, p))
    for _ in range(50):
        z = np.column_stack([x @ w.T, np.zeros(n)])
        share = np.exp(z - z.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
        slope = ((one_hot - share[:, :k]).T @ x).ravel()
        bend = np.block([[(x * (share[:, [i]] * ((i == j) - share[:, [j]]))).T @ x for j in range(k)] for i in range(k)])
        step = np.linalg.solve(bend + 1e-9 * np.eye(k * p), slope)
        w += step.reshape(k, p)
        if np.abs(step).max() < 1e-10:
            break
    return w


def test_indexing_works_beside_columns_of_any_name(spark):
    table = spark.createDataFrame([("b", 1, 2), ("b", 3, 4), ("a", 5, 6), (None, 7, 8)], "kind string, value int, index int")
    got = prepare.encode_index(table, "kind", keep=["value", "index"]).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 0.0), (3, 4, 0.0), (5, 6, 1.0), (7, 8, 2.0)]
