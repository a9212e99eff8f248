"""Whitening against a floating-point eigensolver and known polynomials."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cardwatch.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, entries int"


def test_exact_polynomial_of_small_matrices(spark):
    matrix = np.array([[2, 0, 0], [0, 3, 4], [0, 4, 9]], dtype=object)
    assert whitening.characteristic_polynomial(spark, matrix) == [1, -14, 35, -22]
    half = np.random.default_rng(1).integers(-(10**9), 10**9, (7, 5)).astype(object)
    matrix = half @ half.T  # rank 5
    found = whitening.characteristic_polynomial(spark, matrix)
    power, expected = np.zeros((7, 7), object), [1]
    for k in range(1, 8):  # Faddeev and LeVerrier's recurrence
        power = matrix @ (power + expected[-1] * np.eye(7, dtype=object))
        expected.append(-int(power.trace()) // k)
    assert found == expected and found[-2:] == [0, 0]


def test_roots_of_a_known_polynomial():
    coefficients = [1]
    for root in (0, 5, 5, 9, 1000, 1001):
        coefficients = [a - root * b for a, b in zip([*coefficients, 0], [0, *coefficients])]
    assert [whitening.roots_above(coefficients, p) for p in (-1, 0, 4, 5, 8, 1000, 1001)] == [6, 5, 5, 3, 3, 1, 0]
    assert whitening.largest_roots(coefficients, 9, 4000) == [(1001, 1), (1000, 1), (9, 1), (5, 2)]
    assert whitening.largest_roots(coefficients, 2, 4000) == [(1001, 1), (1000, 1)]


def test_close_roots_have_precise_vectors():
    """Two eigenvalues that differ by a part in 10**12 still get their own vectors."""
    matrix = np.diag(np.array([10**12 + 1, 10**12, 5], dtype=object))
    first = whitening.null_space(matrix, (10**12 + 1) << 64, 1, np.zeros((3, 0)))
    second = whitening.null_space(matrix, 10**12 << 64, 1, first)
    assert np.allclose(np.abs(np.hstack([first, second])), np.eye(3)[:, :2], atol=1e-14)


@pytest.mark.parametrize("components", [3, 32])
def test_whitened_vectors_match_an_eigensolver(spark, components):
    rng = np.random.default_rng(5)
    values = (rng.standard_normal((300, 8)) @ rng.standard_normal((8, 8)) + 2).astype(np.float32)
    values[:, 7] = 0.5  # no variance
    values[:, 6] = values[:, 0]  # no variance of its own
    values[10:20] = values[0]
    odd = [None, [], [1.0] * 7 + [None], [math.nan] * 8, [math.inf] * 8, [1.0] * 3, [1e30] * 8]
    rows = [(k, v, "clash", 0) for k, v in enumerate(odd)] + [(100 + k, v.tolist(), "clash", 0) for k, v in enumerate(values)]
    table, explained, error = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), components=components)
    found = {r.row.vec_id: r for r in table.collect()}
    whole = np.floor(64 * values.astype(float)) + 1_000_000
    centred = whole - whole.mean(axis=0)
    eigenvalues, axes = np.linalg.eigh(centred.T @ centred / 300)
    order = np.argsort(-eigenvalues)[: min(components, 6)]
    expected = centred @ axes[:, order] / np.sqrt(eigenvalues[order])
    assert sorted(found) == list(range(100, 400)) and error < 1e-9
    assert np.allclose(explained, eigenvalues[order] / eigenvalues.sum())
    result = np.array([found[100 + k].whitened for k in range(300)])
    assert np.allclose(np.abs(result), np.abs(expected), atol=1e-8)
    assert np.allclose(result.T @ result / 300, np.eye(len(order)), atol=1e-9)
    exact = [int(((300 * x - whole.sum(axis=0)) ** 2).sum()) for x in whole]
    assert [int(found[100 + k].deviation) for k in range(300)] == exact


@pytest.mark.parametrize("rows", [[], [(1, None, "", 0)], [(1, [0.5, 0.25], "", 0)], [(k, [0.5, 0.25], "", 0) for k in range(3)]])
def test_tables_without_variance_have_no_components(spark, rows):
    table, explained, error = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
    assert table.count() == 0 and len(explained) == 0 and error == 0
