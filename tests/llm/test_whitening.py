"""Whitened coordinates against a dense eigenvalue decomposition of the same vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from paylens.llm.whitening import leading_eigenvectors, whiten


@pytest.mark.parametrize("dimensions, wanted", [(3, 16), (40, 16), (200, 8)])
def test_eigenvectors_match_a_dense_decomposition(dimensions, wanted):
    rng = np.random.default_rng(dimensions)
    turned = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    matrix = (turned * np.linspace(50, 70, dimensions) ** 2) @ turned.T
    passes = []
    values, vectors = leading_eigenvectors(lambda x: passes.append(1) or matrix @ x, dimensions, wanted)
    expected, dense = np.linalg.eigh(matrix)
    count = min(dimensions, wanted)
    assert np.allclose(values, expected[::-1][:count], rtol=1e-12)
    assert np.allclose(np.abs((vectors * dense[:, ::-1][:, :count]).sum(axis=0)), 1, atol=1e-12)
    assert len(passes) < 150


def test_coordinates_match_a_dense_whitening(spark):
    rng = np.random.default_rng(1)
    values = rng.standard_normal((400, 12)) * np.linspace(1, 30, 12)
    rows = [(i, row.tolist(), "kept") for i, row in enumerate(values)]
    rows += [(1_000 + i, values[i].tolist(), None) for i in range(50)] + [(2_000 + i, values[0].tolist(), None) for i in range(300)]
    odd = [None, [], [1.0], [None] + [0.0] * 11, [math.nan] + [0.0] * 11, [math.inf] + [0.0] * 11]
    rows += [(3_000 + i, vector, None) for i, vector in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, "id long, embedding array<double>, n string").repartition(7), components=5).collect()
    assert sorted(row.id for row in found) == sorted(i for i, *_ in rows if i < 3_000)

    x = np.floor(64 * values).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    eigenvalues, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, ::-1][:, :5] / np.sqrt(eigenvalues[::-1][:5])
    own = {row.id: row for row in found}
    signs = np.sign(np.array(own[0].coordinates) * expected[0])
    for i in range(n):
        assert np.allclose(own[i].coordinates, expected[i] * signs, atol=1e-9)
        assert own[i].deviation == sum(int(v) ** 2 for v in n * x[i] - sums) and own[i].n == n
    assert own[1_003].coordinates == own[3].coordinates
    assert np.allclose(own[0].explained, eigenvalues[::-1][:5] / eigenvalues.sum()) and own[0].identity_error < 1e-9


def test_vectors_without_spread(spark):
    for rows in ([], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        found = whiten(spark.createDataFrame(rows, "id long, embedding array<float>")).collect()
        assert [(row.coordinates, row.deviation, row.n) for row in found] == [([], 0, 1)] * len(rows)
    flat = whiten(spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 4.0])], "id long, embedding array<float>")).collect()
    assert sorted(row.coordinates[0] for row in flat) == pytest.approx([-1, 1]) and len(flat[0].coordinates) == 1
