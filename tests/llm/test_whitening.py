"""Whitened vectors against a full eigendecomposition in memory."""

import numpy as np
import pytest

from eventlens.llm import matrices
from eventlens.llm.eigenpairs import largest_eigenpairs
from eventlens.llm.whitening import whiten


@pytest.mark.parametrize("size, rank", [(1, 1), (5, 5), (40, 40), (40, 3), (300, 300)])
def test_eigenpairs_equal_a_full_decomposition(size, rank):
    draw = np.random.default_rng(size + rank)
    rows = draw.standard_normal((2 * size, rank)) @ draw.standard_normal((rank, size))
    whole = rows.T @ rows / len(rows)
    values, directions = largest_eigenpairs(lambda columns: whole @ columns, size, 8)
    wanted = np.linalg.eigvalsh(whole)[::-1][:8]
    assert np.allclose(values, wanted, rtol=0, atol=1e-12 * wanted[0])
    assert np.linalg.norm(whole @ directions - directions * values, axis=0).max() < 1e-12 * wanted[0]
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)


def test_equal_eigenvalues():
    values, directions = largest_eigenpairs(lambda columns: 3 * columns, 20, 8)
    assert np.allclose(values, 3) and np.allclose(directions.T @ directions, np.eye(8))


def test_whitening(spark):
    draw = np.random.default_rng(4)
    x = np.floor(draw.standard_normal((500, 12)) * np.linspace(20, 400, 12)).astype(int) + 100_000
    rows = [(i, [int(v) for v in row]) for i, row in enumerate(x)]
    x = np.vstack([x, x[:1]])
    rows += [(0, rows[0][1]), (900, None), (901, []), (902, [1, None, *[0] * 10]), (903, [2**40] * 12), (904, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    found = whiten(table).collect()
    assert len(found) == 501 * 8  # the vector of another length is alone, so it has no component

    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    wanted = (x - x.mean(axis=0)) @ directions / np.sqrt(values)
    sign = {r["component"]: np.sign(r["whitened"] * wanted[7, r["component"] - 1]) for r in found if r["vec_id"] == 7}
    for r in found:
        i, c = r["vec_id"], r["component"]
        assert r["n"] == n and r["deviation"] == sum(int(v) ** 2 for v in n * x[i] - sums)
        assert abs(r["whitened"] - sign[c] * wanted[i, c - 1]) < 1e-9
        assert abs(r["explained"] - values[c - 1] / values.sum()) < 1e-12 and r["identity_error"] < 1e-12


def test_flat_and_empty_tables(spark, monkeypatch):
    ddl = "vec_id long, vector array<long>"
    assert whiten(spark.createDataFrame([], ddl)).count() == 0
    assert whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], ddl)).count() == 0
    monkeypatch.setattr(matrices, "DIRECT_SUMS", 2)  # sums are added up on the cluster first
    line = whiten(spark.createDataFrame([(i, [i, 2 * i, -i]) for i in range(10)], ddl).repartition(4)).collect()
    assert sorted(r["component"] for r in line) == [1] * 10 and abs(line[0]["explained"] - 1) < 1e-12
