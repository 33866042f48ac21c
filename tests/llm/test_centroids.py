"""Clusters against plain Python on small made-up vectors."""

import random
from hashlib import sha256

import numpy as np
import pytest

from eventlens.llm.centroids import Simplex, cluster_vectors, possible, squared_distances

COLUMNS = ("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def plain_clusters(rows: list[tuple[int, list[int]]], count: int, rounds: int) -> list[tuple]:
    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    def assigned() -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids)) for _, v in rows]

    centroids = [v for _, v in sorted(rows, key=lambda r: (digest(f"3:{r[0]}"), r))[:count]]
    for _ in range(rounds):
        near = assigned()
        for i in range(len(centroids)):
            members = [v for (_, at), (_, v) in zip(near, rows) if at == i]
            if members:
                centroids[i] = [sum(column) // len(members) for column in zip(*members)]
    near = assigned()
    inertia = [sum(d for d, at in near if at == i) for i in range(count)]
    return sorted((r[0], i, d, inertia[i], sum(inertia), digest(",".join(map(str, centroids[i])))) for (d, i), r in zip(near, rows))


@pytest.mark.parametrize("spread, size, count, rounds", [(2, 3, 4, 3), (500, 20, 8, 10), (30, 40, 8, 10), (1, 6, 8, 2)])
def test_clusters_equal_plain_ones(spark, spread, size, count, rounds):
    draw = random.Random(spread)
    rows = [(i, [draw.randint(-spread, spread) + 3 * spread * (i % 3) for _ in range(size)]) for i in range(300)]
    rows += rows[:20]
    odd = [(900, None), (901, []), (902, [None] * size), (903, [2**50] * size)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").repartition(4)
    found = cluster_vectors(table, count, rounds)
    assert tuple(found.columns) == COLUMNS
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, count, rounds)


def test_few_vectors(spark):
    ddl = "vec_id long, vector array<long>"
    assert cluster_vectors(spark.createDataFrame([], ddl)).columns == list(COLUMNS)
    assert cluster_vectors(spark.createDataFrame([], ddl)).count() == 0
    for rows in ([(1, [4, 4])], [(1, [4, 4]), (1, [4, 4]), (2, [4, 4])]):
        assert sorted(map(tuple, cluster_vectors(spark.createDataFrame(rows, ddl)).collect())) == plain_clusters(rows, len(rows), 1)


def test_bounds_rule_out_centres_and_never_the_nearest():
    draw = np.random.default_rng(5)
    centres = draw.integers(-900, 900, (8, 20))
    x = centres[draw.integers(0, 8, 2000)] + draw.integers(-200, 200, (2000, 20))
    simplex = Simplex(x[:40])
    left = possible(*(simplex.apexes(squared_distances(points, simplex.pivots)) for points in (x, centres)))
    nearest = squared_distances(x, centres).argmin(axis=1)
    assert left[np.arange(len(x)), nearest].all() and left.mean() < 0.5
