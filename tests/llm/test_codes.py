"""Vector codes against a plain version in Python integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from retention.llm import codes


def plain_codes(vectors: list[list[float]], parts: int, entries: int, rounds: int):
    x = [[math.floor(1024 * v) for v in row] for row in vectors]
    size = len(x[0]) // parts
    cut = [[row[i * size:(i + 1) * size] for row in x] for i in range(parts)]
    books = [p[:entries] for p in cut]
    far = lambda a, b: sum((u - v) ** 2 for u, v in zip(a, b))
    nearest = lambda i: [min(range(len(books[i])), key=lambda k: (far(p, books[i][k]), k)) for p in cut[i]]
    for _ in range(rounds):
        for i, own in enumerate([nearest(i) for i in range(parts)]):
            groups = {k: [p for p, o in zip(cut[i], own) if o == k] for k in set(own)}
            books[i] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(books[i])]
    own = [nearest(i) for i in range(parts)]
    return [(list(c), sum(far(cut[i][r], books[i][k]) for i, k in enumerate(c))) for r, c in enumerate(zip(*own))], books


@pytest.mark.parametrize("size, widest", [(8, 1.0), (64, 1.0), (8, 2.0 ** 18)])
def test_codes_equal_the_plain_version(spark, monkeypatch, size, widest):
    monkeypatch.setattr(codes, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((9, size))
    data = (centres[rng.integers(0, 9, 400)] + .05 * rng.standard_normal((400, size))) * widest
    data[50:80] = data[3]
    odd = [(900, None, "x"), (901, [float("nan")] * size, "x"), (902, [None] * size, "x"), (903, [1.0], "x"), (904, [float("-inf")] * size, "x")]
    rows = [(i, v.tolist(), f"r{i}") for i, v in enumerate(data)]
    table = spark.createDataFrame([*rows[::-1], *odd], "id long, vector array<double>, code string").withColumnRenamed("code", "rows").repartition(3)
    found, books = codes.compress(table, entries=16)
    want, plain = plain_codes(data.tolist(), 4, 16, 4)
    assert books.tolist() == plain
    assert [(r.id, r.rows, r.code, r.error) for r in found.orderBy("id").collect()] == [(i, f"r{i}", *w) for i, w in enumerate(want)]


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [None])], "id long, vector array<float>")
    found, books = codes.compress(table)
    assert found.count() == 0 and books.size == 0 and found.columns == ["id", "code", "error"]


def test_curve_visits_neighbours():
    side = np.arange(16)
    grid = np.stack(np.meshgrid(side, side), axis=-1).reshape(-1, 2)
    walk = grid[codes.hilbert_order(grid)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
