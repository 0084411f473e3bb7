"""Approximate search against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from lakeforge.llm import projected_search

VECTORS = "vec_id long, v array<double>, cell int, label string"


def best_of(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    scores = sorted((-float(vectors[query] @ v), i) for i, v in vectors.items() if i != query)
    return [(i, -s) for s, i in scores[:k]]


def table(spark, vectors: dict):
    return spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], 1, "x") for i, v in vectors.items()], VECTORS)


def test_chi_square_limit():
    draw = np.random.default_rng(0).standard_normal((200_000, projected_search.DIMENSIONS))
    limit = projected_search.chi_square_limit(0.9)
    assert ((draw ** 2).sum(1) < limit).mean() == pytest.approx(0.9, abs=0.005)


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(projected_search, "CELL_VECTORS", 400)  # several cells, pages and visits
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((40, 24)) * 2
    vectors = {i: centres[i % 40] + draw.standard_normal(24) * draw.uniform(0.3, 1) for i in range(3000)}
    frame = table(spark, vectors)
    got: dict[int, list] = {}
    for r in projected_search.near_inner_products(frame, frame.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 20))
    hits = 0
    for query, rows in got.items():
        assert [r for r, _, _ in rows] == list(range(1, 21)) and len({i for _, i, _ in rows}) == 20
        assert all(i != query and s == pytest.approx(float(vectors[query] @ vectors[i])) for _, i, s in rows)
        hits += len({i for _, i, _ in rows} & {i for i, _ in best_of(vectors, query, 20)})
    assert hits >= 0.9 * 20 * len(got)


def test_copies_and_odd_vectors(spark):
    draw = np.random.default_rng(2)
    common = draw.standard_normal(6)
    vectors = {i: common if i % 3 else draw.standard_normal(6) for i in range(300)}
    odd = {900: None, 901: [None] * 6, 902: [float("nan")] * 6, 903: [0.0] * 6, 904: [float("inf")] * 6, None: [1.0] * 6}
    frame = table(spark, vectors | odd)
    frame = frame.union(frame.where("vec_id = 1"))
    got = projected_search.near_inner_products(frame, frame.where("vec_id % 20 = 0 or vec_id > 800 or vec_id is null"), 20, confidence=1 - 1e-9).collect()
    assert {(r.query_id, r.rank): r.vec_id for r in got} == {(q, k): i for q in range(0, 300, 20) for k, (i, _) in enumerate(best_of(vectors, q, 20), 1)}


def test_few_or_no_vectors(spark):
    frame = table(spark, {20: [1.0, 0.0], 21: [1.0], 22: [0.5, 0.5]})
    got = projected_search.near_inner_products(frame, frame.where("vec_id = 20")).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank)] == [(1, 21, 1.0), (2, 22, 0.5)]
    assert projected_search.near_inner_products(frame.limit(0), frame).count() == 0
    assert projected_search.near_inner_products(frame, frame.limit(0)).count() == 0
