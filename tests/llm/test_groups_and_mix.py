"""SimHash groups, source mixing, nearest vectors."""

import re

import numpy as np
import pytest
import xxhash

from kinsight.llm import mixing, nearest, simhash


def test_links_join_all_pairs_within_each_distance(spark):
    rng = np.random.default_rng(2)
    prints = [int(x) for x in rng.integers(-2**62, 2**62, 25)]
    for p in prints[:20]:
        for n in (1, 2, 3, 4):
            prints.append(p ^ sum(1 << int(b) for b in rng.choice(62, n, replace=False)))
    prints = sorted(set(prints))
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for limit in (1, 2, 3):
        def groups(pairs):
            root = {p: p for p in prints}

            def find(x):
                while root[x] != x:
                    x = root[x]
                return x
            for a, b in pairs:
                low, high = sorted((find(a), find(b)))
                root[high] = low
            return {p: find(p) for p in prints}
        near = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if ((a ^ b) & (2**64 - 1)).bit_count() <= limit]
        assert groups(tuple(r) for r in simhash.fingerprint_links(frame, limit).collect()) == groups(near)


def test_targets_stop_at_three_times_a_source(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 90)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sized, (5, 2, 1), 3).collect()}
    assert got["a"] == 30
    level = (1600 - 30 - 270) / 3  # a and NULL are full; b and c share the rest 2 to 1
    assert got[None] == 270 and abs(got["b"] - 2 * level) < 1e-6 and abs(got["c"] - level) < 1e-6


@pytest.mark.parametrize("block", [nearest.INDEX_ROWS, 300])
def test_nearest_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "INDEX_ROWS", block)
    monkeypatch.setattr(nearest, "QUERY_ROWS", block // 10)
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.2, 2, (3000, 1))
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (None, [1.0] * 16), (5003, [None] * 16)]
    frame = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    got = nearest.nearest(frame, frame.where("vec_id % 50 = 0"), 10).collect()
    hits = 0
    for q in range(0, 3000, 50):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores.round(9)))[:10]
        hits += len({r.id for r in own} & set(best.tolist()))
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], scores[[r.id for r in own]])
    assert hits >= 0.9 * 600
    assert nearest.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_queries_skip_far_cells(spark, monkeypatch):
    """Vectors in tight groups: few cells are searched, and what is found stays right."""
    monkeypatch.setattr(nearest, "INDEX_ROWS", 200)
    sent = []
    route = nearest.cells_to_search
    monkeypatch.setattr(nearest, "cells_to_search", lambda *a: sent.append(route(*a)) or sent[-1])
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((16, 24))
    vectors = centres[np.arange(3200) % 16] + 0.01 * rng.standard_normal((3200, 24))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest.nearest(frame, frame.where("vec_id % 20 = 0"), 10).collect()
    hits = 0
    for q in range(0, 3200, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len({r.id for r in got if r.query_id == q} & set(np.argsort(-scores)[:10].tolist()))
    assert len(got) == 1600 and hits >= 0.9 * 1600
    assert sent[0].count() < 0.5 * 160 * 15


def test_one_id_with_several_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.5, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest(frame, frame, 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, 2, 3.0), (1, 2, 2, 2.0), (1, 3, 3, 0.5), (2, 1, 1, 2.0), (2, 2, 3, 1.0), (3, 1, 2, 1.5), (3, 2, 2, 1.0), (3, 3, 1, 0.5)]
