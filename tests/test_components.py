"""Components of long chains, hubs and odd edges."""

import random

from kinsight.operators.graph import connected_components


def test_long_shuffled_chain_is_one_component(spark):
    names = [f"H{i:05d}" for i in range(2000)]
    random.Random(7).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")
    rows = connected_components(edges).collect()
    assert len(rows) == 2000
    assert {r.component for r in rows} == {"H00000"}


def test_matches_union_find_on_random_graphs(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += [(500, i) for i in range(600, 660)] + [(7, 7), (None, 3), (9, None)] + edges[:20]
    root = {n: n for e in edges for n in e if n is not None}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = {n for a, b in edges if None not in (a, b) and a != b for n in (a, b)}
    assert got == {n: find(n) for n in linked}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
