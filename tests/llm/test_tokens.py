"""Token files and packing: exact round trips."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from kinsight.llm import packing, token_counts


def test_plan_is_best_fit_and_complete():
    rng = np.random.default_rng(8)
    lengths = rng.integers(1, 101, 5000)
    counts = [(int(n), int(c)) for n, c in zip(*np.unique(lengths, return_counts=True))]
    fill = {}
    placed = {}
    for length, rank, n, first, offset in packing.plan_slots(counts, 100):
        placed.setdefault(length, []).extend(range(rank, rank + n))
        for s in range(first, first + n):
            assert fill.get(s, 0) == offset
            fill[s] = offset + length
    assert max(fill.values()) <= 100
    assert all(sorted(placed[n]) == list(range(c)) for n, c in counts)
    assert len(fill) <= 1.01 * lengths.sum() / 100 + 1


def test_documents_across_blocks(spark, tmp_path):
    # Token files made up for this test: empty documents, a long one over many blocks, an open end.
    files = {"a": [5, 6, 9, 9, *[3] * 100, 9, 1, 9], "b": [9, 4, 4], "c": [7] * 20, "d": []}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, dtype="<u2").tobytes())
    got = token_counts.document_lengths(spark, str(tmp_path), 9, "<u2", block_bytes=16)
    rows = sorted((r.file, r.document, r.start, r.n_tokens, r.ended) for r in got.withColumn("file", F.substring_index("path", "/", -1)).collect())
    assert rows == [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 100, True), ("a", 3, 105, 1, True),
                    ("b", 0, 0, 0, True), ("b", 1, 1, 2, False), ("c", 0, 0, 20, False)]
