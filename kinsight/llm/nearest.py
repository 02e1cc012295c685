"""Nearest vectors by largest inner product, from a few stable projections.

Vectors are given one more component that makes all their lengths equal, so
the largest inner product is the smallest distance. Gaussian projections onto
a few axes keep distances in a known way: projected squared distance over true
squared distance follows a chi-squared distribution.

The projected space is cut into cells by a kd-tree, and each cell is one or more
blocks of the index with a finer tree inside. A query first searches the cell
nearest to it, then only those cells where a vector better than its k-th best
would, with the chosen probability, have been projected. Inside a block it
verifies leaves with true inner products, the nearest first, until the same test
rules out all that are left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinsight.llm.common import stored

AXES = 8
LEAF = 512
# Probability that a better vector would have been found before a query stops.
SURE = 0.95
INDEX_ROWS = 16_384  # vectors of an index block
QUERY_ROWS = 8_192  # queries that share one copy of a block
MOST_CELLS = 10  # the tree of cells has at most this many levels; fuller cells have more blocks
SAMPLE_ROWS = 16_384  # about as many projected vectors place the cuts between cells; every vector is indexed


def chi_squared_limit(axes: int, sure: float) -> float:
    """The value that a chi-squared variable with an even number ``axes`` of degrees of freedom exceeds with probability 1 - ``sure``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        term, tail = 1.0, 0.0
        for i in range(axes // 2):
            tail += term
            term *= x / 2 / (i + 1)
        low, high = (x, high) if np.exp(-x / 2) * tail > 1 - sure else (low, x)
    return high


def leaves(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree that halves the widest axis."""
    todo, out = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            out.append(rows)
            continue
        axis = np.argmax(np.ptp(points[rows], axis=0))
        order = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
        todo += [order[:len(rows) // 2], order[len(rows) // 2:]]
    return out


def projection(dimensions: int, axes: int) -> np.ndarray:
    """Directions of the axes; the last row belongs to the component that makes lengths equal."""
    return np.random.default_rng(11).standard_normal((dimensions + 1, axes))


def projected(vectors: np.ndarray, radius: float, axes: int) -> np.ndarray:
    lift = np.sqrt(np.maximum(radius ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, lift]) @ projection(vectors.shape[1], axes)


@dataclass
class Cells:
    """A complete kd-tree over the projected space: the cut of each inner node, the box of each cell."""
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fitted(cls, points: np.ndarray, levels: int) -> Cells:
        inner = 2 ** levels - 1
        axis, cut = np.zeros(inner, dtype=np.int64), np.zeros(inner)
        low = np.full((2 * inner + 1, points.shape[1]), -np.inf)
        high, parts = -low, [points]
        for node in range(inner):
            part = parts[node]
            if len(part):
                axis[node] = np.argmax(np.ptp(part, axis=0))
                cut[node] = np.median(part[:, axis[node]])
            right = part[:, axis[node]] > cut[node]
            parts += [part[~right], part[right]]
            for child in (2 * node + 1, 2 * node + 2):
                low[child], high[child] = low[node], high[node]
            high[2 * node + 1, axis[node]] = low[2 * node + 2, axis[node]] = cut[node]
        return cls(axis, cut, low[inner:], high[inner:])

    def of(self, points: np.ndarray) -> np.ndarray:
        """Number of the cell that holds each point."""
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(len(self.low).bit_length() - 1):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - len(self.axis)

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each point to each cell."""
        return sum(np.maximum(np.maximum(lo - at[:, None], at[:, None] - hi), 0) ** 2 for lo, hi, at in zip(self.low.T, self.high.T, points.T))


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise inner products; equal rows give equal scores."""
    return (a * b).sum(axis=1)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, radius: float,
                 known: np.ndarray, axes: int = AXES, sure: float = SURE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, candidate id and score of the ``k`` best found in a block, ties to the smaller id.

    ``radius`` is the length of the longest vector of the whole index, ``known``
    each query's k-th best score in other blocks or minus infinity; worse ones aren't returned.
    """
    # Of equal vectors only the k + 1 smallest ids can be among a query's best.
    order = np.lexsort((ids, *vectors.T[::-1]))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)
    heads = np.flatnonzero(fresh)
    nth = np.arange(len(order)) - heads[np.cumsum(fresh) - 1]
    order = order[nth <= k]
    ids, vectors = ids[order], vectors[order]

    points, axes_of = projected(vectors, radius, axes), projection(vectors.shape[1], axes)
    tree = leaves(points, LEAF)
    low = np.array([points[r].min(axis=0) for r in tree])
    high = np.array([points[r].max(axis=0) for r in tree])
    limit = chi_squared_limit(axes, sure)
    # The rows of a leaf lie together from here on.
    order, ends = np.concatenate(tree), np.cumsum([len(r) for r in tree])
    ids, vectors = ids[order], vectors[order]

    out = []
    for row, (own, query, kth) in enumerate(zip(query_ids, queries, known)):
        at = query @ axes_of[:-1]
        gaps = (np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(axis=1)
        length = (query ** 2).sum() + radius ** 2
        best_rows, best = np.empty(0, dtype=np.int64), np.empty(0)
        for leaf in np.argsort(gaps, kind="stable").tolist():
            # length - 2 * kth is the squared distance to the k-th best so far, all vectors having equal lengths.
            if gaps[leaf] > limit * max(length - 2 * kth, 0):
                break
            first = ends[leaf] - len(tree[leaf])
            scores = vectors[first:ends[leaf]] @ query
            good = np.flatnonzero(scores >= kth - 1e-9)
            good = good[ids[first + good] != own]
            if len(good):
                best_rows, best = np.concatenate([best_rows, first + good]), np.concatenate([best, scores[good]])
                if len(best) >= k:
                    kth = max(kth, np.partition(best, len(best) - k)[len(best) - k])
                    near = best >= kth - 1e-9
                    best_rows, best = best_rows[near], best[near]
        scores = exact_scores(vectors[best_rows], query[None, :])
        top = np.lexsort((ids[best_rows], -scores))[:k]
        out.append((np.full(len(top), row), ids[best_rows[top]], scores[top]))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.empty(0, np.int64),) * 3


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id, v (array of doubles) of the rows that can take part."""
    v = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where("id is not null and v is not null")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(finite & F.exists("v", lambda x: x != 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of doubles as rows."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.array(flat.flatten()).reshape(len(flat), -1)


def with_cells(rows: DataFrame, schema: str, chosen) -> DataFrame:
    """``rows`` once for each cell that ``chosen(batch)`` names: it returns row numbers and cells."""
    def dealt(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, 1024):
                part = batch.slice(a, 1024)
                row, cell = chosen(part)
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, pa.array(cell, pa.int64())], [*part.schema.names, "cell"])

    return rows.mapInArrow(dealt, f"{schema}, cell long")


def searched(index: DataFrame, sizes: dict[int, int], asked: DataFrame, k: int, radius: float, axes: int, sure: float) -> DataFrame:
    """query_id, id, score: the best of the cell that each row of ``asked`` (id, v, known, cell) names.

    A full cell is dealt over several blocks, and many queries of one cell over several copies of it.
    """
    cells = max(sizes) + 1
    counts = dict(asked.groupBy("cell").count().collect())  # at most 2 ** MOST_CELLS rows
    blocks = F.element_at(F.lit([-(-sizes.get(c, 0) // INDEX_ROWS) for c in range(cells)]), F.col("cell").cast("int") + 1)
    copies = F.element_at(F.lit([-(-counts.get(c, 0) // QUERY_ROWS) for c in range(cells)]), F.col("cell").cast("int") + 1)
    a = index.where(copies > 0).select("cell", F.pmod(F.xxhash64("id", "v"), blocks).cast("int").alias("block"),
                                       F.explode(F.sequence(F.lit(1), copies)).alias("copy"), "id", "v")
    b = asked.select("cell", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"),
                     (F.pmod(F.xxhash64("id"), copies) + 1).cast("int").alias("copy"), "id", "v", "known")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids, asked_ids = left["id"].to_numpy(), right["id"].to_numpy()
        row, found, score = search_block(ids, matrix(left["v"]), asked_ids, matrix(right["v"]), k, radius, right["known"].to_numpy(), axes, sure)
        return pa.table({"query_id": asked_ids[row], "id": found, "score": score})

    keys = ["cell", "block", "copy"]
    return a.groupBy(*keys).cogroup(b.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score double")


def ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def cells_to_search(asked: DataFrame, cells: Cells, sizes: dict[int, int], radius: float, axes: int, sure: float) -> DataFrame:
    """``asked`` (id, v, known, home) once for each further cell that may hold a better vector than the k-th best known."""
    limit, filled = chi_squared_limit(axes, sure), np.isin(np.arange(len(cells.low)), list(sizes))

    def open_cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        v = matrix(batch.column("v"))
        left = np.maximum((v ** 2).sum(axis=1) + radius ** 2 - 2 * batch.column("known").to_numpy(), 0)
        near = (cells.gaps(v @ projection(v.shape[1], axes)[:-1]) <= limit * left[:, None]) & filled
        near[np.arange(len(v)), batch.column("home").to_numpy()] = False
        return np.nonzero(near)

    return with_cells(asked, "id long, v array<double>, known double, home long", open_cells)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            axes: int = AXES, sure: float = SURE) -> DataFrame:
    """query_id, rank, id, score: the ``k`` best of ``vectors`` for each of ``queries``.

    Every vector is indexed. Vectors that are NULL or zero or have NULL or
    non-finite components take no part; nor do NULL ids. A query does not find
    rows with its own id. Rows equal in id and vector are one candidate; one id
    with several vectors is several candidates, and as a query it stands for the
    least of them. All vectors must have one dimension. Fewer than ``k``
    candidates are all returned.
    """
    rows = stored(usable(vectors, id_col, vector_col).dropDuplicates(["id", "v"]), "vectors")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    n, radius = rows.agg(F.count(F.lit(1)), F.max(length)).first()
    if not n:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", length.alias("score"))

    def points(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in projected(matrix(batch.column("v")), radius, axes).T], [f"p{i}" for i in range(axes)])

    levels = min(MOST_CELLS, max(0, (-(-n // INDEX_ROWS) - 1).bit_length()))
    some = rows.where(F.pmod(F.xxhash64("v", "id"), F.lit(-(-n // SAMPLE_ROWS))) == 0).select("v")
    sample = some.mapInArrow(points, ", ".join(f"p{i} double" for i in range(axes))).toArrow()
    cells = Cells.fitted(np.column_stack([c.to_numpy() for c in sample.columns]), levels)

    index = stored(with_cells(rows, "id long, v array<double>", lambda batch: (
        np.arange(batch.num_rows), cells.of(projected(matrix(batch.column("v")), radius, axes)))), "cells")
    sizes = dict(index.groupBy("cell").count().collect())  # at most 2 ** MOST_CELLS rows
    empty = ~np.isin(np.arange(len(cells.low)), list(sizes))

    def home(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        v = matrix(batch.column("v"))
        gaps = cells.gaps(v @ projection(v.shape[1], axes)[:-1])
        gaps[:, empty] = np.inf
        return np.arange(len(v)), gaps.argmin(axis=1)

    asked = usable(queries, id_col, vector_col).groupBy("id").agg(F.min("v").alias("v")).withColumn("known", F.lit(float("-inf")))
    asked = stored(with_cells(asked, "id long, v array<double>, known double", home), "queries")
    first = ranked(searched(index, sizes, asked, k, radius, axes, sure), k)
    if len(sizes) == 1:
        return first
    first = stored(first, "nearest-cell")
    worst = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    known = asked.join(worst, "id", "left").select("id", "v", F.coalesce("least", "known").alias("known"), F.col("cell").alias("home"))
    others = cells_to_search(known, cells, sizes, radius, axes, sure).drop("home")
    return ranked(first.drop("rank").unionByName(searched(index, sizes, others, k, radius, axes, sure)), k)
