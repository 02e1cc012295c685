"""Best-fit packing of documents into token sequences of a fixed size.

The plan is made on counts: best-fit decreasing over the number of pieces of
each length places whole runs of equal pieces at once. Its size depends on the
sequence size alone, not on the number of documents. Pieces then take their
slots by their rank among the pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinsight.llm.common import stored
from kinsight.llm.tokens import TextEncoder

SLICE_ROWS = 256


def token_pieces(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
                 size: int = 2048, end_id: int = 0) -> DataFrame:
    """id, piece, start, length, ids (little-endian unsigned 32-bit) of every document's pieces.

    A document is its token ids and then ``end_id``. Only one longer than
    ``size`` is cut, so that all its pieces but the first are full.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encoded(batches):
        encoder = TextEncoder(tokenizer_dir)
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                row, piece, start, length, ids = [], [], [], [], []
                for i, found in enumerate(encoder.encode(batch.column(1).to_pylist())):
                    found = np.append(found, np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(found) % size or size, len(found), size), len(found)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        row.append(i)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        ids.append(found[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())], ["id", "piece", "start", "length", "ids"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"id {id_type}, piece int, start long, length long, ids binary")


def plan_slots(counts: Iterable[tuple[int, int]], size: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over (length, count).

    Returns runs (length, first rank, pieces, first sequence, offset): piece
    ``first rank + i`` of that length goes to sequence ``first sequence + i``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, sequences)
    sizes: list[int] = []
    made, runs = 0, []
    for length, count in sorted(counts, reverse=True):
        rank = 0
        while rank < count:
            at = bisect_left(sizes, length)
            free = sizes[at] if at < len(sizes) else size
            each = free // length
            want = max(1, (count - rank) // each)  # sequences that take as many as fit
            each = min(each, count - rank)
            if at < len(sizes):
                first, there = room[free].pop()
                if not room[free]:
                    del room[free], sizes[at]
                if there > want:
                    _free(room, sizes, free, first + want, there - want)
                take = min(there, want)
            else:
                first, take = made, want
                made += want
            for k in range(each):
                runs.append((length, rank, take, first, size - free + k * length))
                rank += take
            if free > each * length:
                _free(room, sizes, free - each * length, first, take)
    return runs


def _free(room: dict, sizes: list[int], free: int, first: int, sequences: int) -> None:
    if free not in room:
        room[free] = []
        insort(sizes, free)
    room[free].append((first, sequences))


def packed(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset.

    ``pieces`` is a stored table with id, piece and length (1 to ``size``);
    its other columns stay. Repeated rows and NULL ids get slots of their own.
    An empty table gives no rows.
    """
    # Ranks are counted within each file and length, then shifted by the files before: no length is too common for a task.
    placed = pieces.withColumn("_file", F.col("_metadata.file_name"))
    order = Window.partitionBy("length", "_file").orderBy(*[c for c in pieces.columns if c != "length"])
    before = Window.partitionBy("length").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    by_file = placed.groupBy("length", "_file").agg(F.count(F.lit(1)).alias("_n"))
    shifts = by_file.withColumn("_shift", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    ranked = placed.withColumn("_rank", F.row_number().over(order) - 1).join(shifts, ["length", "_file"]).withColumn(
        "_rank", F.col("_rank") + F.col("_shift")).select(*pieces.columns, F.col("_rank").cast("long"))

    counts = [(r.length, r.n) for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()]
    slots = np.array(sorted(plan_slots(counts, size)), dtype=np.int64).reshape(-1, 5)
    length_at, rank_at = pieces.columns.index("length"), len(pieces.columns)
    names = [*pieces.columns, "sequence_id", "offset"]
    keys = (slots[:, 0] << 48) + slots[:, 1]

    def slotted(batches):
        for batch in batches:
            rank = batch.column(rank_at).to_numpy()
            run = slots[np.searchsorted(keys, (batch.column(length_at).to_numpy() << 48) + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:rank_at], pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])],
                names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(slotted, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
                     size: int = 2048, end_id: int = 0) -> DataFrame:
    """id, piece, start, length, ids, sequence_id, offset of every document's pieces.

    NULL and empty texts are a piece with ``end_id`` alone.
    """
    return packed(stored(token_pieces(docs, tokenizer_dir, id_col, text_col, size, end_id), "pieces"), size)


def sequences(pieces: DataFrame) -> DataFrame:
    """sequence_id, ids: the packed sequences themselves, from the rows of ``packed_documents``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p.ids)), "")).alias("ids"))


def packed_digests(docs: DataFrame, tokenizer_dir: str, size: int = 2048) -> DataFrame:
    """As ``packed_documents``, with a checksum of each piece's ids instead of the ids."""
    pieces = token_pieces(docs, tokenizer_dir, size=size)
    return packed(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "piece-digests"), size)
