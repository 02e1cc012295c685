"""Removal of passages that repeat anywhere in the corpus, by super-k-mers.

A window is a fixed number of consecutive words. Its minimiser is the short
word sequence in it with the smallest hash, so equal windows have equal
minimisers, and consecutive windows mostly share theirs. Such a run of windows
travels as one packed string to the minimiser's bucket, where sorting finds
the windows that occur more than once, compared word by word.

Frequent word sequences get large hashes, so they become minimisers only of
windows that hold nothing else. Those windows lie inside repeated passages,
and tasks merge equal strings before sending them. So no bucket receives more
than a few strings from each task, however common a passage is.

Where a short word sequence still occurs very often in absolute numbers, as
almost all do in a huge corpus, its windows are dealt by a second minimiser as
well, under another order of the hashes. A common phrase in many different
texts is so spread over many buckets, and results stay the same.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.llm.common import stored

WINDOW = 35  # words of a window
SEED_WORDS = 4  # words of a minimiser
CELLS = 1 << 16  # cells in which word sequences are counted
FREQUENT = 4  # times the mean cell that makes a sequence frequent
CROWDED = 200_000  # occurrences in a cell from which a second minimiser is used; bounds the strings of a bucket
CHUNK_BYTES = 2 << 20
MERGED_BYTES = 48 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _leftmost_minima(values: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and value of the least of every ``span`` consecutive values."""
    where, width = np.arange(len(values)), 1
    while width < span:  # the leftmost minimum of 2, 4, 8 ... values
        step = min(width, span - width)
        right = values[step:] < values[:-step]
        where = np.where(right, where[step:], where[:-step])
        values = np.where(right, values[step:], values[:-step])
        width += step
    return where, values


class Chunk:
    """The words of some texts in one array, with a hash of the word sequence that starts at each word."""

    def __init__(self, texts: list[bytes]):
        self.text = b" ".join(texts)
        codes = np.frombuffer(self.text, dtype=np.uint8)
        spaces = np.flatnonzero(codes == 32)
        self.starts = np.concatenate([[0], spaces + 1])
        self.ends = np.append(spaces, len(codes))
        self.owner = np.repeat(np.arange(len(texts)), [t.count(b" ") + 1 for t in texts])
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _powers(_BASE, len(codes)), out=sums[1:])
        words = (sums[self.ends] - sums[self.starts]) * _powers(_BACK, len(codes) + 1)[self.starts]
        words ^= words >> np.uint64(29)
        words *= _MIX[0]
        words ^= words >> np.uint64(32)
        n = max(0, len(words) - SEED_WORDS + 1)
        grams = np.zeros(n, dtype=np.uint64)
        for k in range(SEED_WORDS):
            grams += words[k:k + n] * _MIX[k]
        grams ^= grams >> np.uint64(31)
        grams *= _MIX[1]
        self.grams = grams ^ (grams >> np.uint64(30))

    def runs(self, marks: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Minimiser (or a hash of both), first window and number of windows of each run."""
        n = len(self.starts) - window + 1
        if n <= 0:
            return (np.empty(0, dtype=np.int64),) * 3
        frequent, crowded = marks
        cells, span = self.grams % np.uint64(CELLS), window - SEED_WORDS + 1
        where, keys = _leftmost_minima((self.grams >> np.uint64(1)) | (frequent[cells].astype(np.uint64) << np.uint64(63)), span)
        at = np.flatnonzero(self.owner[:n] == self.owner[window - 1:])
        cut = np.ones(len(at), dtype=bool)
        cut[1:] = (np.diff(at) != 1) | (where[at[1:]] != where[at[:-1]])
        busy = crowded[cells[where]]
        if busy.any():
            second, others = _leftmost_minima(self.grams * _MIX[2], span)
            keys = np.where(busy, (keys ^ (others >> np.uint64(29))) * _MIX[3] + others, keys)
            cut[1:] |= busy[at[1:]] & (second[at[1:]] != second[at[:-1]])
        heads = np.flatnonzero(cut)
        return keys[at[heads]].view(np.int64), at[heads], np.diff(np.append(heads, len(at)))


def _chunks(batches, text_at: int):
    """Texts with their words joined by single spaces, some at a time: rows (batch, row number, text)."""
    held, size = [], 0
    for batch in batches:
        for i, text in enumerate(batch.column(text_at)):
            words = (text.as_py() or b"").split()
            if len(words) >= WINDOW:
                held.append((batch, i, b" ".join(words)))
                size += len(held[-1][2])
            if size >= CHUNK_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def marked_cells(texts: DataFrame) -> np.ndarray:
    """Two flags for each cell of word sequences: far above its share of the corpus, and large in absolute numbers."""
    def counted(batches):
        counts = np.zeros(CELLS, dtype=np.int64)
        for held in _chunks(batches, 0):
            counts += np.bincount((Chunk([t for *_, t in held]).grams % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[there])], ["cell", "n"])

    counts = texts.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = stored(counts, "sequence-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent, crowded = F.col("n") > FREQUENT * total / CELLS, F.col("n") > CROWDED
    flags = np.zeros((2, CELLS), dtype=bool)
    for r in counts.where(frequent | crowded).select("cell", frequent.alias("frequent"), crowded.alias("crowded")).collect():  # at most CELLS rows
        flags[:, r.cell] = r.frequent, r.crowded
    return flags


def packed_runs(texts: DataFrame, marks: np.ndarray) -> DataFrame:
    """minimiser, run (its words), n: each task's runs of windows, equal ones merged."""
    def merged(batches):
        seen: dict[tuple[int, bytes], int] = {}
        size = 0

        def out():
            keys, n = list(seen), list(seen.values())
            for a in range(0, len(keys), 20_000):
                part = keys[a:a + 20_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in part], pa.int64()), pa.array([r for _, r in part], pa.binary()), pa.array(n[a:a + 20_000], pa.int64())],
                    ["minimiser", "run", "n"])

        for held in _chunks(batches, 0):
            chunk = Chunk([t for *_, t in held])
            keys, first, windows = chunk.runs(marks, WINDOW)
            for key, a, b in zip(keys.tolist(), chunk.starts[first].tolist(), chunk.ends[first + windows + WINDOW - 2].tolist()):
                run = (key, chunk.text[a:b])
                size += 0 if run in seen else b - a
                seen[run] = seen.get(run, 0) + 1
            if size > MERGED_BYTES:
                yield from out()
                seen, size = {}, 0
        yield from out()

    return texts.mapInArrow(merged, "minimiser long, run binary, n long")


def _repeated(runs: dict[bytes, int]) -> dict[bytes, int]:
    """For the distinct runs of one minimiser: bits of the windows that occur more than once."""
    if len(runs) == 1:
        run, n = next(iter(runs.items()))
        return {run: (1 << (run.count(b" ") + 2 - WINDOW)) - 1} if n > 1 else {}
    windows = []
    for run, n in runs.items():
        ends = [i for i, c in enumerate(run) if c == 32] + [len(run)]
        starts = [0, *(e + 1 for e in ends[:-1])]
        windows += [(run[a:b], run, i, n) for i, (a, b) in enumerate(zip(starts, ends[WINDOW - 1:]))]
    windows.sort(key=lambda w: w[0])
    found: dict[bytes, int] = {}
    for _, same in groupby(windows, key=lambda w: w[0]):
        same = list(same)
        if len(same) > 1 or same[0][3] > 1:
            for _, run, i, _ in same:
                found[run] = found.get(run, 0) | 1 << i
    return found


def repeated_runs(runs: DataFrame) -> DataFrame:
    """minimiser, digest, windows: runs with repeated windows, as bits from the first window on."""
    def counted(batches):
        key, group = None, {}
        for batch in batches:
            out = []
            keys = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            texts, numbers = batch.column(1), batch.column(2).to_numpy()
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if keys[a] != key:
                    out += [(key, xxhash.xxh64_intdigest(r), w) for r, w in _repeated(group).items()] if group else []
                    key, group = int(keys[a]), {}
                for i in range(a, b):
                    run = texts[i].as_py()
                    group[run] = group.get(run, 0) + int(numbers[i])
            yield _as_batch(out)
        if group:
            yield _as_batch([(key, xxhash.xxh64_intdigest(r), w) for r, w in _repeated(group).items()])

    return runs.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(
        counted, "minimiser long, digest long, windows long")


def _as_batch(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = [np.array(c, dtype=np.uint64 if i else np.int64).view(np.int64) for i, c in enumerate(zip(*rows))] or [np.empty(0, np.int64)] * 3
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["minimiser", "digest", "windows"])


def located_runs(texts: DataFrame, marks: np.ndarray) -> DataFrame:
    """key, other_key, minimiser, digest, first: every run with the text and word where it starts."""
    def located(batches):
        for held in _chunks(batches, 2):
            chunk = Chunk([t for *_, t in held])
            keys, first, windows = chunk.runs(marks, WINDOW)
            spans = zip(chunk.starts[first].tolist(), chunk.ends[first + windows + WINDOW - 2].tolist())
            digests = np.fromiter((xxhash.xxh64_intdigest(chunk.text[a:b]) for a, b in spans), dtype=np.uint64, count=len(first))
            owner = chunk.owner[first]
            begins = np.searchsorted(chunk.owner, np.arange(len(held)))
            rows = [np.array([batch.column(c)[i].as_py() for batch, i, _ in held], dtype=np.int64) for c in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0][owner]), pa.array(rows[1][owner]), pa.array(keys), pa.array(digests.view(np.int64)), pa.array(first - begins[owner])],
                ["key", "other_key", "minimiser", "digest", "first"])

    return texts.mapInArrow(located, "key long, other_key long, minimiser long, digest long, first long")


def kept_words(text: bytes | None, spans: list[dict] | None) -> tuple[int, bytes]:
    """Number of words of a text, and those outside repeated windows, joined by spaces."""
    words = (text or b"").split()
    if not spans:
        return len(words), b" ".join(words)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for s in spans:
        at = s["first"] + np.array([i for i in range(64) if s["windows"] >> i & 1])
        np.add.at(edges, at, 1)
        np.add.at(edges, at + WINDOW, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return len(words), b" ".join([w for w, c in zip(words, covered.tolist()) if not c])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_words, n_removed, kept (text) of every document.

    Each word in a window of WINDOW words that also starts anywhere else goes,
    the first copy too. Windows are judged on the input. NULL and empty texts
    have no words; texts shorter than a window stay whole. Repeated rows are
    copies of each other. An empty table gives no rows.
    """
    text = F.col(text_col)
    # Two hashes of id and text tell rows apart; equal rows have equal windows, so they may share a key.
    rows = docs.select(
        F.xxhash64(F.col(id_col), text).alias("key"), F.xxhash64(text, F.col(id_col), F.lit(1)).alias("other_key"),
        text.cast("binary").alias("text"), F.col(id_col).alias("id"))
    marks = marked_cells(rows.select("text"))
    repeats = stored(repeated_runs(packed_runs(rows.select("text"), marks)), "repeated-runs")
    spans = located_runs(rows.select("key", "other_key", "text"), marks).join(repeats, ["minimiser", "digest"]).groupBy(
        "key", "other_key").agg(F.collect_set(F.struct("first", "windows")).alias("spans"))
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            found = [kept_words(t.as_py(), s.as_py()) for t, s in zip(batch.column(1), batch.column(2))]
            kept = [k for _, k in found]
            n = [n for n, _ in found]
            removed = [a - (k.count(b" ") + 1 if k else 0) for a, k in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept"])

    joined = rows.join(spans.hint("shuffle_hash"), ["key", "other_key"], "left").select("id", "text", "spans")
    return joined.mapInArrow(cut, f"id {id_type}, n_words long, n_removed long, kept string")
