"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes. A byte is
coded after the longest context in which the language has seen it; each longer
context that the language knows costs an escape first, with the probability
that it meets something new (method C). The statistics stay as learnt. The
language whose tree codes a text in the fewest bits is its language.

The trees of all languages lie in one table for each order: a row for every
string of ``order + 1`` bytes that any of them has seen, with the bits that
its last byte costs in each language, escapes included. So most bytes of a
text need one look-up for all languages together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
# About how many bytes of text a language is learnt from; a hash of the id picks them.
BYTES_PER_LANGUAGE = 4_000_000
# What stands before a text.
PAD = b"\n" * ORDER
# Bytes that are scored at once, so that very long texts need no more memory than others.
CHUNK = 1 << 18
UNKNOWN = "und"


def strings_at(data: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes up to each position from ``ORDER`` on, as one number."""
    keys = np.zeros(len(data) - ORDER, dtype=np.uint64)
    for back in range(length - 1, -1, -1):
        keys = (keys << np.uint64(8)) | data[ORDER - back:len(data) - back]
    return keys


class Index:
    """Row numbers of distinct keys, found by hashing whole arrays; -1 for keys that are absent."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint64(64 - max(4, int(len(keys) * 2).bit_length()))
        self.slots = np.full(1 << (64 - int(self.shift)), -1, dtype=np.int32)
        rows, slots = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(rows):  # those that find their slot taken try the next one
            free = self.slots[slots] < 0
            self.slots[slots[free]] = rows[free]
            left = self.slots[slots] != rows
            rows, slots = rows[left], self._next(slots[left])

    def _slot(self, keys):
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def _next(self, slots):
        return (slots + 1) & (len(self.slots) - 1)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slot(keys)
        found = self.slots[slots]
        open_ = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(open_):
            slots[open_] = self._next(slots[open_])
            found[open_] = self.slots[slots[open_]]
            open_ = open_[(found[open_] >= 0) & (self.keys[found[open_]] != keys[open_])]
        return found


@dataclass
class ContextTrees:
    """Frozen statistics of all languages, one entry of each list for each order from 0 up."""
    languages: list[str]
    strings: list[Index]
    bits: list[np.ndarray]  # of the last byte of each string
    contexts: list[Index]
    escapes: list[np.ndarray]  # bits for leaving each context

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for a text."""
        total = np.zeros(len(self.languages))
        data = np.frombuffer(PAD + text, dtype=np.uint8)
        for at in range(0, len(text), CHUNK):
            part = data[at:at + CHUNK + ORDER]
            rest = np.arange(len(part) - ORDER)
            for order in range(ORDER, -1, -1):
                rows = self.strings[order].rows(strings_at(part, order + 1)[rest])
                total += self.bits[order][rows[rows >= 0]].sum(axis=0, dtype=np.float64)
                rest = rest[rows < 0]
                if not len(rest):
                    break
                # New to every language after this context, if they know the context at all.
                contexts = self.contexts[order].rows((strings_at(part, order + 1) >> np.uint64(8))[rest])
                total += self.escapes[order][contexts[contexts >= 0]].sum(axis=0, dtype=np.float64)
            total += 8.0 * len(rest)
        return total


def context_trees(languages: list[str], keys: np.ndarray, language: np.ndarray, counts: np.ndarray) -> ContextTrees:
    """Trees from how often each language has each string of ``ORDER + 1`` bytes."""
    known = ContextTrees(languages, [], [], [], [])
    if not languages:
        return known
    shorter = np.full((1, len(languages)), 8.0)  # any byte, before the first look
    for order in range(ORDER + 1):
        ends = keys & np.uint64((1 << 8 * (order + 1)) - 1)
        strings, row = np.unique(ends, return_inverse=True)
        seen = np.bincount(row * len(languages) + language, counts, len(strings) * len(languages)).reshape(len(strings), -1)
        contexts, first, context = np.unique(strings >> np.uint64(8), return_index=True, return_inverse=True)
        total, kinds = np.add.reduceat(seen, first), np.add.reduceat(seen > 0, first, dtype=np.int64)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
            bits = np.where(seen > 0, np.log2((total + kinds)[context] / seen), np.inf)
        fallback = shorter[known.strings[-1].rows(strings & np.uint64((1 << 8 * order) - 1))] if order else shorter
        known.contexts.append(Index(contexts))
        known.escapes.append(escape.astype(np.float32))
        shorter = np.where(np.isfinite(bits), bits, fallback + escape[context])
        known.strings.append(Index(strings))
        known.bits.append(shorter.astype(np.float32))
    return known


def learnt(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
           bytes_per_language: int = BYTES_PER_LANGUAGE) -> ContextTrees:
    """Trees of every language that ``docs`` name, from a sample of about ``bytes_per_language`` bytes of each.

    Texts are taken whole, in the order of a hash of their id, so the sample
    also has the text with the least hash of every language.
    """
    texts = docs.where(F.col(language_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(language_col).alias("language"), F.lower(text_col).cast("binary").alias("text"),
        F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(1 << 30)).alias("lot"))
    sizes = texts.groupBy("language").agg(F.sum(F.length("text")).alias("bytes"), F.min("lot").alias("first"))
    limit = F.greatest(F.col("first"), (F.lit(float(bytes_per_language)) / F.col("bytes") * (1 << 30)).cast("long"))
    limits = {r.language: r.limit for r in sizes.select("language", limit.alias("limit")).collect()}  # one row for each language
    languages = sorted(limits)
    if not languages:
        return context_trees([], np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0))
    chosen = texts.join(F.broadcast(docs.sparkSession.createDataFrame(
        [(name, i, limits[name]) for i, name in enumerate(languages)], "language string, number int, limit long")), "language").where("lot <= limit")

    def counted(batches):
        for batch in batches:
            for number, text in zip(batch["number"].to_pylist(), batch["text"]):
                keys, n = np.unique(strings_at(np.frombuffer(PAD + text.as_py(), dtype=np.uint8), ORDER + 1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), number, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)],
                                                 ["number", "string", "n"])

    counts = chosen.select("number", "text").mapInArrow(counted, "number int, string long, n long").groupBy("number", "string").agg(
        F.sum("n").alias("n")).toArrow()
    return context_trees(languages, counts["string"].to_numpy().astype(np.uint64), counts["number"].to_numpy(), counts["n"].to_numpy())


def identified(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, language, score of every row.

    ``score`` is the language's probability if all are equally likely at first
    and the code lengths are exact. Of equally short codes, the first language
    in alphabetical order is taken. NULL texts, texts without a letter, and all
    texts if no language is known, get ``und`` and 0. Letter case plays no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    rows = docs.select(F.col(id_col).alias("id"), F.when(F.col(text_col).rlike(r"\p{L}"), F.lower(text_col)).cast("binary").alias("text"))

    def scored(batches):
        trees = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch["text"]:
                name, score = UNKNOWN, 0.0
                if text.is_valid and trees.languages:
                    bits = trees.code_lengths(text.as_py())
                    best = int(bits.argmin())
                    name, score = trees.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())
                names.append(name)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "language", "score"])

    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, language string, score double")
