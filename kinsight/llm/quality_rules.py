"""Quality rules: base measures and a log-likelihood ratio against trusted text.

Hashed byte n-grams are counted over all documents and over trusted ones. A
document's score is the mean over its n-grams of log(trusted share / corpus
share): 0 for text like the corpus, below 0 for text that trusted documents
hardly ever hold. Every document is kept or dropped by one fixed threshold.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.llm.common import stored

GRAM = 3
BUCKETS = 1 << 14
# Least mean log ratio of a kept document, in nats per n-gram.
MIN_RATIO = -0.5
SYMBOLS = b"#*$%&|<>"


def gram_buckets(words: list[bytes], gram: int = GRAM, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every n-gram of the words joined by spaces; texts shorter than one are filled up with zeros."""
    codes = np.frombuffer(b" ".join(words).ljust(gram, b"\0"), dtype=np.uint8).astype(np.uint32)
    n = len(codes) - gram + 1
    key = codes[:n].copy()
    for k in range(1, gram):
        key = key * np.uint32(257) + codes[k:n + k]
    return (key * np.uint32(2654435761)) >> np.uint32(33 - buckets.bit_length())


def gram_counts(docs: DataFrame, trusted_ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """bucket, corpus, trusted: n-grams of all documents and of the trusted ones."""
    marks = trusted_ids.select(F.col(trusted_ids.columns[0]).alias("id"), F.lit(True).alias("trusted"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(
        marks, "id", "left").select("text", "trusted")

    def counted(batches):
        sums = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for text, trusted in zip(batch.column(0), batch.column(1)):
                words = (text.as_py() or b"").split()
                if words:
                    found = np.bincount(gram_buckets(words), minlength=BUCKETS)
                    sums[0] += found
                    if trusted.as_py():
                        sums[1] += found
        there = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(there), pa.array(sums[0][there]), pa.array(sums[1][there])], ["bucket", "corpus", "trusted"])

    return rows.mapInArrow(counted, "bucket long, corpus long, trusted long").groupBy("bucket").agg(
        F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """log(trusted share / corpus share) of each bucket, with one added to each count; all 0 without trusted text."""
    sums = np.zeros((2, BUCKETS))
    for r in counts.collect():  # BUCKETS rows at most
        sums[:, r.bucket] = r.corpus, r.trusted
    if not sums[1].any():
        return np.zeros(BUCKETS)
    shares = (sums + 1) / (sums.sum(axis=1, keepdims=True) + BUCKETS)
    return np.log(shares[1] / shares[0])


def measures(text: bytes | None, ratios: np.ndarray) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ratio of one text."""
    text = text or b""
    words = text.split()
    if not words:
        return 0, 0, len(text) - len(text.translate(None, SYMBOLS)), 0, 0, 0.0
    codes = np.frombuffer(text, dtype=np.uint8)
    inner = int(np.count_nonzero((codes & 0xC0) == 0x80))  # bytes after the first of a character
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        covered = np.zeros(len(words), dtype=bool)
        starts = np.flatnonzero(np.fromiter((seen[w] > 1 for w in windows), dtype=bool, count=len(windows)))
        for k in range(3):
            covered[starts + k] = True
        repeated = int(covered.sum())
    return (len(words), sum(map(len, words)) - inner, len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, float(ratios[gram_buckets(words)].mean()))


def judged(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           min_ratio: float = MIN_RATIO) -> DataFrame:
    """id, the base measures, base_failed, kept, ratio of every document.

    ``trusted_ids`` has the ids of trusted documents in its first column; all
    of them give the target counts, and all documents the corpus counts. Base rules drop texts of under 50 words and
    those more than half of whose words lie in repeated 3-word windows, so NULL
    and empty texts are dropped. Repeated rows are judged alike. Without
    trusted documents only the base rules decide.
    """
    first = F.col(trusted_ids.columns[0])
    # Stored, so that Spark knows their size when it picks the join.
    trusted = stored(trusted_ids.where(first.isNotNull()).select(first).distinct(), "trusted-ids")
    ratios = log_ratios(gram_counts(docs, trusted, id_col, text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio"]

    def measured(batches):
        for batch in batches:
            found = list(zip(*(measures(t.as_py(), ratios) for t in batch.column(1)))) or [[]] * 6
            columns = [pa.array(c, pa.int64()) for c in found[:5]] + [pa.array(found[5], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *names])

    id_type = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(measured, f"id {id_type}, {', '.join(f'{n} long' for n in names[:5])}, ratio double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= min_ratio)).select(
        "id", *names[:5], "base_failed", "kept", "ratio")
