"""Quality of texts, from random-indexing word vectors and a small network.

Every word has a fixed sparse random index vector. A word's own vector is the
sum of the index vectors of its neighbours over the whole corpus, so words
used alike have like vectors, and no vocabulary or matrix has to be factored:
the sums are gathered in one pass. A text is pooled into the mean of its words'
vectors and the mean product of neighbouring ones, and a two-layer network
turns that into a probability whose temperature is set on held-back texts.

Runs of symbols count as words of their own. Words share a fixed number of
rows by hash, which bounds the vectors' size.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.llm.labelled import labelled_sample

ROWS, SIZE = 1 << 12, 32
ENTRIES = 4  # non-zero entries of an index vector
TEXTS_PER_CLASS = 8000
HIDDEN, STEPS, BATCH = 32, 3000, 256
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")
CHUNK_ROWS = 512


def index_vectors() -> np.ndarray:
    """ROWS sparse vectors of ENTRIES plus or minus ones."""
    rng = np.random.default_rng(23)
    out = np.zeros((ROWS, SIZE), dtype=np.float32)
    for row in out:
        row[rng.choice(SIZE, ENTRIES, replace=False)] = rng.choice([-1, 1], ENTRIES)
    return out


def word_rows(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Row of every word of the texts, one text after the other, and the number of words of each text."""
    split = [TOKEN.findall(t or b"") for t in texts]
    words = [w for s in split for w in s]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    if not words:
        return lengths, np.zeros(len(texts), dtype=np.int64)
    codes = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    starts = np.cumsum(lengths) - lengths
    place = (np.arange(len(codes)) - np.repeat(starts, lengths)).astype(np.uint64)
    key = np.add.reduceat((codes ^ (place << np.uint64(8))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(17), starts)
    rows = (key * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - ROWS.bit_length() + 1)
    return rows.astype(np.int64), np.fromiter(map(len, split), dtype=np.int64, count=len(split))


def neighbour_sums(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The sum of the index vectors of each row's neighbours over all documents, as vectors of length 1."""
    index = index_vectors()

    def summed(batches):
        sums = np.zeros((ROWS, SIZE))
        for whole in batches:
            for a in range(0, whole.num_rows, CHUNK_ROWS):
                rows, lengths = word_rows(whole.column(0).slice(a, CHUNK_ROWS).to_pylist())
                if len(rows) < 2:
                    continue
                text = np.repeat(np.arange(len(lengths)), lengths)
                near = np.flatnonzero(text[1:] == text[:-1])
                left, right = rows[near], rows[near + 1]
                for d in range(SIZE):
                    sums[:, d] += np.bincount(left, weights=index[right, d], minlength=ROWS)
                    sums[:, d] += np.bincount(right, weights=index[left, d], minlength=ROWS)
        there = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(there), *(pa.array(c) for c in sums[there].astype(np.int64).T)], ["row", *names])

    names = [f"s{d}" for d in range(SIZE)]
    found = docs.select(F.col(text_col).cast("binary")).mapInArrow(summed, "row long, " + ", ".join(f"{n} long" for n in names))
    vectors = np.zeros((ROWS, SIZE))
    for r in found.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).collect():  # ROWS rows at most
        vectors[r.row] = r[1:]
    # What all words share says nothing about a text.
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    vectors -= vectors[vectors.any(axis=1)].mean(axis=0) if vectors.any() else 0
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: list[bytes | None], vectors: np.ndarray) -> np.ndarray:
    """Mean vector and mean product of neighbouring vectors of each text, and the log of its number of words."""
    rows, lengths = word_rows(texts)
    out = np.zeros((len(texts), 2 * SIZE + 1), dtype=np.float32)
    full = np.flatnonzero(lengths)
    if len(full):
        starts = (np.cumsum(lengths) - lengths)[full]
        own = vectors[rows]
        after = np.zeros_like(own)
        after[:-1] = own[:-1] * own[1:]
        after[np.cumsum(lengths)[full] - 1] = 0  # the last word of a text has none after it
        out[full, :SIZE] = np.add.reduceat(own, starts, axis=0) / lengths[full, None]
        out[full, SIZE:-1] = np.add.reduceat(after, starts, axis=0) / lengths[full, None]
    out[:, -1] = np.log1p(lengths) / 10
    return out


@dataclass
class Network:
    mean: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.mean) / self.spread
        hidden = np.tanh(np.column_stack([x, np.ones(len(x))]) @ self.first)
        return np.column_stack([hidden, np.ones(len(x))]) @ self.second

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def fit(features: np.ndarray, labels: np.ndarray, share: float, seed: int = 1) -> Network:
    """Train on four fifths of the rows and set the temperature on the rest.

    ``share`` is the share of label 1 among all labelled texts; the sample's
    classes are weighted to match it.
    """
    rng = np.random.default_rng(seed)
    net = Network(features.mean(axis=0), features.std(axis=0) + 1e-3,
                  rng.normal(0, features.shape[1] ** -0.5, (features.shape[1] + 1, HIDDEN)), rng.normal(0, 0.1, HIDDEN + 1))
    there = max(labels.mean(), 1e-6), max(1 - labels.mean(), 1e-6)
    weights = np.where(labels == 1, share / there[0], (1 - share) / there[1])
    learn = rng.random(len(labels)) > 0.2
    x, y, by = ((features - net.mean) / net.spread)[learn], labels[learn], weights[learn]
    x = np.column_stack([x, np.ones(len(x))])
    moments = [np.zeros_like(w) for w in (net.first, net.first, net.second, net.second)]
    for step in range(1, STEPS + 1):
        pick = rng.integers(0, len(x), BATCH)
        hidden = np.column_stack([np.tanh(x[pick] @ net.first), np.ones(BATCH)])
        error = by[pick] * (1 / (1 + np.exp(-np.clip(hidden @ net.second, -30, 30))) - y[pick]) / BATCH
        slopes = (x[pick].T @ (error[:, None] * net.second[:-1] * (1 - hidden[:, :-1] ** 2)) + 1e-4 * net.first,
                  hidden.T @ error + 1e-4 * net.second)
        for i, (w, g) in enumerate(zip((net.first, net.second), slopes)):  # Adam
            moments[2 * i] = 0.9 * moments[2 * i] + 0.1 * g
            moments[2 * i + 1] = 0.99 * moments[2 * i + 1] + 0.01 * g * g
            w -= 0.01 * (1 - step / STEPS) * (moments[2 * i] / (1 - 0.9 ** step)) / (np.sqrt(moments[2 * i + 1] / (1 - 0.99 ** step)) + 1e-8)
    logits, truth, by = net.logits(features[~learn]), labels[~learn], weights[~learn]
    choices = np.geomspace(0.25, 8, 60)
    losses = [(by * np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t)).sum() + 0.5 * np.log(t) ** 2 for t in choices]
    net.temperature = float(choices[int(np.argmin(losses))])
    return net


def scored(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, score (0 to 1) of every document: the probability of label 1.

    Word vectors come from all documents; the network is fitted on at most
    TEXTS_PER_CLASS labelled texts of each class. Labels of one class only, or
    none, give every document their share of label 1 (a half without labels).
    NULL and empty texts are scored as texts without words. Repeated rows get
    equal scores.
    """
    vectors = neighbour_sums(docs, text_col)
    counts = {r[0]: r[1] for r in labels.where(F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    sample = labelled_sample(docs, labels, label, TEXTS_PER_CLASS, id_col, text_col).select("id", "label", F.col("text").cast("binary"))

    def features(batches):
        for batch in batches:
            found = pooled(batch.column(2).to_pylist(), vectors)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(found), pa.list_(pa.float32()))], ["id", "label", "features"])

    id_type = sample.schema["id"].dataType.simpleString()
    known = sample.mapInArrow(features, f"id {id_type}, label int, features array<float>").orderBy("id").toArrow()
    truth = known["label"].to_numpy()
    net = fit(np.array(known["features"].to_pylist(), dtype=np.float64), truth, share) if len(set(truth.tolist())) > 1 else None
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary"))

    def score(batches):
        for whole in batches:
            for a in range(0, whole.num_rows, CHUNK_ROWS):
                batch = whole.slice(a, CHUNK_ROWS)
                p = net.probabilities(pooled(batch.column(1).to_pylist(), vectors)) if net else np.full(batch.num_rows, share)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p)], ["id", "score"])

    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
