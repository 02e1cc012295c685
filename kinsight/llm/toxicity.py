"""Toxicity of texts, by a small recurrent network over overlapping windows.

Each word enters as a trained vector of its own, trained vectors of its
beginnings and the mean of those of its character sequences, so inflected or
misspelt forms of a known word are recognised. A gated recurrent network reads each window in both
directions, attention pools its states, and a logistic unit scores it. A text
is as toxic as its worst window. Only whole texts carry labels, so training
alternates between picking each toxic text's worst window and each clean
text's most suspicious ones, and fitting the network on those.

The network is fitted in numpy on the driver, on a bounded sample and with a
fixed number of steps; all texts are scored in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from kinsight.llm.labelled import labelled_sample

WINDOW, STRIDE = 16, 8  # words
CHARS = 4  # bytes of a character sequence
HEADS = (5, 6, 7, 8, 9)  # bytes of a word's beginnings, the space before it included
WORD_ROWS, CHAR_ROWS, SIZE, STATES = 1 << 15, 1 << 15, 8, 12
HEAD_SIZE = 4
INPUT = 2 * SIZE + len(HEADS) * HEAD_SIZE
# Labelled texts of each class that the network is fitted on, at most.
TEXTS_PER_CLASS = 1500
ROUNDS, STEPS, BATCH = 3, 200, 256
PASSES = 30  # over the toxic texts in a round, at most: few texts are soon learnt by heart
PRIOR_TEXTS = 4  # texts by which a word's leaning is held back
LEAST_TEXTS = 3  # texts that must hold a word for it to get a vector
REMEMBERED = 300_000  # words that a worker remembers
NOTHING_LEARNT = -30.0  # log-odds of every text where the labels don't tell toxic from clean
_PUNCTUATION = bytes.maketrans(b".,;:!?\"'()[]", b" " * 12)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_PUNCTUATION).split()


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row of each word's vector; rows of its beginnings; rows of its character sequences, one word after the other; how many each has."""
    codes = np.frombuffer(b" " + b"  ".join(words) + b"    ", dtype=np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths + 2) - lengths - 2
    counts = np.maximum(lengths - 1, 1)
    firsts = np.cumsum(counts) - counts
    at = np.repeat(starts - firsts, counts) + np.arange(counts.sum())
    key = np.zeros(len(at), dtype=np.uint64)
    for k in range(CHARS):
        key = key * np.uint64(257) + codes[at + k]
    key *= np.uint64(0x9E3779B97F4A7C15)
    place = np.arange(len(at)) - np.repeat(firsts, counts)
    whole = np.add.reduceat(key * (2 * place + 1).astype(np.uint64), firsts) * np.uint64(0xD6E8FEB86659FD93)
    head, heads = np.zeros(len(words), dtype=np.uint64), []
    codes = np.append(codes, np.zeros(max(HEADS), dtype=np.uint64))
    for k in range(max(HEADS)):
        head = head * np.uint64(257) + codes[starts + k] * (k <= lengths)
        if k + 1 in HEADS:
            heads.append((head * np.uint64(0xA0761D6478BD642F) >> np.uint64(49)).astype(np.int64) % CHAR_ROWS)
    return ((whole >> np.uint64(49)).astype(np.int64) % WORD_ROWS, np.stack(heads, axis=1),
            (key >> np.uint64(49)).astype(np.int64) % CHAR_ROWS, counts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Weights by name; ``scale`` and ``shift`` turn a text's worst window into a calibrated probability."""

    weights: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    _sums: dict[str, np.ndarray] = field(default_factory=dict)

    @staticmethod
    def fresh(seed: int = 5) -> Network:
        rng = np.random.default_rng(seed)
        w = {"word": rng.normal(0, 0.1, (WORD_ROWS, SIZE)), "char": rng.normal(0, 0.1, (CHAR_ROWS, SIZE)),
             "head": rng.normal(0, 0.1, (CHAR_ROWS, HEAD_SIZE)),
             "att": rng.normal(0, 0.3, (2 * STATES, 8)), "pick": rng.normal(0, 0.3, 8),
             "out": rng.normal(0, 0.3, 2 * STATES), "bias": np.zeros(1)}
        for way in "fb":
            w[f"in_{way}"] = rng.normal(0, 0.3, (INPUT, 3 * STATES))
            w[f"gate_{way}"] = rng.normal(0, 0.3, (STATES, 2 * STATES))
            w[f"new_{way}"] = rng.normal(0, 0.3, (STATES, STATES))
            w[f"bias_{way}"] = np.zeros(3 * STATES)
        return Network({k: v.astype(np.float32) for k, v in w.items()})

    def vectors(self, words: list[bytes]) -> np.ndarray:
        """The input of each word."""
        return self.looked_up(*word_features(words)) if words else np.zeros((0, INPUT), dtype=np.float32)

    def looked_up(self, rows: np.ndarray, heads: np.ndarray, chars: np.ndarray, counts: np.ndarray) -> np.ndarray:
        w = self.weights
        sums = np.add.reduceat(w["char"][chars], np.cumsum(counts) - counts, axis=0)
        return np.concatenate([w["word"][rows], sums / counts[:, None].astype(np.float32), w["head"][heads].reshape(len(rows), -1)], axis=1)

    def _read(self, x: np.ndarray, way: str, steps: list | None) -> np.ndarray:
        """States of one direction: time, window, state."""
        w, n = self.weights, STATES
        fed = x @ w[f"in_{way}"] + w[f"bias_{way}"]
        state = np.zeros((x.shape[1], n), dtype=np.float32)
        states = np.empty((*x.shape[:2], n), dtype=np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            gates = _sigmoid(fed[t, :, :2 * n] + state @ w[f"gate_{way}"])
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(fed[t, :, 2 * n:] + (reset * state) @ w[f"new_{way}"])
            if steps is not None:
                steps.append((t, state, update, reset, new))
            state = state + update * (new - state)
            states[t] = state
        return states

    def logits(self, x: np.ndarray, there: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Score of each window. x: time, window, input; ``there`` marks words, as opposed to filling."""
        w = self.weights
        steps = {"f": [], "b": []} if trace is not None else {"f": None, "b": None}
        states = np.concatenate([self._read(x, way, steps[way]) for way in "fb"], axis=2)
        hidden = np.tanh(states @ w["att"])
        focus = np.where(there, hidden @ w["pick"], np.float32(-1e9))
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = (focus[:, :, None] * states).sum(axis=0)
        if trace is not None:
            trace.update(steps=steps, states=states, hidden=hidden, focus=focus, pooled=pooled)
        return pooled @ w["out"] + w["bias"][0]

    def gradients(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Of the mean logistic loss: by the dense weights, and by x."""
        w, n, t = self.weights, STATES, {}
        error = ((_sigmoid(self.logits(x, there, t)) - labels) / len(labels)).astype(np.float32)
        g = {"out": t["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        pooled = error[:, None] * w["out"]
        by_focus = (t["states"] * pooled).sum(axis=2)
        by_score = t["focus"] * (by_focus - (t["focus"] * by_focus).sum(axis=0))
        by_hidden = by_score[:, :, None] * w["pick"] * (1 - t["hidden"] ** 2)
        g["pick"] = np.tensordot(by_score, t["hidden"], axes=([0, 1], [0, 1]))
        g["att"] = np.tensordot(t["states"], by_hidden, axes=([0, 1], [0, 1]))
        by_states = t["focus"][:, :, None] * pooled + by_hidden @ w["att"].T
        by_x = np.zeros_like(x)
        for i, way in enumerate("fb"):
            own = by_states[:, :, i * n:(i + 1) * n]
            fed = np.empty((*x.shape[:2], 3 * n), dtype=np.float32)
            gate, new_w, back = np.zeros_like(w[f"gate_{way}"]), np.zeros_like(w[f"new_{way}"]), np.zeros((x.shape[1], n), dtype=np.float32)
            for at, state, update, reset, new in reversed(t["steps"][way]):
                down = own[at] + back
                by_new = down * update * (1 - new ** 2)
                mixed = by_new @ w[f"new_{way}"].T
                by_gates = np.concatenate([down * (new - state) * update * (1 - update), mixed * state * reset * (1 - reset)], axis=1)
                back = down * (1 - update) + mixed * reset + by_gates @ w[f"gate_{way}"].T
                gate += state.T @ by_gates
                new_w += (reset * state).T @ by_new
                fed[at] = np.concatenate([by_gates, by_new], axis=1)
            g[f"gate_{way}"], g[f"new_{way}"], g[f"bias_{way}"] = gate, new_w, fed.sum(axis=(0, 1))
            g[f"in_{way}"] = np.tensordot(x, fed, axes=([0, 1], [0, 1]))
            by_x += fed @ w[f"in_{way}"].T
        return g, by_x

    def step(self, g: dict[str, np.ndarray], rate: float) -> None:
        """Adagrad for dense weights."""
        for name, slope in g.items():
            self._sums[name] = self._sums.get(name, 1e-6) + slope ** 2
            self.weights[name] -= rate * slope / np.sqrt(self._sums[name])

    def step_rows(self, name: str, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
        """Adagrad for the rows of a table of vectors."""
        own, at = np.unique(rows, return_inverse=True)
        total = np.stack([np.bincount(at, weights=column, minlength=len(own)) for column in slopes.T], axis=1).astype(np.float32)
        sums = self._sums.setdefault(name, np.full(self.weights[name].shape, 1e-6, dtype=np.float32))
        sums[own] += total ** 2
        live = self.weights[name][own].any(axis=1, keepdims=True)
        self.weights[name][own] -= live * rate * total / np.sqrt(sums[own])


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every window of texts that lie one after the other; each text has one at least.

    The last window of a longer text ends with it.
    """
    counts = np.maximum(-(-(lengths - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = np.cumsum(lengths) - lengths
    return begins[text] + np.minimum(nth * STRIDE, np.maximum(lengths[text] - WINDOW, 0)), text


def window_words(first: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions (time, window) and which of them lie before the text's end."""
    at = first[None, :] + np.arange(WINDOW)[:, None]
    there = at < ends
    return np.where(there, at, 0), there


def worst(network: Network, vectors: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score, first word and text of every window; ``ids`` are the words of all texts as rows of ``vectors``."""
    first, text = windows(lengths)
    ends = np.cumsum(lengths)[text]
    scores = np.empty(len(first), dtype=np.float32)
    ids = np.append(ids, 0)
    for a in range(0, len(first), 2048):
        at, there = window_words(first[a:a + 2048], ends[a:a + 2048])
        scores[a:a + 2048] = network.logits(vectors[ids[at]] * there[:, :, None], there)
    return scores, first, text


def fit(texts: list[str], labels: list[int], seed: int = 3) -> Network:
    """Train on labelled texts; a fifth of them only calibrates.

    Without texts of both classes there is nothing to tell toxic texts by, and
    every text scores next to 0.
    """
    network, rng = Network.fresh(), np.random.default_rng(seed)
    labels = np.array(labels, dtype=np.float32)
    if len(set(labels.tolist())) < 2:
        network.weights["out"][:] = 0
        network.shift = NOTHING_LEARNT
        return network
    known: dict[bytes, int] = {}
    split = [np.array([known.setdefault(w, len(known)) for w in split_words(t)], dtype=np.int64) for t in texts]
    lengths = np.array([len(s) for s in split])
    ids = np.concatenate(split)
    words = list(known)
    rows, heads, chars, counts = word_features(words)
    starts = np.cumsum(counts) - counts
    learn = rng.random(len(texts)) > 0.2

    # How much more often toxic texts hold each word and each character sequence. It starts the vectors'
    # first component, and picks each text's first window.
    held = [np.unique(s) for s in split]
    by_word = _leaning((rows[h] for h in held), WORD_ROWS, labels, learn)
    by_char = _leaning((np.concatenate([chars[:0], *(chars[a:a + n] for a, n in zip(starts[h], counts[h]))]) for h in held), CHAR_ROWS, labels, learn)
    by_head = _leaning((heads[h].ravel() for h in held), CHAR_ROWS, labels, learn)
    for name, leaning in (("word", by_word), ("char", by_char), ("head", by_head)):
        # What few texts hold would only be learnt by heart: its vector stays 0, like that of anything new.
        network.weights[name][:, 0] = leaning
        network.weights[name][leaning == 0] = 0
    typical = np.append(by_word[rows] + np.maximum.reduceat(by_char[chars], starts) + by_head[heads].max(axis=1), -99)
    first, text = windows(lengths)
    ends = np.cumsum(lengths)[text]
    scores, filled = np.empty(len(first)), np.append(ids, 0)
    for a in range(0, len(first), 2048):
        at, there = window_words(first[a:a + 2048], ends[a:a + 2048])
        scores[a:a + 2048] = typical[np.where(there, filled[at], len(words))].max(axis=0)

    for part in range(ROUNDS):
        order = np.lexsort((-scores, text))
        rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        usable = learn[text[order]]
        toxic = order[usable & (labels[text[order]] == 1) & (rank == 0)]
        clean = order[usable & (labels[text[order]] == 0)]
        hard = order[usable & (labels[text[order]] == 0) & (rank < 2)]
        steps = min(STEPS, max(20, PASSES * len(toxic) * 3 // BATCH))
        for step in range(steps):
            pick = np.concatenate([rng.choice(toxic, BATCH // 3), rng.choice(hard, BATCH // 3), rng.choice(clean, BATCH // 3)])
            at, there = window_words(first[pick], ends[pick])
            used, back = np.unique(np.append(ids, 0)[at], return_inverse=True)
            sizes_used = counts[used]
            grams = np.repeat(starts[used] - (np.cumsum(sizes_used) - sizes_used), sizes_used) + np.arange(sizes_used.sum())
            vectors = network.looked_up(rows[used], heads[used], chars[grams], sizes_used)
            back = back.reshape(at.shape)
            g, by_x = network.gradients(vectors[back] * there[:, :, None], there, labels[text[pick]])
            by_x = (by_x * there[:, :, None]).reshape(-1, INPUT)
            by_word = np.stack([np.bincount(back.ravel(), weights=by_x[:, d], minlength=len(used)) for d in range(INPUT)], axis=1)
            rate = 0.05 * (1 - 0.8 * (part + step / steps) / ROUNDS)
            network.step(g, rate)
            network.step_rows("word", rows[used], by_word[:, :SIZE], rate)
            network.step_rows("char", chars[grams], np.repeat(by_word[:, SIZE:2 * SIZE] / sizes_used[:, None], sizes_used, axis=0), rate)
            network.step_rows("head", heads[used].ravel(), by_word[:, 2 * SIZE:].reshape(-1, HEAD_SIZE), rate)
        scores, *_ = worst(network, network.vectors(words), ids, lengths)

    most = np.full(len(texts), -np.inf)
    np.maximum.at(most, text, scores)
    _calibrate(network, most[~learn], labels[~learn])
    return network


def _leaning(held: Iterable[np.ndarray], size: int, labels: np.ndarray, learn: np.ndarray) -> np.ndarray:
    """Log-odds of a toxic text given each row, less those of any text; 0 for rows that fewer than LEAST_TEXTS hold.

    ``held`` gives the rows that each text holds.
    """
    clean, toxic = sums = np.zeros((2, size))
    for rows, label, used in zip(held, labels, learn):
        if used:
            sums[int(label), np.unique(rows)] += 1
    few = toxic + clean < LEAST_TEXTS
    # Classes weigh alike, so that the sample's balance doesn't matter.
    toxic, clean = toxic / max((learn & (labels == 1)).sum(), 1), clean / max((learn & (labels == 0)).sum(), 1)
    prior = PRIOR_TEXTS / max(learn.sum(), 1)
    return np.where(few, 0, np.log((toxic + prior) / (clean + prior)) + 1e-6).astype(np.float32)


def _calibrate(network: Network, scores: np.ndarray, labels: np.ndarray) -> None:
    """Fit scale and shift by Newton steps on texts that the weights have not seen."""
    x = np.column_stack([np.clip(scores, -15, 15), np.ones(len(scores))])
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(x @ line)
        slope = x.T @ (p - labels) + 0.5 * (line - [1.0, 0.0])
        line -= np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2), slope), -1, 1)
    network.scale, network.shift = max(float(line[0]), 0.05), float(line[1])


def scored(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, score (0 to 1) of every document. The id may be a struct of all columns.

    Whole texts are scored. NULL and empty texts are one window without words
    and get its score. Repeated rows get equal scores.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    network = Network(network.weights, network.scale, network.shift)

    def score(batches):
        known: dict[bytes, int] = {}
        vectors = np.zeros((0, INPUT), dtype=np.float32)
        for whole in batches:
            for a in range(0, whole.num_rows, 128):
                batch = whole.slice(a, 128)
                if len(known) > REMEMBERED:
                    known, vectors = {}, vectors[:0]
                before = len(known)
                split = [split_words(t) for t in batch.column(1).to_pylist()]
                ids = np.array([known.setdefault(w, len(known)) for words in split for w in words], dtype=np.int64)
                if len(known) > len(vectors):  # room for new words, doubled when full
                    grown = np.zeros((max(2 * len(vectors), len(known), 1024), INPUT), dtype=np.float32)
                    grown[:before] = vectors[:before]
                    vectors = grown
                if len(known) > before:
                    vectors[before:len(known)] = network.vectors(list(known)[before:])
                lengths = np.array([len(words) for words in split])
                scores, _, text = worst(network, vectors if len(vectors) else np.zeros((1, INPUT), np.float32), ids, lengths)
                most = np.maximum.reduceat(scores, np.searchsorted(text, np.arange(len(split))))
                p = _sigmoid(np.clip(most.astype(np.float64), -15, 15) * network.scale + network.shift)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p)], ["id", "score"])

    return rows.mapInArrow(score, StructType([rows.schema["id"], StructField("score", DoubleType())]))


def fitted(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> Network:
    """A network fitted on a bounded sample of the labelled documents."""
    rows = labelled_sample(docs, labels, label, TEXTS_PER_CLASS, id_col, text_col).orderBy("id").collect()
    return fit([r.text for r in rows], [r.label for r in rows])
