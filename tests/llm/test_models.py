"""The two text classifiers: gradients, held-out accuracy, odd rows."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from kinsight.llm import toxicity
from kinsight.llm.labelled import labelled_sample


def made_up(n, seed):
    """Invented prose; every third text holds an invented bad word in one of many forms."""
    rng = np.random.default_rng(seed)
    parts = ["ba", "de", "fi", "go", "lu", "mer", "nas", "tor"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(rng.integers(5, 90))]
        if i % 3 == 0:
            words[rng.integers(len(words))] = "zwurk" + "".join(rng.choice(parts, 2))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = toxicity.Network.fresh()
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    x, labels = rng.standard_normal((toxicity.WINDOW, 5, toxicity.INPUT)), np.array([0, 1, 1, 0, 1.0])
    there = np.arange(toxicity.WINDOW)[:, None] < np.array([16, 3, 9, 1, 16])

    def loss():
        z = net.logits(x, there)
        return np.mean(np.logaddexp(0, z) - labels * z)

    slopes, _ = net.gradients(x, there, labels)
    for name in ("out", "pick", "att", "gate_f", "new_b", "in_f", "bias_b"):
        weight, at = net.weights[name], tuple(0 for _ in net.weights[name].shape)
        weight[at] += 1e-2
        up = loss()
        weight[at] -= 2e-2
        down = loss()
        weight[at] += 1e-2
        assert abs((up - down) / 2e-2 - slopes[name][at]) < 2e-4 + 0.02 * abs(slopes[name][at]), name


def test_long_texts_are_learnt_from(spark):
    rows = [(i, " ".join([text] * 2 + ["ba de fi go"] * 2000), toxic) for i, text, toxic in made_up(240, 4)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(8)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    scores = {r.id: r.score for r in toxicity.scored(docs, toxicity.fitted(docs, labels.where("doc_id < 180"))).collect()}
    assert np.mean([(scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows[180:]]) > 0.9


def test_samples_are_bounded_by_total_text(spark):
    docs = spark.createDataFrame([(i, "x" * (5000 if i == 7 else 100)) for i in range(40)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    size = {r.label: (r.n, r.chars) for r in labelled_sample(docs, labels, "toxic", 15, max_chars=1000).groupBy("label").agg(
        F.count("id").alias("n"), F.sum(F.length("text")).alias("chars")).collect()}
    assert size[0] == (10, 1000) and 1000 <= size[1][1] < 2000
    assert labelled_sample(docs, labels, "toxic", 15).count() == 30
