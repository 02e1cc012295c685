"""Language identification against a plain model of nested dictionaries. All words are made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kinsight.llm import language as lang

WORDS = {"aa": ["tar", "rato", "orat", "tor"], "bb": ["mel", "lume", "emul", "tar"], "cc": ["ßig", "üßg", "gißü"]}


def texts(name, n, rng):
    return [" ".join(rng.choices(WORDS[name], k=rng.randint(2, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = [(i, t, name) for name in WORDS for i, t in enumerate(texts(name, 30, rng))]
    return spark.createDataFrame([*rows, (1, None, "aa"), (2, "", "dd"), (3, "rato tor", None)], "doc_id long, text string, lang string")


def plain_bits(training, text):
    """Bits of ``text`` after learning ``training``, by walking down from the longest context."""
    counts = defaultdict(Counter)
    for known in training:
        data = lang.PAD + known
        for i in range(lang.ORDER, len(data)):
            for order in range(lang.ORDER + 1):
                counts[data[i - order:i]][data[i]] += 1
    data, bits = lang.PAD + text, 0.0
    for i in range(lang.ORDER, len(data)):
        for order in range(lang.ORDER, -1, -1):
            seen = counts.get(data[i - order:i], {})
            total = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits += math.log2(total / seen[data[i]])
                break
            bits += math.log2(total / len(seen)) if seen else 0
        else:
            bits += 8
    return bits


def test_code_lengths_are_exact(labelled, monkeypatch):
    trees = lang.learnt(labelled)
    assert trees.languages == ["aa", "bb", "cc"]
    monkeypatch.setattr(lang, "CHUNK", 7)  # chunks don't change a length
    training = defaultdict(list)
    for r in labelled.where("text is not null and lang is not null").collect():
        training[r.lang].append(r.text.encode())
    for text in ["rato mel tor", "üßg", "xyz 12", "t", "lume lume emulator", "ßßß\x00"]:
        expected = [plain_bits(training[name], text.encode()) for name in trees.languages]
        assert trees.code_lengths(text.encode()) == pytest.approx(expected, rel=1e-5)


def test_held_out_texts(spark, labelled):
    rng = random.Random(3)
    rows = [(i, t.upper(), name) for name in WORDS for i, t in enumerate(texts(name, 40, rng)) if name != "cc"]
    found = lang.identified(spark.createDataFrame(rows, "doc_id long, text string, expected string").withColumn("language", F.lit(1)), lang.learnt(labelled))
    expected = Counter((i, name) for i, _, name in rows)
    right = sum((Counter((r.id, r.language) for r in found.collect()) & expected).values())
    assert right >= 0.95 * len(rows)


def test_sample_keeps_every_language(labelled):
    assert lang.learnt(labelled, bytes_per_language=1).languages == ["aa", "bb", "cc"]
