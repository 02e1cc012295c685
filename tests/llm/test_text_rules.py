"""Quality rules, repeated passages and secrets against plain versions of the same rules."""

import re
from random import Random
from string import ascii_letters, digits

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinsight.llm import quality_rules, repeated_passages, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(rows):
    return sorted((r[0] is None, r[0] or 0, *r[1:]) for r in rows)


def test_text_unlike_trusted_text_is_dropped(spark):
    clean = [(i, " ".join(f"word{(i * 7 + k) % 50} and" for k in range(60))) for i in range(40)]
    noisy = [(100, " ".join(f"w{k}###$$$" for k in range(60)))]
    docs = spark.createDataFrame(clean + noisy, "doc_id long, text string")
    trusted = docs.where("doc_id < 20").select("doc_id")
    verdict = {r.id: r.ratio for r in quality_rules.judged(docs, trusted).collect()}
    assert verdict[100] < quality_rules.MIN_RATIO < min(v for i, v in verdict.items() if i < 100)


def test_a_common_phrase_in_different_texts_fills_no_bucket(spark):
    rng = Random(3)
    # Of made-up phrases, the one with the least hash is the minimiser of nearly every window around it.
    phrases = [f"p{i} q{i} r{i} s{i}" for i in range(4000)]
    phrase = min(phrases, key=lambda p: int(repeated_passages.Chunk([p.encode()]).grams[0]))
    texts = [" ".join([*(f"a{rng.random()}" for _ in range(40)), phrase, *(f"b{rng.random()}" for _ in range(40))]) for _ in range(2000)]
    docs = spark.createDataFrame([(t.encode(),) for t in texts], "text binary")
    cell = int(repeated_passages.Chunk([phrase.encode()]).grams[0]) % repeated_passages.CELLS

    def largest_bucket(crowded: bool) -> int:
        marks = np.zeros((2, repeated_passages.CELLS), dtype=bool)
        marks[1, cell] = crowded
        return repeated_passages.packed_runs(docs, marks).groupBy("minimiser").count().agg(F.max("count")).first()[0]

    assert largest_bucket(False) > 1500
    assert largest_bucket(True) < 20


def test_random_tokens_are_told_from_regular_ones(spark):
    # Made-up tokens: random ones, and ones that follow a pattern.
    rng = Random(3)
    texts = ["x " + "".join(rng.choices(ascii_letters + digits, k=28)) + " y" for _ in range(40)]
    texts += [f"id {a}{a}{a}{a}1111{b}{b}{b}{b}2222{a}{b}{a}{b}1212" for a, b in zip("ghijklmnop", "qrstuvwxyz")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.id for r in secrets.scanned(docs).where("size(spans) > 0").collect()}
    assert len(found & set(range(40))) >= 37 and not found & set(range(40, 50))


def test_url_safe_tokens_are_masked_whole(spark):
    # Made-up tokens of the URL-safe base64 alphabet, and slugs, names and ids joined by hyphens or underscores.
    rng = Random(5)
    tokens = ["".join(rng.choices(ascii_letters + digits + "-_", k=k)) for k in (24, 32, 43, 86) for _ in range(50)]
    tokens = [t for t in tokens if re.search("[0-9]", t) and re.search("[-_]", t)]
    slugs = ["10-ways-to-cook-rice-without-a-pot", "the-best-hiking-trails-of-2023-for-beginners", "test_that_user_2_can_log_in_again",
             "550e8400-e29b-41d4-a716-446655440000", "2024-01-31-release-notes-for-version-3", "Annual-Report-2021-Final-Version"]
    docs = spark.createDataFrame(list(enumerate(f"see {t} there" for t in tokens + slugs)), "doc_id int, text string")
    masked = {r.doc_id: r.text for r in secrets.without_secrets(docs).collect()}
    whole = sum(masked[i] == "see [SECRET] there" for i in range(len(tokens)))
    assert whole >= 0.9 * len(tokens)
    assert [masked[len(tokens) + i] for i in range(len(slugs))] == [f"see {s} there" for s in slugs]


def test_long_texts_with_many_secrets(spark):
    """Known formats and masks of texts with thousands of matches, against a plain version."""
    # Made-up keys, names and words.
    rng = Random(8)
    kinds = [lambda: "token=" + "".join(rng.choices(ascii_letters, k=8)), lambda: "".join(rng.choices("0123456789abcdef", k=26)),
             lambda: "AKIA" + "".join(rng.choices(digits, k=17)), lambda: "é word\n", lambda: "x" * rng.randint(1, 6000),
             lambda: "".join(rng.choices(ascii_letters + digits, k=30)), lambda: "secret: " + "".join(rng.choices(ascii_letters + digits + "-_", k=40))]
    weights = [9, 9, 9, 9, 0.1, 9, 9]
    texts = [" ".join(make() for make in rng.choices(kinds, weights, k=k)) for k in (3, 50, 4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.id: (r.base, r.spans) for r in secrets.scanned(docs).collect()}
    masked = {r.doc_id: r.text for r in secrets.without_secrets(docs).collect()}
    for i, text in enumerate(texts):
        want = sorted((m.start(), rank, m.end()) for rank, (_, pattern, group, least) in enumerate(secrets.KNOWN)
                      for m in re.finditer(pattern, text) if len(m[group]) >= least)
        base, spans = found[i]
        assert [(s.start, s.rank, s.end) for s in base] == want
        more = [s for s in spans if s.rank == len(secrets.KNOWN)]
        assert not any(s.start < b.end and b.start < s.end for s in more for b in base)
        assert all(text[s.start:s.end] == s.text for s in more)
        out, at = [], 0
        for s in spans:
            if s.start >= at:
                out += [text[at:s.start], "[SECRET]"]
            at = max(at, s.end)
        assert masked[i] == "".join(out) + text[at:]
    assert len(found[2][1]) > len(found[2][0]) > 2000
