"""Secrets in texts: known formats, and random-looking tokens.

Known formats are patterns. Other candidates are long tokens that mix letters
and digits. For each, the encoding is inferred from its characters, and three
tests ask whether it may be a uniformly random string of that encoding: a
chi-squared test of the alphabet's counts, a runs test and a lag-1 serial
correlation. Tokens of one encoding and length class are then sorted out
together: the Benjamini-Hochberg rule finds those that can't be random, so
that few truly random ones are dismissed whatever the number of tokens. The
rest are reported. Everything is DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinsight.llm.common import stored

# kind, pattern, group whose length counts, least length
KNOWN = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
# A cheap test for texts that can have a match long enough.
HINTS = {"assign": r"(?i:passw|secret|token|api_?key)", "access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}"}
RANDOM = "random"
# Whole tokens of 20 or more characters that have a digit and a letter: of the usual base64 alphabet, and those of the
# URL-safe one that have a character of its own. One of the first kind may be a part of one of the second.
CANDIDATES = [
    r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])(?=[0-9+/]*+[A-Za-z])[A-Za-z0-9+/]{20,}+={0,2}",
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])(?=[A-Za-z0-9]*+[_-])[A-Za-z0-9_-]{20,}+={0,2}",
]
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = [
    (r"^[0-9a-f]+$", DIGITS + "abcdef"), (r"^[0-9A-F]+$", DIGITS + "ABCDEF"), (r"^[0-9a-z]+$", DIGITS + LOWER),
    (r"^[0-9A-Z]+$", UPPER + DIGITS), (r"^[0-9A-Za-z]+$", UPPER + LOWER + DIGITS), (r"[_-]", UPPER + LOWER + DIGITS + "-_"),
    ("", UPPER + LOWER + DIGITS + "+/"),
]
# Share of truly random tokens among those dismissed, at most.
FALSE_DISMISSALS = 0.05
P_STEPS = 400  # steps of ln p / 20 in the histograms of p-values

SPAN = "struct<start:int,rank:int,end:int,text:string>"
SPANS = f"array<{SPAN}>"
CHUNK = 256  # items of a fold that are gone over before their spans join the others
BLOCK = 4096  # characters


def _grown(state: Column, span: Column, keep: Column) -> Column:
    """The field out of a fold's state, with ``span`` added where ``keep`` holds."""
    return F.when(keep, F.concat(state["out"], F.array(span).cast(SPANS))).otherwise(state["out"]).alias("out")


def _folded(items: Column, zero: dict[str, Column], step: Callable[[Column, Column], list[Column]]) -> Column:
    """The spans that ``step`` adds while it goes over ``items``; ``zero`` has the first values of what it keeps in mind.

    Spark copies a fold's state at every item. So each chunk of items has a
    fold of its own, and only the fold over chunks holds all spans.
    """
    def chunks(whole: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(whole) / CHUNK).cast("int")), lambda i: F.slice(whole, i * CHUNK + 1, F.lit(CHUNK)))

    def one_chunk(state: Column, chunk: Column) -> Column:
        first = F.struct(*[state[c].alias(c) for c in zero], F.array().cast(SPANS).alias("out"))
        return F.aggregate(chunk, first, lambda own, x: F.struct(*step(own, x)), lambda own: F.struct(
            *[own[c].alias(c) for c in zero], F.concat(state["done"], F.array(own["out"])).alias("done")))

    # Held in an array, the items are made once and not for each chunk.
    cut = F.flatten(F.transform(F.array(items), chunks))
    start = F.struct(*[v.alias(c) for c, v in zero.items()], F.array().cast(f"array<{SPANS}>").alias("done"))
    return F.aggregate(cut, start, one_chunk, lambda s: F.flatten(s["done"]))


def matches(text: Column, pattern: str, group: int, least: int, rank: int) -> Column:
    """Leftmost matches that don't overlap, from start to end (exclusive) in code points, whose group is long enough."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))

    def step(state: Column, p: Column) -> list[Column]:
        start = state["at"] + F.length(p["gap"])
        end = start + F.coalesce(F.length(p["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), p["part"].alias("text"))
        return [end.alias("at"), _grown(state, span, F.coalesce(F.length(p["part"]), F.lit(0)) >= least)]

    return _folded(parts, {"at": F.lit(0)}, step)


def _apart(tokens: Column, base: Column) -> Column:
    """``tokens`` that overlap no span of ``base``; tokens don't overlap each other."""
    def step(state: Column, x: Column) -> list[Column]:
        # ``held`` is the last token, as long as nothing has met it; ``reach`` is where the known spans so far end.
        held, token = state["held"], x["rank"] == len(KNOWN)
        following = F.when(token & (x["start"] >= state["reach"]), x).when(~token & (x["start"] >= held["end"]), held)
        return [F.when(token, state["reach"]).otherwise(F.greatest(state["reach"], x["end"])).alias("reach"), following.alias("held"),
                _grown(state, held, token & held.isNotNull())]

    # A last item beyond all others lets go of the last token.
    last = F.array(F.struct(F.lit(2 ** 31 - 1).alias("start"), F.lit(len(KNOWN)).alias("rank"), F.lit(0).alias("end"), F.lit("").alias("text")))
    found = _folded(F.concat(F.array_sort(F.concat(base, tokens)), last.cast(SPANS)), {"reach": F.lit(0), "held": F.lit(None).cast(SPAN)}, step)
    return F.when(F.size(base) == 0, tokens).when(F.size(tokens) == 0, tokens).otherwise(found)


def _outside(parts: Column, wider: Column) -> Column:
    """``parts`` that don't lie within a span of ``wider``."""
    first = F.transform(wider, lambda w: F.struct(w["start"].alias("start"), F.lit(0).alias("rank"), w["end"].alias("end"), w["text"].alias("text")))

    def step(state: Column, x: Column) -> list[Column]:
        wide = x["rank"] == 0
        return [F.when(wide, F.greatest(state["reach"], x["end"])).otherwise(state["reach"]).alias("reach"),
                _grown(state, x, ~wide & (x["end"] > state["reach"]))]

    return _folded(F.array_sort(F.concat(first, parts)), {"reach": F.lit(0)}, step)


def _upper_tail(z: Column) -> Column:
    """P(N(0, 1) > z), within 1e-7 (Abramowitz and Stegun, 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(tokens: DataFrame) -> DataFrame:
    """``tokens`` (with a column token) with encoding, size class and p: how well a uniformly random string would fit."""
    body = F.rtrim(F.col("token"), F.lit("="))
    encoding = F.coalesce(*[F.when(body.rlike(p), i) for i, (p, _) in enumerate(ENCODINGS)])
    alphabet = F.element_at(F.array(*[F.lit(a) for _, a in ENCODINGS]), F.col("encoding") + 1)
    base = tokens.withColumn("body", body).withColumn("encoding", encoding).withColumn("alphabet", alphabet).withColumn(
        "codes", F.expr("transform(split(body, ''), c -> cast(instr(alphabet, c) - 1 as double))")).withColumn(
        "n", F.length("body").cast("double")).withColumn("k", F.length("alphabet").cast("double"))
    stats = base.select(
        *tokens.columns, "encoding", "n", "k",
        F.floor(F.log2(F.col("n") / 20) * 2).alias("size_class"),
        F.expr("aggregate(split(alphabet, ''), 0D, (s, c) -> s + pow(n - length(replace(body, c, '')), 2))").alias("squares"),
        F.expr("aggregate(codes, 0D, (s, c) -> s + c) / n").alias("mean"), "codes",
        F.expr("aggregate(codes, 0, (s, c) -> s + int(c >= k / 2))").cast("double").alias("high"),
        F.expr("aggregate(sequence(2, int(n)), 1, (s, i) -> s + int((codes[i - 1] >= k / 2) != (codes[i - 2] >= k / 2)))").cast("double").alias("runs"))
    # Counts of a multinomial: their chi-squared statistic has this mean and variance at every length.
    chi = (F.col("k") * F.col("squares") / F.col("n") - F.col("n") - (F.col("k") - 1)) / F.sqrt(2 * (F.col("k") - 1) * (F.col("n") - 1) / F.col("n"))
    low = F.col("n") - F.col("high")
    both = 2 * F.col("high") * low
    runs = (F.col("runs") - both / F.col("n") - 1) / F.sqrt(both * (both - F.col("n")) / (F.col("n") * F.col("n") * (F.col("n") - 1)))
    runs = F.when(both > F.col("n"), runs).otherwise(F.lit(9.0))  # nearly all characters from one half of the alphabet
    spread = F.expr("aggregate(codes, 0D, (s, c) -> s + (c - mean) * (c - mean))")
    serial = F.expr("aggregate(sequence(2, int(n)), 0D, (s, i) -> s + (codes[i - 1] - mean) * (codes[i - 2] - mean))")
    serial = F.when(spread > 0, serial / spread * F.sqrt("n")).otherwise(F.lit(9.0))
    logs = F.ln(F.greatest(_upper_tail(chi), F.lit(1e-12)))
    for z in (runs, serial):
        logs = logs + F.ln(F.greatest(F.least(2 * _upper_tail(F.abs(z)), F.lit(1.0)), F.lit(1e-12)))
    # Fisher's combination: minus twice the sum of logs is chi-squared with 6 degrees of freedom.
    return stats.withColumn("x", -logs).withColumn("p", F.exp(-F.col("x")) * (1 + F.col("x") + F.col("x") * F.col("x") / 2)).select(
        *tokens.columns, "encoding", "size_class", "p")


def dismissal_limits(tokens: DataFrame, share: float = FALSE_DISMISSALS) -> dict[tuple[int, int], float]:
    """The largest p at which a token of an encoding and size class is dismissed as not random.

    p-values are counted in steps, so no table is sorted; the result has one
    entry for each encoding and half octave of length.
    """
    step = F.least(F.floor(-F.ln(F.greatest("p", F.lit(1e-30))) * 20), F.lit(P_STEPS)).cast("int")
    counts = tokens.groupBy("encoding", "size_class", step.alias("step")).agg(F.count(F.lit(1)).alias("n")).collect()
    limits = {}
    for key in {(r.encoding, r.size_class) for r in counts}:
        own = sorted(((r.step, r.n) for r in counts if (r.encoding, r.size_class) == key), reverse=True)
        total, rank, limit = sum(n for _, n in own), 0, -1.0
        for at, n in own:  # from the smallest p on
            rank += n
            if math.exp(-at / 20) <= share * rank / total:
                limit = math.exp(-at / 20)
        limits[key] = limit
    return limits


def scanned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, base and spans of every document: arrays of (start, rank, end, text) in order.

    ``base`` has the known formats, ``spans`` also random tokens that overlap
    none of them, each as a whole; rank counts kinds in the order of KNOWN, then RANDOM. NULL
    texts are empty and have no spans. Repeated rows keep a row each. The id may
    be a struct of all columns.
    """
    text, none = F.coalesce(F.col(text_col), F.lit("")), F.array().cast(SPANS)
    found = [F.when(text.rlike(HINTS[kind]), matches(text, pattern, group, least, rank)).otherwise(none)
             for rank, (kind, pattern, group, least) in enumerate(KNOWN)]
    tokens = [F.when(text.rlike(c), matches(text, c, 0, 20, len(KNOWN))).otherwise(none).alias(f"tokens{i}") for i, c in enumerate(CANDIDATES)]
    first = docs.select(F.col(id_col).alias("id"), F.array_sort(F.concat(*found)).alias("base"), *tokens)
    free = F.concat(*[_apart(F.col(f"tokens{i}"), F.col("base")) for i in range(len(CANDIDATES))])
    first = stored(first.select("id", "base", free.alias("tokens")), "secret-candidates")
    # Each distinct token is tested once; copies count once in the error control.
    distinct = first.select(F.explode("tokens.text").alias("token")).distinct()
    tested = stored(randomness(distinct), "secret-tests")
    limits = dismissal_limits(tested)
    limit = F.coalesce(*[F.when((F.col("encoding") == e) & (F.col("size_class") == s), p) for (e, s), p in limits.items()], F.lit(-1.0))
    random = tested.where(F.col("p") > limit).select("token")
    row = F.monotonically_increasing_id()
    held = first.where(F.size("tokens") > 0).select("id", "base", "tokens", row.alias("row"))
    hits = held.select("row", F.explode("tokens").alias("t")).join(random, F.col("t.text") == F.col("token")).groupBy("row").agg(
        F.collect_list("t").alias("more"))
    # A part of a random token is not reported beside the whole.
    hits = hits.select("row", F.filter("more", lambda t: t["text"].rlike("[_-]")).alias("wider"),
                       F.filter("more", lambda t: ~t["text"].rlike("[_-]")).alias("parts"))
    hits = hits.select("row", F.concat("wider", _outside(F.col("parts"), F.col("wider"))).alias("more"))
    more = held.join(hits, "row", "left").withColumn("spans", F.array_sort(F.concat("base", F.coalesce("more", none))))
    columns = ["id", "base", "spans"]
    return first.where(F.size("tokens") == 0).withColumn("spans", F.col("base")).select(*columns).union(more.select(*columns))


def counted(spans: Column, kind: str) -> Column:
    """Number of spans of one known kind."""
    rank = [k for k, *_ in KNOWN].index(kind)
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k, *_ in KNOWN], F.lit(RANDOM))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with each stretch that spans cover replaced by ``mask``."""
    def step(state: Column, s: Column) -> list[Column]:
        # What lies between the stretches before and this one. A later span of the same stretch adds nothing.
        gap = F.struct(state["at"].alias("start"), F.lit(0).alias("rank"), s["start"].alias("end"), F.lit("").alias("text"))
        return [F.greatest(state["at"], s["end"]).alias("at"), _grown(state, gap, s["start"] >= state["at"])]

    end = F.struct(F.length(text).alias("start"), F.lit(0).alias("rank"), F.length(text).alias("end"), F.lit("").alias("text"))
    gaps = _folded(F.concat(spans, F.array(end).cast(SPANS)), {"at": F.lit(0)}, step)

    def piece(blocks: Column, g: Column) -> Column:
        """Characters from start to end, read from the blocks that hold them and not from the text's beginning."""
        a, b = F.floor(g["start"] / BLOCK).cast("int"), F.floor(g["end"] / BLOCK).cast("int")
        head, tail = F.coalesce(F.get(blocks, a), F.lit("")), F.coalesce(F.get(blocks, b), F.lit(""))
        skipped = (g["start"] % BLOCK + 1).cast("int")
        return F.when(a == b, F.substring(head, skipped, g["end"] - g["start"])).otherwise(F.concat(
            F.substring(head, skipped, F.lit(BLOCK)), F.array_join(F.slice(blocks, a + 2, F.greatest(b - a - 1, F.lit(0))), ""),
            F.substring(tail, F.lit(1), (g["end"] % BLOCK).cast("int"))))

    # Held in an array, the blocks are cut once and not for each gap.
    blocks = F.array(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))
    whole = F.array_join(F.transform(blocks, lambda b: F.array_join(F.transform(gaps, lambda g: piece(b, g)), mask)), "")
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def without_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with their columns and all their rows, secrets masked in the texts."""
    found = scanned(docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text")), "doc", "text")
    columns = [redacted(F.col(f"id.{c}"), F.col("spans")).alias(c) if c == text_col else F.col(f"id.`{c}`") for c in docs.columns]
    return found.select(*columns)
