"""Mixing sources to target weights with hash-threshold histograms.

Each source gets a budget of words. A row's place in its source is a hash, so
a budget is met by a threshold on that hash and needs no sort: word counts are
summed by source and hash bucket, the bucket where the running sum crosses the
budget is split into finer buckets, and rows below the threshold are taken.
Budgets above the source's size take whole repeats first; thresholds nest, so
a larger budget takes all that a smaller one does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinsight.llm.common import stored, word_count

# Buckets at each of the two levels; a power of two.
BUCKETS = 1024
SEED = 17


def place(*cols: Column) -> Column:
    """A row's place in its source, from 0 to BUCKETS**2 - 1, the same in every run."""
    return F.pmod(F.xxhash64(F.lit(SEED), *cols), F.lit(BUCKETS * BUCKETS))


def source_targets(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """source, source_size, target of each source.

    Sources in order of code points, NULL last, take the weights in turn and
    share all words by them. No target exceeds ``max_repeats`` times its
    source; what it can't take goes to the others by weight. That is a common
    level: target = min(cap, level * weight), and the level is the largest of
    the levels found by filling up the sources in order of cap / weight.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source: small enough for one task even with millions of sources.
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(rank - 1, len(weights)) + 1).cast("int"))
    caps = sizes.select("source", "source_size", weight.alias("weight"),
                        (F.col("source_size") * float(max_repeats)).alias("cap"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = caps.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def source_thresholds(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """source, source_size, target, repeats, threshold of each source.

    ``sized`` has source, size and place of every row. A row is taken
    ``repeats`` times, and once more if its place is below ``threshold``.
    """
    budget = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(source_targets(sized, weights, max_repeats).withColumn("repeats", budget).withColumn(
        "rest", F.col("target") - F.col("repeats") * F.col("source_size")), "mix-targets")

    coarse = F.floor(F.col("place") / BUCKETS)
    first = _boundary(sized.groupBy("source", coarse.alias("bucket")).agg(F.sum("size").alias("words")), targets)
    first = stored(first, "mix-boundary")
    inside = sized.alias("s").join(first.alias("b"), F.col("s.source").eqNullSafe(F.col("b.source")) & (coarse == F.col("b.bucket")))
    fine = inside.groupBy("s.source", F.pmod("s.place", F.lit(BUCKETS)).alias("bucket")).agg(F.sum("s.size").alias("words"))
    second = _boundary(fine, first.select("source", "rest"))
    # The last bucket goes to the side that leaves the sum nearer the budget.
    last = F.col("f.bucket") + (F.col("f.rest") * 2 > F.col("f.words")).cast("long")
    found = second.alias("f").join(first.alias("c"), F.col("f.source").eqNullSafe(F.col("c.source"))).select(
        F.col("f.source").alias("source"), (F.col("c.bucket") * BUCKETS + last).alias("threshold"))
    return targets.alias("t").join(found.alias("x"), F.col("t.source").eqNullSafe(F.col("x.source")), "left").select(
        "t.source", "source_size", "target", "repeats", F.coalesce("threshold", F.lit(0)).alias("threshold"))


def _boundary(histogram: DataFrame, budgets: DataFrame) -> DataFrame:
    """The bucket of each source in which the running sum crosses ``rest``, and what is left of it there."""
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    sums = histogram.withColumn("upto", upto)
    return sums.alias("h").join(budgets.alias("t"), F.col("h.source").eqNullSafe(F.col("t.source"))).where(
        (F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest"))).select(
        "h.source", "bucket", "words", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"))


def mix(docs: DataFrame, thresholds: DataFrame, where: Column) -> DataFrame:
    """``docs`` as ``doc``, the matching row of ``thresholds`` as ``mix``, and ``copies`` to take of each row."""
    copies = F.col("mix.repeats") + (where < F.col("mix.threshold")).cast("long")
    return docs.alias("doc").join(
        thresholds.alias("mix"), F.col("doc.source").eqNullSafe(F.col("mix.source"))).withColumn("copies", copies)


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """id, size, source_size, target, taken (words, repeats counted) of every row.

    NULL sources are a source of their own and come last. NULL and empty texts
    have size 0 and take no words. Rows that repeat an id and text share one
    place, so the mix takes all of them or none at the threshold. An empty
    table gives no rows.
    """
    text = F.col(text_col)
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text).alias("size"),
        place(F.col(id_col), text).alias("place")), "mix-sizes")
    thresholds = stored(source_thresholds(sized, weights, max_repeats), "mix-thresholds")
    return mix(sized, thresholds, F.col("doc.place")).select(
        "doc.id", "doc.size", "mix.source_size", "mix.target", (F.col("doc.size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, text_col: str = "text", source_col: str = "source", key_cols: Sequence[str] = ("doc_id",),
                    weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The mixed corpus: rows of ``docs`` with all their columns, each as often as the mix takes it."""
    at = [F.col(f"`{c}`") for c in key_cols] + [F.col(text_col)]
    sized = stored(docs.select(
        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), place(*at).alias("place")), "mix-sizes")
    thresholds = stored(source_thresholds(sized, weights, max_repeats), "mix-thresholds")
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), place(*at).alias("place"))
    taken = mix(rows, thresholds, F.col("doc.place")).where("copies > 0")
    return taken.select("doc.row", F.explode(F.expr("sequence(1, copies)"))).select("row.*")
