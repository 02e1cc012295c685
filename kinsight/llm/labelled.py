"""Bounded samples of labelled documents, for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinsight.llm.common import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id",
                    text_col: str = "text", max_chars: int = 8_000_000) -> DataFrame:
    """id, text, label of up to ``per_class`` documents of each class, chosen by a hash of the id.

    Ids with several labels count once, with the larger. Texts of any length
    are taken whole, because a label may rest on any part of them. Once those
    of a class hold ``max_chars`` characters, no more are added, so the
    sample's size is bounded. Only a text longer than that by itself is cut,
    to a stretch at a hashed place.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(
        F.max(label).cast("int").alias("label"))
    order = [F.xxhash64("id"), F.col("id")]
    chosen = known.where("label = 0").orderBy(*order).limit(per_class).union(
        known.where("label = 1").orderBy(*order).limit(per_class))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    spare = F.greatest(F.length("text") - max_chars, F.lit(0))
    stretch = F.when(spare > 0, F.substring("text", (F.pmod(F.xxhash64("id"), spare + 1) + 1).cast("int"), F.lit(max_chars))).otherwise(F.col("text"))
    # Ids may repeat: one text for each, so that the bound holds.
    texts = stored(rows.withColumn("text", stretch).join(F.broadcast(chosen), "id").groupBy("id").agg(
        F.max_by("text", F.xxhash64("text")).alias("text"), F.max("label").alias("label")), "labelled-texts")
    before = F.sum("chars").over(Window.partitionBy("label").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    fitting = texts.select("id", "label", F.length("text").cast("long").alias("chars")).withColumn("before", before).where(
        F.coalesce("before", F.lit(0)) < max_chars).select("id")
    return texts.join(F.broadcast(fitting), "id")
