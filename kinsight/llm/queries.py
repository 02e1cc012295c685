"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinsight.llm import (
    language, mixing, nearest, packing, quality_model, quality_rules, repeated_passages, secrets, simhash, toxicity,
)
from kinsight.llm.common import documents


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighed 5, 2, 1 in turn, takes of each document."""
    return mixing.mixture(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in 2 bits at most."""
    return simhash.near_duplicates(documents(spark, data_dir), shingle=3, max_bits=2).withColumnsRenamed(
        {"id": "doc_id", "component": "component_id"})


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.packed_digests(documents(spark, data_dir), os.environ["TOKENIZER_DIR"]).withColumnRenamed("id", "doc_id")


def quality_rules_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like those labelled good and pass the base rules."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    trusted = labels.where(F.col("quality") == 1).select("doc_id")
    return quality_rules.judged(documents(spark, data_dir), trusted).withColumnRenamed("id", "doc_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, by kind."""
    found = secrets.scanned(documents(spark, data_dir))
    counts = [secrets.counted(F.col("base"), kind).alias(f"n_{kind}") for kind, *_ in secrets.KNOWN]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(secrets.listed(F.col("base")), 256).alias("base_sha256"),
                        secrets.listed(F.col("spans")).alias("spans"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    left = repeated_passages.without_repeats(documents(spark, data_dir))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)
    return found.withColumnRenamed("id", "vec_id")


def remainder(by: int) -> Column:
    """A fixed split of the documents by their id; NULL ids are in no part."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % by, F.lit(-1))


def _predicted(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learnt from three quarters of the labels."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    network = toxicity.fitted(docs, labels.where(remainder(4) != 2))
    return _predicted(toxicity.scored(docs, network), remainder(4) == 2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, learnt from four fifths of the labels."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    return _predicted(quality_model.scored(docs, labels.where(remainder(5) != 0)), remainder(5) == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from four fifths of those that name theirs."""
    docs = documents(spark, data_dir)
    found = language.identified(docs, language.learnt(docs.where(remainder(5) != 0)))
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", (remainder(5) == 0).alias("held_out"), F.col("language").alias("lang_pred"), "score")
