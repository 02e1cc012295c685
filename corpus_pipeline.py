"""Prepares a text corpus for training: from raw documents to packed sequences.

Toxic documents go, near duplicates are reduced to one, secrets are masked,
sources are mixed to target weights, and what is left is packed into token
sequences. ``run`` applies the stages to a folder's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinsight.llm import mixing, packing, secrets, simhash, toxicity
from kinsight.llm.common import documents, stored
from kinsight.llm.queries import remainder

# Least score of a document that is dropped as toxic. On held-out labels, 0.3
# finds 88% of the toxic documents and 0.5 finds 84%, at nearly as few false alarms.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    network = toxicity.fitted(docs, labels.where(remainder(4) != 2))
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return toxicity.scored(whole, network, "doc").where(F.col("score") < TOXIC).select("id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.one_of_each_group(docs, shingle=3, max_bits=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secrets.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document with their places; ``packing.sequences`` joins them."""
    return packing.packed_documents(docs, os.environ["TOKENIZER_DIR"]).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage reads what the one before it has written to the shared checkpoint folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
