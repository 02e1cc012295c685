"""Tokens per document in flat token files without an index.

A token file is nothing but ids, each document closed by an end id. Blocks of
a file are searched independently, each with one vector comparison. A prefix
scan over the blocks then tells each one where the document that reaches into
it began and how many came before.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinsight.llm.common import stored

BLOCK_BYTES = 8 << 20


def file_blocks(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """path, at (byte), size of every block of every file below ``path``; no content is read."""
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    blocks = files.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))))
    return blocks.select("path", "at", F.least(F.lit(block_bytes), F.col("length") - F.col("at")).alias("size"))


def separators(blocks: DataFrame, end_id: int, dtype: str) -> DataFrame:
    """path, block's first token, next block's first token, ends: positions of the end id in the file.

    Each task reads its own byte ranges, so the files' store must be one that
    pyarrow opens: a shared mount, HDFS, S3 or the like.
    """
    width = np.dtype(dtype).itemsize

    def searched(batches):
        for batch in batches:
            for path, at, size in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
                with store.open_input_file(name) as f:
                    ids = np.frombuffer(f.read_at(size, at), dtype=dtype)
                first = at // width
                ends = np.flatnonzero(ids == end_id) + first
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([first]), pa.array([first + len(ids)]), pa.array([ends], pa.list_(pa.int64()))],
                    ["path", "first", "next", "ends"])

    return blocks.repartition("path", "at").mapInArrow(searched, "path string, first long, next long, ends array<long>")


def document_lengths(spark: SparkSession, path: str, end_id: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """path, document (from 0 in its file), start, n_tokens, ended of every document.

    ``start`` counts tokens in the file and n_tokens leaves out the end id.
    Two end ids in a row hold an empty document between them. Tokens after the
    last end id are a document with ``ended`` false. Empty files have none.
    ``block_bytes`` must be a multiple of the id's width. The scan orders one
    small row per block of a file.
    """
    if block_bytes % np.dtype(dtype).itemsize:
        raise ValueError("block_bytes must be a multiple of the width of an id")
    found = stored(separators(file_blocks(spark, path, block_bytes), end_id, dtype), "token-blocks")
    # The scan orders a count and a position for each block; the positions of all end ids stay where they are.
    order = Window.partitionBy("path").orderBy("first")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ends = found.select("path", "first", F.size("ends").alias("n"), F.array_max("ends").alias("latest"))
    scan = ends.select(
        "path", "first", F.lead("first").over(order).isNull().alias("last"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"), F.coalesce(F.max("latest").over(before) + 1, F.lit(0)).alias("open"))
    scanned = found.join(scan, ["path", "first"])
    # The file's last block also closes what no end id closes.
    stops = F.when(F.col("last") & (F.coalesce(F.array_max("ends") + 1, F.col("open")) < F.col("next")),
                   F.concat("ends", F.array("next"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("open"), F.transform("ends", lambda e: e + 1))
    rows = scanned.select("path", "documents", F.size("ends").alias("n_ends"), F.posexplode(F.arrays_zip(
        F.slice(starts, F.lit(1), F.size(stops)).alias("start"), stops.alias("stop"))).alias("i", "span"))
    return rows.select("path", (F.col("documents") + F.col("i")).alias("document"), "span.start",
                       (F.col("span.stop") - F.col("span.start")).alias("n_tokens"), (F.col("i") < F.col("n_ends")).alias("ended"))
