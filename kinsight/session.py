"""Session-level helpers shared by the jobs: work folders, the state of
input files, and UTC calendar dates independent of the session time zone."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Settings these jobs are designed around on a large cluster. Catalyst and AQE
# do the rest; nothing here is set by the library itself.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot join key even when a later aggregation needs one more
    # shuffle; the aggregations after the big joins are partial, so it is cheap.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # About 128 MiB of shuffle input per task after AQE coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "134217728",
    "spark.sql.files.maxPartitionBytes": "268435456",
    # Runtime bloom filters prune the target scan in the upsert's key probe.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either setting gets a private scratch
    folder; a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="kinsight-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps at the same time; returns their results in order.

    Most jobs of a build are too small to fill a cluster, or end on a few long
    tasks, so the steps share its cores. An error is raised once all have ended.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [run.result() for run in runs]


def input_state(spark: SparkSession, folder: str) -> tuple:
    """Number, size and a checksum of the files below ``folder``; it changes when any file does."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.select("path", "length", "modificationTime").agg(F.count(F.lit(1)), F.sum("length"), F.sum(mark)).first())


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
