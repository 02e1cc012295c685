"""Exposure load fed by newly arrived impression files.

Each micro-batch is resolved against the stored bridge, lookups and resolved
conversions (built once per target) and upserted into the date-partitioned
exposure table by transaction. A stored row is a full log row, so a batch is
resolved together with the stored rows of its transactions, which the target's
key index finds without a scan of the target: the best copy seen so far wins, and the table is the same however the files fall into batches.
Upserts are idempotent, so a micro-batch replayed after a stop rewrites the
same rows; the checkpoint records the consumed files. Unlike the nightly batch
load there is no watermark cut-off: a late file is merged when it arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kinsight.plans import exposure_load as expl
from kinsight.sources import sinks
from kinsight.sources.tables import AD_IMPRESSIONS, IMPRESSION_COLUMNS, Sources
from kinsight.streaming.impression_dedup import file_limit

KEYS = ["transaction_id"]


def _merge_batch(tables: expl.ExposureTables):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        inputs = expl._Inputs(spark, tables)
        rows = batch.select(*IMPRESSION_COLUMNS)
        if sinks.path_exists(spark, tables.target):
            index = sinks.KeyIndex(spark, tables.target, KEYS, expl.PARTITION)
            stored = index.stored_rows(expl.read_exposure(spark, tables.target), batch.select(*KEYS))
            rows = rows.unionByName(stored.select(*IMPRESSION_COLUMNS))
        sinks.merge_upsert(spark, inputs.exposure(rows), tables.target, KEYS, expl.PARTITION,
                           tables.path(f"staging-{batch_id}"))
    return process


def exposure_stream_load(spark: SparkSession, src: Sources, source_dir: str, work_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Process every impression file now in ``source_dir``; return the exposure table.

    All new files form one micro-batch unless ``files_per_trigger`` bounds it.
    """
    tables = expl.ExposureTables(work_dir)
    if not sinks.path_exists(spark, tables.path("conversions")):
        expl.prepare_inputs(spark, src, tables)
    stream = spark.readStream.schema(AD_IMPRESSIONS).options(**file_limit(files_per_trigger)).parquet(source_dir)
    query = (stream.writeStream.foreachBatch(_merge_batch(tables))
             .option("checkpointLocation", os.path.join(work_dir, "stream-checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return expl.exposure_rows(spark, tables)
