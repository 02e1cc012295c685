"""Streaming first-delivery dedup of the impression log.

The stream keeps a keyed state: for every transaction, the files of the log
that hold copies of it and which micro-batch brought the transaction first. A
micro-batch looks up only its own transactions there, however large the sink
has grown. Those that are new fetch their copies from these files, and the
first one goes to the sink, in a folder for each micro-batch. So a batch
that is replayed after a stop replaces its own rows, and redeliveries are
dropped however late they come.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinsight.sources.tables import AD_IMPRESSIONS, IMPRESSION_COLUMNS

# State of many keys belongs on disk, not in the executors' heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_copies(rows: DataFrame) -> DataFrame:
    """Earliest delivered row of each non-NULL transaction (ties broken by the other columns)."""
    rest = [c for c in IMPRESSION_COLUMNS if c not in ("transaction_id", "delivered_at")]
    w = Window.partitionBy("transaction_id").orderBy("delivered_at", *rest)
    return (rows.where(F.col("transaction_id").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))


def file_limit(files_per_trigger: int | None) -> dict[str, int]:
    """Options of a file stream that takes at most so many files in a micro-batch."""
    return {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}


@contextmanager
def keyed_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def _append_new(source_dir: str, sink: str):
    def process(seen: DataFrame, batch_id: int) -> None:
        spark = seen.sparkSession
        new = seen.where("first_batch = last_batch").select("transaction_id", "files").persist()
        files = [r.file for r in new.select(F.explode("files").alias("file")).distinct().collect()]  # at most the files of this micro-batch
        log = spark.read.schema(AD_IMPRESSIONS).parquet(source_dir).where(F.col("_metadata.file_path").isin(files))
        first_copies(log.join(new, "transaction_id", "left_semi")).select(*IMPRESSION_COLUMNS).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        new.unpersist()
    return process


def impression_stream_dedup(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over every file now in ``source_dir``; return the sink's rows.

    All new files form one micro-batch unless ``files_per_trigger`` bounds it.
    """
    log = spark.readStream.schema(AD_IMPRESSIONS).options(**file_limit(files_per_trigger)).parquet(source_dir)
    # The time of a micro-batch is the same for all its rows, and for its replay.
    seen = log.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", F.col("_metadata.file_path").alias("file"), F.current_timestamp().alias("batch")).groupBy("transaction_id").agg(
        F.collect_set("file").alias("files"), F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))
    with keyed_state(spark):
        query = (seen.writeStream.outputMode("update").foreachBatch(_append_new(source_dir, sink))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(AD_IMPRESSIONS).parquet(sink).select(*IMPRESSION_COLUMNS)
