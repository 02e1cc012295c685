"""Backfill of conversion flags: conversions that arrive after their impressions
were loaded reach the rows already in the exposure table.

Only rows whose flag or partner id changes are merged, so untouched date
partitions are not rewritten, and a second backfill changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinsight.operators import attribution as att
from kinsight.plans.exposure_load import EXPOSURE_KEYS, PARTITION
from kinsight.sources import sinks

COLUMNS = ["transaction_id", "household_id", "campaign_id", "has_conversion", "partner_campaign_id", PARTITION]


def load_flagged(impressions: DataFrame, resolved: DataFrame, conversions: DataFrame, target: str) -> None:
    """Store each resolved transaction, with its smallest campaign, flagged with ``conversions``."""
    campaigns = impressions.groupBy("transaction_id").agg(F.min("campaign_id").alias("campaign_id"))
    rows = resolved.select("transaction_id", "household_id", PARTITION).join(campaigns, "transaction_id")
    sinks.replace_table(att.flag_conversions(rows, conversions, COLUMNS), target, [PARTITION])


def backfill_flags(spark: SparkSession, target: str, conversions: DataFrame, work_dir: str) -> DataFrame:
    """Flag the stored rows anew; returns the whole table with ``changed`` for this run."""
    schema = spark.read.parquet(target).select(*COLUMNS).schema
    before = spark.read.schema(schema).parquet(target).withColumnsRenamed(
        {"has_conversion": "_flag", "partner_campaign_id": "_partner"})
    after = att.flag_conversions(before, conversions, [*COLUMNS, "_flag", "_partner"])
    same = F.col("has_conversion").eqNullSafe(F.col("_flag")) & F.col("partner_campaign_id").eqNullSafe(F.col("_partner"))
    delta = os.path.join(work_dir, "changed")
    sinks.replace_table(after.where(~same).select(*COLUMNS), delta)
    changed = spark.read.schema(schema).parquet(delta)
    sinks.merge_upsert(spark, changed, target, EXPOSURE_KEYS, PARTITION, os.path.join(work_dir, "staging"))
    marks = changed.select(*EXPOSURE_KEYS, F.lit(True).alias("changed"))
    return (spark.read.schema(schema).parquet(target).join(marks, EXPOSURE_KEYS, "left")
            .withColumn("changed", F.coalesce("changed", F.lit(False))))
