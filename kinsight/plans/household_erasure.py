"""Privacy deletion: takes households out of every stored table and keeps them out.

Under the erasure folder lie ``households`` (all erased ones, which later loads
leave out) and ``deletions`` (how many rows each table lost, by request).
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinsight.session import together
from kinsight.sources import sinks

EMAIL_TYPE = "email_sha256"
# Tables of a deployment that hold households.
HOUSEHOLD_TABLES = ("household_spine", "individual_mart", "household_mart", "purchase_mart", "media_mart", "identity_bridge",
                    "campaign_exposure", "taxonomy_memberships", "persona_memberships", "household_segments")


def plain(column: str):
    return F.lower(F.trim(column))


def email_hashes(id_links: DataFrame) -> DataFrame:
    """household_id, email_hash of the identity map; case and surrounding spaces are dropped."""
    return id_links.where((plain("id_type") == EMAIL_TYPE) & F.col("identity").isNotNull()).select(
        F.col("hh_id").alias("household_id"), plain("identity").alias("email_hash")).distinct()


def requested_households(id_links: DataFrame, requests: DataFrame) -> DataFrame:
    """Households that any of the requested ``email_hash`` values leads to."""
    wanted = requests.select(plain("email_hash").alias("email_hash")).distinct()
    return email_hashes(id_links).join(wanted, "email_hash", "left_semi").select("household_id").distinct()


def without_erased(spark: SparkSession, rows: DataFrame, erasure_dir: str) -> DataFrame:
    """``rows`` of a load without those of erased households."""
    path = os.path.join(erasure_dir, "households")
    if not sinks.path_exists(spark, path):
        return rows
    return rows.join(spark.read.parquet(path).select("household_id").distinct(), "household_id", "left_anti")


def erase_households(spark: SparkSession, households: DataFrame, tables: Mapping[str, Sequence[str]], erasure_dir: str,
                     request: str) -> DataFrame:
    """Delete the households' rows from ``tables`` (folders by name); returns household_id, table_name, deleted_rows.

    The households are recorded before anything is deleted, and each table's
    record is written before its rows go. So a request that stopped half-way
    can be run again under its name: a table that has no more such rows keeps
    its record. A new request for the same households deletes nothing more.
    """
    households.select("household_id").distinct().write.mode("overwrite").parquet(os.path.join(erasure_dir, "households", f"request={request}"))
    erased = spark.read.parquet(os.path.join(erasure_dir, "households", f"request={request}"))
    record = os.path.join(erasure_dir, "deletions", f"request={request}")
    schema = "household_id string, deleted_rows long, table_name string"

    def erase(name: str, part: int, path: str) -> None:
        counts = spark.read.parquet(path).select("household_id").join(erased, "household_id", "left_semi").groupBy("household_id").agg(
            F.count(F.lit(1)).alias("deleted_rows"))
        done = os.path.join(record, f"table_name={name}", f"part={part}")
        if sinks.path_exists(spark, done) and not counts.limit(1).count():
            return
        counts.write.mode("overwrite").parquet(done)
        sinks.delete_rows(spark, path, erased, os.path.join(erasure_dir, f"staging-{request}-{name}-{part}"))

    together(spark, *[partial(erase, name, part, path) for name, paths in tables.items() for part, path in enumerate(paths)])
    return spark.read.schema(f"{schema}, part int").parquet(record).groupBy("household_id", "table_name").agg(F.sum("deleted_rows").alias("deleted_rows"))
