"""Nightly upkeep of the segment fact from what changed in the feeds.

The fact is kept as a ledger. Each night adds a run of signed counts: how many
more or fewer feed rows, resolved to a household, support a membership. A
membership holds while its counts add up to more than 0, so one that another
row or identity still supports doesn't change. Only changed feed rows are
resolved through the identity bridge, and no stored row is written again.

Tables under the work folder, each with a partition for every night:
``feed_rows`` (the feeds' distinct rows, as signed counts too), ``memberships``
and ``changes``. A night that is run again reads only the nights before it and
replaces its own partitions, so nothing is applied twice. When the identity
map or the profiles change, start a new folder from a full build.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinsight.operators import segments as seg
from kinsight.sources import sinks

FEED_KEY = ["segment_source", "identity", "id_type", "segment_id"]
MEMBERSHIP = ["household_id", "segment_id", "segment_source"]


def feed_rows(members: DataFrame, tv_segments: DataFrame, device_audience_feed: DataFrame, metadata: DataFrame) -> DataFrame:
    """Distinct rows of the three daily feeds that can support a membership; ``id_type`` is NULL where any type counts."""
    taxonomy = seg.known_active(members, metadata).select(F.lit("taxonomy").alias("segment_source"), "identity", "id_type", "segment_id")
    tv = tv_segments.select(F.lit("ip").alias("segment_source"), F.col("ip_address").alias("identity"), F.lit("ip").alias("id_type"), "segment_id")
    device = seg.device_audience_snapshot(device_audience_feed).select(
        F.lit("device").alias("segment_source"), F.col("device_id").alias("identity"), F.lit(None).cast("string").alias("id_type"),
        F.col("audience_name").alias("segment_id"))
    return taxonomy.unionByName(tv).unionByName(device).where(F.col("identity").isNotNull()).distinct()


def supported(changed: DataFrame, bridge: DataFrame) -> DataFrame:
    """MEMBERSHIP and ``n``: how many supports each membership gains or loses by the ``changed`` feed rows."""
    edges = bridge.select("identity", "id_type", "household_id").distinct()
    typed = changed.where(F.col("id_type").isNotNull()).join(edges, ["identity", "id_type"])
    any_type = changed.where(F.col("id_type").isNull()).drop("id_type").join(edges.drop("id_type").distinct(), "identity")
    return _summed(typed.select(*MEMBERSHIP, "n").unionByName(any_type.select(*MEMBERSHIP, "n")), MEMBERSHIP)


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("n").alias("n")).where("n != 0")


class SegmentLedger:
    """The stored ledger of one segment fact."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark, self.work_dir = spark, work_dir

    def _before(self, name: str, keys: list[str], night: dt.date) -> DataFrame:
        path = os.path.join(self.work_dir, name)
        schema = ", ".join(f"{k} string" for k in keys) + ", n long, night date"
        if not sinks.path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema).drop("night")
        return self.spark.read.schema(schema).parquet(path).where(F.col("night") < F.lit(night)).drop("night")

    def _store(self, name: str, night: dt.date, rows: DataFrame) -> DataFrame:
        path = os.path.join(self.work_dir, name, f"night={night.isoformat()}")
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def changed_feed_rows(self, feeds: DataFrame, night: dt.date) -> DataFrame:
        """FEED_KEY and ``n``: 1 for rows that came since the nights before, -1 for rows that went, from whole feeds."""
        earlier = self._before("feed_rows", FEED_KEY, night).withColumn("n", -F.col("n"))
        return _summed(feeds.select(*FEED_KEY, F.lit(1).cast("long").alias("n")).unionByName(earlier), FEED_KEY)

    def apply(self, changed: DataFrame, bridge: DataFrame, night: dt.date, persona: DataFrame | None = None) -> DataFrame:
        """Store a night's changed feed rows; returns MEMBERSHIP and ``change`` ('added' or 'removed').

        Feeds that deliver only changes can pass them as ``changed``. The first
        night also takes the ``persona`` memberships, which follow the profiles.
        """
        later = [p for p in sinks.partition_values(self.spark, os.path.join(self.work_dir, "memberships"), "night") if p > night.isoformat()]
        if later:
            raise ValueError(f"nights after {night} are already in the ledger: {sorted(later)}")
        counts = supported(self._store("feed_rows", night, changed), bridge)
        if persona is not None:
            counts = counts.unionByName(persona.select(*MEMBERSHIP, F.lit(1).cast("long").alias("n")))
        counts = self._store("memberships", night, counts)
        # Earlier counts of the touched memberships only.
        before = self._before("memberships", MEMBERSHIP, night).join(counts.select(*MEMBERSHIP), MEMBERSHIP, "left_semi")
        both = before.select(*MEMBERSHIP, F.col("n").alias("old"), F.lit(0).cast("long").alias("new")).unionByName(
            counts.select(*MEMBERSHIP, F.lit(0).cast("long").alias("old"), F.col("n").alias("new")))
        held, holds = F.col("old") > 0, F.col("old") + F.col("new") > 0
        changes = both.groupBy(*MEMBERSHIP).agg(F.sum("old").alias("old"), F.sum("new").alias("new")).where(held != holds).select(
            *MEMBERSHIP, F.when(holds, "added").otherwise("removed").alias("change"))
        return self._store("changes", night, changes)

    def fact(self, night: dt.date) -> DataFrame:
        """The memberships that hold after ``night``."""
        counts = self._before("memberships", MEMBERSHIP, night + dt.timedelta(days=1))
        return _summed(counts, MEMBERSHIP).where("n > 0").select(*MEMBERSHIP)
