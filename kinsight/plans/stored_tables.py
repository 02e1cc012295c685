"""Builds of single stored tables with their declared checks.

Each writes one table under the run's folder, runs that table's checks,
stores the report beside it and returns the stored rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kinsight.operators import identity as idn
from kinsight.operators import profiles as prof
from kinsight.operators import quality as qc
from kinsight.operators import segments as seg
from kinsight.sources import sinks
from kinsight.sources.tables import Sources


def _checked(spark: SparkSession, table: str, report: DataFrame, fail_on_error: bool) -> None:
    sinks.replace_table(report, table + "-checks")
    failed = qc.failed_error_checks(spark.read.parquet(table + "-checks"))
    if failed and fail_on_error:
        raise qc.QualityCheckFailed(failed)


def build_identity_bridge(spark: SparkSession, src: Sources, work_dir: str,
                          fail_on_error: bool = True) -> DataFrame:
    """Write the bridge clustered by identity and check its grain has no repeats."""
    path = os.path.join(work_dir, "identity_bridge")
    sinks.write_clustered(idn.identity_bridge(src.id_links), path, ["identity", "household_id"])
    stored = spark.read.parquet(path)
    _checked(spark, path, qc.bridge_checks(stored), fail_on_error)
    return stored


def build_spine_state(spark: SparkSession, src: Sources, work_dir: str) -> DataFrame:
    """Store (household_id, state) of the spine, the lookup every resolution uses."""
    path = os.path.join(work_dir, "spine_state")
    spine = prof.household_spine(src.id_links, src.consumer_profiles, columns=["household_id", "state"])
    sinks.replace_table(spine.distinct(), path)
    return spark.read.parquet(path)


def build_device_snapshot(spark: SparkSession, src: Sources, work_dir: str,
                          fail_on_error: bool = False) -> DataFrame:
    """Replace the device audience snapshot in full and run its checks.

    The snapshot keeps repeats and NULL devices, so its grain check can fail;
    by default the failures are stored, not raised.
    """
    path = os.path.join(work_dir, "device_audience_snapshot")
    sinks.replace_table(seg.device_audience_snapshot(src.device_audience_feed), path)
    stored = spark.read.parquet(path)
    _checked(spark, path, qc.device_snapshot_checks(stored), fail_on_error)
    return stored
