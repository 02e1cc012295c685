"""All declared data tests across the built tables in one stored report."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinsight.operators import quality as qc
from kinsight.plans.exposure_load import ExposureTables, final_checks
from kinsight.plans.profile_refresh import ProfileRun, mart_tables
from kinsight.plans.segment_refresh import SegmentRun
from kinsight.sources import sinks
from kinsight.sources.tables import Sources


def quality_report(spark: SparkSession, src: Sources, profile: ProfileRun, exposure: ExposureTables,
                   segments: SegmentRun, work_dir: str, run_date: dt.date,
                   skip_expensive: bool = False, fail_on_error: bool = True) -> DataFrame:
    """Union the checks of spine, exposure, segments, device snapshot, bridge and marts.

    The report is stored with the run date under ``work_dir``. A failing
    error check raises after the report is stored unless ``fail_on_error``
    is false.
    """
    parts = [
        spark.read.parquet(profile.path("checks")).drop("run_date"),
        final_checks(spark, exposure),
        spark.read.parquet(segments.path("checks")),
        spark.read.parquet(segments.path("device_snapshot_checks")),
        qc.bridge_checks(spark.read.parquet(exposure.path("bridge"))),
    ]
    parts += [qc.mart_checks(df, name) for name, df in mart_tables(spark, profile).items()]
    report = qc.without_expensive(qc.union_reports([p.select(*qc.REPORT_COLUMNS) for p in parts]),
                                  skip_expensive)
    path = os.path.join(work_dir, "quality_report")
    sinks.replace_table(report.withColumn("run_date", F.lit(run_date)), path)
    stored = spark.read.parquet(path)
    failed = qc.failed_error_checks(stored)
    if failed and fail_on_error:
        raise qc.QualityCheckFailed(failed)
    return stored.select(*qc.REPORT_COLUMNS)
