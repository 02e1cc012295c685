"""First deployment: every table built from the sources in dependency order, stored and checked."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinsight.operators import taxonomy as tax
from kinsight.operators.identity import BRIDGE_TYPES
from kinsight.plans import exposure_load as expl
from kinsight.plans.profile_refresh import MARTS, ProfileRun, monthly_profile_refresh
from kinsight.plans.quality_report import quality_report
from kinsight.plans.segment_refresh import SegmentRun, segment_refresh, taxonomy_rows
from kinsight.session import together
from kinsight.sources import sinks
from kinsight.sources.tables import Sources


SEGMENT_TABLES = ("taxonomy_metadata", "taxonomy_categories", "persona_memberships", "household_segments", "segment_dictionary")


class Deployment:
    """Where the stored tables of a deployment lie."""

    def __init__(self, work_dir: str):
        self.work_dir = work_dir
        self.profile = ProfileRun(os.path.join(work_dir, "profiles"), [])
        self.exposure = expl.ExposureTables(os.path.join(work_dir, "exposure"))
        self.segments = SegmentRun(os.path.join(work_dir, "segments"))

    def paths(self) -> dict[str, list[str]]:
        """The folders of each table; the taxonomy memberships have one for each identity type."""
        return {
            **{name: [self.profile.path(name)] for name in ("household_spine", *MARTS)},
            "identity_bridge": [self.exposure.path("bridge")],
            "campaign_exposure": [self.exposure.target],
            "taxonomy_memberships": [self.segments.path(f"taxonomy_{t}") for t in BRIDGE_TYPES],
            "device_audience_snapshot": [self.segments.path("device_snapshot")],
            **{name: [self.segments.path(name)] for name in SEGMENT_TABLES},
        }

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        if name == "taxonomy_memberships":
            return taxonomy_rows(spark, self.segments)
        if name == "campaign_exposure":
            return expl.exposure_rows(spark, self.exposure)
        return spark.read.parquet(*self.paths()[name])


def build_tables(spark: SparkSession, src: Sources, work_dir: str, as_of: dt.date) -> Deployment:
    """Build and store every table; later ones read the stored earlier ones."""
    tables = Deployment(work_dir)
    tables.profile = monthly_profile_refresh(spark, src, tables.profile.work_dir, as_of, fail_on_error=False)
    expl.prepare_inputs(spark, src, tables.exposure, tables.table(spark, "household_spine"))
    together(spark, lambda: expl.replace_exposure(spark, src, tables.exposure), lambda: build_segments(spark, src, tables))
    return tables


def build_segments(spark: SparkSession, src: Sources, tables: Deployment) -> None:
    """Replace all segment tables, resolved through the stored bridge."""
    tables.segments = segment_refresh(spark, src, tables.segments.work_dir, full_refresh=True, bridge=tables.table(spark, "identity_bridge"))
    metadata = tables.table(spark, "taxonomy_metadata")
    sinks.replace_table(tax.taxonomy_categories(metadata), tables.segments.path("taxonomy_categories"))


def full_build(spark: SparkSession, src: Sources, work_dir: str, as_of: dt.date) -> DataFrame:
    """Build everything; returns table_name, row_count and failed_checks of each table.

    A failing check is counted and stops nothing.
    """
    built = build_tables(spark, src, work_dir, as_of)
    tables = {name: built.table(spark, name) for name in built.paths()}
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()])
    report = quality_report(spark, src, built.profile, built.exposure, built.segments, work_dir, as_of, fail_on_error=False)
    failed = report.where((F.col("severity") == "error") & (F.col("failures") > 0)).groupBy(
        F.when(F.col("table_name") == "exposure", "campaign_exposure").otherwise(F.col("table_name")).alias("table_name")
    ).agg(F.count(F.lit(1)).alias("failed_checks"))
    return counts.join(failed, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("failed_checks", F.lit(0)).cast("bigint").alias("failed_checks"))
