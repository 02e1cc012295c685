"""Segment refresh jobs.

Nightly: rebuild the taxonomy metadata and the device snapshot, merge the
per-type taxonomy memberships insert-only (they only grow), then replace the
unified fact (clustered by segment) and the dictionary, and run the checks.

Weekly: the same, but the four per-type targets are replaced from the current
feed, so departed memberships disappear. The exposure table is never touched here.

Tables under the run's folder: ``taxonomy_metadata``, ``device_snapshot``,
``taxonomy_<type>`` for each identity type, ``persona_memberships``, ``household_segments``,
``segment_dictionary`` and ``checks``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinsight.operators import identity as idn
from kinsight.operators import profiles as prof
from kinsight.operators import quality as qc
from kinsight.operators import segments as seg
from kinsight.operators import taxonomy as tax
from kinsight.session import together
from kinsight.sources import sinks
from kinsight.sources.tables import Sources

MEMBERSHIP_KEYS = ["household_id", "segment_id"]


@dataclass
class SegmentRun:
    work_dir: str
    failed_checks: list = field(default_factory=list)

    def path(self, name: str) -> str:
        return os.path.join(self.work_dir, name)


def refresh_taxonomy_targets(spark: SparkSession, src: Sources, run: SegmentRun, bridge: DataFrame,
                             metadata: DataFrame, full_refresh: bool = False) -> DataFrame:
    """Merge (or replace) the per-type taxonomy targets; returns their union.

    One pass over the feed resolves every type; each type's slice is then
    written to its own target.
    """
    members = seg.taxonomy_memberships(src.segment_members, metadata, bridge)
    staged = run.path("taxonomy_resolved")
    sinks.replace_table(members, staged)
    members = spark.read.parquet(staged)

    def refresh(id_type: str) -> None:
        delta = members.where(F.col("id_type") == id_type).select(
            "household_id", "segment_id", "segment_source")
        sinks.refresh_table(spark, delta, run.path(f"taxonomy_{id_type}"), MEMBERSHIP_KEYS, full=full_refresh)

    together(spark, *[partial(refresh, id_type) for id_type in idn.BRIDGE_TYPES])
    return taxonomy_rows(spark, run)


def taxonomy_rows(spark: SparkSession, run: SegmentRun) -> DataFrame:
    """The rows of all per-type targets."""
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(run.path(f"taxonomy_{t}")).select(
            "household_id", "segment_id", F.lit(t).alias("id_type"), "segment_source") for t in idn.BRIDGE_TYPES])


def segment_refresh(spark: SparkSession, src: Sources, work_dir: str, full_refresh: bool = False,
                    fail_on_error: bool = False, bridge: DataFrame | None = None) -> SegmentRun:
    """One nightly (or, with ``full_refresh``, weekly) segment build.

    Pass the stored ``bridge`` where there is one; else the run stores its own,
    because three joins read it.
    """
    run = SegmentRun(work_dir)
    sinks.replace_table(tax.taxonomy_metadata(src.segment_taxonomy), run.path("taxonomy_metadata"))
    metadata = spark.read.parquet(run.path("taxonomy_metadata"))
    sinks.replace_table(seg.device_audience_snapshot(src.device_audience_feed), run.path("device_snapshot"))
    snapshot = spark.read.parquet(run.path("device_snapshot"))

    if bridge is None:
        sinks.write_clustered(idn.identity_bridge(src.id_links), run.path("bridge"), ["identity", "household_id"])
        bridge = spark.read.parquet(run.path("bridge"))
    rep = prof.representative_profiles(src.id_links, src.consumer_profiles)
    taxonomy_part, *_ = together(
        spark,
        lambda: refresh_taxonomy_targets(spark, src, run, bridge, metadata, full_refresh),
        lambda: sinks.replace_table(seg.persona_memberships(rep, src.persona_codes), run.path("persona_memberships")),
        lambda: sinks.replace_table(qc.device_snapshot_checks(snapshot), run.path("device_snapshot_checks")),
        lambda: sinks.replace_table(seg.segment_dictionary(metadata, src.tv_segments, snapshot, src.persona_codes),
                                    run.path("segment_dictionary")))
    fact = seg.household_segments(
        taxonomy_part,
        seg.ip_memberships(src.tv_segments, bridge),
        seg.device_memberships(snapshot, bridge),
        spark.read.parquet(run.path("persona_memberships")),
    )
    # Audiences look the fact up by segment; erasures and profiles by household.
    # It is written first, so that choosing the layout doesn't resolve all feeds twice.
    sinks.replace_table(fact, run.path("resolved_segments"))
    sinks.write_interleaved(spark.read.parquet(run.path("resolved_segments")), run.path("household_segments"), ["segment_id", "household_id"])
    report = qc.segment_checks(spark.read.parquet(run.path("household_segments")),
                               spark.read.parquet(run.path("segment_dictionary")))
    sinks.replace_table(report, run.path("checks"))
    run.failed_checks = qc.failed_error_checks(spark.read.parquet(run.path("checks")))
    if run.failed_checks and fail_on_error:
        raise qc.QualityCheckFailed(run.failed_checks)
    return run


def fact_rows(spark: SparkSession, run: SegmentRun) -> DataFrame:
    return spark.read.parquet(run.path("household_segments")).select(
        "household_id", "segment_id", "segment_source")


def dictionary_rows(spark: SparkSession, run: SegmentRun) -> DataFrame:
    return spark.read.parquet(run.path("segment_dictionary"))
