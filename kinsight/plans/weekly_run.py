"""The weekly run: every nightly table is rebuilt from scratch, but for the protected exposure table.

The ad server keeps its log only for a while. So the exposure table, whose
older rows can't be built again, only takes rows with a new transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinsight.plans import exposure_load as expl
from kinsight.plans.full_build import Deployment, build_segments
from kinsight.sources import sinks
from kinsight.sources.tables import PERSONA_CODES, Sources, load_seed

PROTECTED = ("campaign_exposure",)
NIGHTLY = ("identity_bridge", "taxonomy_metadata", "taxonomy_categories", "taxonomy_memberships", "device_audience_snapshot",
           "persona_memberships", "household_segments", "segment_dictionary", *PROTECTED)


def _row_counts(spark: SparkSession, tables: Deployment) -> dict[str, int]:
    """Stored rows of each table; 0 for one that isn't stored yet."""
    paths = tables.paths()
    return {name: tables.table(spark, name).agg(F.count(F.lit(1))).first()[0] if sinks.path_exists(spark, paths[name][0]) else 0
            for name in NIGHTLY}


def weekly_full_run(spark: SparkSession, src: Sources, work_dir: str, persona_csv: str) -> DataFrame:
    """Refresh all nightly tables in full; returns table_name, rows_before, rows_after, rebuilt.

    ``persona_csv`` is the persona lookup, a CSV file with a header.
    """
    src = Sources(spark, src.data_dir, **{**src.replaced, "persona_codes": load_seed(spark, persona_csv, PERSONA_CODES)})
    tables = Deployment(work_dir)
    before = _row_counts(spark, tables)
    expl.prepare_inputs(spark, src, tables.exposure)
    sinks.refresh_table(spark, expl.resolved_exposure(spark, src.ad_impressions, tables.exposure), tables.exposure.target, ["transaction_id"],
                        full=True, protected=True, partition_by=[expl.PARTITION])
    build_segments(spark, src, tables)
    after = _row_counts(spark, tables)
    return spark.createDataFrame([(name, before[name], after[name], name not in PROTECTED) for name in NIGHTLY],
                                 "table_name string, rows_before long, rows_after long, rebuilt boolean")
