"""Moves stored exposures to the households of a new identity map.

The nightly load resolves each ad once, with the map of that night. After a
new map has arrived, this job resolves the log again, flags conversions under
the new map, replaces the stored table and reports which ads changed hands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinsight.operators import quality as qc
from kinsight.plans import exposure_load as expl
from kinsight.sources import sinks
from kinsight.sources.tables import Sources


def household_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """transaction_id, old_household_id, new_household_id and change: same, moved, gained or lost."""
    before, after = (df.select("transaction_id", F.col("household_id").alias(name))
                     for df, name in ((old, "old_household_id"), (new, "new_household_id")))
    change = (F.when(F.col("old_household_id").isNull(), "gained").when(F.col("new_household_id").isNull(), "lost")
              .when(F.col("old_household_id") == F.col("new_household_id"), "same").otherwise("moved"))
    return before.join(after, "transaction_id", "full").select("transaction_id", "old_household_id", "new_household_id", change.alias("change"))


def refresh_identities(spark: SparkSession, src: Sources, tables: expl.ExposureTables, run: str) -> DataFrame:
    """Resolve the stored exposure table under the map in ``src``; returns the changes, stored as ``changes-<run>``.

    The new rows and the changes are stored before the table is replaced. A
    run that is repeated after a stop finds them under its name and only
    replaces the table. Fails if an exposure's household isn't in the new map.
    """
    staged, changes = tables.path(f"refreshed-{run}"), tables.path(f"changes-{run}")
    if not sinks.path_exists(spark, f"{changes}/_SUCCESS"):
        expl.prepare_inputs(spark, src, tables)
        sinks.replace_table(expl.resolved_exposure(spark, src.ad_impressions, tables), staged, [expl.PARTITION])
        new = expl.read_exposure(spark, staged)
        unknown = new.join(src.id_links.select(F.col("hh_id").alias("household_id")), "household_id", "left_anti").count()
        if unknown:
            raise qc.QualityCheckFailed([("campaign_exposure", "household in the new identity map", unknown)])
        sinks.replace_table(household_changes(expl.read_exposure(spark, tables.target), new), changes)
    sinks.replace_table(expl.read_exposure(spark, staged), tables.target, [expl.PARTITION])
    return spark.read.parquet(changes)
