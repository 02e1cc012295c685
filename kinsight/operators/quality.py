"""Declared data tests as DataFrame jobs.

Each check yields one report row (table_name, check_name, severity,
expensive, failures); 0 failures is a pass. Row-level checks of one table
are folded into a single conditional aggregation, so a table is scanned once
for all of them; grain checks group by their key columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "check_name", "severity", "expensive", "failures"]
SOURCE_TAGS = ["taxonomy", "ip", "device", "persona"]


@dataclass(frozen=True)
class RowCheck:
    """A check counting offending rows: ``offending`` is true for a bad row."""
    name: str
    offending: Column
    severity: str = "error"
    expensive: bool = False


def not_null(col: str) -> RowCheck:
    return RowCheck(f"not_null_{col}", F.col(col).isNull())


def accepted_values(col: str, values: list[str]) -> RowCheck:
    # NULL passes, as the declared test specifies.
    return RowCheck(f"accepted_values_{col}", F.col(col).isNotNull() & ~F.col(col).isin(values))


def value_range(name: str, col: str, lo, hi, severity: str = "warn") -> RowCheck:
    return RowCheck(name, F.col(col).isNotNull() & ~F.col(col).between(lo, hi), severity)


def _row(table: str, name: str, severity: str, expensive: bool, failures: Column) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
            F.lit(severity).alias("severity"), F.lit(expensive).alias("expensive"),
            failures.cast("bigint").alias("failures")]


def row_checks(df: DataFrame, table: str, checks: list[RowCheck]) -> DataFrame:
    """All row-level checks of one table in one pass, one report row per check."""
    agg = df.agg(*[F.count_if(c.offending).alias(f"_c{i}") for i, c in enumerate(checks)])
    parts = [agg.select(*_row(table, c.name, c.severity, c.expensive, F.col(f"_c{i}")))
             for i, c in enumerate(checks)]
    return reduce(DataFrame.unionByName, parts)


def grain_check(df: DataFrame, table: str, cols: list[str], name: str = "grain",
                expensive: bool = False, severity: str = "error", non_null: bool = False) -> DataFrame:
    """Number of key groups holding more than one row (NULLs group together).

    With ``non_null`` the groups with a NULL key are ignored, as a uniqueness
    test on one column does.
    """
    src = df
    if non_null:
        src = src.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    groups = src.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return repeats_check(groups, table, name, expensive, severity)


def repeats_check(repeated: DataFrame, table: str, name: str, expensive: bool = False, severity: str = "error") -> DataFrame:
    """The report row of a grain check whose repeated keys are known, one to a row."""
    return repeated.agg(F.count(F.lit(1)).alias("_f")).select(
        *_row(table, name, severity, expensive, F.col("_f")))


def relationship_check(child: DataFrame, parent: DataFrame, key: str, table: str, name: str,
                       expensive: bool = False) -> DataFrame:
    """Rows whose non-NULL key is missing from the parent."""
    missing = child.where(F.col(key).isNotNull()).join(
        parent.select(key).distinct(), key, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("_f")).select(
        *_row(table, name, "error", expensive, F.col("_f")))


def union_reports(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).select(*REPORT_COLUMNS)


def spine_checks(spine: DataFrame) -> DataFrame:
    t = "household_spine"
    return union_reports([
        grain_check(spine, t, ["snapshot_date", "household_id"]),
        grain_check(spine, t, ["household_id"], name="unique_household_id", non_null=True),
        row_checks(spine, t, [
            not_null("household_id"), not_null("snapshot_date"),
            value_range("income_range", "income", 0, 200000),
        ]),
    ])


def exposure_checks(exposure: DataFrame, spine: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """``repeated`` holds the transactions that occur more than once, where they are already known."""
    t = "exposure"
    if repeated is None:
        grain = grain_check(exposure, t, ["transaction_id"], name="unique_transaction_id", expensive=True, non_null=True)
    else:
        grain = repeats_check(repeated, t, "unique_transaction_id", expensive=True)
    return union_reports([
        row_checks(exposure, t, [not_null("household_id"), not_null("transaction_id"),
                                 not_null("event_date"), not_null("has_conversion")]),
        grain,
        relationship_check(exposure, spine, "household_id", t, "household_in_spine", expensive=True),
    ])


EXPOSURE_ROW_CHECKS = ["not_null_household_id", "not_null_transaction_id", "not_null_event_date", "not_null_has_conversion", "household_in_spine"]


def exposure_failures(exposure: DataFrame, spine: DataFrame, part: str) -> DataFrame:
    """Failures of each of ``EXPOSURE_ROW_CHECKS`` in every partition of the exposure table, in one pass.

    Partitions add up, so after a write only the changed ones need counting.
    """
    known = spine.select("household_id").distinct().withColumn("_known", F.lit(True))
    rows = exposure.groupBy(F.col(part).alias("part"), "household_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("transaction_id").isNull()).alias("no_transaction"),
        F.count_if(F.col("event_date").isNull()).alias("no_date"), F.count_if(F.col("has_conversion").isNull()).alias("no_flag"))
    nobody = F.col("household_id").isNull()
    counts = [F.when(nobody, F.col("n")), F.col("no_transaction"), F.col("no_date"), F.col("no_flag"),
              F.when(~nobody & F.col("_known").isNull(), F.col("n"))]
    return rows.join(known, "household_id", "left").groupBy("part").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in zip(EXPOSURE_ROW_CHECKS, counts)])


def exposure_report(spark, failures: dict[str, int], repeated: int) -> DataFrame:
    """The rows of :func:`exposure_checks` from failures that are already counted."""
    rows = [(name, name == "household_in_spine", n) for name, n in failures.items()] + [("unique_transaction_id", True, repeated)]
    return spark.range(1).select(F.inline(F.array(*[F.struct(*_row("exposure", name, "error", expensive, F.lit(n))) for name, expensive, n in rows])))


def segment_checks(fact: DataFrame, dictionary: DataFrame) -> DataFrame:
    return union_reports([
        grain_check(fact, "household_segments", ["household_id", "segment_id", "segment_source"],
                    expensive=True),
        row_checks(fact, "household_segments", [
            not_null("household_id"), not_null("segment_id"), not_null("segment_source"),
            accepted_values("segment_source", SOURCE_TAGS)]),
        grain_check(dictionary, "segment_dictionary", ["segment_id", "segment_source"]),
        row_checks(dictionary, "segment_dictionary", [
            not_null("segment_id"), not_null("segment_source"),
            accepted_values("segment_source", SOURCE_TAGS)]),
    ])


def device_snapshot_checks(snapshot: DataFrame) -> DataFrame:
    t = "device_audience_snapshot"
    return union_reports([
        grain_check(snapshot, t, ["device_id", "audience_name"]),
        row_checks(snapshot, t, [not_null("device_id"), not_null("audience_name")]),
    ])


def bridge_checks(bridge: DataFrame) -> DataFrame:
    return grain_check(bridge, "identity_bridge", ["identity", "id_type", "household_id"])


def mart_checks(mart: DataFrame, table: str) -> DataFrame:
    return union_reports([
        grain_check(mart, table, ["snapshot_date", "household_id"]),
        row_checks(mart, table, [not_null("household_id"), not_null("snapshot_date")]),
    ])


def without_expensive(report: DataFrame, skip_expensive: bool) -> DataFrame:
    return report.where(~F.col("expensive")) if skip_expensive else report


class QualityCheckFailed(RuntimeError):
    """Raised by a job when an error-severity check has failures."""

    def __init__(self, failed: list[tuple[str, str, int]]):
        self.failed = failed
        super().__init__("failed checks: " + ", ".join(f"{t}.{c}={n}" for t, c, n in failed))


def failed_error_checks(report: DataFrame) -> list[tuple[str, str, int]]:
    """The failing error checks of a report (a handful of rows, safe to collect)."""
    rows = report.where((F.col("severity") == "error") & (F.col("failures") > 0)).collect()
    return [(r.table_name, r.check_name, r.failures) for r in rows]
