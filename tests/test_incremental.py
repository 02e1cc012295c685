"""Merges and incremental loads on small built tables (values made up for the tests)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kinsight.operators import quality as qc

SCHEMA = "transaction_id string, household_id string, v int, event_date date"
D1, D2, D3 = dt.date(2026, 6, 1), dt.date(2026, 6, 2), dt.date(2026, 6, 3)


def table(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select(
        "transaction_id", "household_id", "v", "event_date").collect())


def test_checks_of_changed_partitions_add_up_to_those_of_the_table(spark):
    rows = spark.createDataFrame([("a", "H1", True, D1), ("a", "H9", None, D2), (None, None, True, D2), ("b", "H9", True, D3)],
                                 "transaction_id string, household_id string, has_conversion boolean, event_date date")
    spine = spark.createDataFrame([("H1",), ("H1",), ("H2",)], "household_id string")
    parts = [qc.exposure_failures(rows.where(F.col("event_date") == day), spine, "event_date").first() for day in (D1, D2, D3)]
    total = {name: sum(p[name] for p in parts) for name in qc.EXPOSURE_ROW_CHECKS}
    want = qc.exposure_checks(rows, spine)
    assert sorted(qc.exposure_report(spark, total, 1).select(*want.columns).collect()) == sorted(want.collect())
