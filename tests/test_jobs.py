"""Jobs that write tables: reruns, restarts, grow-only merges and full refreshes."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kinsight import queries
from kinsight.operators.quality import QualityCheckFailed
from kinsight.plans import segment_refresh
from kinsight.sources.tables import SCHEMAS, Sources

from compare import normalize

AS_OF = dt.date(2026, 7, 1)


def rows(df):
    return normalize(tuple(r) for r in df.collect())


def _copy_with_half_memberships(spark, src_dir):
    out = tempfile.mkdtemp(prefix="shrunk-")
    for name in SCHEMAS:
        df = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(src_dir, f"{name}.parquet"))
        if name == "segment_members":
            df = df.where(F.col("segment") % 2 == 0)  # a smaller feed for the next night
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_taxonomy_targets_grow_until_the_weekly_full_refresh(spark, sf0001):
    work = tempfile.mkdtemp(prefix="seg-")
    first = segment_refresh.segment_refresh(spark, Sources(spark, sf0001), work)
    before = rows(segment_refresh.fact_rows(spark, first))
    assert before == rows(queries.household_segments(spark, sf0001))

    shrunk = _copy_with_half_memberships(spark, sf0001)
    nightly = segment_refresh.segment_refresh(spark, Sources(spark, shrunk), work)
    after_nightly = rows(segment_refresh.fact_rows(spark, nightly))
    tax_before = {r for r in before if r[2] == "taxonomy"}
    assert tax_before <= set(after_nightly)  # nothing departed yet

    weekly = segment_refresh.segment_refresh(spark, Sources(spark, shrunk), work, full_refresh=True)
    assert rows(segment_refresh.fact_rows(spark, weekly)) == rows(queries.household_segments(spark, shrunk))
