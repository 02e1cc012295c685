"""Streams give the same rows however the files fall into micro-batches, and after a restart."""

import pytest
from pyspark.sql import functions as F

from compare import normalize, spark_rows

from kinsight import queries
from kinsight.sources.tables import Sources
from kinsight.streaming.exposure_stream import exposure_stream_load
from kinsight.streaming.impression_dedup import first_copies, impression_stream_dedup


@pytest.fixture(scope="module")
def log_parts(spark, sf0001):
    """The log in three parts, in the order of delivery."""
    log = Sources(spark, sf0001).ad_impressions
    days = [r[0] for r in log.select(F.to_date("delivered_at")).distinct().orderBy(F.to_date("delivered_at")).collect()]
    part = F.when(F.to_date("delivered_at") < F.lit(days[len(days) // 3]), 0).when(
        F.to_date("delivered_at") < F.lit(days[2 * len(days) // 3]), 1).otherwise(2)
    return [log.where(part == i) for i in range(3)]


def test_restarted_dedup_emits_no_transaction_twice(spark, sf0001, log_parts, tmp_path):
    landing, args = str(tmp_path / "landing"), (str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    for part in log_parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        got = impression_stream_dedup(spark, landing, *args, files_per_trigger=1)
    assert got.count() == got.select("transaction_id").distinct().count()
    want = first_copies(Sources(spark, sf0001).ad_impressions)
    keys = ["transaction_id", "delivered_at"]
    assert normalize(spark_rows(got.select(*keys))[1]) == normalize(spark_rows(want.select(*keys))[1])


def test_exposure_stream_equals_the_batch_table(spark, sf0001, log_parts, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for part in reversed(log_parts):  # the latest deliveries first
        part.coalesce(1).write.mode("append").parquet(landing)
        got = exposure_stream_load(spark, Sources(spark, sf0001), landing, work)
    want = queries.campaign_exposure(spark, sf0001)
    assert normalize(spark_rows(got.select(*want.columns))[1]) == normalize(spark_rows(want)[1])


def test_exposure_stream_query_equals_the_batch_table(spark, sf0001):
    got, want = queries.exposure_stream_load(spark, sf0001), queries.campaign_exposure(spark, sf0001)
    assert normalize(spark_rows(got.select(*want.columns))[1]) == normalize(spark_rows(want)[1])
