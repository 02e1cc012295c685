"""A load stopped inside a merge, input folders that change, and reports that read few columns."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from kinsight import queries

from compare import normalize


def rows(df):
    return normalize(tuple(r) for r in df.collect())


def test_a_new_link_shows_in_the_next_call(spark, sf0001, tmp_path):
    folder = tmp_path / "feeds"
    (folder / "id_links.parquet").mkdir(parents=True)
    shutil.copy(os.path.join(sf0001, "id_links.parquet"), folder / "id_links.parquet" / "part-0.parquet")
    before = queries.identity_bridge(spark, str(folder)).count()
    link = spark.read.parquet(str(folder / "id_links.parquet")).where("id_type = 'ctv' and identity is not null").limit(1)
    # A television made up for this test.
    link.withColumn("identity", F.lit("ctv-made-up")).write.mode("append").parquet(str(folder / "id_links.parquet"))
    assert queries.identity_bridge(spark, str(folder)).count() == before + 1


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segment_size_estimates_stay_within_five_percent(spark, data_root, size):
    folder = os.path.join(data_root, size)
    exact = queries.segment_sizes(spark, folder)
    both = exact.join(queries.segment_size_estimate(spark, folder), ["segment_id", "segment_source"])
    assert both.count() == exact.count()
    assert both.where("abs(households_estimate - households) > 0.05 * households").count() == 0


def test_campaign_reports_read_no_wide_columns(spark, sf0001):
    plan = queries.campaign_frequency_distribution(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "campaign_id" in plan and "raw_user_agent" not in plan and "matched_targeting_items" not in plan
