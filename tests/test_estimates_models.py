"""Sketch estimates stay within 5% of exact counts; learned models beat chance
on held-out rows built by the test (values made up for the test)."""

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from kinsight import queries
from kinsight.operators import models


def test_segment_size_estimate_within_five_percent(spark, sf001):
    exact = queries.segment_sizes(spark, sf001)
    est = queries.segment_size_estimate(spark, sf001)
    joined = exact.join(est, ["segment_id", "segment_source"], "full")
    assert joined.where(F.col("households").isNull() | F.col("households_estimate").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("households_estimate") - F.col("households")) / F.col("households"))).first()[0]
    assert worst <= 0.05


def test_campaign_reach_estimate_within_five_percent(spark, sf001):
    exact = queries.campaign_daily_reach(spark, sf001)
    est = queries.campaign_reach_estimate(spark, sf001)
    j = exact.join(est.withColumnRenamed("impressions", "est_impressions"), ["campaign_id", "event_date"], "full")
    assert j.where(F.col("households").isNull() | F.col("households_estimate").isNull()).count() == 0
    assert j.where(F.col("impressions") != F.col("est_impressions")).count() == 0
    def rel(a, b):
        return F.abs(F.col(a) - F.col(b)) / F.col(b)

    worst = j.select(F.max(rel("households_estimate", "households")),
                     F.max(rel("cumulative_estimate", "cumulative_households"))).first()
    assert worst[0] <= 0.05 and worst[1] <= 0.05


def _spine_rows(spark, n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        inc = rnd.randint(1, 7)
        rows.append((f"H{i:06d}", rnd.choice(["M", "F"]), rnd.randint(1, 7), inc, "College", "Married",
                     "Homeowner", "I", rnd.randint(0, 1), "NY"))
    schema = ("household_id string, gender string, age_bucket int, income_bucket int, education string, "
              "marital_status string, home_ownership string, net_worth_bucket string, "
              "presence_of_children int, state string")
    return spark.createDataFrame(rows, schema)


def test_lookalike_model_separates_held_out_households(spark):
    spine = _spine_rows(spark, 2000, 1)
    # The seed audience is the high-income households; the model must find income.
    seed = spine.where(F.col("income_bucket") >= 6).select("household_id")
    frame = models.lookalike_training_frame(spine, seed)
    train, test = frame.randomSplit([0.7, 0.3], seed=3)
    model = models.fit_lookalike(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.9


def test_propensity_model_learns_from_exposure_counts(spark):
    spine = _spine_rows(spark, 1500, 2)
    rnd = random.Random(5)
    rows = []
    for i in range(1500):
        n = rnd.randint(1, 12)
        conv = n >= 8
        for k in range(n):
            rows.append((f"H{i:06d}", "LC1", conv, f"2026-06-{1 + k % 28:02d}"))
    exposure = spark.createDataFrame(rows, "household_id string, campaign_id string, has_conversion boolean, d string") \
        .withColumn("event_date", F.to_date("d")).drop("d")
    frame = models.propensity_frame(exposure, spine)
    train, test = frame.randomSplit([0.7, 0.3], seed=4)
    model = models.fit_propensity(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.9
