"""Reach of campaigns from theta sketches, which can also intersect and subtract.

One sketch for each campaign and date holds its households. Sketches merge
over any dates, so reports on several campaigns read these few rows and not
the exposure table. Counts up to the sketch's size are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^14 kept hashes: a standard error of 0.8% of the households of both sides together.
LG_K = 14


def daily_sketches(exposure: DataFrame) -> DataFrame:
    """campaign_id, event_date, reached; rows without a campaign or a household have no part."""
    return exposure.where("campaign_id is not null and household_id is not null").groupBy("campaign_id", "event_date").agg(
        F.theta_sketch_agg("household_id", LG_K).alias("reached"))


def campaign_sketches(daily: DataFrame) -> DataFrame:
    """campaign_id, reached over all dates of ``daily``."""
    return daily.groupBy("campaign_id").agg(F.theta_union_agg("reached", LG_K).alias("reached"))


def _households(sketch):
    return F.theta_sketch_estimate(sketch).cast("long")


def shared_reach(campaigns: DataFrame) -> DataFrame:
    """campaign_id, other_campaign_id, households, shared, only_here for every ordered pair of campaigns.

    The result is a matrix of campaigns, of which there are few; no household
    takes part in the pairing.
    """
    other = campaigns.select(F.col("campaign_id").alias("other_campaign_id"), F.col("reached").alias("other"))
    return campaigns.join(other, F.col("campaign_id") != F.col("other_campaign_id")).select(
        "campaign_id", "other_campaign_id", _households("reached").alias("households"),
        _households(F.theta_intersection("reached", "other")).alias("shared"),
        _households(F.theta_difference("reached", "other")).alias("only_here"))


def incremental_reach(campaigns: DataFrame) -> DataFrame:
    """rank, campaign_id, households, added, total: what each campaign adds to all larger ones.

    Campaigns go by reach, equal ones by id. ``added`` counts households that
    no campaign before reached, ``total`` those of all campaigns up to here.
    """
    sized = campaigns.withColumn("households", _households("reached"))
    order = Window.orderBy(F.desc("households"), "campaign_id")
    before = F.theta_union_agg("reached", LG_K).over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranked = sized.withColumn("rank", F.row_number().over(order)).withColumn("before", before)
    first = F.col("rank") == 1
    added = F.when(first, F.col("households")).otherwise(_households(F.theta_difference("reached", "before")))
    total = F.when(first, F.col("households")).otherwise(_households(F.theta_union("reached", "before", LG_K)))
    return ranked.select("rank", "campaign_id", "households", added.alias("added"), total.alias("total"))
