"""What campaigns achieve: conversion lift, last-touch credit, who was reached, how
often an ad is repeated and the identities to show it again.

A household is reached by a campaign when one of its resolved transactions has
a log row of that campaign.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def reached_households(impressions: DataFrame, resolved: DataFrame) -> DataFrame:
    """Distinct (campaign_id, household_id); ``resolved`` gives each transaction's household."""
    rows = impressions.select("transaction_id", "campaign_id").where(F.col("campaign_id").isNotNull())
    return (rows.join(resolved.select("transaction_id", "household_id"), "transaction_id")
            .select("campaign_id", "household_id").distinct())


def campaign_conversion_lift(reached: DataFrame, conversions: DataFrame, households: DataFrame) -> DataFrame:
    """Conversion rate of reached households over that of all others, per campaign.

    ``households`` holds each household once. The lift is NULL where no
    unexposed household converted.
    """
    converted = conversions.where(F.col("campaign_id").isNotNull()).select(
        "household_id", "campaign_id", F.lit(1).alias("_converted"))
    exposed = reached.join(converted, ["household_id", "campaign_id"], "left").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("exposed_households"), F.count("_converted").alias("exposed_converted"))
    totals = converted.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_all"))
    everyone = households.agg(F.count("household_id")).scalar()
    lift = (F.col("exposed_converted") / F.col("exposed_households")) / (
        F.col("unexposed_converted") / F.col("unexposed_households"))
    return (
        exposed.join(totals, "campaign_id", "left")
        .withColumn("unexposed_households", everyone - F.col("exposed_households"))
        .withColumn("unexposed_converted", F.coalesce("_all", F.lit(0)) - F.col("exposed_converted"))
        .select("campaign_id", "exposed_households", "exposed_converted", "unexposed_households",
                "unexposed_converted", F.when(F.col("unexposed_converted") > 0, lift).alias("lift"))
    )


def last_touch_attribution(impressions: DataFrame, resolved: DataFrame, conversion_times: DataFrame) -> DataFrame:
    """Each conversion with the campaign's last ad that its household saw before.

    Touches are reduced to one row per transaction and then to one per
    conversion, both with partial aggregation, so a household with very many
    impressions is never held as a group. Ties go to the smallest transaction,
    placement and creative.
    """
    rows = impressions.select("transaction_id", "campaign_id", "event_start_time", "placement_id", "creative_id")
    keys = ["household_id", "campaign_id"]
    touches = (
        rows.join(resolved.select("transaction_id", "household_id"), "transaction_id")
        .join(conversion_times, keys)
        .where(F.col("event_start_time") <= F.col("converted_at"))
        .groupBy(*keys, "transaction_id")
        .agg(F.min(F.struct((-F.unix_micros("event_start_time")).alias("age"), "transaction_id", "placement_id",
                            "creative_id", "event_start_time")).alias("t"))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("touches"), F.min("t").alias("t"))
    )
    return conversion_times.join(touches, keys, "left").select(
        *keys, "converted_at", F.coalesce("touches", F.lit(0)).cast("bigint").alias("touches"),
        F.col("t.event_start_time").alias("touched_at"), "t.transaction_id", "t.placement_id", "t.creative_id")


def retargeting_export(reached: DataFrame, conversions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Identities that lead to reached households without a conversion, per campaign.

    An identity that also leads to a converted household stays out, so nobody
    is shown an ad for what the household has bought.
    """
    pairs = (
        reached.select("campaign_id", "household_id", F.lit(False).alias("converted"))
        .unionByName(conversions.where(F.col("campaign_id").isNotNull())
                     .select("campaign_id", "household_id", F.lit(True).alias("converted")))
        .groupBy("campaign_id", "household_id").agg(F.max("converted").alias("converted"))
    )
    edges = bridge.where(F.col("identity").isNotNull()).select("household_id", "id_type", "identity").distinct()
    return (
        edges.join(pairs, "household_id")
        .groupBy("campaign_id", "id_type", "identity")
        .agg(F.count(F.lit(1)).alias("households"), F.max("converted").alias("_converted"))
        .where(~F.col("_converted")).drop("_converted")
    )


INDEX_ATTRIBUTES = ("gender", "ethnicity", "education", "marital_status", "state", "age_bucket", "income_bucket", "homeowner")


def campaign_demographic_index(reached: DataFrame, conversions: DataFrame, mart: DataFrame,
                               attributes: Sequence[str] = INDEX_ATTRIBUTES) -> DataFrame:
    """How common each attribute value is among a campaign's reached households, against all households.

    An index of 100 means as common as everywhere. NULL is a value of its own.
    ``mart`` may repeat rows; each household counts once.
    """
    homes = mart.select("household_id", *[F.col(a).cast("string").alias(a) for a in attributes]).distinct()

    def by_value(rows: DataFrame, keys: list[str], *counts: Column) -> DataFrame:
        # Whole combinations are counted first, so that few rows are left to be spread over the attributes.
        combined = rows.groupBy(*keys, *attributes).agg(*counts)
        names = [c for c in combined.columns if c not in (*keys, *attributes)]
        pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes]))
        return combined.select(*keys, pairs.alias("_p"), *names).groupBy(*keys, "_p.attribute", "_p.value").agg(
            *[F.sum(n).alias(n) for n in names])

    converted = conversions.where(F.col("campaign_id").isNotNull()).select("household_id", "campaign_id", F.lit(1).alias("_converted"))
    seen = reached.join(converted, ["household_id", "campaign_id"], "left").join(homes, "household_id")
    found = by_value(seen, ["campaign_id"], F.count(F.lit(1)).alias("reached_households"), F.count("_converted").alias("converted_households"))
    everyone = by_value(homes, [], F.count(F.lit(1)).alias("all_households"))
    reach = F.sum("reached_households").over(Window.partitionBy("campaign_id", "attribute"))
    total = homes.agg(F.count(F.lit(1))).scalar()
    return (
        found.withColumn("_reach", reach).alias("f")
        .join(everyone.alias("e"), (F.col("f.attribute") == F.col("e.attribute")) & F.col("f.value").eqNullSafe(F.col("e.value")))
        .select("campaign_id", "f.attribute", "f.value", "reached_households", "converted_households", "all_households",
                (100 * (F.col("reached_households") / F.col("_reach")) / (F.col("all_households") / total)).alias("reach_index"))
    )


def creative_repetition(impressions: DataFrame, resolved: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often households see a creative again within one viewing session.

    A view that starts more than ``gap_minutes`` after the one before it opens
    a session. A household's views are put in order within each hour only, and
    hours are linked through one row each, so a household with very many views
    is spread over as many tasks as it has hours.
    """
    gap = F.expr(f"interval {int(gap_minutes)} minutes")
    views = (
        impressions.select("transaction_id", "creative_id", F.col("event_start_time").alias("start")).distinct()
        .join(resolved.select("transaction_id", "household_id"), "transaction_id")
        .withColumn("hour", F.date_trunc("hour", "start"))
    )
    keys = ["household_id", "hour"]
    within = Window.partitionBy(*keys).orderBy("start")
    before = F.lag("start").over(within)
    opened = views.withColumn("_opens", F.when(F.col("start") > before + gap, F.col("start")))
    opened = opened.withColumn("_session", F.max("_opens").over(within))

    hours = opened.groupBy(*keys).agg(F.min("start").alias("first"), F.max("start").alias("last"), F.max("_opens").alias("_opens"))
    order = Window.partitionBy("household_id").orderBy("hour")
    earlier = F.lag("last").over(order)
    fresh = F.when(earlier.isNull() | (F.col("first") > earlier + gap), F.col("first"))
    carried = F.max(F.coalesce("_opens", "_fresh")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.withColumn("_fresh", fresh).select(*keys, F.coalesce("_fresh", carried).alias("_entry"))

    return (
        opened.join(hours, keys).where(F.col("creative_id").isNotNull())
        .groupBy("household_id", F.coalesce("_session", "_entry").alias("session"), "creative_id").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("creative_id").agg(F.sum("n").alias("views"), F.count(F.lit(1)).alias("sessions"), F.max("n").alias("max_views"))
        .select("creative_id", "views", "sessions", (F.col("views") - F.col("sessions")).alias("repeat_views"), "max_views")
    )
