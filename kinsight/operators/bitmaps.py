"""Audiences as bitmaps over numbered households.

Every household gets a number, and each segment keeps one bitmap for every
32,768 numbers. Intersections and exclusions then read a few small rows of the
segments they name, never the membership fact, and their size is a bit count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32_768  # numbers that one of Spark's bitmaps covers
FILL = 30_000  # households of a hash block on average, so that nearly every block fits one bitmap
SEGMENT = ["segment_id", "segment_source"]


def numbered_households(households: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """household_id, number: a number of its own, from 1 on, for each distinct household.

    Hash blocks number their households independently, so no step orders them
    all and some numbers stay unused. Households in ``known``, an earlier
    result, keep their numbers, and new ones get later ones: stored bitmaps
    stay right. NULL households have none.
    """
    fresh = households.select("household_id").where("household_id is not null").distinct()
    first = 0
    if known is not None:
        fresh = fresh.join(known, "household_id", "left_anti")
        first = -(-(known.agg(F.max("number")).first()[0] or 0) // BITS)
    blocks = max(1, -(-fresh.count() // FILL))
    block = F.pmod(F.xxhash64("household_id"), F.lit(blocks))
    nth = F.row_number().over(Window.partitionBy("block").orderBy("household_id")) - 1
    # What a block holds beyond one bitmap goes on in a later one.
    bucket = F.col("block") + F.lit(blocks) * F.floor(F.col("nth") / BITS) + F.lit(first)
    numbers = fresh.withColumn("block", block).withColumn("nth", nth).select(
        "household_id", (bucket * BITS + F.col("nth") % BITS + 1).cast("long").alias("number"))
    return numbers if known is None else known.select("household_id", "number").unionByName(numbers)


def segment_bitmaps(fact: DataFrame, numbers: DataFrame) -> DataFrame:
    """segment_id, segment_source, bucket, members: who holds each segment."""
    return fact.join(numbers, "household_id").groupBy(*SEGMENT, F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members"))


def holding_any(bitmaps: DataFrame, segments: DataFrame) -> DataFrame:
    """bucket, members: households that hold at least one of ``segments``."""
    return bitmaps.join(segments.select(*SEGMENT).distinct(), SEGMENT, "left_semi").groupBy("bucket").agg(
        F.bitmap_or_agg("members").alias("members"))


def in_all(audiences: Sequence[DataFrame]) -> DataFrame:
    """bucket, members: households in every one of ``audiences``."""
    return reduce(DataFrame.unionByName, audiences).groupBy("bucket").agg(
        F.bitmap_and_agg("members").alias("members"), F.count(F.lit(1)).alias("n")).where(F.col("n") == len(audiences)).drop("n")


def in_any(audiences: Sequence[DataFrame]) -> DataFrame:
    """bucket, members: households in at least one of ``audiences``."""
    return reduce(DataFrame.unionByName, audiences).groupBy("bucket").agg(F.bitmap_or_agg("members").alias("members"))


def audience_size(audience: DataFrame, without: DataFrame | None = None) -> int:
    """Households of an audience, less those that are also in ``without``."""
    total = audience.agg(F.sum(F.bitmap_count("members"))).first()[0] or 0
    return total - (audience_size(in_all([audience, without])) if without is not None else 0)


def _is_set(members: Column, number: Column) -> Column:
    """Whether the bit of ``number`` is 1; NULL for a NULL bitmap."""
    position = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring(members, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1


def audience_households(numbers: DataFrame, audience: DataFrame, without: DataFrame | None = None) -> DataFrame:
    """household_id of an audience, leaving out those that are also in ``without``."""
    found = numbers.withColumn("bucket", F.bitmap_bucket_number("number")).join(audience, "bucket").where(
        _is_set(F.col("members"), F.col("number")))
    if without is not None:
        found = found.join(without.withColumnRenamed("members", "unwanted"), "bucket", "left").where(
            ~F.coalesce(_is_set(F.col("unwanted"), F.col("number")), F.lit(False)))
    return found.select("household_id")
