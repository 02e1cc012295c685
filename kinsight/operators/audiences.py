"""Audience queries and campaign reporting over the segment fact, the
dictionary and the exposure table.

Facts are only ever semi-joined or grouped, so no audience is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinsight.functions.decode import normalize_name

# Sketch precision: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14


def level_segments(dictionary: DataFrame, levels: Mapping[str, str]) -> DataFrame:
    """Taxonomy segment ids whose levels equal every fixed value (l1..l5 -> value)."""
    cond = F.col("segment_source") == "taxonomy"
    for level, value in levels.items():
        cond = cond & (F.col(f"segment_{level}") == F.lit(value))
    return dictionary.where(cond).select("segment_id").distinct()


def audience_by_level(fact: DataFrame, dictionary: DataFrame, levels: Mapping[str, str]) -> DataFrame:
    """Distinct households holding any taxonomy segment under the given levels."""
    segs = level_segments(dictionary, levels)
    return (
        fact.where(F.col("segment_source") == "taxonomy")
        .join(segs, "segment_id", "left_semi")
        .select("household_id").distinct()
    )


def search_segments(dictionary: DataFrame, text: str) -> DataFrame:
    """(segment_id, segment_source) whose display name contains ``text``, any case."""
    return (
        dictionary.where(F.lower(F.col("segment_name")).contains(text.lower()))
        .select("segment_id", "segment_source").distinct()
    )


def audience_by_search(fact: DataFrame, dictionary: DataFrame, text: str) -> DataFrame:
    """Households holding a segment found by name, with how many they hold."""
    segs = search_segments(dictionary, text)
    return (
        fact.join(segs, ["segment_id", "segment_source"], "left_semi")
        .groupBy("household_id")
        .agg(F.count(F.lit(1)).alias("matched_segments"))
    )


def audience_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Households in both audiences."""
    return a.select("household_id").intersect(b.select("household_id"))


def audience_exclude(a: DataFrame, b: DataFrame) -> DataFrame:
    """Households in ``a`` and not in ``b``; an anti-join, so NULLs cannot empty it."""
    return a.select("household_id").distinct().join(
        b.select("household_id"), "household_id", "left_anti")


def audience_profile(audience: DataFrame, mart: DataFrame) -> DataFrame:
    """Weighted (state, gender) distribution of an audience over the individual mart.

    The share divides by the total over the grouped rows, which number at
    most the distinct (state, gender) pairs.
    """
    grouped = (
        mart.join(audience.select("household_id").distinct(), "household_id", "left_semi")
        .groupBy("state", "gender")
        .agg(F.sum("weight").alias("weight_sum"))
    )
    total = F.sum("weight_sum").over(Window.partitionBy())
    return grouped.select("state", "gender", "weight_sum", (F.col("weight_sum") / total).alias("share"))


def segment_sizes(fact: DataFrame) -> DataFrame:
    """Exact distinct households per (segment_id, segment_source)."""
    return fact.groupBy("segment_id", "segment_source").agg(
        F.count_distinct("household_id").alias("households"))


def segment_size_estimate(fact: DataFrame) -> DataFrame:
    """Sketched household count per segment: near exact for small ones, within about 1% for large ones."""
    return fact.groupBy("segment_id", "segment_source").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("household_id", HLL_LG_K)).cast("double").alias("households_estimate"))


def category_members(fact: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct (household_id, category) from taxonomy memberships and level 1."""
    cats = dictionary.where(F.col("segment_source") == "taxonomy").select(
        "segment_id", F.col("segment_l1").alias("category")).distinct()
    return (
        fact.where(F.col("segment_source") == "taxonomy")
        .join(cats, "segment_id")
        .select("household_id", "category").distinct()
    )


def _words(name: str):
    """Distinct topic words of a display name."""
    parts = F.split(normalize_name(name), "[-/]")
    return F.array_distinct(F.filter(parts, lambda w: ~w.isin("", "and")))


def segment_overlap_by_source(fact: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Household overlap of each taxonomy category with TV and device segments whose names share a word.

    Households meet only over pairs on one topic, so no household's categories
    are multiplied with all of its segments.
    """
    members = category_members(fact, dictionary)
    sizes = members.groupBy("category").agg(F.count(F.lit(1)).alias("category_households"))
    topics = sizes.withColumn("word", F.explode(_words("category")))
    keys = ["segment_id", "segment_source"]
    other = fact.where(F.col("segment_source").isin("ip", "device")).select("household_id", *keys).distinct()
    named = dictionary.where(F.col("segment_source").isin("ip", "device")).select(
        *keys, F.explode(_words("segment_name")).alias("word"))
    counts = other.groupBy(*keys).agg(F.count(F.lit(1)).alias("segment_households"))
    pairs = topics.join(named, "word").select("category", "category_households", *keys).distinct().join(counts, keys)
    shared = other.join(pairs.select("category", *keys), keys).join(members, ["household_id", "category"]).groupBy(
        "category", *keys).agg(F.count(F.lit(1)).alias("shared_households"))
    return pairs.join(shared, ["category", *keys], "left").select(
        "category", *keys, "category_households", "segment_households",
        F.coalesce("shared_households", F.lit(0)).cast("bigint").alias("shared_households"))


def _household_campaigns(exposure: DataFrame) -> DataFrame:
    """Per (campaign, household): whether any row of it converted."""
    return (
        exposure.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "household_id")
        .agg(F.max(F.col("has_conversion").cast("int")).alias("_conv"))
    )


def reach_by_group(exposure: DataFrame, groups: DataFrame, group_col: str) -> DataFrame:
    """Households reached and converted per (group, campaign).

    ``groups`` holds (household_id, group_col); a household sits in few
    groups, so the join multiplies each (campaign, household) a bounded
    number of times.
    """
    return (
        _household_campaigns(exposure)
        .join(groups, "household_id")
        .groupBy(group_col, "campaign_id")
        .agg(F.count(F.lit(1)).alias("reached"), F.count_if(F.col("_conv") == 1).alias("converted"))
    )


def category_overlap_matrix(members: DataFrame) -> DataFrame:
    """Pairwise shared households and Jaccard similarity of categories.

    Households are first grouped by their set of categories, so pairs are
    expanded once per distinct combination and weighted by its household
    count, never per household pair.
    """
    combos = (
        members.groupBy("household_id")
        .agg(F.array_sort(F.collect_set("category")).alias("cats"))
        .groupBy("cats").agg(F.count(F.lit(1)).alias("n"))
    )
    totals = (combos.select(F.explode("cats").alias("category"), "n")
              .groupBy("category").agg(F.sum("n").alias("total")))
    pairs = combos.select(
        F.explode(
            F.flatten(F.transform(
                "cats",
                lambda x, i: F.transform(F.slice("cats", i + 2, F.size("cats")),
                                         lambda y: F.struct(x.alias("a"), y.alias("b"))),
            ))
        ).alias("p"),
        "n",
    ).groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.sum("n").alias("shared_households"))
    ta = totals.select(F.col("category").alias("category_a"), F.col("total").alias("ta"))
    tb = totals.select(F.col("category").alias("category_b"), F.col("total").alias("tb"))
    return pairs.join(ta, "category_a").join(tb, "category_b").select(
        "category_a", "category_b",
        F.col("shared_households").cast("bigint").alias("shared_households"),
        (F.col("shared_households") / (F.col("ta") + F.col("tb") - F.col("shared_households")))
        .cast("double").alias("jaccard"),
    )


def rolled_up_segment_sizes(fact: DataFrame, metadata_nodes: DataFrame, closure: DataFrame) -> DataFrame:
    """Direct and rolled-up (self or any descendant) household counts per taxonomy node."""
    held = fact.where(F.col("segment_source") == "taxonomy").select("household_id", "segment_id")
    up = closure.select("segment_id", F.col("ancestor_id").alias("_anc"))
    rolled = (
        held.join(up, "segment_id")
        .select("household_id", F.col("_anc").alias("segment_id"))
        .unionByName(held)
        .groupBy("segment_id").agg(F.count_distinct("household_id").alias("rolled_up_households"))
    )
    direct = held.groupBy("segment_id").agg(F.count_distinct("household_id").alias("direct_households"))
    nodes = metadata_nodes.select(F.col("segment").alias("segment_id")).distinct()
    return nodes.join(direct, "segment_id", "left").join(rolled, "segment_id", "left").select(
        "segment_id",
        F.coalesce("direct_households", F.lit(0)).cast("bigint").alias("direct_households"),
        F.coalesce("rolled_up_households", F.lit(0)).cast("bigint").alias("rolled_up_households"),
    )


def campaign_summary(exposure: DataFrame) -> DataFrame:
    """Impressions, reach, converted households and revenue per campaign (NULL its own group).

    Aggregated per (campaign, household) first, so the distinct counts need
    no expansion of the rows.
    """
    per_hh = exposure.groupBy("campaign_id", "household_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.col("has_conversion").cast("int")).alias("_conv"),
        F.sum("revenue").alias("_rev"),
    )
    return per_hh.groupBy("campaign_id").agg(
        F.sum("_n").cast("bigint").alias("impressions"),
        F.count("household_id").alias("households_reached"),
        F.count(F.when(F.col("_conv") == 1, F.col("household_id"))).alias("households_converted"),
        F.sum("_rev").cast("decimal(22,2)").alias("revenue"),
    ).withColumn("conversion_rate", (F.col("households_converted") / F.col("households_reached")).cast("double"))


def campaign_daily_reach(exposure: DataFrame) -> DataFrame:
    """Daily and cumulative distinct households per campaign.

    Cumulative reach counts each household on its first date and runs a sum
    over the campaign's dates, so no household set is carried across rows.
    """
    rows = exposure.where(F.col("campaign_id").isNotNull())
    daily = rows.groupBy("campaign_id", "event_date").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("household_id").alias("households"))
    firsts = (rows.groupBy("campaign_id", "household_id").agg(F.min("event_date").alias("event_date"))
              .groupBy("campaign_id", "event_date").agg(F.count(F.lit(1)).alias("_new")))
    w = Window.partitionBy("campaign_id").orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.join(firsts, ["campaign_id", "event_date"], "left").select(
        "campaign_id", "event_date", "impressions", "households",
        F.sum(F.coalesce("_new", F.lit(0))).over(w).cast("bigint").alias("cumulative_households"),
    )


def campaign_reach_estimate(exposure: DataFrame) -> DataFrame:
    """Sketch-based daily and running reach per campaign.

    One HLL sketch per (campaign, date); running reach unions the sketches
    of earlier dates, so it merges across dates without raw household ids.
    """
    rows = exposure.where(F.col("campaign_id").isNotNull())
    daily = rows.groupBy("campaign_id", "event_date").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.hll_sketch_agg("household_id", HLL_LG_K).alias("_sk"))
    w = Window.partitionBy("campaign_id").orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "campaign_id", "event_date", "impressions",
        F.hll_sketch_estimate("_sk").cast("double").alias("households_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("_sk").over(w)).cast("double").alias("cumulative_estimate"),
    )


def campaign_frequency_distribution(exposure: DataFrame) -> DataFrame:
    """Households per (campaign, frequency of exposure)."""
    return (
        exposure.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "household_id").agg(F.count(F.lit(1)).alias("frequency"))
        .groupBy("campaign_id", "frequency").agg(F.count(F.lit(1)).alias("households"))
    )
