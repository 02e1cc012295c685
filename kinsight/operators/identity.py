"""Identity map operators: representative person, the identity bridge and the
diagnostics built on it.

The bridge is an edge list (identity, id_type, household). It is never
broadcast: it grows with the identity map, which is the largest key set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BRIDGE_TYPES = ("ip", "ctv", "idfa", "aaid")
DEVICE_TYPES = ("ctv", "idfa", "aaid")


def representative_member(id_links: DataFrame) -> DataFrame:
    """One row per household: its smallest person id over every link row.

    Columns: household_id, person_id. Map-side partial aggregation means
    only one row per household and partition crosses the shuffle.
    """
    return (
        id_links.groupBy("hh_id")
        .agg(F.min("person_id").alias("person_id"))
        .select(F.col("hh_id").alias("household_id"), "person_id")
    )


def spine_households(id_links: DataFrame) -> DataFrame:
    """Every household known to the identity map (column household_id)."""
    return id_links.select(F.col("hh_id").alias("household_id")).distinct()


def identity_bridge(id_links: DataFrame, households: DataFrame | None = None,
                    id_types=BRIDGE_TYPES) -> DataFrame:
    """Distinct identity-to-household edges of the bridge types.

    ``households`` restricts edges to a stored spine (as the nightly job
    does); when omitted every household of the map is known, so the
    redundant semi-join is skipped. Values are kept exactly as delivered.
    """
    edges = id_links.where(F.col("id_type").isin(list(id_types))).select(
        "identity", "id_type", "hh_id"
    )
    if households is not None:
        edges = edges.join(
            households.select(F.col("household_id").alias("hh_id")).distinct(), "hh_id", "left_semi"
        )
    return edges.distinct().select(
        "identity", "id_type", F.col("hh_id").alias("household_id"), "hh_id"
    )


def shared_identities(bridge: DataFrame) -> DataFrame:
    """Identities linked to two or more households, with that count."""
    return (
        bridge.where(F.col("identity").isNotNull())
        .groupBy("identity", "id_type")
        .agg(F.count(F.lit(1)).alias("households"))
        .where(F.col("households") > 1)
    )


def household_identity_counts(id_links: DataFrame, bridge: DataFrame) -> DataFrame:
    """Distinct identities of each bridge type per household, 0 when none."""
    per_type = (
        bridge.where(F.col("identity").isNotNull())
        .groupBy("household_id")
        .agg(*[F.count_if(F.col("id_type") == t).alias(f"{t}_ids") for t in BRIDGE_TYPES])
    )
    return (
        spine_households(id_links)
        .join(per_type, "household_id", "left")
        .select(
            "household_id",
            *[F.coalesce(F.col(f"{t}_ids"), F.lit(0)).cast("bigint").alias(f"{t}_ids")
              for t in BRIDGE_TYPES],
        )
    )


def _match_counts(feed: str, ids: DataFrame, hits: DataFrame, keys: list[str]) -> DataFrame:
    """identities / matched / match_rate for distinct ``ids`` against keyed ``hits``."""
    return (
        ids.distinct()
        .join(hits, keys, "left")
        .agg(F.count(F.lit(1)).alias("identities"), F.count("_hit").alias("matched"))
        .select(
            F.lit(feed).alias("feed"),
            "identities",
            "matched",
            F.try_divide("matched", "identities").alias("match_rate"),
        )
    )


def identity_match_rate(bridge: DataFrame, device_audience_feed: DataFrame,
                        tv_segments: DataFrame, segment_members: DataFrame,
                        conversion_events: DataFrame) -> DataFrame:
    """Share of each feed's distinct identities that resolve through the bridge.

    The bridge is reduced once to distinct (identity, id_type) pairs and one
    flag row per identity; every feed probes those, so the identity map is
    aggregated once however many feeds are measured.
    """
    pairs = bridge.where(F.col("identity").isNotNull()).select("identity", "id_type").distinct()
    flags = pairs.groupBy("identity").agg(
        F.max(F.col("id_type") == "ip").alias("_ip"), F.max(F.col("id_type") != "ip").alias("_dev"))

    def hits(cond) -> DataFrame:
        return flags.where(cond).select("identity", F.lit(1).alias("_hit"))

    parts = [
        _match_counts(
            "device_audience_feed",
            device_audience_feed.where(F.col("device_id").isNotNull())
            .select(F.col("device_id").alias("identity")),
            hits(F.lit(True)), ["identity"]),
        _match_counts(
            "tv_segments",
            tv_segments.where(F.col("ip_address").isNotNull())
            .select(F.col("ip_address").alias("identity")),
            hits(F.col("_ip")), ["identity"]),
        _match_counts(
            "segment_members",
            segment_members.select("identity", "id_type"),
            pairs.withColumn("_hit", F.lit(1)), ["identity", "id_type"]),
        _match_counts(
            "conversion_events",
            conversion_events.where(F.col("maid").isNotNull()).select(F.col("maid").alias("identity")),
            hits(F.col("_dev")), ["identity"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grain_violations(id_links: DataFrame) -> DataFrame:
    """Repeated rows of the identity map: groups of the full row seen twice or more."""
    keys = ["hh_id", "person_id", "identity", "id_type"]
    return (
        id_links.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )
