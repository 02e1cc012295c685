"""Segment membership from the four feeds, the unified fact and the dictionary.

Feeds are narrowed and filtered before any join: status and known-segment
filters run first (the catalogue is a small, counted broadcast), then
identities are resolved through the bridge, which is never broadcast, and
the result is made distinct on its grain in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.functions.decode import normalize_name, typed_null
from kinsight.operators.identity import BRIDGE_TYPES
from kinsight.operators.taxonomy import metadata_edges, metadata_nodes

SOURCES = ("taxonomy", "ip", "device", "persona")
DICTIONARY_COLUMNS = [
    "segment_id", "segment_name", "segment_l1", "segment_l2", "segment_l3", "segment_l4",
    "segment_l5", "segment_description", "segment_source",
]


def active(members: DataFrame) -> DataFrame:
    """Rows whose status starts with lower-case 'true' (case-sensitive)."""
    return members.where(F.col("active_status").startswith("true"))


def _known_segment_ids(metadata: DataFrame) -> DataFrame:
    ids = metadata_nodes(metadata).select(F.col("segment").alias("segment_id")).distinct()
    return ids


def known_active(members: DataFrame, metadata: DataFrame, id_types=BRIDGE_TYPES) -> DataFrame:
    """identity, id_type, segment_id of the feed's active rows of known segments and types."""
    return (
        active(members)
        .where(F.col("id_type").isin(list(id_types)))
        .select("identity", "id_type", F.col("segment").cast("string").alias("segment_id"))
        .join(_known_segment_ids(metadata), "segment_id", "left_semi")
    )


def taxonomy_memberships(members: DataFrame, metadata: DataFrame, bridge: DataFrame,
                         id_types=BRIDGE_TYPES) -> DataFrame:
    """Active memberships of known segments resolved by identity and type.

    One row per (household_id, segment_id, id_type), segment_source 'taxonomy'.
    """
    feed = known_active(members, metadata, id_types)
    # No distinct before the join: it would shuffle the largest feed a second
    # time on other keys to drop a few percent of repeats that the distinct
    # after the join removes anyway.
    edges = bridge.select("identity", "id_type", "household_id")
    return (
        feed.join(edges, ["identity", "id_type"])
        .select("household_id", "segment_id", "id_type")
        .distinct()
        .withColumn("segment_source", F.lit("taxonomy"))
    )


def ip_memberships(tv_segments: DataFrame, bridge: DataFrame) -> DataFrame:
    """TV viewing segments resolved through IP edges; (household_id, segment_id)."""
    feed = tv_segments.select(F.col("ip_address").alias("identity"), "segment_id")
    edges = bridge.where(F.col("id_type") == "ip").select("identity", "household_id")
    return (
        feed.join(edges, "identity")
        .select("household_id", "segment_id").distinct()
        .withColumn("segment_source", F.lit("ip"))
    )


def device_audience_snapshot(device_audience_feed: DataFrame) -> DataFrame:
    """Every feed row that names an audience; repeats and NULL devices are kept."""
    return device_audience_feed.where(F.col("audience_name").isNotNull()).select(
        "device_id", "audience_name")


def device_memberships(snapshot: DataFrame, bridge: DataFrame) -> DataFrame:
    """Device audiences resolved through edges of every type; the name is the segment id."""
    feed = snapshot.select(F.col("device_id").alias("identity"),
                           F.col("audience_name").alias("segment_id"))
    edges = bridge.select("identity", "household_id").distinct()
    return (
        feed.join(edges, "identity")
        .select("household_id", "segment_id").distinct()
        .withColumn("segment_source", F.lit("device"))
    )


def persona_memberships(rep_profiles: DataFrame, persona_codes: DataFrame) -> DataFrame:
    """The representative's persona code when the lookup knows it."""
    codes = persona_codes.select(F.col("persona_code").alias("segment_id")).distinct()
    return (
        rep_profiles.select("household_id", F.col("persona_code").alias("segment_id"))
        .join(codes, "segment_id", "left_semi")
        .distinct()
        .withColumn("segment_source", F.lit("persona"))
        .select("household_id", "segment_id", "segment_source")
    )


def household_segments(taxonomy_part: DataFrame, ip_part: DataFrame, device_part: DataFrame,
                       persona_part: DataFrame) -> DataFrame:
    """The unified narrow fact (household_id, segment_id, segment_source).

    Each part is distinct within itself and carries its own source tag, so
    the union needs no further deduplication; the taxonomy part collapses
    its id types first.
    """
    cols = ["household_id", "segment_id", "segment_source"]
    tax = taxonomy_part.select(*cols).distinct()
    return (tax.unionByName(ip_part.select(*cols))
            .unionByName(device_part.select(*cols))
            .unionByName(persona_part.select(*cols)))


def describe_segments(fact: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The fact with each segment's display name, levels and description.

    Segment ids are unique only within a source, so the join is on
    (segment_id, segment_source).
    """
    return fact.join(dictionary, ["segment_id", "segment_source"], "left")


def _concat_levels():
    return F.concat_ws(", ", *[F.col(f"l{i}") for i in range(1, 6)])


def segment_dictionary(metadata: DataFrame, tv_segments: DataFrame, snapshot: DataFrame,
                       persona_codes: DataFrame) -> DataFrame:
    """Every segment of the four sources with display name, levels and description."""
    tax = metadata_nodes(metadata).select(
        F.col("segment").alias("segment_id"),
        _concat_levels().alias("segment_name"),
        *[F.col(f"l{i}").alias(f"segment_l{i}") for i in range(1, 6)],
        "segment_description",
        F.lit("taxonomy").alias("segment_source"),
    )

    def plain(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            "segment_id", "segment_name",
            *[typed_null("string").alias(f"segment_l{i}") for i in range(1, 6)],
            typed_null("string").alias("segment_description"),
            F.lit(source).alias("segment_source"),
        )

    ip = plain(tv_segments.select(
        "segment_id", normalize_name("segment_name").alias("segment_name")).distinct(), "ip")
    device = plain(snapshot.select(
        F.col("audience_name").alias("segment_id"),
        normalize_name("audience_name").alias("segment_name")).distinct(), "device")
    persona = persona_codes.select(
        F.col("persona_code").alias("segment_id"),
        F.col("persona_name").alias("segment_name"),
        *[typed_null("string").alias(f"segment_l{i}") for i in range(1, 6)],
        F.col("persona_name").alias("segment_description"),
        F.lit("persona").alias("segment_source"),
    )
    return tax.unionByName(ip).unionByName(device).unionByName(persona).select(*DICTIONARY_COLUMNS)


def normalized_names(tv_segments: DataFrame, device_audience_feed: DataFrame) -> DataFrame:
    """Distinct raw display names of both feeds with their slug form."""
    raw = (tv_segments.select(F.col("segment_name").alias("raw_name"))
           .unionByName(device_audience_feed.select(F.col("audience_name").alias("raw_name")))
           .where(F.col("raw_name").isNotNull()).distinct())
    return raw.select("raw_name", normalize_name("raw_name").alias("normalized_name"))


def category_leaf_memberships(members: DataFrame, metadata: DataFrame, bridge: DataFrame,
                              category: str, id_types=BRIDGE_TYPES) -> DataFrame:
    """One category's memberships, dropping a segment held with one of its direct children.

    Leaf filtering is per (identity, id_type) and one level deep. Per id type
    the rows are distinct; the types are stacked without deduplication.
    """
    nodes = metadata_nodes(metadata).where(F.col("category") == category).select(
        F.col("segment").alias("segment_id"), "l1", "l2", "l3", "l4", "l5", "segment_description")
    edges = metadata_edges(metadata).where(F.col("category") == category).select(
        F.col("child_segment").alias("segment_id"), F.col("parent_segment").alias("_parent"))

    held = (
        members.where(F.col("id_type").isin(list(id_types)))
        .select("identity", "id_type", F.col("segment").cast("string").alias("segment_id"))
        .join(nodes.select("segment_id"), "segment_id", "left_semi")
        .distinct()
    )
    parents_of_held = held.join(edges, "segment_id").select(
        "identity", "id_type", F.col("_parent").alias("segment_id")).distinct()
    leaves = held.join(parents_of_held, ["identity", "id_type", "segment_id"], "left_anti")
    edges_b = bridge.select("identity", "id_type", "household_id")
    per_type = (
        leaves.join(edges_b, ["identity", "id_type"])
        .select("id_type", "household_id", "segment_id").distinct()
        .join(nodes, "segment_id")
    )
    return per_type.select(
        "household_id", "segment_id",
        _concat_levels().alias("segment_name"),
        *[F.col(f"l{i}").alias(f"segment_l{i}") for i in range(1, 6)],
        "segment_description",
        F.lit("taxonomy").alias("segment_source"),
    )


def prefilter_memberships(members: DataFrame, bridge: DataFrame) -> DataFrame:
    """Feed rows whose (identity, id_type) is a bridge edge, each kept as often as delivered."""
    keys = bridge.where(F.col("identity").isNotNull()).select("identity", "id_type").distinct()
    return members.join(keys, ["identity", "id_type"], "left_semi")
