"""Segment taxonomy: path catalogue to named nodes, parent-child edges,
categories and the transitive ancestor closure.

The catalogue is a fixed-size dimension (about a thousand rows); every
operator here stays a DataFrame job so it composes with the membership facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinsight.functions.decode import typed_null

SEPARATOR = " > "
LEVELS = 5
METADATA_COLUMNS = [
    "record_type", "segment", "segment_name", "segment_description", "category", "depth",
    "l1", "l2", "l3", "l4", "l5", "parent_segment", "child_segment",
]


def _levels(name_col: str = "segment_name"):
    # The separator holds no regex metacharacters, so split matches it as text.
    return F.split(F.col(name_col), SEPARATOR, -1)


def taxonomy_nodes(taxonomy: DataFrame) -> DataFrame:
    """One named node per catalogue row with category, depth and l1-l5."""
    lv = _levels()
    return taxonomy.where(F.col("segment_name").isNotNull()).select(
        F.lit("segment").alias("record_type"),
        F.col("segment").cast("string").alias("segment"),
        "segment_name",
        "segment_description",
        F.get(lv, 0).alias("category"),
        F.size(lv).cast("int").alias("depth"),
        *[F.get(lv, i).alias(f"l{i + 1}") for i in range(LEVELS)],
        typed_null("string").alias("parent_segment"),
        typed_null("string").alias("child_segment"),
    )


def taxonomy_edges(nodes: DataFrame) -> DataFrame:
    """(parent, child) where the child's path is the parent's path plus one level.

    Derived as an equi-join on the child's parent path (all levels but the
    last), so names holding '_' or '%' cannot create false edges.
    """
    lv = _levels()
    children = nodes.where(F.col("depth") > 1).select(
        F.col("segment").alias("child_segment"),
        F.array_join(F.slice(lv, 1, F.size(lv) - 1), SEPARATOR).alias("_parent_path"),
    )
    parents = nodes.select(
        F.col("segment").alias("parent_segment"),
        F.col("segment_name").alias("_parent_path"),
        "category",
    )
    return parents.join(children, "_parent_path").select("parent_segment", "child_segment", "category")


def taxonomy_metadata(taxonomy: DataFrame) -> DataFrame:
    """Nodes and parent-child edges in one table tagged by record_type."""
    nodes = taxonomy_nodes(taxonomy)
    edges = taxonomy_edges(nodes).withColumn("record_type", F.lit("parent_child"))
    return nodes.unionByName(edges, allowMissingColumns=True).select(*METADATA_COLUMNS)


def metadata_nodes(metadata: DataFrame) -> DataFrame:
    return metadata.where(F.col("record_type") == "segment")


def metadata_edges(metadata: DataFrame) -> DataFrame:
    return metadata.where(F.col("record_type") == "parent_child").select(
        "parent_segment", "child_segment", "category")


def taxonomy_categories(metadata: DataFrame) -> DataFrame:
    """Distinct top-level categories, sorted in binary string order."""
    return metadata_nodes(metadata).select("category").distinct().orderBy("category")


def ancestor_closure(nodes: DataFrame) -> DataFrame:
    """Every (segment_id, ancestor_id, distance) reachable through parent-child edges.

    A parent is the node whose path is the child's path minus its last
    level, so following edges upward visits the path's prefixes in turn.
    The closure is therefore computed in one pass, with no iteration: each
    node lists its proper prefixes, and the ancestors are the nodes named
    by the prefixes below the nearest missing one (a missing level breaks
    every chain through it). Paths held by several ids give rows for each.
    """
    lv = _levels()
    prefixes = (
        nodes.where(F.col("depth") > 1)
        .select(F.col("segment").alias("segment_id"), F.col("depth"),
                F.explode(F.sequence(F.lit(1), F.col("depth") - 1)).alias("k"), lv.alias("_lv"))
        .select("segment_id", "k", (F.col("depth") - F.col("k")).alias("distance"),
                F.array_join(F.slice("_lv", 1, F.col("k")), SEPARATOR).alias("_path"))
    )
    named = nodes.select(F.col("segment_name").alias("_path"), F.col("segment").alias("ancestor_id"))
    present = named.select("_path").distinct().withColumn("_present", F.lit(True))
    marked = prefixes.join(present, "_path", "left")
    # Per node at most depth-1 prefix rows, so this window group stays small.
    broken = F.max(F.when(F.col("_present").isNull(), F.col("k"))).over(Window.partitionBy("segment_id"))
    reachable = marked.withColumn("_broken", F.coalesce(broken, F.lit(0))).where(
        F.col("k") > F.col("_broken"))
    return reachable.join(named, "_path").select(
        "segment_id", "ancestor_id", F.col("distance").cast("int")).distinct()
