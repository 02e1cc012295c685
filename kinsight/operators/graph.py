"""Connected components by alternating large-star and small-star steps.

Every edge points from a node to a smaller one. A large-star step hangs each
node under the smallest parent of its parent; a small-star step hangs a node's
other parents under its smallest one. The two steps shrink every component to
a star around its smallest node in about log^2(n) rounds, however long its
chains are, so the loop needs no cap. Both steps are joins and minimums: no
neighbour list is ever gathered, and a hub's edges split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.operators.identity import DEVICE_TYPES, spine_households
from kinsight.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (its smallest member) for every node with a neighbour.

    ``edges`` has two columns of one type, in any direction. Rows with a NULL
    end, self-loops and repeated edges are allowed and change nothing. Each
    round is written to the shared checkpoint folder, so lineage stays short.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    current = edges.where(a != b).select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct()
    seen, step = None, 0
    while True:
        path = f"{folder}/round-{step}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
        # The set of edges, told by its size and two order-free checksums.
        state = current.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)")),
            F.sum(F.hash("parent", "child").cast("long"))).first()
        if state == seen:
            return current.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
                current.select("parent", "parent").distinct())
        seen, step = state, step + 1
        current = _small_star(_large_star(current))


def _least_parent(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    up = _least_parent(edges).withColumnRenamed("child", "parent")
    return edges.join(up, "parent", "left").select("child", F.coalesce("least", "parent").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = _least_parent(edges)
    others = edges.join(least, "child").where(F.col("parent") != F.col("least"))
    return others.select(F.col("parent").alias("child"), F.col("least").alias("parent")).union(least).distinct()


def identity_components(id_links: DataFrame, bridge: DataFrame, id_types=DEVICE_TYPES) -> DataFrame:
    """household_id, component_id (smallest member), component_size.

    Households that hold the same device identity are linked. Each identity
    links its households to the smallest of them, so a shared identity gives a
    star, never all pairs.
    """
    held = bridge.where(F.col("id_type").isin(list(id_types)) & F.col("identity").isNotNull())
    first = held.groupBy("id_type", "identity").agg(F.min("household_id").alias("first_household"))
    links = held.join(first, ["id_type", "identity"]).select("household_id", "first_household")
    found = connected_components(links).withColumnRenamed("node", "household_id")
    labels = spine_households(id_links).join(found, "household_id", "left").select(
        "household_id", F.coalesce("component", "household_id").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("household_id", "component_id", "component_size")
