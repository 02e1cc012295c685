"""Audience discovery session: the consumer workload over the stored fact
and dictionary.

Search the dictionary by text, size each matching segment, then combine the
search audience with a taxonomy level audience.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.operators import audiences as aud
from kinsight.sources import sinks


@dataclass
class DiscoverySession:
    segment_sizes: DataFrame
    audience: DataFrame


def discovery_session(fact: DataFrame, dictionary: DataFrame, text: str,
                      levels: Mapping[str, str], work_dir: str) -> DiscoverySession:
    """Run one session; the per-segment sizes are stored under ``work_dir``."""
    matching = dictionary.where(F.lower(F.col("segment_name")).contains(text.lower()))
    sizes = (
        fact.join(matching.select("segment_id", "segment_source").distinct(),
                  ["segment_id", "segment_source"], "left_semi")
        .groupBy("segment_id", "segment_source")
        .agg(F.count_distinct("household_id").alias("households"))
    )
    report = matching.select("segment_id", "segment_source", "segment_name").join(
        sizes, ["segment_id", "segment_source"], "left").fillna(0, ["households"])
    path = os.path.join(work_dir, "matching_segment_sizes")
    sinks.replace_table(report, path)
    searched = aud.audience_by_search(fact, dictionary, text)
    level = aud.audience_by_level(fact, dictionary, levels)
    audience = searched.join(level, "household_id", "left_semi")
    return DiscoverySession(fact.sparkSession.read.parquet(path), audience)
