"""The index that audience queries read instead of the membership fact.

Tables under the run's folder: ``numbers`` (households with their numbers),
``bitmaps`` (members of each segment) and ``names`` (sequences of segment
names). A later build takes over the numbers of the earlier one.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kinsight.operators import bitmaps, name_search
from kinsight.sources import sinks


@dataclass
class AudienceIndex:
    spark: SparkSession
    work_dir: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.work_dir, name))

    def search(self, text: str) -> DataFrame:
        """Segments for a text, exact matches first."""
        return name_search.search_names(self.table("names"), text)

    def _members(self, segments: Sequence[DataFrame]) -> list[DataFrame]:
        return [bitmaps.holding_any(self.table("bitmaps"), s) for s in segments]

    def households(self, all_of: Sequence[DataFrame], none_of: Sequence[DataFrame] = ()) -> DataFrame:
        """Households that hold a segment of each set in ``all_of`` and none of any set in ``none_of``."""
        return bitmaps.audience_households(self.table("numbers"), *self._sides(all_of, none_of))

    def size(self, all_of: Sequence[DataFrame], none_of: Sequence[DataFrame] = ()) -> int:
        """The number of those households, from the bitmaps alone."""
        return bitmaps.audience_size(*self._sides(all_of, none_of))

    def _sides(self, all_of: Sequence[DataFrame], none_of: Sequence[DataFrame]) -> tuple[DataFrame, DataFrame | None]:
        return bitmaps.in_all(self._members(all_of)), bitmaps.in_any(self._members(none_of)) if none_of else None


def build_audience_index(spark: SparkSession, fact: DataFrame, dictionary: DataFrame, work_dir: str,
                         earlier: AudienceIndex | None = None) -> AudienceIndex:
    """Number the fact's households and store bitmaps and names, each clustered by its lookup key."""
    index = AudienceIndex(spark, work_dir)
    numbers = bitmaps.numbered_households(fact, earlier.table("numbers") if earlier else None)
    sinks.write_clustered(numbers, os.path.join(work_dir, "numbers"), ["number"])
    sinks.write_clustered(bitmaps.segment_bitmaps(fact, index.table("numbers")), os.path.join(work_dir, "bitmaps"),
                          ["segment_id", "bucket"])
    sinks.write_clustered(name_search.name_index(dictionary), os.path.join(work_dir, "names"), ["sequence", "segment_id"])
    return index
