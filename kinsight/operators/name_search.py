"""Search in segment names through their three-character sequences.

An index maps each sequence to the segments whose name holds it. A search
reads the entries of its own sequences only. It finds every name that contains
the text and, ranked below, names that share most of it, so a misspelt word
still finds its segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 3
LEAST_SHARE = 0.5  # of the text's sequences that a near match holds


def _sequences(text: Column) -> Column:
    """Distinct sequences of the lower-cased text; shorter texts have none."""
    text = F.lower(text)
    last = F.length(text) - SIZE + 1
    return F.when(last >= 1, F.array_distinct(F.transform(
        F.sequence(F.lit(1), last), lambda i: F.substring(text, i, F.lit(SIZE))))).otherwise(F.array().cast("array<string>"))


def name_index(dictionary: DataFrame) -> DataFrame:
    """sequence, segment_id, segment_source, segment_name: one row for each sequence of a name."""
    names = dictionary.where("segment_name is not null").select("segment_id", "segment_source", "segment_name").distinct()
    return names.select(F.explode(_sequences(F.col("segment_name"))).alias("sequence"), *names.columns)


def search_names(index: DataFrame, text: str, least_share: float = LEAST_SHARE) -> DataFrame:
    """segment_id, segment_source, segment_name, share, contains, rank: segments for a text, best first.

    ``share`` is the part of the text's sequences that the name holds. Names
    that contain the text come first whatever their share, then near matches;
    equal ones go by name and id and have a rank each. Case is ignored. The
    text must have three characters.
    """
    if len(text) < SIZE:
        raise ValueError(f"a search text needs {SIZE} characters")
    wanted = sorted({text.lower()[i:i + SIZE] for i in range(len(text.lower()) - SIZE + 1)})
    found = index.where(F.col("sequence").isin(wanted)).groupBy("segment_id", "segment_source", "segment_name").agg(
        (F.count_distinct("sequence") / len(wanted)).alias("share"))
    found = found.withColumn("contains", F.lower("segment_name").contains(text.lower())).where(
        F.col("contains") | (F.col("share") >= least_share))
    order = Window.orderBy(F.desc("contains"), F.desc("share"), "segment_name", "segment_source", "segment_id")
    return found.withColumn("rank", F.row_number().over(order))
