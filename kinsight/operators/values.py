"""Value dictionary: distinct values of categorical and list columns with
the number of rows holding each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _labels(col: str, sep: str):
    """(column_name, label) for each distinct non-empty label of a list column."""
    name = F.lit(col)
    labels = F.filter(F.array_distinct(F.split(F.col(col), sep, -1)), lambda x: x != "")
    return F.transform(labels, lambda x: F.struct(name.alias("column_name"), x.alias("value")))


def value_dictionary(df: DataFrame, scalar_cols: list[str], list_cols: list[str],
                     sep: str = ",") -> DataFrame:
    """(column_name, value, households) over ``df`` rows.

    Scalar columns count each non-NULL value as text; list columns are split
    on ``sep`` and a row counts once for each distinct non-empty label. Each
    row is unpivoted into (column, value) pairs in one pass over ``df``, then
    grouped once with map-side partial counts.
    """
    pairs = [F.array(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
             for c in scalar_cols]
    pairs += [_labels(c, sep) for c in list_cols]
    return (
        df.select(F.explode(F.concat(*pairs)).alias("p"))
        .select("p.column_name", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("households"))
    )
