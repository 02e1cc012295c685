"""Publishes stored tables for analysts, under configured names and with their descriptions."""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinsight.sources.descriptions import COLUMN_DOCS, TABLE_DOCS


def publish(df: DataFrame, path: str, names: Mapping[str, str], table_doc: str) -> None:
    """Write ``df`` with its columns renamed; each column carries its own and the table's description."""
    df.select(*[F.col(c).alias(names.get(c, c), metadata={"comment": COLUMN_DOCS[c], "table_comment": table_doc})
                for c in df.columns]).write.mode("overwrite").parquet(path)


def catalogue(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """One row for each column of a published table, with the descriptions stored in its files."""
    table = spark.read.parquet(path)
    counts = table.agg(*[F.count(c).alias(c) for c in table.columns])
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f.name).alias("filled_rows"),
                     F.lit(f.metadata.get("table_comment")).alias("table_description"),
                     F.lit(f.metadata.get("comment")).alias("column_description")) for f in table.schema]
    return counts.select(F.inline(F.array(*rows))).select(F.lit(table_name).alias("table_name"), "*")


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str, names: Mapping[str, str]) -> DataFrame:
    """Publish every table under ``out_dir``; returns the catalogue of their columns.

    ``names`` maps a column to its published name, in every table. A table or
    column without a description is an error.
    """
    for name, df in tables.items():
        publish(df, os.path.join(out_dir, name), names, TABLE_DOCS[name])
    return reduce(DataFrame.unionByName, [catalogue(spark, os.path.join(out_dir, name), name) for name in tables])
