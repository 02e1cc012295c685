"""Near-duplicate groups by SimHash fingerprints and ball hashing.

Two fingerprints within r bits have a common variant: one that lies within
floor(r/2) bits of the first and ceil(r/2) bits of the second. So every
distinct fingerprint emits the variants in its ball, and a shuffle brings
fingerprints with a common variant together. All that meet at a variant are
linked to one hub there, which gives the same groups as linking all pairs. A
ball holds a fixed number of fingerprints, so no meeting can grow with the
data, whatever number of documents share a fingerprint.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kinsight.llm.common import stored
from kinsight.operators.graph import connected_components

SEED = 42


def simhash(text: bytes | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[min(shingle, len(words)) - 1:])
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in spans], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """id, fingerprint (long) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def hashed(batches):
        for batch in batches:
            prints = [simhash(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    return rows.mapInArrow(hashed, StructType([rows.schema["id"], StructField("fingerprint", LongType())]))


def _masks(bits: int) -> list[int]:
    """Every 64-bit pattern with at most ``bits`` set bits, as signed longs."""
    found = [sum(1 << i for i in c) for n in range(bits + 1) for c in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in found]


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits`` bits.

    Not every such pair gets a row, but every one is joined through the hubs.
    """
    near = {m: True for m in _masks(max_bits // 2)}
    masks = [(m, m in near) for m in _masks(max_bits - max_bits // 2)]
    ball = prints.sparkSession.createDataFrame(masks, "mask long, near boolean")
    ball = F.array(*[F.struct(F.lit(r.mask).alias("mask"), F.lit(r.near).alias("near")) for r in ball.collect()])
    variants = prints.select("fingerprint").distinct().select("fingerprint", F.explode(ball).alias("m")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("m.mask")).alias("variant"), "m.near")
    hub = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return (variants.withColumn("hub", hub)
            .where(F.col("hub") != F.col("fingerprint"))
            .where(F.bit_count(F.col("hub").bitwiseXOR(F.col("fingerprint"))) <= max_bits)
            .select("fingerprint", "hub").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """id, fingerprint (16 hex digits), component: the smallest id of the row's group.

    Fingerprints link at ``max_bits`` or fewer differing bits, over any number
    of hops. NULL, empty and blank texts have fingerprint 0 and link like any
    other. Repeated rows and ids keep a row each. A NULL id is never a group's
    smallest unless the group has no other. An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    groups = connected_components(fingerprint_links(prints, max_bits))
    members = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")).join(
        groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("root"))
    least = members.groupBy("root").agg(F.min("least_id").alias("component"))
    by_print = stored(members.join(least, "root").select("fingerprint", "component"), "fingerprint-groups")
    return prints.join(by_print, "fingerprint").select(
        "id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with their columns, but only one row of each group of near duplicates: the one with the smallest id.

    Of equal rows that share this id and text, one stays.
    """
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    groups = near_duplicates(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text", shingle, max_bits)
    firsts = groups.where(F.col("id") == F.col("component")).select(F.col("id").alias("key")).distinct()
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    return rows.join(firsts, "key").dropDuplicates(["key"]).select("doc.*")
