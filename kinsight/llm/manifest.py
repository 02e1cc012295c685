"""A Merkle manifest of a dataset: one hash that vouches for every row, and short proofs for each.

Rows are the leaves of one tree for each source; the sources' roots are the
leaves of a last tree. Three neighbouring nodes hash to their parent. A tree
is cut into aligned blocks of ``3**height`` leaves. A builder appends its
block's nodes to a log in the order in which they are completed, children
before parents, so a node's place in the log follows from the sizes of the
subtrees before it and needs no index. The roots of all blocks are the leaves
of the next round, until each tree has a single one. Proofs are then read from
the logs, from the last round down to the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinsight.llm.common import stored

FAN = 3
# Levels that one builder completes, unless told otherwise: 2187 leaves, 3280 nodes, 210 kB of log.
HEIGHT = 7
DIGEST = 64
# Marks the place of the node itself among its siblings in a step of a proof.
HERE = "*"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*cols: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike; NULL is ``-``."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
                             for c in cols]).cast("binary"), 256)


def completed_before(leaf: int) -> int:
    """Nodes in a log before a leaf: the earlier leaves and all parents that they complete."""
    nodes = 0
    while leaf:
        nodes += leaf
        leaf //= FAN
    return nodes


def log_position(level: int, node: int, leaves: int) -> int:
    """Place in its log of the ``node``-th node of a level (0: leaves): after its last leaf and the parents between them."""
    return completed_before(min((node + 1) * FAN**level, leaves) - 1) + level


def levels_of(leaves: int, first: bool, height: int = HEIGHT) -> int:
    """Levels above the leaves of a block. A first block that isn't full is its whole tree and stops at one node."""
    if not first:
        return height
    levels = 0
    while FAN**levels < leaves:
        levels += 1
    return levels


def appended(leaves: Sequence[str], levels: int) -> Iterable[str]:
    """The log of a block: every node's digest as soon as its children are complete."""
    runs = [[] for _ in range(levels)]
    for i, node in enumerate(leaves, 1):
        yield node
        for run in runs:
            run.append(node)
            if len(run) < FAN and i < len(leaves):
                break
            node = hashlib.sha256("".join(run).encode()).hexdigest()
            run.clear()
            yield node


def steps_to_leaves(log: str, leaves: int, levels: int, above: Sequence[str]) -> list[list[str]]:
    """The proof of every leaf of a block: the siblings at each level, and then the steps ``above`` the block."""
    proofs = [list(above)]
    for level in range(levels - 1, -1, -1):
        nodes = -(-leaves // FAN**level)
        places = [log_position(level, n, leaves) * DIGEST for n in range(nodes)]
        digests = [log[p:p + DIGEST] for p in places]
        runs = [digests[at:at + FAN] for at in range(0, nodes, FAN)]
        proofs = [["".join(HERE if i == k else d for i, d in enumerate(run)), *proof]
                  for run, proof in zip(runs, proofs) for k in range(len(run))]
    return proofs


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``tree, digest, kept`` of ``rows`` with ``rank``, counted from 0 within each tree in ``order``.

    Rows are sorted into files over the whole cluster. A row's rank is its row
    number in its file, shifted by the tree's rows in the files before.
    """
    ordered = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order), "manifest-leaves")
    placed = ordered.select("*", F.struct(*order).alias("_key"), F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = placed.groupBy("tree", "_file").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"), F.min("_key").alias("_key"))
    earlier = Window.partitionBy("tree").orderBy("_key", "_file").rowsBetween(Window.unboundedPreceding, -1)
    shifts = files.select("tree", "_file", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.alias("p").join(shifts.alias("s"), F.col("p.tree").eqNullSafe(F.col("s.tree")) & (F.col("p._file") == F.col("s._file"))).select(
        "p.tree", (F.col("_row") + F.col("_shift")).alias("rank"), "digest", "kept")


def _logged(leaves: DataFrame, height: int) -> DataFrame:
    """tree, block, leaves, log, root of each block of one round."""
    size = FAN**height
    blocks = leaves.groupBy("tree", F.floor(F.col("rank") / size).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "digest", "kept"))).alias("leaves"))

    def built(batches):
        for batch in batches:
            logs = ["".join(appended(leaves, levels_of(len(leaves), block == 0, height)))
                    for leaves, block in zip(batch["digests"].to_pylist(), batch["block"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["tree"], batch["block"], batch["leaves"], pa.array(logs, pa.string()), pa.array([log[-DIGEST:] for log in logs], pa.string())],
                ["tree", "block", "leaves", "log", "root"])

    types = {f.name: f.dataType.simpleString() for f in blocks.schema}
    return blocks.withColumn("digests", F.col("leaves.digest")).mapInArrow(
        built, f"tree {types['tree']}, block long, leaves {types['leaves']}, log string, root string")


def grown(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The logs of every round, from the leaves up; in the last, each tree has one block."""
    rounds = []
    while True:
        rounds.append(stored(_logged(leaves, height), "manifest-log"))
        if not rounds[-1].where("block > 0").limit(1).count():
            return rounds
        leaves = rounds[-1].select("tree", F.col("block").alias("rank"), F.col("root").alias("digest"), F.lit(None).cast("int").alias("kept"))


def _proven(log: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """tree, rank, digest, kept, subroot, root, proof of all leaves of one round, from those of the blocks ``above`` them."""
    both = log.alias("l").join(above.alias("a"), F.col("l.tree").eqNullSafe(F.col("a.tree")) & (F.col("l.block") == F.col("a.rank"))).select(
        "l.tree", "l.block", "l.leaves", "l.log", "a.subroot", "a.root", "a.proof")

    def read(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                leaves = one["leaves"].flatten()
                n, block, log, above = len(leaves), one["block"][0].as_py(), one["log"][0].as_py(), one["proof"][0].as_py()
                proofs = steps_to_leaves(log, n, levels_of(n, block == 0, height), above)
                same = pa.array([0] * n)
                rank, digest, kept = leaves.flatten()
                yield pa.RecordBatch.from_arrays(
                    [one["tree"].take(same), rank, digest, kept, one["subroot"].take(same), one["root"].take(same), pa.array(proofs, pa.list_(pa.string()))],
                    ["tree", "rank", "digest", "kept", "subroot", "root", "proof"])

    tree, kept = log.schema["tree"].dataType.simpleString(), log.schema["leaves"].dataType.elementType["kept"].dataType.simpleString()
    return both.mapInArrow(read, f"tree {tree}, rank long, digest string, kept {kept}, subroot string, root string, proof array<string>")


def _proofs(rounds: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    for log in reversed(rounds):
        above = _proven(log, above, height)
    return above


def manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, id_col: str = "doc_id", source_col: str = "source",
             keep: Sequence[str] = (), height: int = HEIGHT) -> DataFrame:
    """id, leaf, subroot, root, proof and the columns in ``keep`` (as ``kept``) of every row.

    Leaves hash ``columns`` and follow their id within their source; sources
    follow the order of their UTF-8 bytes, NULL first. A step of ``proof``
    holds the digests of one run of siblings, from the leaf's up to the
    root's, with ``*`` in the node's own place. ``folded`` and
    ``proof_digest`` read it. Repeated rows and ids, and NULL ids, have a leaf
    each. An empty table gives no rows.
    """
    kept = F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(f"kept_{c}") for c in keep])
    rows = docs.select(F.col(source_col).alias("tree"), leaf_digest(*[F.col(c) for c in columns]).alias("digest"), kept.alias("kept"))
    rounds = grown(numbered(rows, ["kept", "digest"]), height)
    subroots = rounds[-1].select(F.lit(0).alias("tree"), F.col("root").alias("digest"), F.struct(F.col("tree").alias("source")).alias("kept"))
    last = grown(numbered(subroots, ["kept"]), height)
    top = last[-1].select("tree", F.lit(0).cast("long").alias("rank"), F.lit("").alias("subroot"), "root", F.array().cast("array<string>").alias("proof"))
    sources = stored(_proofs(last, top, height), "manifest-sources").select(
        F.col("kept.source").alias("tree"), F.lit(0).cast("long").alias("rank"), F.col("digest").alias("subroot"), "root", "proof")
    return _proofs(rounds, sources, height).select(
        F.col("kept.id").alias("id"), F.col("digest").alias("leaf"), "subroot", "root", "proof", *[F.col(f"kept.kept_{c}").alias(f"kept_{c}") for c in keep])


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(HERE), F.lit("")).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; equal to the manifest's root only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(HERE), node).cast("binary"), 256))
