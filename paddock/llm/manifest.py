"""Merkle manifest of a dataset: one digest for all documents, and for each
document a witness that proves its place under that digest.

Every source is a tree over its documents in id order, and the sources are the
leaves of one more tree. Runs of three nodes are hashed into their parent; the
last run of a level may be shorter.

Witnesses are built as leaves arrive. A leaf or finished subtree waits for its
siblings; when the run is complete, each leaf below gets the other members of
the run appended to its witness. Trees are cut into aligned blocks, so every
task appends to a subtree of its own. The roots of the blocks are then the
leaves of the next, much smaller, append.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.shared import land, map_batches
from paddock.session import ship_package

ARITY = 3
BLOCK_HEIGHT = 8
DIGEST = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of some fields. Each is written as its length in bytes, a colon
    and its value, or as ``-`` if null, so no two rows read the same."""
    parts = []
    for field in fields:
        value = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
                                F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while leaves > ARITY ** levels:
        levels += 1
    return levels


def _hash(run: list[bytes]) -> bytes:
    return sha256(b"".join(run).hex().encode()).digest()


class OpenTree:
    """A subtree that grows by one leaf at a time and keeps every leaf's
    witness up to date. ``waiting[level]`` has the finished nodes of an
    unfinished run as (digest, first leaf, end)."""

    def __init__(self) -> None:
        self.witnesses: list[list[bytes]] = []
        self.waiting: list[list[tuple[bytes, int, int]]] = [[]]

    def append(self, digest: bytes) -> None:
        self.witnesses.append([])
        self._add(0, (digest, len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, node: tuple[bytes, int, int]) -> None:
        if level == len(self.waiting):
            self.waiting.append([])
        self.waiting[level].append(node)
        if len(self.waiting[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.waiting[level] = self.waiting[level], []
        for at, (_, first, end) in enumerate(run):
            siblings = b"".join(d for i, (d, _, _) in enumerate(run) if i != at)
            for witness in self.witnesses[first:end]:
                witness.append(siblings)
        self._add(level + 1, (_hash([d for d, _, _ in run]), run[0][1], run[-1][2]))

    def close(self, levels: int) -> bytes:
        """Finish the short runs below ``levels`` and return the root there."""
        for level in range(levels):
            if level < len(self.waiting) and self.waiting[level]:
                self._complete(level)
        return self.waiting[levels][0][0]


def _append_block(rows: pa.Table, levels: int) -> pa.Table:
    rows = rows.sort_by("position")
    tree = OpenTree()
    for digest in rows.column("digest").to_pylist():
        tree.append(digest)
    top = tree.close(min(levels, height(rows.column("total")[0].as_py())))
    return rows.append_column("witness", pa.array([b"".join(w) for w in tree.witnesses],
                                                  pa.binary())).append_column(
        "top", pa.array([top] * len(rows), pa.binary()))


def witnesses(nodes: DataFrame) -> DataFrame:
    """Add each node's ``witness`` (its siblings' digests, level by level) and
    its tree's root ``top``. ``nodes`` has tree, position from 0, total (nodes
    of the tree) and digest; other columns are kept."""
    ship_package(nodes.sparkSession)
    levels = BLOCK_HEIGHT
    span = ARITY ** levels
    largest = nodes.agg(F.max("total")).first()[0] or 1
    rounds = []
    while True:
        nodes = nodes.withColumn("block", F.floor(F.col("position") / span))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        rounds.append(land(nodes.groupBy("tree", "block").applyInArrow(
            lambda rows: _append_block(rows, levels), schema + ", witness binary, top binary")))
        if largest <= span:
            break
        largest = -(-largest // span)
        nodes = rounds[-1].filter(F.col("position") % span == 0).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("total") / span).alias("total"),
            F.col("top").alias("digest"))
    proven = rounds.pop()
    while rounds:
        above = proven.select("tree", F.col("position").alias("block"),
                              F.col("witness").alias("rest"), "top")
        proven = (rounds.pop().drop("top").join(above, ["tree", "block"])
                  .withColumn("witness", F.concat("witness", "rest")).drop("rest"))
    return proven.drop("block")


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with their position in their group, the group's total, and a
    number ``tree`` for the group that ascends with it, null first.

    Rows are range-partitioned, so a group of any size is sorted by many
    tasks. Only one row for each group and partition is summed up.
    """
    rows = land(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                .withColumns({"slice": F.spark_partition_id(),
                              "at": F.monotonically_increasing_id()}))
    everywhere = Window.partitionBy(group)
    before = everywhere.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("slice", group).agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select(F.col("slice").alias("_slice"), F.col(group).alias("_group"), "first",
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
                      F.sum("n").over(everywhere).alias("total"),
                      F.min("first").over(everywhere).alias("tree")))
    same = (F.col("slice") == F.col("_slice")) & F.col(group).eqNullSafe(F.col("_group"))
    return (rows.join(starts, same)
            .withColumn("position", F.col("at") - F.col("first") + F.col("offset"))
            .drop("slice", "at", "_slice", "_group", "first", "offset"))


def dataset_manifest(leaves: DataFrame) -> DataFrame:
    """Root, subroot and witness of every document.

    ``leaves`` has doc_id, source and ``leaf``, the document's digest in hex,
    and may have ``claim``, another digest to check later; other columns are
    left out. Returns these with subroot and root in hex, the binary witness
    and the places (position, total, source_position, source_total) that tell
    how it folds. A null source is a source like any other and comes first,
    as does a null doc_id. Rows with equal ids are ordered by digest, and
    repeated rows are leaves of their own. An empty table has no rows.
    """
    kept = ["doc_id", "source", "leaf", *(c for c in ["claim"] if c in leaves.columns)]
    rows = numbered(leaves.select(*kept), "source", "doc_id", "leaf")
    inner = witnesses(rows.withColumn("digest", F.unhex("leaf")))
    tops = inner.filter("position = 0").select(F.lit(0).alias("all"), F.col("tree").alias("source"),
                                               F.col("top").alias("digest"))
    outer = witnesses(numbered(tops, "all", "source")).select(
        F.col("source").alias("tree"), F.col("position").alias("source_position"),
        F.col("total").alias("source_total"), F.col("witness").alias("rest"),
        F.lower(F.hex("top")).alias("root"))
    return inner.join(outer, "tree").select(
        *kept, F.lower(F.hex("top")).alias("subroot"), "root",
        F.concat("witness", "rest").alias("witness"), "position", "total", "source_position",
        "source_total")


def fold(digest: bytes, witness: bytes, *places: tuple[int, int]) -> bytes:
    """Root that follows from a leaf and its witness. ``places`` has the
    node's (position, total) in each tree on the way up."""
    at = 0
    for position, total in places:
        while total > 1:
            slot = position % ARITY
            siblings = min(ARITY, total - position + slot) - 1
            split, end = at + slot * DIGEST, at + siblings * DIGEST
            digest = _hash([witness[at:split], digest, witness[split:end]])
            at, position, total = end, position // ARITY, -(-total // ARITY)
    return digest


def check_claims(manifest: DataFrame, claim: str = "claim") -> DataFrame:
    """Fold the digests in column ``claim`` with the stored witnesses. Adds
    folded_root, and verified: whether it is the manifest's root."""
    names = [claim, "witness", "position", "total", "source_position", "source_total"]
    places = [manifest.columns.index(n) for n in names]

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [batch.column(i).to_pylist() for i in places]
        roots = [fold(bytes.fromhex(leaf), witness, (p, n), (sp, sn)).hex()
                 for leaf, witness, p, n, sp, sn in zip(*columns)]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(roots, pa.string())],
                                          [*batch.schema.names, "folded_root"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in manifest.schema)
    return map_batches(manifest, step, schema + ", folded_root string").withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def proof_digest(witness: str = "witness") -> Column:
    """SHA-256 of a witness written in hex."""
    return F.sha2(F.lower(F.hex(witness)).cast("binary"), 256)
