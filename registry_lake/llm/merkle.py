"""A Merkle tree over a dataset, with a witness for every record.

Records are numbered in the order of their group. Blocks of ``BLOCK`` records in a row are then built
independently: a record appended to its block opens a subtree, and when the subtree beside it is
complete, too, both become one, which extends the witness of every record in them by the sibling's
digest. A block's root is appended to the next level's blocks in the same way and extends the
witnesses of all its records, until one root is left for each group, and one for all groups.

Anyone who has a record, its witness and the root can check the record without the rest.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.sources.lake import checkpoint_root

LEVELS = 10
BLOCK = 1 << LEVELS
WITNESS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
BUILT_SCHEMA = "tree string, place long, witness array<struct<left:string,right:string>>, top string"


def digest_fields(*fields: Column | str) -> Column:
    """Digest of a record's fields: each its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def hash_text(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


class OpenSubtrees:
    """Subtrees of a growing block, left to right: (height, root, witnesses of its leaves)."""

    def __init__(self):
        self.open: list[tuple[int, str, list[list[dict[str, str]]]]] = []

    def append(self, digest: str) -> list[dict[str, str]]:
        """Add a leaf; return its witness, which later leaves extend."""
        witness: list[dict[str, str]] = []
        self._add(0, digest, [witness])
        return witness

    def _add(self, height: int, root: str, members: list[list[dict[str, str]]]) -> None:
        while self.open and self.open[-1][0] == height:
            _, sibling, others = self.open.pop()
            for witness in others:
                witness.append({"left": "", "right": root})
            for witness in members:
                witness.append({"left": sibling, "right": ""})
            height, root, members = height + 1, hash_text(sibling, root), others + members
        self.open.append((height, root, members))

    def close(self, height: int) -> str:
        """The root at ``height``; subtrees without a sibling are hashed alone on the way."""
        while len(self.open) > 1 or self.open[0][0] < height:
            lower, root, members = self.open.pop()
            for witness in members:
                witness.append({"left": "", "right": ""})
            self._add(lower + 1, hash_text(root), members)
        return self.open[0][1]


def _build_block(nodes: pa.Table) -> pa.Table:
    """One block's ``witness`` for each node, and its root as ``top``."""
    nodes = nodes.sort_by("place")
    size, subtrees = nodes["size"][0].as_py(), OpenSubtrees()
    witnesses = [subtrees.append(digest) for digest in nodes["digest"].to_pylist()]
    top = subtrees.close(min(LEVELS, (size - 1).bit_length()))
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "witness": pa.array(witnesses, WITNESS),
                     "top": pa.array([top] * len(nodes), pa.string())})


def _build(nodes: DataFrame, largest: int) -> DataFrame:
    """``witness`` and ``top`` of nodes given as ``tree``, ``place``, ``size`` (of the tree), ``digest``."""
    block = F.expr(f"place div {BLOCK}")
    built = nodes.groupBy("tree", block.alias("block")).applyInArrow(_build_block, BUILT_SCHEMA)
    if largest <= BLOCK:
        return built
    built = built.checkpoint()
    sizes = nodes.where("place = 0").select("tree", F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"))
    roots = built.where(f"place % {BLOCK} = 0").join(sizes, "tree").select(
        "tree", block.alias("place"), "size", F.col("top").alias("digest"))
    above = _build(roots, -(-largest // BLOCK)).select(
        "tree", F.col("place").alias("block"), F.col("witness").alias("more"), F.col("top").alias("whole"))
    return built.withColumn("block", block).join(above, ["tree", "block"]).select(
        "tree", "place", F.concat("witness", "more").alias("witness"), F.col("whole").alias("top"))


def _number(records: DataFrame) -> tuple[DataFrame, int]:
    """Add each record's ``place`` among its ``tree`` and the tree's ``size``; also the largest size.

    Sorting leaves a range of records in each task. Counts by task and tree tell how many come before.
    """
    ordered = records.repartitionByRange("tree", "order", "digest").sortWithinPartitions(
        "tree", "order", "digest").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("row", 33)
    ranges = ordered.groupBy("tree", task.alias("task")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    starts = ranges.select("tree", "task", (
        F.expr("sum(n) OVER (PARTITION BY tree ORDER BY task)") - F.col("n") - F.col("first")).alias("shift"),
        F.expr("sum(n) OVER (PARTITION BY tree)").alias("size")).checkpoint()
    numbered = ordered.withColumn("task", task).join(starts, ["tree", "task"]).withColumn(
        "place", F.col("row") + F.col("shift")).drop("row", "shift", "task")
    return numbered, starts.agg(F.max("size")).first()[0] or 0


def manifest(docs: DataFrame, fields: list[str], key: str = "doc_id", group: str = "lang",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record's digest and witness in a tree for each ``group``, under one root for all groups.

    ``fields`` are digested in that order. Within a group, records are ordered by ``key``; groups by
    their bytes. Nulls come first in both, and records with equal keys are ordered by digest, so the
    same rows give the same root in any order. Returns ``key``, the columns in ``keep``, ``leaf``
    (the record's digest), ``subroot`` (its group's), ``root`` and ``witness``: for each level from
    the leaf up, the digests to the left and right of its own, empty where there is none. An empty
    table has no rows and no root.
    """
    checkpoint_root(docs.sparkSession)
    # The mark keeps the null group apart from all others and before them.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    records = docs.select(tree.alias("tree"), F.col(key).alias("order"), digest_fields(*fields).alias("digest"),
                          F.struct(F.lit(0), *keep).alias("kept"))
    leaves, largest = _number(records)
    built = _build(leaves.select("tree", "place", "size", "digest"), largest).checkpoint()
    groups, n_groups = _number(built.where("place = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("top").alias("digest")))
    above = groups.join(_build(groups.drop("order"), n_groups), ["tree", "place"]).select(
        F.col("order").alias("tree"), F.col("witness").alias("more"), F.col("top").alias("root"))
    return leaves.join(built, ["tree", "place"]).join(above, "tree").select(
        F.col("order").alias(key), *(F.col("kept").getField(c).alias(c) for c in keep), F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"), "root", F.concat("witness", "more").alias("witness"))


def fold(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a record's digest leads to; any other than the dataset's betrays a change."""
    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, level: F.sha2(F.concat(level.left, node, level.right), 256))


def digest_witness(witness: Column | str) -> Column:
    """One digest for a whole witness."""
    return F.sha2(F.array_join(F.transform(witness, lambda level: F.concat(level.left, level.right)), ""), 256)
