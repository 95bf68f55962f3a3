"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves of one binary tree per group; the groups' roots are leaves of a last tree. A
tree is cut into aligned subtrees of ``HEIGHT`` levels, which tasks build on their own. Their
roots are the leaves of the next tier, and so on up to the root. So three tiers serve a
billion rows and no task sees more than one subtree.

A subtree is stored in van Emde Boas order: it is split at half its height, the upper part
comes first, then each lower part from left to right, all split likewise. Nodes on a way to
the root lie close together whatever the size of a disk or cache block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.scratch import Scratch

HEIGHT = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Bytes of a digest as hex text.
_DIGEST = 64


def row_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text; null as a dash."""
    texts = [F.col(f).cast("string") for f in fields]
    written = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def numbered(df: DataFrame, group: str, order: list[str], scratch: Scratch) -> DataFrame:
    """Add each row's ``place`` in its group, from 0 by ``order``, and the group's ``size``.

    Rows are dealt out by ranges of (group, order), so a group of any size is spread over
    tasks; only the number of rows per range is summed up.
    """
    keys = [group, *order]
    dealt = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = scratch.table(dealt.withColumns({"range": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    per_range = Window.partitionBy(group).orderBy("range")
    starts = (
        rows.groupBy(group, "range")
        .agg(F.min("row").alias("first"), F.count("*").alias("rows"))
        .withColumn("before", F.sum("rows").over(per_range) - F.col("rows"))
        .withColumn("size", F.sum("rows").over(Window.partitionBy(group)))
        .select(F.col(group).alias("same"), F.col("range").alias("here"), "first", "before", "size")
    )
    found = rows.join(starts, F.col(group).eqNullSafe(F.col("same")) & (F.col("range") == F.col("here")))
    return found.select(*df.columns, (F.col("row") - F.col("first") + F.col("before")).alias("place"), "size")


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """Slots of a complete binary tree of ``levels`` levels: per level, from the top, those of its nodes."""
    if levels == 1:
        return [np.zeros(1, dtype=np.int64)]
    upper = addresses(levels // 2)
    lower = addresses(levels - len(upper))
    trees = (1 << len(upper)) - 1 + ((1 << len(lower)) - 1) * np.arange(1 << len(upper))
    return upper + [(trees[:, None] + level).ravel() for level in lower]


def combined(nodes: list[bytes]) -> bytes:
    return sha256(b"".join(nodes)).hexdigest().encode()


def subtree(leaves: list[bytes], height: int) -> np.ndarray:
    """All digests over ``leaves``, at most 2 ** height, in van Emde Boas order; missing nodes are empty."""
    slots = np.zeros((2 << height) - 1, dtype=f"S{_DIGEST}")
    for level in reversed(addresses(height + 1)):
        slots[level[: len(leaves)]] = leaves
        leaves = [combined(leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
    return slots


def siblings(slots: np.ndarray, height: int, leaf: int) -> list[str]:
    """From a leaf upwards: the node beside the way, marked ``<`` or ``>`` by its side; none is empty."""
    levels = addresses(height + 1)
    found = []
    for level in range(height, 0, -1):
        other = slots[levels[level][leaf ^ 1]].decode()
        found.append(other and "><"[leaf & 1] + other)
        leaf >>= 1
    return found


def folded(digest: str, way: list[str]) -> str:
    """The root that follows from a leaf's digest and the siblings on its way."""
    node = digest.encode()
    for other in way:
        beside = [other[1:].encode()] if other else []
        node = combined([*beside, node] if other.startswith("<") else [node, *beside])
    return node.decode()


_BLOCK = "size long, block long, height int, n_leaves int, slots binary, root string"


def _build(height: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                own = min(height, (int(row.size) - 1).bit_length())
                slots = subtree([leaf["digest"].encode() for leaf in row.leaves], own)
                rows.append((row.tree, row.size, row.block, own, len(row.leaves), slots.tobytes(), slots[0].decode()))
            yield pd.DataFrame(rows, columns=["tree", "size", "block", "height", "n_leaves", "slots", "root"])

    return build


def _ways_of_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            slots = np.frombuffer(row.slots, dtype=f"S{_DIGEST}")
            ways = [siblings(slots, row.height, leaf) + list(row.way) for leaf in range(row.n_leaves)]
            yield pd.DataFrame({"tree": row.tree, "place": row.first + np.arange(row.n_leaves), "way": ways})


class Forest:
    """Trees over ``nodes(tree, size, place, digest)``, stored as tiers of subtrees from the leaves upwards."""

    def __init__(self, nodes: DataFrame, height: int, scratch: Scratch):
        self.height, self.scratch = height, scratch
        self.kind = nodes.schema["tree"].dataType.simpleString()
        self.tiers: list[DataFrame] = []
        self.full = F.col("size") > (1 << height)
        while True:
            blocks = nodes.groupBy("tree", "size", F.shiftright("place", height).alias("block")).agg(
                F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("leaves")
            )
            tier = scratch.table(blocks.mapInPandas(_build(height), f"tree {self.kind}, {_BLOCK}"))
            self.tiers.append(tier)
            if tier.where(self.full).isEmpty():
                return
            rest = F.shiftright(F.col("size") - 1, height) + 1
            nodes = tier.where(self.full).select(
                "tree", rest.alias("size"), F.col("block").alias("place"), F.col("root").alias("digest")
            )

    def roots(self) -> DataFrame:
        """(tree, root), one row per tree."""
        tops = [tier.where(~self.full).select("tree", "root") for tier in self.tiers]
        return reduce(DataFrame.unionByName, tops)

    def ways(self, above: DataFrame) -> DataFrame:
        """The lowest subtrees, each with the ``way`` of siblings from its root upwards.

        ``above(tree, way)`` continues it from the root of each tree.
        """
        higher = None
        for tier in reversed(self.tiers):
            ends = above.select(F.col("tree").alias("same"), "way")
            found = tier.where(~self.full).join(ends, F.col("tree").eqNullSafe(F.col("same"))).drop("same")
            if higher is not None:
                nodes = higher.select(F.col("tree").alias("same"), "place", "way")
                here = F.col("tree").eqNullSafe(F.col("same")) & (F.col("block") == F.col("place"))
                found = found.unionByName(tier.where(self.full).join(nodes, here).drop("same", "place"))
            if tier is not self.tiers[0]:
                higher = self.scratch.table(self.ways_of_nodes(found))
        return found

    def ways_of_nodes(self, blocks: DataFrame) -> DataFrame:
        """(tree, place, way) of each leaf of the given subtrees."""
        first = F.shiftleft("block", self.height).alias("first")
        return blocks.select("tree", first, "height", "n_leaves", "slots", "way").mapInPandas(
            _ways_of_nodes, f"tree {self.kind}, place long, way array<string>"
        )


@dataclass
class Manifest:
    """``leaves(doc_id, tree, size, place, digest)``, their trees, and one tree over the trees' roots."""

    leaves: DataFrame
    groups: Forest
    subroots: DataFrame
    top: Forest
    root: str | None


def build_manifest(docs: DataFrame, group: str = "lang", fields: tuple[str, ...] = FIELDS, height: int = HEIGHT) -> Manifest:
    """The Merkle manifest of ``docs``: one tree per value of ``group``, its leaves in order of doc_id.

    Two consecutive nodes become one, the digest of both; a last single one is digested
    alone. A tree's only row is its root. Groups come in byte order, null first, and their
    roots form the last tree. Rows that share a doc_id are ordered by their digest. An empty
    table has no root. Columns other than ``fields``, doc_id and ``group`` are ignored.
    """
    scratch = Scratch(docs.sparkSession, "manifest")
    digests = scratch.table(docs.select("doc_id", F.col(group).alias("tree"), row_digest(fields).alias("digest")))
    leaves = scratch.table(numbered(digests, "tree", ["doc_id", "digest"], scratch))
    groups = Forest(leaves, height, scratch)
    subroots = groups.roots().select(F.lit("all").alias("every"), "tree", "root")
    subroots = scratch.table(numbered(subroots, "every", ["tree"], scratch))
    top = Forest(subroots.select(F.col("every").alias("tree"), "size", "place", F.col("root").alias("digest")), height, scratch)
    root = top.roots().first()
    return Manifest(leaves, groups, subroots, top, root and root.root)


def _verify(root: str | None):
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                slots = np.frombuffer(row.slots, dtype=f"S{_DIGEST}")
                out = []
                for leaf in row.leaves:
                    way = siblings(slots, row.height, leaf["place"] - row.first) + list(row.way)
                    proof = sha256("".join(other[1:] for other in way).encode()).hexdigest()
                    now = leaf["received"] and folded(leaf["received"], way)
                    out.append((leaf["doc_id"], leaf["digest"], row.subroot, root, proof, now, now == root))
                yield pd.DataFrame(out, columns=[c.split()[0] for c in _VERIFIED.split(", ")]).astype({"doc_id": "Int64"})

    return verify


_VERIFIED = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def verify(manifest: Manifest, docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check ``docs`` as received against a manifest, one row per row that the manifest lists.

    Each received row is digested anew and folded with the stored siblings; ``verified`` says
    whether that gives the manifest's root. ``proof_sha256`` is the digest of these siblings,
    from the leaf upwards. A missing row has no ``folded_root`` and isn't verified. Rows that
    share a doc_id are matched in order of their digests.
    """
    copy = lambda digest: F.row_number().over(Window.partitionBy("doc_id").orderBy(digest))
    received = docs.select("doc_id", row_digest(fields).alias("received")).withColumn("copy", copy("received"))
    received = received.withColumnRenamed("doc_id", "id").withColumnRenamed("copy", "same")
    leaves = manifest.leaves.withColumn("copy", copy("digest"))
    leaves = leaves.join(received, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("same")), "left")

    spark, height = docs.sparkSession, manifest.groups.height
    ends = manifest.top.ways(spark.createDataFrame([("all", [])], "tree string, way array<string>"))
    nodes = manifest.top.ways_of_nodes(ends).select("place", "way")
    trees = manifest.groups.scratch.table(manifest.subroots.join(nodes, "place").select("tree", "way", "root"))
    roots = trees.select(F.col("tree").alias("own"), F.col("root").alias("subroot"))
    blocks = manifest.groups.ways(trees).join(roots, F.col("tree").eqNullSafe(F.col("own")))
    blocks = blocks.select("own", "block", "height", "slots", "way", "subroot", F.shiftleft("block", height).alias("first"))

    held = leaves.groupBy("tree", F.shiftright("place", height).alias("part")).agg(
        F.collect_list(F.struct("place", "doc_id", "digest", "received")).alias("leaves")
    )
    found = held.join(blocks, F.col("tree").eqNullSafe(F.col("own")) & (F.col("part") == F.col("block")))
    found = found.select("leaves", "height", "slots", "way", "subroot", "first")
    return found.mapInPandas(_verify(manifest.root), _VERIFIED)
