"""Exact similarity links between sets that share index keys.

An index row ``(key, node, size, place)`` says that a set holds a key at a place of the
global order. Sets that share no key can't be similar, so only keys with two or more
sets matter. Links are found without writing out all pairs of a key's sets:

1. Each set is compared with one leader, the most central set among those it shares most
   keys with. The overlap with the leader is kept.
2. Sets outside the largest component of a key are compared with a few sets inside it.
3. Sets that are now in one component need no more comparing. For each key, only sets
   outside its largest component are compared with all others. A key's list is kept in
   blocks of like size, and a set only meets the blocks that can hold a similar one. In
   those, pairs are skipped by their places, by what the overlaps with a common leader
   allow, and by the number of keys that two prefixes have in common.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.components import components
from wardline.llm.scratch import Scratch


#: Places of the index by which leaders are chosen; they don't affect which links are found.
STAR_PLACES = 8
#: Members of a large component that each set outside it is compared with at first. Keys with
#: fewer than twice as many sets go straight to the last step. A set that resembles half of the
#: component is all but sure to meet one of those; the last step finds the others.
PICKS = 24
SALTS = 64


def shared_keys(index: DataFrame, frequent: int | None = None) -> DataFrame:
    """Index rows whose key has two or more rows.

    Rows are sorted by key and streamed, so no key's list is held in memory. Keys from
    ``frequent`` on are known to have many rows: those are dealt to several tasks and kept.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, repeats = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            key = rows["key"].to_numpy()
            same = key[1:] == key[:-1]
            keep = np.zeros(len(key), dtype=bool) if frequent is None else key >= frequent
            keep[1:] |= same
            keep[:-1] |= same
            keep[0] |= repeats
            repeats = bool(keep[-1])
            held = rows.slice(len(key) - 1).to_batches()[0]
            yield from rows.slice(0, len(key) - 1).filter(pa.array(keep[:-1])).to_batches()
        if held is not None and repeats:
            yield held

    salt = F.lit(0) if frequent is None else F.when(F.col("key") >= frequent, F.pmod(F.hash("node"), F.lit(SALTS))).otherwise(0)
    return index.repartition("key", salt).sortWithinPartitions("key").mapInArrow(stream, index.schema)


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add ``overlap`` and ``linked`` to pairs ``(a, b)`` by intersecting their sets."""
    left = sets.select(F.col("node").alias("a"), F.col("items").alias("items_a"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("items_b"))
    both = pairs.join(left, "a").join(right, "b")
    overlap = F.size(F.array_intersect("items_a", "items_b"))
    both = both.select(*pairs.columns, overlap.alias("overlap"), (F.size("items_a") + F.size("items_b")).alias("total"))
    linked = 100 * F.col("overlap") >= percent * (F.col("total") - F.col("overlap"))
    return both.select(*pairs.columns, "overlap", linked.alias("linked"))


def links(
    index: DataFrame,
    read_sets: Callable[[DataFrame], DataFrame],
    percent: int,
    scratch: Scratch,
    prefixes: DataFrame | None = None,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Edges ``(a, b)`` whose components are those of all links between the given sets.

    Two sets link when 100 * overlap >= ``percent`` * size of their union. ``index`` must
    hold, for every linked pair, at least one key of both. ``read_sets`` gives
    ``(node, items)`` for at least the nodes of a table. ``prefixes(node, length, last)``
    is given if the index holds the first ``length`` keys of each set in one global order,
    up to ``last``; pairs that have too few of them in common are then skipped unread.
    ``sketches(node, total, sketch)``, with each set's size, rules out more pairs.
    """
    near = index.where(F.col("place") < STAR_PLACES)
    central = near.join(near.groupBy("key").agg(F.count("*").alias("n")), "key")
    central = central.groupBy("node").agg(F.sum("n").alias("score"))
    leaders = near.join(central, "node").groupBy("key").agg(F.max_by("node", F.struct("score", "node")).alias("leader"))
    star = near.join(leaders, "key").where("node <> leader").groupBy("node", "leader").agg(F.count("*").alias("n"))
    if prefixes is not None:
        star = star.join(prefixes, "node").where(F.col("n") >= F.least(F.lit(3), F.col("length")))
    star = star.groupBy("node").agg(F.max_by("leader", F.struct("n", "leader")).alias("leader"))
    star = scratch.table(star.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    first = scratch.table(compare(star, read_sets(_ends(star)), percent))
    edges = first.where("linked").select("a", "b")
    known = first.select(F.col("a").alias("node"), F.col("b").alias("leader"), "overlap")

    rows = scratch.table(_mixed_lists(index, components(edges, scratch).join(known, "node", "full")))
    inside = rows.where("component = largest").groupBy("key")
    member = F.struct("node", "size", "place", "leader", "overlap")
    picks = inside.agg(F.max_by(member, F.xxhash64("node", "key")).alias("pick"), F.count("*").alias("n"))
    picks = picks.where(F.col("n") > 2 * PICKS).select("key", "pick.*").alias("y")
    outside = rows.where("component <> largest").alias("x")
    picked = outside.join(picks, (F.col("x.key") == F.col("y.key")) & _may_link(percent, prefixes is not None))
    picked = picked.select("x.node", F.col("y.node").alias("pick")).distinct()
    turn = Window.partitionBy("node").orderBy(F.xxhash64("node", "pick"))
    picked = picked.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= PICKS)
    picked = scratch.table(picked.select(F.col("node").alias("a"), F.col("pick").alias("b")))
    second = scratch.table(compare(picked, read_sets(_ends(picked)), percent).where("linked").select("a", "b"))
    edges = edges.union(second)
    scratch.drop(rows)

    rows = scratch.table(_mixed_lists(index, components(edges, scratch).join(known, "node", "full")))
    rest = _common_keys(rows, percent, prefixes is not None)
    rest = rest.groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("n"))
    if prefixes is not None:
        # The test below for whichever side allows more, as it needs nothing but the sizes.
        least = F.ceil(percent * (F.col("size_a") + F.col("size_b")) / (100 + percent))
        rest = rest.where(F.col("n") > least - F.ceil(percent * F.greatest("size_a", "size_b") / 100))
        for side in "ab":
            rest = rest.join(prefixes.toDF(side, f"length_{side}", f"last_{side}"), side)
        # All common keys up to the smaller ``last`` are in both prefixes, so they were counted.
        shorter = F.col("last_a") <= F.col("last_b")
        size = F.when(shorter, F.col("size_a")).otherwise(F.col("size_b"))
        length = F.when(shorter, F.col("length_a")).otherwise(F.col("length_b"))
        rest = rest.where(length - F.col("n") <= size - least)
    rest = rest.select("a", "b", "n")
    rest = scratch.table(rest if sketches is None else _may_overlap(rest, sketches, percent))

    # A set first meets the one it shares most keys with. If they link, their components need no other pair.
    best = rest.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))
    best = best.union(rest.groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a")).select("a", "b")).distinct()
    best = scratch.table(best)
    third = scratch.table(compare(best, read_sets(_ends(best)), percent).where("linked").select("a", "b"))
    edges = edges.union(third)
    merged = scratch.table(components(edges, scratch))
    for side in "ab":
        rest = rest.join(merged.toDF(side, f"in_{side}"), side, "left")
    apart = F.coalesce("in_a", "a") != F.coalesce("in_b", "b")
    rest = scratch.table(rest.where(apart).select("a", "b").join(best, ["a", "b"], "left_anti"))
    return edges.union(compare(rest, read_sets(_ends(rest)), percent).where("linked").select("a", "b"))


def _may_link(percent: int, ordered: bool) -> Column:
    """False for index rows ``x`` and ``y`` of one key whose sizes, leaders or places rule out a link.

    ``ordered`` says that places follow one global order. What stands before a common key in
    one set can then only match what stands before it in the other, and so behind it.
    """
    least = F.ceil(percent * (F.col("x.size") + F.col("y.size")) / (100 + percent))
    most = F.least("x.overlap", "y.overlap") + F.least(
        F.col("x.size") - F.col("x.overlap"), F.col("y.size") - F.col("y.overlap")
    )
    possible = 100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")
    possible &= ~F.coalesce((F.col("x.leader") == F.col("y.leader")) & (most < least), F.lit(False))
    if ordered:
        behind = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
        possible &= F.least("x.place", "y.place") + behind >= least
    return possible


def _may_overlap(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``pairs(a, b)`` without those whose sketches differ too much for a link.

    A sketch tells for each of its bits whether an odd number of the set's items fall on it.
    Each bit in which two sketches differ takes an item that only one of the sets has.
    """
    both = pairs
    for side in "ab":
        both = both.join(sketches.toDF(side, f"total_{side}", f"sketch_{side}"), side)
    apart = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, more: n + more)
    total = F.col("total_a") + F.col("total_b")
    # Of the union, at most what isn't apart can be common: 100 * overlap >= percent * union.
    return both.where(100 * (total - apart) >= percent * (total + apart)).select(*pairs.columns)


def _common_keys(rows: DataFrame, percent: int, ordered: bool) -> DataFrame:
    """``(a, b, size_a, size_b)`` for every key that two sets of different components share,
    but for pairs that can't link."""
    # Sizes of similar sets differ by less than one block's range, so they lie in neighbouring blocks.
    blocks = F.floor(F.log(F.col("size").cast("double")) / math.log(100 / percent)).cast("int") if percent < 100 else F.lit(0)
    listed = rows.withColumn("block", blocks)
    beside = F.explode(F.array(*[F.col("block") + step for step in (-1, 0, 1)]))
    x = listed.where("component <> largest").withColumn("block", beside).alias("x")
    y = listed.alias("y")
    met = (
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.block") == F.col("y.block"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.node") > F.col("y.node")))
        & _may_link(percent, ordered)
    )
    a_first = F.col("x.node") > F.col("y.node")
    return x.join(y, met).select(
        F.greatest("x.node", "y.node").alias("a"),
        F.least("x.node", "y.node").alias("b"),
        F.when(a_first, F.col("x.size")).otherwise(F.col("y.size")).alias("size_a"),
        F.when(a_first, F.col("y.size")).otherwise(F.col("x.size")).alias("size_b"),
    )


def _mixed_lists(index: DataFrame, about: DataFrame) -> DataFrame:
    """Index rows of keys that still have sets of several components, with the ``largest`` one."""
    rows = index.join(about, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (
        rows.groupBy("key", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("components"))
        .where("components > 1")
    )
    return rows.join(mixed.select("key", "largest"), "key")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
