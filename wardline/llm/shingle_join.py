"""Similarity self-join of documents on their word shingles.

Shingles have one global order: the frequent ones last, the others by hash. Of sets with
a Jaccard similarity of at least ``percent`` / 100, the first common shingle lies within a
prefix of each set, so only prefixes are indexed. Of equal sets one is indexed; the others
are linked to it by a digest of the whole set. Then, as answers of similar sets are mostly the
same, ``linking`` derives them from one compared leader and skips the rest of the lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.bitmap import bitmap, passes
from wardline.llm.components import components
from wardline.llm.kernels import HASH_BITS, WHITE, U, lists, mix, shingle_sets, slices, unpacked, words
from wardline.llm.linking import links, shared_keys
from wardline.llm.scratch import Scratch

#: Shingles in more than this share of a batch's documents go last in the global order.
FREQUENT_SHARE = 1 / 1000
#: Keys from here on are those of frequent shingles.
FREQUENT_KEY = 1 << (HASH_BITS - 1)
SKETCH_BITS = 2048


def frequent_shingles(docs: DataFrame, size: int, share: float = FREQUENT_SHARE) -> np.ndarray:
    """Sorted hashes of shingles that stand in more than ``share`` of all documents.

    A shingle above the share in the whole corpus is above it in some batch, so each
    batch reports its own frequent ones and their counts are added. At most
    (mean shingles per document) / ``share`` can result, whatever the corpus size. The
    list only sets the order of shingles, which changes no result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, seen = [], set()
            for _, _, data, offset in slices(batch.column(0)):
                row, value = shingle_sets(words(data, offset, WHITE), size)
                first = np.searchsorted(row, np.arange(len(offset)))
                for r in range(len(offset) - 1):
                    own = value[first[r] : first[r + 1]]
                    if len(own) and (sign := (len(own), int(own.sum(dtype=np.uint64)))) not in seen:
                        seen.add(sign)
                        found.append(own)
            if found:
                value = np.concatenate(found)
                found.clear()
                value.sort()
                first = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
                value, n = value[first], np.diff(np.append(first, len(value)))
                often = n > max(8, share * batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value[often].view(np.int64)), pa.array(n[often])], ["key", "n"]
                )

    total = docs.count()
    rows = (
        docs.select("text")
        .mapInArrow(count, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > share * total)
        .select("key")
        .toPandas()
    )
    return np.sort(rows["key"].to_numpy(dtype=np.int64))


def _ordered_sets(data: np.ndarray, offset: np.ndarray, size: int, frequent: np.ndarray):
    """(keys of all sets, first key of each row): each row's set in the global order."""
    row, value = shingle_sets(words(data, offset, WHITE), size)
    key = value >> U(1)
    if len(frequent):
        often = frequent[np.minimum(np.searchsorted(frequent, value.view(np.int64)), len(frequent) - 1)]
        key |= (often == value.view(np.int64)).astype(np.uint64) << U(HASH_BITS - 1)
    row, key = unpacked(np.sort((row.astype(np.uint64) << U(HASH_BITS)) | key))
    return key.view(np.int64), np.searchsorted(row, np.arange(len(offset)))


def _sketches(key: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of ``SKETCH_BITS`` for each set: the parity of the number of its keys on each bit."""
    sketches = np.zeros((len(first) - 1, SKETCH_BITS // 64), dtype=np.int64)
    bit = (mix(key.view(np.uint64)) & U(SKETCH_BITS - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for r in range(0, len(sketches), 128):
        end = min(r + 128, len(sketches))
        own = slice(first[r], first[end])
        odd = np.bincount((row[own] - r) * SKETCH_BITS + bit[own], minlength=(end - r) * SKETCH_BITS).astype(np.uint8) & 1
        sketches[r:end] = np.packbits(odd).view(np.int64).reshape(end - r, -1)
    return sketches


def _prefixes(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """(doc_id, n_shingles, digest, prefix, sketch); the last two are empty if the task had an
    equal set before or the row has no doc_id."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for i, j, data, offset in slices(batch.column(1)):
                key, first = _ordered_sets(data, offset, size, frequent)
                count = np.diff(first)
                sums = np.zeros((len(key) + 1, 2), dtype=np.uint64)
                for k in (0, 1):
                    np.cumsum(mix(key.view(np.uint64) + U(k)), out=sums[1:, k])
                digests = [d.tobytes() for d in sums[first[1:]] - sums[first[:-1]]]
                length = np.where(count > 0, count - -(-percent * count // 100) + 1, 0)
                named = batch.column(0).slice(i, j - i).is_valid().to_pylist()
                for r, d in enumerate(digests):
                    if d in seen or not named[r]:
                        length[r] = 0
                    else:
                        seen.add(d)
                ends = np.concatenate([[0], np.cumsum(length)])
                at = np.arange(ends[-1]) - np.repeat(ends[:-1] - first[:-1], length)
                sketches = _sketches(key, first)[length > 0]
                places = np.append(0, np.cumsum(length > 0)) * sketches.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(i, j - i), pa.array(count), pa.array(digests, pa.binary()),
                        lists(key[at], ends), lists(sketches.ravel(), places),
                    ],
                    ["doc_id", "n_shingles", "digest", "prefix", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        read, "doc_id long, n_shingles long, digest binary, prefix array<long>, sketch array<long>"
    )


def _sets(docs: DataFrame, nodes: DataFrame, size: int, frequent: np.ndarray) -> DataFrame:
    """(node, items): the whole sets, as keys, of all ``nodes(node)`` and of some others."""
    bits = docs.sparkSession.sparkContext.broadcast(bitmap(nodes, F.xxhash64("node")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(bits.value, batch.column(2).to_numpy())))
            for i, j, data, offset in slices(batch.column(1)):
                key, first = _ordered_sets(data, offset, size, frequent)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), lists(key, first)], ["node", "items"])

    return docs.select("doc_id", "text", F.xxhash64("doc_id")).mapInArrow(read, "node long, items array<long>")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, n_shingles, component_id.

    A document's set holds its distinct runs of ``size`` words, in small letters, over the
    whole text; a shorter text is one run. Documents link when 100 * intersection >=
    ``percent`` * union. ``component_id`` is the smallest doc_id that links lead to, the
    document's own if it has none. Texts that are null or without words have an empty set
    and no link. Rows with one doc_id count as one document; a null doc_id stays null.
    Other columns of ``docs`` are ignored. Sets are compared as 51-bit hashes.
    """
    scratch = Scratch(docs.sparkSession, "similar")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    frequent = frequent_shingles(docs, size)
    sets = scratch.table(_prefixes(docs, size, percent, frequent))

    # Tasks may each have kept a copy of one set: the smallest doc_id among those stands for all.
    first = sets.where("size(prefix) > 0").groupBy("digest").agg(F.min("doc_id").alias("b"))
    first = scratch.table(first)
    chosen = sets.where("size(prefix) > 0").join(first.select(F.col("b").alias("doc_id")), "doc_id", "left_semi")
    index = chosen.select(
        F.posexplode("prefix").alias("place", "key"), F.col("doc_id").alias("node"), F.col("n_shingles").alias("size")
    )
    index = scratch.table(shared_keys(index.select("key", "node", "size", "place"), FREQUENT_KEY))
    prefixes = chosen.select(
        F.col("doc_id").alias("node"), F.size("prefix").alias("length"), F.element_at("prefix", -1).alias("last")
    )

    sketches = chosen.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("total"), "sketch")

    def read_sets(nodes: DataFrame) -> DataFrame:
        return _sets(docs, nodes, size, frequent)

    equal = sets.where("n_shingles > 0").select("digest", "doc_id")
    copies = equal.join(first, "digest").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")
    found = components(links(index, read_sets, percent, scratch, prefixes, sketches).union(copies), scratch)
    result = scratch.table(
        sets.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
    scratch.drop(sets, first, index)
    return result


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
