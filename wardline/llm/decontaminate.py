"""Find benchmark passages in documents by a prefix-filtered containment join.

Benchmark items are cut into windows. A window lies in a document only if all its shingles
do, so it is enough to look up one of them: the window's prefix in an order by rarity is
its single rarest shingle. Documents keep only shingles that a small bitmap of the looked-up
ones lets through, with the words around them. The join is then checked by position and by
comparing the words of the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.bitmap import bitmap, passes
from wardline.llm.kernels import PUNCTUATION, Words, lists, slices, words
from wardline.llm.scratch import Scratch

SHINGLE = 5


def _strings(w: Words, at: np.ndarray) -> list[str]:
    raw = w.data.tobytes()
    return [raw[s:e].lower().decode() for s, e in zip(w.start[at], w.end[at])]


def _windows(items: DataFrame, length: int) -> DataFrame:
    """(item_id, words, key, place): every shingle of every window of the items."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, data, offset in slices(batch.column(1)):
                w = words(data, offset, PUNCTUATION)
                rows = []
                for r in range(len(offset) - 1):
                    first, end = int(w.first[r]), int(w.first[r + 1])
                    text = _strings(w, np.arange(first, end))
                    size = min(length, end - first)
                    short = min(SHINGLE, size)
                    if not size:
                        continue
                    at, value = w.shingles(short)
                    keys = dict(zip(at.tolist(), value[at].view(np.int64).tolist()))
                    for start in range(end - first - size + 1):
                        for place in range(size - short + 1):
                            rows.append((i + r, text[start : start + size], keys[first + start + place], place, short))
                if rows:
                    row, text, key, place, short = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), pa.array(text), pa.array(key), pa.array(place), pa.array(short)],
                        ["item_id", "words", "key", "place", "shingle"],
                    )

    return items.mapInArrow(read, "item_id string, words array<string>, key long, place long, shingle long")


def _index(items: DataFrame, length: int) -> DataFrame:
    """(item_id, words, key, place, shingle): each window with its rarest shingle."""
    every = _windows(items, length)
    rarity = every.groupBy("key").agg(F.count("*").alias("n"))
    return (
        every.join(rarity, "key")
        .groupBy("item_id", "words")
        .agg(F.min(F.struct("n", "key", "place", "shingle")).alias("rarest"))
        .select("item_id", "words", "rarest.key", "rarest.place", "rarest.shingle")
    )


def _probes(docs: DataFrame, bits: np.ndarray, shingles: list[int], length: int) -> DataFrame:
    """(doc_id, n_words, probes): the shingles of each document that the bitmap lets through."""
    kind = "array<struct<key: long, place: long, before: long, words: array<string>>>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offset in slices(batch.column(1)):
                w = words(data, offset, PUNCTUATION)
                found = []
                for size in shingles:
                    at, value = w.shingles(size)
                    hit = passes(bits, value[at])
                    found += zip(at[hit].tolist(), value[at[hit]].view(np.int64).tolist())
                found.sort()
                probes = []
                for at, key in found:
                    first, end = int(w.first[w.row[at]]), int(w.first[w.row[at] + 1])
                    lo, hi = max(first, at - length + 1), min(end, at + length)
                    probes.append((key, at - first, at - lo, _strings(w, np.arange(lo, hi))))
                rows = np.searchsorted(np.array([w.row[at] for at, _ in found], dtype=np.int64), np.arange(j - i + 1))
                fields = list(zip(*probes)) or [[], [], [], []]
                types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string())]
                probe = pa.StructArray.from_arrays(
                    [pa.array(f, t) for f, t in zip(fields, types)], ["key", "place", "before", "words"]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(np.diff(w.first)), lists(probe, rows)],
                    ["doc_id", "n_words", "probes"],
                )

    return docs.mapInArrow(read, f"doc_id long, n_words long, probes {kind}")


def benchmark_hits(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, n_words, n_hit, n_items, item_ids.

    Words are runs of ASCII letters, digits and non-ASCII characters, in small letters. A
    window is ``length`` consecutive words of an item of ``items(item_id, text)``; a shorter
    item is one window, an item without words has none. ``n_hit`` counts the document's
    words inside any occurrence of a window, ``item_ids`` lists the items that occur, as
    sorted strings. Null texts have no words. Items without an id count in ``n_hit`` only.
    Rows with one doc_id count as one document. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "benchmark")
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    index = scratch.table(_index(items, length))
    sizes = sorted(r.shingle for r in index.select("shingle").distinct().collect())
    probes = scratch.table(_probes(docs, bitmap(index, F.col("key")), sizes, length))

    probe = probes.select("doc_id", F.explode("probes").alias("p")).select("doc_id", "p.*")
    window = index.select("item_id", "key", F.col("place").alias("inner"), F.col("words").alias("window"))
    start = F.col("before") - F.col("inner")
    hits = (
        probe.join(window, "key")
        .where((start >= 0) & (start + F.size("window") <= F.size("words")))
        .where(F.slice("words", (start + 1).cast("int"), F.size("window")) == F.col("window"))
        .select("doc_id", "item_id", (F.col("place") - F.col("inner")).alias("start"), F.size("window").alias("length"))
    )
    spans = F.collect_set(F.struct("start", "length"))
    covered = F.flatten(F.transform(spans, lambda s: F.sequence(s.start, s.start + s.length - 1)))
    per_doc = hits.groupBy("doc_id").agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return (
        probes.select("doc_id", "n_words")
        .join(per_doc, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )


def run_benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of the ``benchmark`` table, over both whole tables."""
    hits = benchmark_hits(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
