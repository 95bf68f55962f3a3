"""Ranked word search: the best documents of a table for each query, scored exactly.

Documents are indexed in blocks, each an inverted list of the queries' words. A task scores
its blocks one word at a time, the rarest word of a query first, and adds up each document's
score in an accumulator. As soon as the words that are left can't lift a new document to the
k-th best score so far, no accumulator is added; those that exist are completed exactly. The
k-th score is carried from block to block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.kernels import PUNCTUATION, slices, words
from wardline.llm.scratch import Scratch

#: Queries that are answered in one pass over the documents.
QUERIES = 2000

_INDEX = (
    "doc_ids array<long>, n_words array<long>, terms array<int>, holders array<long>, rows array<int>, counts array<long>"
)


def _query_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms): the hashes of each item's distinct words. Equal ids are one item."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offset in slices(batch.column(1)):
                w = words(data, offset, PUNCTUATION)
                ids = batch.column(0).slice(i, j - i).take(pa.array(w.row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(w.hash.view(np.int64))], ["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    found = items.mapInArrow(read, f"item_id {kind}, term long")
    return found.groupBy("item_id").agg(F.collect_set("term").alias("terms"))


def _index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Inverted lists of the sorted hashes in ``vocabulary``, one row per block of documents.

    ``terms`` are places in the vocabulary, each with its number of ``holders``; ``rows`` and
    ``counts`` list the holders of the first term, then of the next, and so on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for i, j, data, offset in slices(batch.column(1)):
                w = words(data, offset, PUNCTUATION)
                term = np.minimum(np.searchsorted(known, w.hash), len(known) - 1)
                hit = known[term] == w.hash
                listed, counts = np.unique(term[hit] * (j - i) + w.row[hit], return_counts=True)
                terms, holders = np.unique(listed // (j - i), return_counts=True)
                ids = batch.column(0).slice(i, j - i).to_pylist()
                block = [ids, np.diff(w.first), terms, holders, listed % (j - i), counts]
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], pa.list_(kind)) for x, kind in zip(block, kinds)],
                    ["doc_ids", "n_words", "terms", "holders", "rows", "counts"],
                )

    return docs.mapInArrow(read, _INDEX)


@dataclass
class Postings:
    """The lists of a block: ``rows[first[t]:first[t + 1]]`` hold term ``t``, which adds ``gain`` to their scores."""

    first: np.ndarray
    rows: np.ndarray
    gain: np.ndarray
    most: np.ndarray
    size: int


def best_rows(block: Postings, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may be among the ``k`` best for ``terms``, rarest first, and their scores.

    Holds every row of the block that scores ``least`` or more, above 0, and is among its ``k`` best.
    """
    scores = np.zeros(block.size, dtype=np.int64)
    left = int(block.most[terms].sum())
    kept = None
    for term in terms:
        rows, gain = (x[block.first[term] : block.first[term + 1]] for x in (block.rows, block.gain))
        if kept is None and left < least:
            # A row without an accumulator can't reach the k-th score any more.
            kept = np.nonzero((scores > 0) & (scores + left >= least))[0]
        if kept is None:
            scores[rows] += gain
        elif len(rows):
            at = np.minimum(np.searchsorted(rows, kept), len(rows) - 1)
            scores[kept] += np.where(rows[at] == kept, gain[at], 0)
        left -= int(block.most[term])
        if kept is None and block.size >= k:
            least = max(least, int(np.partition(scores, -k)[-k]))
    kept = np.nonzero(scores)[0] if kept is None else kept
    kept = kept[scores[kept] >= max(least, 1)]
    return kept, scores[kept]


def _scored(index: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """(query, doc_id, score, least): each task's ``k`` best documents per query and the last one's score."""
    shared = index.sparkSession.sparkContext.broadcast((queries, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        none = np.zeros(0, dtype=np.int64)
        best = [(none, none)] * len(queries)
        for batch in batches:
            for row in range(len(batch)):
                ids, sizes, terms, holders, rows, counts = (
                    c.slice(row, 1).flatten().to_numpy(zero_copy_only=False) for c in batch.columns
                )
                length = 50 + 50 * sizes * n_docs // max(n_terms, 1)
                gain = np.repeat(weights[terms], holders) * (10**9 * counts // (1000 * counts + 20 * length[rows]))
                unnamed = np.isnan(ids) if ids.dtype.kind == "f" else np.zeros(len(ids), dtype=bool)
                gain[unnamed[rows]] = 0
                first = np.zeros(len(weights) + 1, dtype=np.int64)
                first[terms + 1] = holders
                most = np.zeros(len(weights), dtype=np.int64)
                if len(terms):
                    most[terms] = np.maximum.reduceat(gain, np.cumsum(holders) - holders)
                block = Postings(np.cumsum(first), rows, gain, most, len(ids))
                for q, wanted in enumerate(queries):
                    old_ids, old = best[q]
                    found, scores = best_rows(block, wanted, k, int(old[-1]) if len(old) == k else 0)
                    if len(found):
                        every_id, every = np.append(old_ids, ids[found].astype(np.int64)), np.append(old, scores)
                        order = np.lexsort((every_id, -every))[:k]
                        best[q] = every_id[order], every[order]
        for q, (found, scores) in enumerate(best):
            least = scores[-1] if len(scores) == k else 0
            columns = [np.full(len(found), q, dtype=np.int32), found, scores, np.full(len(found), least)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score", "least"])

    return index.mapInArrow(score, "query int, doc_id long, score long, least long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50, queries: int = QUERIES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as small
    letters. A document's score is the sum, over the item's distinct words, of the word's
    weight times a share that grows with its count and falls with the document's length. All
    but the weights is whole-number arithmetic, so scores don't depend on the order of
    addition. Equal scores rank by doc_id. Only scores above 0 are listed.

    Null and empty texts have no words. Rows that share an item_id are one item. Rows that
    share a doc_id are ranked one by one. Documents without a doc_id count in the statistics
    but can't be listed. Other columns are ignored. ``queries`` items are answered in one pass.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "search")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    asked = scratch.table(_query_terms(items.select("item_id", F.col("text").cast("string"))))
    blocks = max(1, math.ceil(asked.count() / queries))
    results = []
    for b in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect()
        terms = [np.array(r.terms, dtype=np.int64).view(np.uint64) for r in part]
        vocabulary = np.unique(np.concatenate([*terms, np.zeros(1, dtype=np.uint64)]))
        index = scratch.table(_index(docs, vocabulary))

        total = index.select(
            F.expr("size(filter(n_words, n -> n > 0))").alias("docs"),
            F.expr("aggregate(n_words, 0L, (a, n) -> a + n)").alias("words"),
        ).agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0)))
        n_docs, n_terms = total.first()
        held = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms")
        weights = np.zeros(len(vocabulary), dtype=np.int64)
        for term, holders in held.agg(F.sum("t.holders")).collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))

        wanted = [np.searchsorted(vocabulary, t) for t in terms]
        wanted = [t[np.argsort(-weights[t], kind="stable")] for t in wanted]
        found = scratch.table(_scored(index, wanted, weights, int(n_docs), int(n_terms), k))
        names = spark.createDataFrame(
            [(q, r.item_id) for q, r in enumerate(part)], f"query int, item_id {asked.schema['item_id'].dataType.simpleString()}"
        )
        # No task's k-th score is above the k-th of all documents.
        least = found.groupBy("query").agg(F.max("least").alias("bar"))
        results.append(found.join(least, "query").where("score >= bar").join(names, "query"))
        scratch.drop(index)
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item, over both whole tables."""
    return ranked_search(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
