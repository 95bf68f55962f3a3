"""Runs of words of a fixed length that stand in several documents.

Hashing every run of the corpus into one shuffle would cost a row per word. So each run names
one of its own places, the smallest five-word hash in it, and the words from there on are its
lead. Equal runs have equal leads, however their surroundings differ. Leads are few; only
runs whose lead stands more than once are hashed as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.kernels import WHITE, U, Words, mix, slices, words
from wardline.llm.linking import shared_keys
from wardline.llm.scratch import Scratch
from wardline.llm.spans import with_places

_GRAM = 5
_SCHEMA = "key long, doc_id long, place long"


def _runs(w: Words, length: int, lead: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every run within a text, and of its lead."""
    n = len(w.hash) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    first = np.nonzero(w.row[:n] == w.row[length - 1 :])[0]
    views = np.lib.stride_tricks.sliding_window_view(w.shingles(_GRAM)[1], length - lead + 1)
    return first, first + views[:n].argmin(axis=1)[first]


def _keys(w: Words, at: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(len(at), dtype=np.uint64)
    for j in range(size):
        total = total * U(0xD6E8FEB86659FD93) + w.hash[at + j]
    return mix(total).view(np.int64)


def _rows(w: Words, at: np.ndarray, size: int, ids: pa.Array) -> pa.RecordBatch:
    row = w.row[at]
    columns = [pa.array(_keys(w, at, size)), ids.take(pa.array(row)), pa.array(at - w.first[row])]
    return pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "place"])


def shared_leads(docs: DataFrame, length: int, lead: int, scratch: Scratch) -> DataFrame:
    """(key, doc_id, place): leads, by their hash, that stand more than once in ``docs(doc_id, text)``.

    Any run of ``length`` words or more that stands in two documents has one in both. ``lead``
    is the number of words of a lead, five or more.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offset in slices(batch.column(1)):
                w = words(data, offset, WHITE)
                yield _rows(w, np.unique(_runs(w, length, lead)[1]), lead, batch.column(0).slice(i, j - i))

    return scratch.table(shared_keys(docs.select("doc_id", "text").mapInArrow(read, _SCHEMA)))


def windows_at(docs: DataFrame, leads: DataFrame, length: int, lead: int) -> DataFrame:
    """(key, doc_id, place): runs of ``length`` words, by their hash, whose lead is in ``leads``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offset in slices(batch.column(1)):
                w = words(data, offset, WHITE)
                places = batch.column(2).slice(i, j - i)
                row = np.repeat(np.arange(j - i), [len(p) for p in places])
                at = w.first[row] + places.flatten().to_numpy()
                shared = np.zeros(len(w.hash), dtype=bool)
                # A doc_id with several texts has the places of all of them.
                shared[at[at < w.first[row + 1]]] = True
                first, start = _runs(w, length, lead)
                yield _rows(w, first[shared[start]], length, batch.column(0).slice(i, j - i))

    return with_places(docs, leads).mapInArrow(read, _SCHEMA)


def repeated_windows(docs: DataFrame, length: int, lead: int, scratch: Scratch) -> DataFrame:
    """(key, doc_id, place): runs of ``length`` words of ``docs(doc_id, text)``, by their hash.

    Holds every run that stands in two documents, and some others. ``lead`` is the number of
    words, five or more, by which runs are dropped early.
    """
    found = shared_leads(docs, length, lead, scratch)
    result = scratch.table(windows_at(docs, found, length, lead))
    scratch.drop(found)
    return result


def spread(windows: DataFrame) -> DataFrame:
    """(key, least, most): the smallest and largest doc_id of runs that several documents hold."""
    ends = windows.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    return ends.where("least < most")
