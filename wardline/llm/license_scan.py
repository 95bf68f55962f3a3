"""Find licence notices in texts, also where they were retyped with small changes.

Texts are reduced to small letters and single spaces, with a way back to the original places.
A notice with up to ``k`` edits holds at least one of ``k + 1`` parts of it unchanged, so exact
search for the parts finds every candidate. Only there are edits counted, by the ``regex``
library's matching with a bounded number of errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.kernels import LOWER, PUNCTUATION, Words, slices, words

#: Names of licences as word sequences, found exactly.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of short notices, in small letters with single spaces, found with edits.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "under the terms of the gnu affero general public license": "agpl",
    "subject to the terms of the mozilla public license": "mpl",
    "under the terms of the eclipse public license": "epl",
    "licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 12

_NAMED = "array<struct<label: string, word: long>>"
_FOUND = "array<struct<label: string, start: long, end: long, edits: long, length: long>>"
_ARROW = [
    pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())])),
    pa.list_(pa.struct([("label", pa.string()), *[(name, pa.int64()) for name in ("start", "end", "edits", "length")]])),
]


@cache
def _matcher(notices: tuple[str, ...]) -> tuple[ahocorasick.Automaton, list[tuple[regex.Pattern, int]]]:
    """The exact parts of all notices with their ends in them, and each notice's pattern and edits."""
    parts: dict[str, list[tuple[int, int]]] = {}
    patterns = []
    for n, notice in enumerate(notices):
        edits = len(notice) // CHARS_PER_EDIT
        cuts = [len(notice) * p // (edits + 1) for p in range(edits + 2)]
        for start, end in zip(cuts, cuts[1:]):
            parts.setdefault(notice[start:end], []).append((n, end))
        patterns.append((regex.compile(rf"(?e)\b(?:{notice}){{e<={edits}}}\b"), edits))
    automaton = ahocorasick.Automaton()
    for part, places in parts.items():
        automaton.add_word(part, places)
    automaton.make_automaton()
    return automaton, patterns


def find_notices(text: str, notices: tuple[str, ...]) -> list[tuple[int, int, int, int]]:
    """(notice, start, end, edits) in a reduced text, per notice from left to right."""
    automaton, patterns = _matcher(notices)
    areas: dict[int, list[tuple[int, int]]] = {}
    for last, places in automaton.iter(text):
        for n, end in places:
            begin, room = last + 1 - end, patterns[n][1] + 1
            areas.setdefault(n, []).append((max(0, begin - room), begin + len(notices[n]) + room))
    found = []
    for n, ranges in areas.items():
        for lo, hi in _merged(ranges):
            for m in patterns[n][0].finditer(text, lo, min(hi, len(text))):
                found.append((n, m.start(), m.end(), sum(m.fuzzy_counts)))
    return found


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for lo, hi in sorted(ranges):
        if merged and lo <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(hi, merged[-1][1])
        else:
            merged.append((lo, hi))
    return merged


def _phrase_places(w: Words, phrase: str) -> np.ndarray:
    """First words of all places where the words of ``phrase`` stand one after another in one text."""
    raw = np.frombuffer(phrase.encode(), dtype=np.uint8)
    wanted = words(raw, np.array([0, len(raw)]), PUNCTUATION).hash
    n = len(w.hash) - len(wanted) + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    same = w.row[:n] == w.row[len(wanted) - 1 :]
    for j, value in enumerate(wanted):
        same &= w.hash[j : j + n] == value
    return np.nonzero(same)[0]


def _reduced(w: Words) -> tuple[str, np.ndarray, np.ndarray]:
    """All texts of a slice with one space for each gap, a character per byte.

    Also gives the original place of each character and the end of each text.
    """
    small = LOWER[w.data]
    gap = PUNCTUATION[small]
    kept = ~gap
    kept[1:] |= ~gap[:-1]
    place = np.nonzero(kept)[0]
    small[gap] = 0x20
    return small[place].tobytes().decode("latin-1"), place, np.searchsorted(place, w.offset)


def _notice_spans(w: Words, notices: tuple[str, ...], labels: list[str]) -> list[list[dict]]:
    """Each text's notices, their spans in code points of the original text."""
    text, place, ends = _reduced(w)
    rows = []
    for row in range(len(w.offset) - 1):
        spans = []
        for n, start, end, edits in find_notices(text[ends[row] : ends[row + 1]], notices):
            raw = w.data[w.offset[row] : place[ends[row] + end - 1] + 1]
            before = int(place[ends[row] + start] - w.offset[row])
            letters = (raw & 0xC0) != 0x80
            spans.append(
                {"label": labels[n], "start": int(letters[:before].sum()), "end": int(letters.sum()), "edits": edits, "length": len(notices[n])}
            )
        rows.append(sorted(spans, key=lambda s: (s["start"], s["end"], s["label"])))
    return rows


def license_notices(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, n_words, phrases, notices.

    ``phrases`` lists (label, word) for every place where the words of a licence name stand
    one after another; words count from 0. ``notices`` lists (label, start, end, edits,
    length) of notices found with edits, in code points of the text, end exclusive; notices
    of one kind don't overlap. Words are runs of ASCII letters, digits and non-ASCII
    characters; A-Z count as small letters. Null and empty texts have no words. Rows may
    repeat; other columns are ignored.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    names, labels = tuple(notices), list(notices.values())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offset in slices(batch.column(1)):
                w = words(data, offset, PUNCTUATION)
                named: list[list[dict]] = [[] for _ in range(j - i)]
                for phrase, label in phrases.items():
                    for at in _phrase_places(w, phrase):
                        row = w.row[at]
                        named[row].append({"label": label, "word": int(at - w.first[row])})
                columns = [np.diff(w.first), named, _notice_spans(w, names, labels)]
                arrays = [pa.array(c, kind) for c, kind in zip(columns, [pa.int64(), *_ARROW])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), *arrays], ["doc_id", "n_words", "phrases", "notices"]
                )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(scan, f"doc_id long, n_words long, phrases {_NAMED}, notices {_FOUND}")


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every text of the ``documents`` table.

    ``score`` is 1 where a licence is named in full, else the share of the best notice that
    is unchanged, and 0 where there is none.
    """
    found = license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
    likeness = F.transform("notices", lambda x: 1 - x.edits / x.length)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(likeness), F.lit(0.0))).alias("score"),
        F.transform("notices", lambda x: F.concat_ws(":", x.label, x.start, x.end, x.edits)).alias("notice_spans"),
    )
