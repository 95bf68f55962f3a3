"""Find personal data in texts, also where it is written in disguise.

Plain identifiers are found in the text as it is. For disguised ones a chain of small
transducers rewrites the text: look-alike characters, ``(at)`` and ``dot`` for signs, and
digits spelled as words. Each step keeps, for every character it writes, the source
characters it came from, so whatever is found afterwards maps back to the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_TAIL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "ο": "o", "α": "a", "ν": "v", "Ο": "O", "Α": "A", "Β": "B", "Ε": "E", "。": ".", "․": ".", "‐": "-", "‑": "-", "–": "-",
}
#: Number words for 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

_LOOKALIKE = {ord(k): v for k, v in LOOKALIKES.items()} | {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
_INVISIBLE = re.compile("[­​-‍⁠﻿]+")
_DIGIT = {word: str(n) for line in DIGIT_WORDS for n, word in enumerate(line.split())} | {"oh": "0"}
_WORD = "|".join(sorted(_DIGIT, key=len, reverse=True))
_SPELLED = re.compile(rf"(?i)\b(?:(plus)[\x20-]+)?((?:{_WORD}|[0-9])(?:[\x20,-]{{1,2}}(?:{_WORD}|[0-9]+)){{6,}})\b")
_AT = re.compile(r"(?i)[\x20]*(?:[\[({<][\x20]*(?:at|@)[\x20]*[\])}>])[\x20]*")
_DOT = re.compile(r"(?i)[\x20]*(?:[\[({<][\x20]*(?:dot|punkt|point|punto|\.)[\x20]*[\])}>])[\x20]*")
#: A name starts where no chain of words and dots leads up to it, so each chain is read once.
_SAID = re.compile(
    r"(?i)(?<![\w.@])(?<!\x20dot\x20)([a-z0-9_%+-]++(?:(?:\x20dot\x20|\.)[a-z0-9_%+-]++)*+)(?:\x20at\x20|@)"
    r"([a-z0-9-]+(?:(?:\x20dot\x20|\.)[a-z0-9-]+)*\x20dot\x20[a-z]{2,})\b"
)
_ODD_CHARACTER = re.compile("[­​-‍⁠﻿！-～" + "".join(LOOKALIKES) + "]")
_BRACKETED = re.compile(r"(?i)[\[({<]\x20*(?:at|@|dot|punkt|point|punto|\.)\x20*[\])}>]")


def may_be_disguised(text: str) -> bool:
    """Quick test that is true for every text in which the rewriting changes anything of use."""
    lower = text.lower()
    return (
        (not text.isascii() and _ODD_CHARACTER.search(text) is not None)
        or " dot " in lower
        or _BRACKETED.search(text) is not None
        or (not _DIGIT.keys().isdisjoint(re.split(r"[\s,-]+", lower)) and _SPELLED.search(text) is not None)
    )


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of identifiers, leftmost and not overlapping within a kind."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _LOCAL_TAIL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


class Rewriting:
    """A text with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text, self.start, self.end = text, list(range(len(text))), list(range(1, len(text) + 1))

    def replace(self, pattern: re.Pattern, write) -> None:
        """Write ``write(match)`` for each match; all its characters stand for the whole match."""
        text, start, end, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = write(m)
            text += [self.text[done : m.start()], new]
            start += self.start[done : m.start()] + [self.start[m.start()]] * len(new)
            end += self.end[done : m.start()] + [self.end[m.end() - 1]] * len(new)
            done = m.end()
        if done:
            self.text = "".join(text) + self.text[done:]
            self.start, self.end = start + self.start[done:], end + self.end[done:]


def _digits(m: re.Match) -> str:
    words = re.findall(r"\w+", m.group(2).lower())
    digits = "".join(_DIGIT.get(w, w) for w in words)
    return ("" if 12 <= len(digits) <= 19 and _luhn(digits) else "+") + digits


def find_disguised(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) in the source text of identifiers that only show after rewriting."""
    if not may_be_disguised(text):
        return []
    r = Rewriting(text.translate(_LOOKALIKE))
    r.replace(_INVISIBLE, lambda m: "")
    r.replace(_AT, lambda m: "@")
    r.replace(_DOT, lambda m: ".")
    r.replace(_SAID, lambda m: re.sub(r"(?i)\x20dot\x20", ".", f"{m.group(1)}@{m.group(2)}"))
    r.replace(_SPELLED, _digits)
    return sorted({(r.start[s], kind, r.end[e - 1]) for s, kind, e in find_plain(r.text)})


def find_personal_data(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Plain identifiers, and the disguised ones that touch none of them."""
    plain = find_plain(text)
    starts, reach = [s for s, _, _ in plain], list(accumulate((e for _, _, e in plain), max))
    more = []
    for start, kind, end in find_disguised(text):
        before = bisect_left(starts, end)
        if not before or reach[before - 1] <= start:
            more.append((start, kind, end))
    return plain, more


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id and two lists of found spans.

    ``plain`` and ``disguised`` hold (kind, start, end) in code points, end exclusive,
    sorted by start, then by the order of ``KINDS``. Null and empty texts have none. The
    whole text is read, whatever its length. Other columns are ignored.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [find_personal_data(t or "") for t in batch["text"]]
            lists = [[[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in x] for x in side] for side in zip(*both)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "plain": lists[0], "disguised": lists[1]})

    span = "array<struct<kind: string, start: long, end: long>>"
    docs = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    return docs.mapInPandas(read, f"doc_id string, plain {span}, disguised {span}").withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )


def span_columns(
    found: DataFrame, kinds: tuple[str, ...], base: str, more: str, more_kinds: tuple[str, ...] = ()
) -> DataFrame:
    """Counts per kind, the digest of the base spans, and all spans by start, then kind.

    The spans in ``more`` are of ``kinds`` or ``more_kinds``; they are listed but not counted.
    """
    order = F.array(*[F.lit(k) for k in kinds + more_kinds])

    def of_kind(kind: str):
        return F.size(F.filter(base, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    def text(spans):
        ranked = F.array_sort(F.transform(spans, lambda x: F.struct(x.start, F.array_position(order, x.kind), x.kind, x.end)))
        return F.array_join(F.transform(ranked, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    return found.select(
        "doc_id",
        *[of_kind(k) for k in kinds],
        F.sha2(text(F.col(base)).cast("binary"), 256).alias("base_sha256"),
        text(F.concat(base, more)).alias("spans"),
    )


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return span_columns(found, KINDS, "plain", "disguised")
