"""Secret scanning with a ledger, so that no content is scanned twice by the same rules.

Each version of each file is known by the digest of its content. The ledger has one row per
content and rule version that was scanned. A run scans only contents that the ledger lacks,
adds them, and joins the findings back to every path that holds the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.personal_data import span_columns
from wardline.llm.scratch import Scratch
from wardline.session import table_dir

KINDS = ("assign", "access", "hex")
#: Credentials that are known by their own form: key files, platform tokens, signed web
#: tokens, and logins inside addresses.
FORM_KINDS = ("private_key", "platform", "web_token", "login")
#: Changes whenever the rules below do; contents are then scanned anew.
RULE_VERSION = "2"

_ASSIGN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Each starts at a fixed mark and can't run past the next one, so long texts take linear time.
_FORMS = [
    re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[^-]+-----END (?:[A-Z]+ )?PRIVATE KEY-----"),
    re.compile(r"(?a)\b(?:gh[opsur]_[A-Za-z0-9]{36,}|glpat-[\w-]{20,}|xox[abprs]-[A-Za-z0-9-]{10,})"),
    re.compile(r"(?a)(?<![\w.-])eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    re.compile(r"(?<=://)[^\s/:@]+:[^\s/:@]+(?=@)"),
]

_FOUND = "array<struct<kind: string, start: long, end: long>>"
_LEDGER = f"blob string, findings {_FOUND}, rule_version string"


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of secrets, leftmost and not overlapping within a kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m.group(1)) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for kind, form in enumerate(_FORMS, len(KINDS)):
        found += [(m.start(), kind, m.end()) for m in form.finditer(text)]
    return sorted(found)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = KINDS + FORM_KINDS
    for batch in batches:
        spans = [[{"kind": names[k], "start": s, "end": e} for s, k, e in find_secrets(t)] for t in batch["text"]]
        yield pd.DataFrame({"blob": batch["blob"], "findings": spans})


def scan_versions(
    versions: DataFrame, ledger: DataFrame | None = None, rule_version: str = RULE_VERSION
) -> tuple[DataFrame, DataFrame]:
    """Scan ``versions(path, text)`` and return (findings per version, new ledger rows).

    The first table has path, blob and findings, one row per row of ``versions``; a finding
    is (kind, start, end) in code points, end exclusive. The second has blob, rule_version
    and findings of the contents scanned now: append it to the ledger for the next run. A
    null text counts as empty. Paths may be null or repeat. Other columns are ignored.
    """
    scratch = Scratch(versions.sparkSession, "secrets")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blobs = versions.select("path", text.alias("text")).withColumn("blob", F.sha2(F.col("text").cast("binary"), 256))
    contents = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    known = None
    if ledger is not None:
        known = ledger.where(F.col("rule_version") == rule_version).select("blob", "findings").dropDuplicates(["blob"])
        contents = contents.join(known, "blob", "left_anti")
    scanned = scratch.table(contents.select("blob", "text").mapInPandas(_scan, f"blob string, findings {_FOUND}"))
    every = scanned if known is None else scanned.unionByName(known)
    added = scanned.select("blob", F.lit(rule_version).alias("rule_version"), "findings")
    return blobs.select("path", "blob").join(every, "blob").select("path", "blob", "findings"), added


def scan_with_ledger(versions: DataFrame, ledger_dir: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """Findings per version as in ``scan_versions``, with the ledger kept in ``ledger_dir``.

    Contents that the ledger has for these rules are not scanned again; the others are added
    to it. The folder is made on first use. Runs at the same time may add a content twice,
    which does no harm. Old rule versions stay in folders of their own, which are not read.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], _LEDGER).write.mode("ignore").partitionBy("rule_version").parquet(ledger_dir)
    found, added = scan_versions(versions, spark.read.schema(_LEDGER).parquet(ledger_dir), rule_version)
    if not added.isEmpty():
        added.write.mode("append").partitionBy("rule_version").parquet(ledger_dir)
    return found


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every text of the ``documents`` table; each document is a path.

    The ledger stays in the shared folder, so the next run scans only what has changed.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ledger_dir = table_dir(spark, "secret-ledger", data_dir)
    found = scan_with_ledger(docs.select(F.col("doc_id").alias("path"), "text"), ledger_dir)
    found = found.select(
        F.col("path").alias("doc_id"),
        F.filter("findings", lambda x: x.kind.isin(*KINDS)).alias("base"),
        F.filter("findings", lambda x: x.kind.isin(*FORM_KINDS)).alias("by_form"),
    )
    return span_columns(found, KINDS, "base", "by_form", FORM_KINDS)
