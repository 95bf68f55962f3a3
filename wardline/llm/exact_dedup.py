"""Exact deduplication of whole texts that stays balanced when one text fills much of the table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.scratch import Scratch

SALTS = 32


def normalised(text: Column) -> Column:
    """Every run of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = _digest, salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, keep_id, group_size, kept, text_sha256.

    Copies are combined three times: within each task before the shuffle, then within a
    salted share of their digest, and last across the salts. So a text with any number of
    copies reaches the last step as at most ``salts`` rows. Each step groups by the full
    content beside the digest; texts that merely share a digest stay apart.

    Texts are equal after ``normalised``; null equals the empty text. ``keep_id`` is the
    smallest doc_id of the equal texts and null if all are null. Rows that repeat both
    doc_id and text are one document written twice and share its fate. Other columns of
    ``docs`` are ignored.
    """
    scratch = Scratch(docs.sparkSession, "exact")
    texts = docs.select(F.col("doc_id"), normalised(F.col("text")).alias("content"))
    texts = texts.withColumn("digest", digest(F.col("content")))

    salted = (
        texts.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    groups = salted.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    groups = groups.withColumn("text_sha256", _digest(F.col("content")))
    groups = scratch.table(groups.select("digest", "text_sha256", "keep_id", "group_size"))

    keys = ["digest"]
    if groups.groupBy("digest").count().where("count > 1").limit(1).count():
        # Different texts share a digest: tell them apart by the digest of the content itself.
        texts = texts.withColumn("text_sha256", _digest(F.col("content")))
        keys.append("text_sha256")
    found = texts.select("doc_id", *keys).join(groups, keys)
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
