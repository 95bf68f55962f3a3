"""Helpers for spans of words within documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.bitmap import with_ids


def merge_spans(spans: DataFrame, least_words: int, partner: Column) -> DataFrame:
    """Join overlapping and adjacent ``(doc_id, start, end)`` of each document.

    Keeps joined spans of ``least_words`` or more and adds ``n_words`` and ``partner_id``,
    given by the aggregate ``partner``.
    """
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
        .withColumn("island", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), partner.alias("partner_id"))
        .select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"), "partner_id")
        .where(F.col("n_words") >= least_words)
    )


def with_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, text, places): documents that have places, with the sorted list of them."""
    listed = places.groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("places"))
    return with_ids(docs.select("doc_id", "text"), places).join(listed, "doc_id")
