"""Find passages that stand in several documents.

A passage of ``LEAST_WORDS`` or more is a row of overlapping runs of exactly that many words,
each of which stands in another document too. So the passages are what the repeated runs
cover, however many documents share a part of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.scratch import Scratch
from wardline.llm.spans import merge_spans
from wardline.llm.windows import repeated_windows, spread

#: Shortest passage to report, in words.
LEAST_WORDS = 50
#: Words by which runs that stand only once are dropped early.
LEAD = 30


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` that also stand in another document.

    One row per passage and document: doc_id, start and end (word positions, end
    exclusive), n_words, and partner_id, a document that shares at least ``LEAST_WORDS`` of
    it: the smallest one, if that is another. Words are runs of anything but white space, in
    small letters. Overlapping matches are joined. Texts that are null or shorter than
    ``LEAST_WORDS`` have none; rows without a doc_id and repeats within one document are left
    out. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    windows = repeated_windows(docs, LEAST_WORDS, LEAD, scratch)
    spans = windows.join(spread(windows), "key").select(
        "doc_id",
        F.col("place").alias("start"),
        (F.col("place") + LEAST_WORDS).alias("end"),
        F.when(F.col("doc_id") == F.col("least"), F.col("most")).otherwise(F.col("least")).alias("partner_id"),
    )
    result = scratch.table(merge_spans(spans, LEAST_WORDS, F.min("partner_id")))
    scratch.drop(windows)
    return result


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that repeat across the whole ``documents`` table."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
