"""Prepare a training corpus: filter, deduplicate, decontaminate and mix documents.

Each stage takes (spark, docs, data_dir) and returns documents. ``run`` writes the result of
each stage to the shared folder and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.decontaminate import benchmark_hits
from wardline.llm.exact_dedup import exact_duplicates
from wardline.llm.mixture import mix_documents
from wardline.llm.scratch import Scratch
from wardline.llm.shingle_join import similar_documents
from wardline.llm.toxicity import THRESHOLD, fit_on_folder, toxicity


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected doc_ids; rows whose doc_id is null stay.

    The rejected ids are written on their own: Spark then knows their size, and leaves the
    texts in place where the ids are few.
    """
    ids = Scratch(docs.sparkSession, "rejected").table(rejected.select("doc_id").distinct())
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    score = toxicity(fit_on_folder(docs, data_dir))
    return docs.where(score(F.col("text")) < THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, also where a row was written twice."""
    found = Scratch(spark, "copies").table(exact_duplicates(docs))
    kept = without(docs, found.where(~F.col("kept")))
    twice = found.where("kept").groupBy("doc_id").count().where("count > 1").limit(1).count()
    return kept.dropDuplicates(["doc_id", "text"]) if twice else kept


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without(docs, similar_documents(docs).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return without(docs, hits.where("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents mixed to the target weights, with the number of epochs to use each."""
    return mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_similar),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scratch = Scratch(spark, "corpus")
    for _, stage in STAGES:
        docs = scratch.table(stage(spark, docs, data_dir))
    return docs
