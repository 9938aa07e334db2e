"""Prepares a corpus for training: five stages from raw documents to tokens.

Every stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame. ``run`` writes each result as
Parquet under ``spark.checkpoint.dir`` and reads it back, so a lost executor
never costs more than the stage that was running. Stages that run Python limit the
size of the session's Arrow batches, since executors live through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, decontamination, line_dedup, similarity_join, toxicity
from ledgerline.llm.scratch import staged
from ledgerline.session import bound_arrow_batches


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id isn't among ``ids``; those without an id stay."""
    return docs.join(staged(ids.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't reach the first grade of toxicity."""
    bound_arrow_batches(spark)
    model = toxicity.fit_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.severity(model)["grade"] == 0)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the boilerplate lines of their source."""
    return line_dedup.drop_boilerplate_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    bound_arrow_batches(spark)
    return _without(docs, similarity_join.similar_groups(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    bound_arrow_batches(spark)
    return _without(docs, decontamination.find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of every document."""
    bound_arrow_batches(spark)
    return bpe.encode_documents(docs, bpe.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn, from the documents of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "corpus_pipeline")
    return docs
