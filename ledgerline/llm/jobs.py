"""Jobs over the tables of a folder: each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, decontamination, html_text, language_id, license_scan, line_dedup, quality_rules, similarity_join, token_counts, toxicity, vector_duplicates


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that documents carry or name, one row per document and license."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"), license_scan.read_templates())


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return line_dedup.drop_boilerplate_lines(_table(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and a verdict on the quality of every document."""
    docs = _table(spark, folder, "documents")
    judged = quality_rules.judge_quality(docs, quality_rules.fit_quality(docs, _table(spark, folder, "labels")))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "quality")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document, by links of 90 percent equal three-word shingles."""
    return similarity_join.similar_groups(_table(spark, folder, "documents"), size=3, percent=90)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, one row per document and item."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = language_id.identify_languages(docs, language_id.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    return bpe.token_digests(_table(spark, folder, "documents"), bpe.tokenizer_file())


def token_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents have each number of tokens, with totals for that context limit."""
    return token_counts.with_suffix_sums(token_counts.length_histogram(_table(spark, folder, "documents"), bpe.tokenizer_file()))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity and grade of every document."""
    docs = _table(spark, folder, "documents")
    return toxicity.grade_toxicity(docs, toxicity.fit_severity(docs, _table(spark, folder, "labels")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages")
    return html_text.extract_text(pages, html_text.fit_weights(pages))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every embedding, by links of cosine 0.98 within a label."""
    return vector_duplicates.similar_vectors(_table(spark, folder, "embeddings"), cosine=0.98)
