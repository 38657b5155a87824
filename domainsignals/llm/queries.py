"""Each document operator applied to the whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsignals.llm import (decontaminate, language, line_dedup, near_duplicates, packing, quality, scoring, surrogates,
                               tokens, toxicity, warc)
from domainsignals.session import new_run_dir
from domainsignals.sources.tables import table_path

# Keeps stand-ins stable between runs of the same deployment; a real one sets its own secret.
PSEUDONYM_KEY_SETTING = "domainsignals.pseudonym.key"


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "documents"))


def _fold(folds: int):
    """A stable fold of each document, for holding some out of learning."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it passes the rules."""
    return quality.judge(_documents(spark, base))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens."""
    return packing.pack(_documents(spark, base), size=1024)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how well it aligns."""
    return decontaminate.leaks(_documents(spark, base), spark.read.parquet(table_path(base, "benchmark")))


def pseudonymized_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents with personal data replaced by consistent stand-ins."""
    return surrogates.pseudonymize(_documents(spark, base), spark.conf.get(PSEUDONYM_KEY_SETTING, "change me"))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    return tokens.count_tokens(_documents(spark, base), limit=512)


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of each document under a model learned from six sevenths of them."""
    return scoring.score(_documents(spark, base), _fold(7) == 2)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_documents(spark, base))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that repeat an earlier line, exactly or nearly, with the line that stays."""
    return line_dedup.repeated_lines(_documents(spark, base))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages written as WARC archives into the shared folder and read back."""
    folder = new_run_dir(spark, "warc")
    pages = spark.read.parquet(table_path(base, "pages"))
    warc.write_archive(pages, folder)
    kind = pages.schema["page_id"].dataType
    return warc.read_archive(spark, folder).select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "url")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out of learning."""
    held_out = _fold(4) == 2
    documents = _documents(spark, base)
    profiles = language.learn_profiles(documents.where(~held_out))
    return language.predict(documents, profiles).withColumn("held_out", held_out)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out of learning."""
    held_out = _fold(5) == 0
    documents = _documents(spark, base)
    model = toxicity.learn(documents, spark.read.parquet(table_path(base, "labels")).where(~held_out))
    return toxicity.score(documents, model).withColumn("held_out", held_out)
