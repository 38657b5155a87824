"""The domain feed: batch and streaming readers and the working record.

A domain is the received line exactly as given: no trimming, no case folding, and the
empty line is a domain too. Only a NULL line (which a line source cannot produce) is
dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsignals.sources.schemas import DOMAIN_FEED


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed rows ``(line_id, received_at, seen_at, feed, line)`` from Parquet."""
    return spark.read.schema(DOMAIN_FEED).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or glob) of feed Parquet files incrementally, oldest files first."""
    reader = spark.readStream.schema(DOMAIN_FEED).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain-text feed files, one domain per line, as ``(domain)``.

    Spark's line reader splits on ``\\n``, ``\\r\\n`` and ``\\r``; a blank line is kept as
    the empty domain.
    """
    return spark.read.text(path).select(F.col("value").alias("domain"))


def read_text_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of plain-text feed files as a stream of feed rows.

    Each line becomes a row with ``line``; ``received_at`` is the time the micro-batch was
    planned, and ``line_id``, ``seen_at`` and ``feed`` are NULL. Blank lines are kept.
    """
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).select(
        F.lit(None).cast("bigint").alias("line_id"), F.current_timestamp().alias("received_at"),
        F.lit(None).cast("timestamp").alias("seen_at"), F.lit(None).cast("string").alias("feed"),
        F.col("value").alias("line"))


def feed_lines(feed: DataFrame) -> DataFrame:
    """Turn each feed row into a working record: the untouched line and an empty feature map."""
    return feed.select(
        "line_id", "received_at", "feed",
        F.col("line").alias("domain"),
        F.create_map().cast("map<string,string>").alias("features"),
    )


def feed_domains(feed: DataFrame, *measures: Column) -> DataFrame:
    """Distinct domains ``(domain)`` of a feed, exact text, with aggregates over their lines.

    The grouping aggregates partially before its shuffle, so a domain that fills a large
    share of the feed is reduced to one row per map task before it moves.
    """
    lines = feed.where(F.col("line").isNotNull()).groupBy(F.col("line").alias("domain"))
    return lines.agg(*measures) if measures else lines.agg(F.lit(1)).select("domain")
