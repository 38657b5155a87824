"""Which feed domains are new: distinct exact lines that the status store does not name.

The store's status does not matter: ``born`` and ``alive`` documents both make a
domain known. The anti-join runs on ``domain``; the feed side is already hash
partitioned on it by ``distinct``, so only the status side moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsignals.sources.feed import feed_domains


def new_domains(feed: DataFrame, status: DataFrame) -> DataFrame:
    """Distinct feed lines ``(domain)`` that equal no ``status.domain``."""
    known = status.select("domain").where(F.col("domain").isNotNull())
    return feed_domains(feed).join(known, "domain", "left_anti")


def first_occurrences(feed: DataFrame) -> DataFrame:
    """Per distinct line, its row with the smallest ``line_id``.

    Columns ``domain, first_line_id, first_received_at, first_seen_at, first_feed``.
    ``min`` over a struct led by ``line_id`` aggregates partially on the map side, so a
    very frequent line costs one row per task before the shuffle.
    """
    first = F.min(F.struct("line_id", "received_at", "seen_at", "feed")).alias("f")
    return (feed.where(F.col("line").isNotNull())
            .groupBy(F.col("line").alias("domain")).agg(first)
            .select("domain",
                    F.col("f.line_id").alias("first_line_id"),
                    F.col("f.received_at").alias("first_received_at"),
                    F.col("f.seen_at").alias("first_seen_at"),
                    F.col("f.feed").alias("first_feed")))


def new_first_occurrences(feed: DataFrame, status: DataFrame) -> DataFrame:
    """First occurrences of the new domains only."""
    known = status.select("domain").where(F.col("domain").isNotNull())
    return first_occurrences(feed).join(known, "domain", "left_anti")
