"""Unbounded first-seen detection and hourly counts of first sightings.

``first_seen_stream`` emits each never-known domain once, at its first occurrence. The set
of seen domains is the output table itself (a Parquet log partitioned by batch id), so it
survives restarts and nothing expires. Bloom filters beside it (``<out_dir>_names``) tell which earlier
batches may hold a name; a batch of names that no filter holds reads none of them.

``hourly_first_sightings`` then reads that log as a second stream and counts first
sightings per event-time hour of ``seen_at``, with a three-day watermark so that lines
arriving up to three days late still land in their hour while older window state is
dropped. A first sighting read twice (after a replayed upstream batch) is counted once.
Each micro-batch's updated windows are written under the batch id; the final
count of a window is its value in the latest batch that updated it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from domainsignals.operators import lookups as L
from domainsignals.operators.feed_stats import utc_day
from domainsignals.operators.novelty import first_occurrences
from domainsignals.plans.name_filters import NameFilters
from domainsignals.session import list_dir, path_exists, written
from domainsignals.sources.feed import read_feed_stream

FIRST_SEEN_SCHEMA = ("domain STRING, first_line_id BIGINT, first_received_at TIMESTAMP, first_seen_at TIMESTAMP, "
                     "first_feed STRING, batch BIGINT")
KNOWN_BEFORE = -1  # stands for the store's domains among the batches of the filters
HOURLY_SCHEMA = "window_start TIMESTAMP, new_domains BIGINT, batch BIGINT"


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def start_first_seen(spark: SparkSession, feed_dir: str, known: DataFrame, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     then: Callable[[DataFrame, int, dt.datetime | None], None] | None = None) -> StreamingQuery:
    """Append each batch's never-seen domains to ``<out_dir>/batch=<id>``.

    ``known`` holds the domains of the status store before the stream began. ``then`` is called with
    each batch's rows, read back, its id and its latest ``received_at``; a replayed batch calls it again.
    """
    out_dir = out_dir.rstrip("/")
    names = NameFilters(spark, f"{out_dir}_names")
    feed = read_feed_stream(spark, feed_dir, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = written(first_occurrences(batch), "first-occurrences")
        if not path_exists(spark, f"{out_dir}_names"):
            names.add(known, KNOWN_BEFORE)
        earlier = [int(n[6:]) for n in list_dir(spark, out_dir) if n.startswith("batch=")]
        held = names.may_hold(firsts, [KNOWN_BEFORE, *[b for b in earlier if b < batch_id]])
        # The histories are cut down to the batch's domains before the anti-join, so that a
        # micro-batch does not shuffle them whole.
        seen = [known] if KNOWN_BEFORE in held else []
        if set(held) - {KNOWN_BEFORE}:
            seen.append(_read_log(spark, out_dir, FIRST_SEEN_SCHEMA).where(F.col("batch").isin(held)).select("domain"))
        new = firsts
        for history in seen:
            new = new.join(history.join(firsts, "domain", "left_semi"), "domain", "left_anti")
        new = written(new, "first-seen")
        names.add(new, batch_id)
        new.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        if then:
            then(new, batch_id, batch.agg(F.max("received_at")).first()[0])

    return (feed.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def first_seen_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_log(spark, out_dir, FIRST_SEEN_SCHEMA).select(
        "domain", "first_line_id", "first_received_at", "first_feed")


def start_hourly(spark: SparkSession, first_seen_dir: str, out_dir: str, checkpoint: str,
                 lateness: str = "3 days") -> StreamingQuery:
    """Count first sightings per event-time hour of ``first_seen_at``."""
    out_dir = out_dir.rstrip("/")
    firsts = (spark.readStream.schema(FIRST_SEEN_SCHEMA).option("basePath", first_seen_dir)
              .parquet(first_seen_dir).where(F.col("first_seen_at").isNotNull()))
    counts = (firsts.withWatermark("first_seen_at", lateness)
              .dropDuplicatesWithinWatermark(["domain"])
              .groupBy(F.window("first_seen_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("new_domains"))
              .select(F.col("w.start").alias("window_start"), "new_domains"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return (counts.writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def hourly_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final count per hour: the value from the latest batch that updated the window."""
    rows = _read_log(spark, out_dir, HOURLY_SCHEMA)
    latest = F.max(F.struct("batch", "new_domains")).alias("l")
    return rows.groupBy("window_start").agg(latest).select("window_start", F.col("l.new_domains").alias("new_domains"))


def start_alive_by_feed(spark: SparkSession, feed_dir: str, known: DataFrame, responses: DataFrame, out_dir: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count the new domains that are alive, per source feed and UTC day of their first sighting.

    Each batch writes the counts of its own first sightings, which add up however late they come.
    """
    out_dir = out_dir.rstrip("/")

    def count(firsts: DataFrame, batch_id: int, latest: dt.datetime | None) -> None:
        alive = L.alive_domains(firsts, responses)
        (firsts.where(F.col("first_seen_at").isNotNull()).join(alive, "domain", "left_semi")
         .groupBy(utc_day(F.col("first_seen_at")).alias("day"), F.col("first_feed").alias("feed"))
         .agg(F.count(F.lit(1)).alias("alive_domains"))
         .write.mode("overwrite").parquet(f"{out_dir}/alive/batch={batch_id}"))

    return start_first_seen(spark, feed_dir, known, f"{out_dir}/first_seen", checkpoint, max_files_per_trigger, count)


def alive_by_feed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(day, feed, alive_domains)`` over all batches."""
    counts = _read_log(spark, f"{out_dir.rstrip('/')}/alive", "day DATE, feed STRING, alive_domains BIGINT, batch BIGINT")
    return counts.groupBy("day", "feed").agg(F.sum("alive_domains").alias("alive_domains"))
