"""Sketch-based reports for dashboards over very large feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsignals.operators.feed_stats import utc_day


def distinct_domains_daily(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of distinct exact lines (``domains_est``).

    Sketches merge map-side, so only one small sketch per day and task is shuffled.
    Repeated rows cannot change a distinct-count sketch.
    """
    return (feed.where(F.col("line").isNotNull())
            .groupBy(utc_day(F.col("received_at")).alias("day"))
            .agg(F.approx_count_distinct("line", rsd).cast("double").alias("domains_est")))


def heavy_hitters(feed: DataFrame, phi: float = 0.01) -> DataFrame:
    """Lines carried by at least ``phi`` of all distinct ``line_id``, with their counts.

    Row counts per line (aggregated map-side) bound the distinct-``line_id`` counts from
    above, so they select every possible heavy hitter; only those few candidates are then
    counted exactly. ``N`` is the exact number of distinct ``line_id``.
    """
    rows = feed.where(F.col("line").isNotNull())
    total = feed.select(F.count_distinct("line_id")).scalar()
    raw = rows.groupBy("line").agg(F.count(F.lit(1)).alias("raw"))
    # Row counts sum to the number of rows, so at most (rows / N) / phi lines qualify: a
    # bound that does not grow with the feed, which makes the candidates safe to
    # broadcast. The hot lines they name are then never routed to one task by a join.
    candidates = raw.where(F.col("raw") >= F.lit(phi) * total).select("line")
    exact = (rows.join(F.broadcast(candidates), "line", "left_semi").select("line", "line_id").distinct()
             .groupBy("line").agg(F.count(F.lit(1)).alias("est_lines")))
    return (exact.where(F.col("est_lines") >= F.lit(phi) * total)
            .select(F.col("line").alias("domain"), "est_lines", (F.col("est_lines") / total).alias("share_est")))


QUANTILES = (0.5, 0.9, 0.99)


def feature_quantiles(feed: DataFrame, dns_records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(metric, p, value)``: approximate quantiles of record TTL and of name length.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with ``accuracy``
    10,000 the rank error is at most 1/10,000 of the count.
    """
    ps = list(QUANTILES)
    ttl = (dns_records.dropDuplicates(["record_id"]).where(F.col("ttl").isNotNull())
           .agg(F.percentile_approx(F.col("ttl").cast("double"), ps, accuracy).alias("q"))
           .select(F.lit("ttl").alias("metric"), "q"))
    length = (feed.where(F.col("line").isNotNull()).select("line").distinct()
              .agg(F.percentile_approx(F.length("line").cast("double"), ps, accuracy).alias("q"))
              .select(F.lit("length").alias("metric"), "q"))
    both = ttl.unionByName(length)
    return both.select("metric", F.posexplode("q").alias("i", "value")).select(
        "metric", F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"), "value")
