"""How many addresses each name used lately, kept up from daily summaries.

A summary is a HyperLogLog sketch of the addresses that a name resolved to on one day. Sketches of several days merge into
one that counts an address once, which daily numbers could not. So a new day needs its own records and the stored summaries
of the days before it, never older records. The estimate's standard error is about 0.8 %; small numbers are nearly exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domainsignals.functions.text import ascii_lower
from domainsignals.operators.feed_stats import utc_day

PRECISION = 14  # 2^14 registers
SUMMARY = "domain STRING, sketch BINARY, day DATE"


class AddressSummaries:
    """Daily summaries below ``root``, one folder per day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, dns_records: DataFrame) -> None:
        """Summarise whole days of records. A day that is there already is replaced."""
        used = dns_records.where(F.upper("rtype").isin("A", "AAAA") & (F.col("value") != "") & F.col("observed_at").isNotNull())
        daily = used.groupBy(ascii_lower(F.col("domain")).alias("domain"), utc_day(F.col("observed_at")).alias("day")).agg(
            F.hll_sketch_agg("value", PRECISION).alias("sketch"))
        (daily.select("domain", "sketch", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self.root))

    def addresses(self, first_day=None, days: int = 30) -> DataFrame:
        """``(domain, day, addresses_30d)`` for each summary from ``first_day`` on: distinct addresses on that day and
        those before it, ``days`` in all."""
        stored = self.spark.read.schema(SUMMARY).parquet(self.root)
        if first_day is not None:
            stored = stored.where(F.col("day") > F.date_sub(F.lit(first_day), days))
        number = F.datediff("day", F.lit("1970-01-01").cast("date"))
        recent = Window.partitionBy("domain").orderBy(number).rangeBetween(1 - days, 0)
        merged = stored.select("domain", "day", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(recent)).alias("addresses_30d"))
        return merged if first_day is None else merged.where(F.col("day") >= F.lit(first_day))
