"""What analysts' verdicts say: the blocklist over time, the feeds' early warnings, and the reputation of
addresses and registrars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domainsignals.functions.text import ascii_lower
from domainsignals.operators.features.names import registered_domains
from domainsignals.operators.feed_stats import utc_day


def blocklist_changes(verdicts: DataFrame) -> DataFrame:
    """``(day, domain, change)``: domains that are listed at the end of a UTC day but were not the day
    before (``add``), and the reverse (``remove``).

    A domain, in ASCII lower case, is listed while its latest verdict is malicious. Each day is first
    reduced to its last verdict, so the window sorts at most one row per domain and day.
    """
    last = F.max(F.struct("labeled_at", "verdict_id", "malicious"))["malicious"]
    days = verdicts.groupBy(ascii_lower("domain").alias("domain"), utc_day(F.col("labeled_at")).alias("day")).agg(
        F.coalesce(last == 1, F.lit(False)).alias("listed"))
    before = F.lag("listed", 1, False).over(Window.partitionBy("domain").orderBy("day"))
    return (days.withColumn("before", before).where(F.col("listed") != F.col("before"))
            .select("day", "domain", F.when(F.col("listed"), "add").otherwise("remove").alias("change")))


def listed_domains(changes: DataFrame) -> DataFrame:
    """The blocklist after all ``changes``: domains whose last change is ``add``."""
    last = changes.groupBy("domain").agg(F.max(F.struct("day", "change"))["change"].alias("change"))
    return last.where(F.col("change") == "add").select("domain")


def lead_time(feed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per source feed: malicious ``domains`` it reported, those reported ``early``, before the first
    malicious verdict, and the median lead in hours.

    The exact median keeps the distinct leads of a feed in memory, which grow with what analysts
    label and not with the feed.
    """
    malicious = verdicts.where(F.col("malicious") == 1).groupBy("domain").agg(F.min("labeled_at").alias("verdict_at"))
    reports = (feed.groupBy("feed", F.col("line").alias("domain")).agg(F.min("received_at").alias("reported_at"))
               .join(malicious, "domain"))
    lead = F.unix_micros("verdict_at") - F.unix_micros("reported_at")
    return reports.groupBy("feed").agg(
        F.count(F.lit(1)).alias("domains"), F.count(F.when(lead > 0, 1)).alias("early"),
        F.percentile(lead / 3.6e9, F.lit(0.5)).alias("median_lead_hours"))


def latest_by_name(verdicts: DataFrame) -> DataFrame:
    """``(name, malicious)``: the latest verdict of each name, in ASCII lower case."""
    last = F.max(F.struct("labeled_at", "verdict_id", "malicious"))["malicious"]
    return verdicts.groupBy(ascii_lower("domain").alias("name")).agg(last.alias("malicious"))


def _share() -> Column:
    return F.when(F.col("judged") > 0, F.col("malicious") / F.col("judged")).alias("malicious_share")


def address_reputation(dns_records: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per address of an A or AAAA record: the names it serves, how many of them are malicious or benign by their latest
    verdict, and when a malicious one was last seen there.

    Records shrink to one row per address and name before verdicts are joined, so a crowded
    address costs each name once.
    """
    served = (dns_records.where(F.upper("rtype").isin("A", "AAAA") & (F.col("value") != "") & F.col("domain").isNotNull())
              .groupBy(F.col("value").alias("address"), ascii_lower("domain").alias("name")).agg(F.max("observed_at").alias("seen_at")))
    bad, good = F.col("malicious") == 1, F.col("malicious") == 0
    counts = served.join(latest_by_name(verdicts), "name", "left").groupBy("address").agg(
        F.count(F.lit(1)).alias("domains"), F.count(F.when(bad, 1)).alias("bad"), F.count(F.when(good, 1)).alias("benign"),
        F.max(F.when(bad, F.col("seen_at"))).alias("last_malicious_at"))
    return (counts.withColumnRenamed("bad", "malicious").withColumn("judged", F.col("malicious") + F.col("benign"))
            .select("address", "domains", "malicious", "benign", _share(), "last_malicious_at"))


def registrar_abuse(registrations: DataFrame, verdicts: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Per registrar, null included: its registered domains, those with a verdict on any of their names, and
    those with a malicious name. A registered domain belongs to the registrar of its latest snapshot."""
    holders = registrations.groupBy(ascii_lower("reg_domain").alias("reg_domain")).agg(
        F.max(F.struct("snapshot_at", "reg_id", "registrar"))["registrar"].alias("registrar"))
    names = latest_by_name(verdicts).withColumnRenamed("name", "domain")
    judged = (registered_domains(names.select("domain"), watch_lists).select("domain", "reg_domain").join(names, "domain")
              .where("reg_domain is not null").groupBy("reg_domain").agg(F.coalesce(F.max(F.col("malicious") == 1), F.lit(False)).alias("bad")))
    return (holders.join(judged, "reg_domain", "left").groupBy("registrar")
            .agg(F.count(F.lit(1)).alias("reg_domains"), F.count("bad").alias("judged"), F.count(F.when(F.col("bad"), 1)).alias("malicious"))
            .select("registrar", "reg_domains", "judged", "malicious", _share()))
