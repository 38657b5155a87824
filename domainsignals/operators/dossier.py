"""Everything known about single domains, for analysts to look up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsignals.functions.text import ascii_lower
from domainsignals.operators.analytics import typosquat_candidates
from domainsignals.operators.features.names import impersonated, registered_domains
from domainsignals.operators.reference import ReferenceLists
from domainsignals.session import written


def dossiers(new: DataFrame, feed: DataFrame, dns_records: DataFrame, registrations: DataFrame, web_crawl: DataFrame,
             verdicts: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """One row per domain of ``new``: first sighting, reporting feeds, addresses, registrar, landing
    page and latest verdict. Lists are sorted, and empty when nothing is known."""
    none = F.array().cast("array<string>")
    key = ascii_lower("domain").alias("low")
    sightings = feed.groupBy(F.col("line").alias("domain")).agg(
        F.min("seen_at").alias("first_seen"), F.array_sort(F.collect_set("feed")).alias("feeds"))
    addresses = (dns_records.where(F.upper("rtype").isin("A", "AAAA") & (F.col("value") != "")).groupBy(key)
                 .agg(F.array_sort(F.collect_set("value")).alias("addresses")))
    registrars = registrations.groupBy(ascii_lower("reg_domain").alias("reg_domain")).agg(
        F.max(F.struct("snapshot_at", "reg_id", "registrar"))["registrar"].alias("registrar"))
    landings = web_crawl.groupBy(key).agg(F.max(F.struct("hop", "hop_id", "url"))["url"].alias("landing_url"))
    judged = verdicts.groupBy(key).agg(F.max(F.struct("labeled_at", "verdict_id", "malicious"))["malicious"].alias("malicious"))
    return (registered_domains(new, watch_lists).select("domain", "low", "reg_domain")
            .join(sightings, "domain", "left").join(addresses, "low", "left").join(registrars, "reg_domain", "left")
            .join(landings, "low", "left").join(judged, "low", "left")
            .select("domain", "first_seen", F.coalesce("feeds", none).alias("feeds"),
                    F.coalesce("addresses", none).alias("addresses"), "registrar", "landing_url", "malicious"))


def brand_cases(alive: DataFrame, watch_lists: DataFrame, brands: DataFrame) -> DataFrame:
    """``(brand, domain, reason)`` for each brand that a domain of ``alive`` imitates without belonging to it: by a
    ``mention``, or by a ``typo``, a main label within two edits. A mention outweighs a typo."""
    lists = ReferenceLists(watch_lists, brands)
    mentions = impersonated(written(registered_domains(alive, lists), "alive-names"), lists).withColumn("reason", F.lit("mention"))
    typos = typosquat_candidates(alive, watch_lists, brands).select("domain", "brand").withColumn("reason", F.lit("typo"))
    return mentions.unionByName(typos).groupBy("brand", "domain").agg(F.min("reason").alias("reason"))


def status_history(status_log: DataFrame) -> DataFrame:
    """Per domain its status documents in order of writing, and whether they are ``regular``: born at
    least once, then possibly alive, and nothing else. Copies of a document count once."""
    documents = status_log.groupBy("domain").agg(
        F.array_sort(F.collect_set(F.struct("written_at", "log_id", "batch", "status"))).alias("d"))
    letter = lambda d: F.when(d["status"] == "born", "b").when(d["status"] == "alive", "a").otherwise("?")
    return documents.select(
        "domain", F.transform("d", lambda d: F.struct(d["batch"].alias("batch"), d["status"].alias("status"),
                                                      d["written_at"].alias("written_at"))).alias("history"),
        F.array_join(F.transform("d", letter), "").rlike("^b+a*$").alias("regular"))
