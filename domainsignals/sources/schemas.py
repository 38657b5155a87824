"""Explicit schemas of every input table; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql.types import (LongType, DateType, DoubleType, IntegerType, StringType,
                               StructField, StructType, TimestampType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


DOMAIN_FEED = _s(("line_id", LongType()), ("received_at", TimestampType()), ("seen_at", TimestampType()),
                 ("feed", StringType()), ("line", StringType()))
DOMAIN_STATUS = _s(("doc_id", LongType()), ("domain", StringType()), ("status", StringType()),
                   ("written_at", TimestampType()))
STATUS_LOG = _s(("log_id", LongType()), ("batch", LongType()), ("domain", StringType()), ("status", StringType()),
                ("written_at", TimestampType()))
FEATURE_RESPONSES = _s(("response_id", LongType()), ("domain", StringType()), ("feature", StringType()),
                       ("body", StringType()), ("fetched_at", TimestampType()))
DNS_RECORDS = _s(("record_id", LongType()), ("domain", StringType()), ("rtype", StringType()),
                 ("value", StringType()), ("ttl", LongType()), ("observed_at", TimestampType()))
REGISTRATIONS = _s(("reg_id", LongType()), ("reg_domain", StringType()), ("created", DateType()),
                   ("registrar", StringType()), ("snapshot_at", TimestampType()))
WEB_CRAWL = _s(("hop_id", LongType()), ("domain", StringType()), ("hop", IntegerType()), ("url", StringType()),
               ("http_status", IntegerType()), ("sts_header", StringType()), ("html", StringType()),
               ("crawled_at", TimestampType()))
VERDICTS = _s(("verdict_id", LongType()), ("domain", StringType()), ("malicious", IntegerType()),
              ("source", StringType()), ("labeled_at", TimestampType()))
IP_GEO = _s(("lo", LongType()), ("hi", LongType()), ("country", StringType()))
BRANDS = _s(("brand", StringType()), ("official_domain", StringType()))
TLD_PRICES = _s(("tld", StringType()), ("price", DoubleType()))
WATCH_LISTS = _s(("kind", StringType()), ("entry", StringType()))

SCHEMAS = {
    "domain_feed": DOMAIN_FEED,
    "domain_status": DOMAIN_STATUS,
    "status_log": STATUS_LOG,
    "feature_responses": FEATURE_RESPONSES,
    "dns_records": DNS_RECORDS,
    "registrations": REGISTRATIONS,
    "web_crawl": WEB_CRAWL,
    "verdicts": VERDICTS,
    "ip_geo": IP_GEO,
    "brands": BRANDS,
    "tld_prices": TLD_PRICES,
    "watch_lists": WATCH_LISTS,
}
