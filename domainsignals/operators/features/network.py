"""Features from resolved records, address ranges and registrations.

DNS evidence is aggregated once per ASCII-lower-cased name, in one grouping that yields
``numberips``, ``dnsttl``, ``numbercountries`` and the relay flag of ``tor``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsignals.functions.net import ipv4_to_int
from domainsignals.functions.text import ascii_lower
from domainsignals.operators.reference import ReferenceLists

_ADDRESS_BITS = 32


def address_blocks(ip_geo: DataFrame) -> DataFrame:
    """Address ranges cut into aligned blocks: ``(bits, block, country)``.

    A block holds the addresses that equal ``block`` without their last ``bits`` bits. A range takes at most
    two blocks of each width, one at either end, where the next wider block would reach beyond it.
    """
    def ends(bits):
        first = F.shiftright(F.col("lo") + ((1 << bits) - 1), bits)
        after = F.shiftright(F.col("hi") + 1, bits)
        return [F.when((first < after) & (F.pmod(edge, F.lit(2)) == 1), F.struct(F.lit(bits).alias("bits"), block.alias("block")))
                for edge, block in ((first, first), (after, after - 1))]
    blocks = F.array_compact(F.array(*[block for bits in range(_ADDRESS_BITS + 1) for block in ends(bits)]))
    return ip_geo.select(F.inline(blocks), "country")


def locate_ips(ips: DataFrame, ip_geo: DataFrame, ip_col: str = "ip_num") -> DataFrame:
    """Add ``country`` (NULL when unlocated) to rows with an integer address column.

    Each distinct address is looked up once, by equality with the block that holds it in each width. Ranges do not
    overlap, so it finds at most one.
    """
    address = ips.where(F.col(ip_col).isNotNull()).select(ip_col).distinct()
    width = F.explode(F.sequence(F.lit(0), F.lit(_ADDRESS_BITS))).alias("bits")
    asked = address.select(ip_col, width).withColumn("block", F.call_function("shiftright", F.col(ip_col), F.col("bits")))
    located = asked.join(address_blocks(ip_geo), ["bits", "block"]).select(ip_col, "country")
    return ips.join(located, ip_col, "left").select(*ips.columns, "country")


def locate_rows(rows: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """As ``locate_ips``, for rows that are costly to read twice: each row meets the ranges that share its top 16 bits."""
    top = F.explode(F.sequence(F.shiftright("lo", 16), F.shiftright("hi", 16))).alias("top")
    geo = ip_geo.select(top, "lo", "hi", "country")
    inside = (F.shiftright(rows["ip_num"], 16) == geo["top"]) & (rows["ip_num"] >= geo["lo"]) & (rows["ip_num"] <= geo["hi"])
    return rows.join(geo, inside, "left").drop("top", "lo", "hi")


def known_then(evidence: DataFrame, dated: str, name: str, moments: DataFrame) -> DataFrame:
    """The evidence about each name of ``moments`` ``(domain, name, known_at)`` that is dated at or before its
    ``known_at``. ``name`` is the evidence's own column of names, compared in ASCII lower case; ``domain``
    says whose evidence a row is, so a row about several names comes once for each."""
    rows = evidence.withColumn("name", ascii_lower(F.col(name))).drop("domain")
    return rows.join(moments, "name").where(F.col(dated) <= F.col("known_at")).drop("name", "known_at")


def dns_rows(dns_records: DataFrame, key: Column | None = None) -> DataFrame:
    """DNS rows keyed by the lower-cased name, or ``key``: ``(key, rtype, value, ttl, ip_num)``."""
    key = ascii_lower(F.col("domain")) if key is None else key
    rtype = F.upper(F.col("rtype"))
    return dns_records.select(key.alias("key"), rtype.alias("rtype"), "value", "ttl",
                              F.when(rtype == "A", ipv4_to_int(F.col("value"))).alias("ip_num"))


def dns_features(dns_records: DataFrame, ip_geo: DataFrame, lists: ReferenceLists, key: Column | None = None) -> DataFrame:
    """Per lower-cased name, or per ``key``: ``numberips, dnsttl, numbercountries, tor_ip``.

    ``numberips`` counts distinct non-empty A/AAAA values, ``dnsttl`` is the smallest non-null
    TTL of any record, ``numbercountries`` counts distinct located countries of the A
    addresses, and ``tor_ip`` says an A value is a listed relay.
    """
    rows = dns_rows(dns_records, key)
    relays = lists.table("tor_ip", "relay").withColumn("is_relay", F.lit(True))
    rows = rows.join(relays, (rows["rtype"] == "A") & (rows["value"] == relays["relay"]), "left")
    rows = locate_rows(rows, ip_geo)
    ip_value = F.when(F.col("rtype").isin("A", "AAAA") & (F.col("value") != ""), F.col("value"))
    return rows.groupBy("key").agg(
        F.count_distinct(ip_value).alias("numberips"),
        F.min("ttl").alias("dnsttl"),
        F.count_distinct(F.when(F.col("ip_num").isNotNull(), F.col("country"))).alias("numbercountries"),
        F.max(F.coalesce(F.col("is_relay"), F.lit(False))).alias("tor_ip"),
    )


def latest_created(registrations: DataFrame, key: str = "reg_domain") -> DataFrame:
    """Per lower-cased registered domain, or per value of another ``key``, ``created`` of its latest snapshot with a date."""
    latest = F.max(F.struct("snapshot_at", "reg_id", "created")).alias("r")
    return (registrations.where(F.col("created").isNotNull())
            .groupBy((ascii_lower(F.col(key)) if key == "reg_domain" else F.col(key)).alias(key)).agg(latest)
            .select(key, F.col("r.created").alias("created")))


# Default date that domain ages are counted to.
DEFAULT_AS_OF = _dt.date(2026, 4, 1)
