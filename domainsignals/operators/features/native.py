"""The native route: all 23 features from evidence tables, in wide or response form."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsignals.catalog import CATALOG
from domainsignals.functions.text import ascii_lower
from domainsignals.operators.features import names as N
from domainsignals.operators.features import network as D
from domainsignals.operators.features import web as W
from domainsignals.operators.feed_stats import utc_day
from domainsignals.operators.reference import ReferenceLists
from domainsignals.session import written

# Output type of each native feature.
FEATURE_TYPES = {
    "numberips": "bigint", "ddns": "int", "idnhattack": "int", "favicon": "int", "strcomparison": "int",
    "webshell": "int", "domainage": "int", "dnsttl": "bigint", "fw": "bigint", "numbercountries": "bigint",
    "subdomains": "int", "hsts": "int", "iframe": "int", "sfh": "int", "formmail": "int", "msltags": "double",
    "phishingbrands": "int", "tor": "int", "tldprice": "double", "entropy": "double", "vowels": "int",
    "consonants": "int", "length": "int",
}

_LEXICAL = {"idnhattack", "entropy", "vowels", "consonants", "length"}
_NAME = {"strcomparison", "subdomains", "phishingbrands"}
_DNS = {"numberips", "dnsttl", "numbercountries", "tor"}
_WEB = {"favicon", "webshell", "fw", "hsts", "iframe", "sfh", "formmail", "msltags"}
_HTML = _WEB - {"fw", "hsts"}
# These depend on where a name's public suffix ends.
_SPLIT = _NAME | {"ddns", "domainage", "favicon", "sfh", "msltags"}


@dataclass
class Evidence:
    """The evidence and reference tables the native features read."""

    dns_records: DataFrame
    registrations: DataFrame
    web_crawl: DataFrame
    ip_geo: DataFrame
    brands: DataFrame
    tld_prices: DataFrame
    watch_lists: DataFrame

    @classmethod
    def from_tables(cls, t) -> "Evidence":
        return cls(t.dns_records, t.registrations, t.web_crawl, t.ip_geo, t.brands, t.tld_prices, t.watch_lists)


def native_features(domains: DataFrame, ev: Evidence, wanted: Iterable[str] = CATALOG,
                    as_of: _dt.date = D.DEFAULT_AS_OF) -> DataFrame:
    """``domain`` plus one typed column per wanted feature, in the order asked.

    ``domains`` has each name once. Only the evidence the wanted features need is read, and names are
    split at their public suffix only if one of them asks for it; registrations join on the registered domain, DNS and
    crawl aggregates on the lower-cased name.

    ``domains`` may carry a time ``known_at``. Evidence about a name that is dated later is then left out, and
    its age counts to that UTC day, so the features are those that could be known at the time.
    """
    timed = "known_at" in domains.columns
    wanted = list(wanted)
    need = set(wanted)
    lists = ReferenceLists(ev.watch_lists, ev.brands, ev.tld_prices)
    if need <= _LEXICAL:
        return N.lexical(domains.select("domain")).select("domain", *[F.col(n).cast(FEATURE_TYPES[n]) for n in wanted])
    if need & _SPLIT:
        reg = N.registered_domains(domains.select("domain"), lists)
    else:
        reg = domains.select("domain", ascii_lower(F.col("domain")).alias("low"), F.lit(None).cast("string").alias("reg_domain"))
    base = reg.select("*", *[c.alias(n) for n, c in N.lexical_columns(F.col("domain")).items()])
    if need & _NAME:
        base = N.with_name_features(base, lists)
    if "tldprice" in need:
        base = N.with_price(base, lists)
    dns_records, web_crawl, registrations = ev.dns_records, ev.web_crawl, ev.registrations
    own, key, holder, until = "low", None, "reg_domain", F.lit(as_of)
    if timed:
        base = written(base.join(domains.select("domain", "known_at"), "domain"), "names-and-moments")
        moments = base.select("domain", F.col("low").alias("name"), "known_at")
        dns_records = D.known_then(dns_records, "observed_at", "domain", moments)
        web_crawl = D.known_then(web_crawl, "crawled_at", "domain", moments)
        registrations = D.known_then(registrations, "snapshot_at", "reg_domain", base.select("domain", F.col("reg_domain").alias("name"), "known_at"))
        own, key, holder, until = "domain", F.col("domain"), "domain", utc_day(F.col("known_at"))
    if "domainage" in need:
        created = D.latest_created(registrations, holder)
        base = base.join(created, holder, "left").withColumn("domainage", F.datediff(until, F.col("created")).cast("int"))
    if need & _DNS:
        dns = D.dns_features(dns_records, ev.ip_geo, lists, key)
        base = base.join(dns, base[own] == dns["key"], "left").drop("key")
    if need & _WEB:
        pages = W.landing_pages(web_crawl, key, with_html=bool(need & _HTML))
        shells = lists.entries("shell") if "webshell" in need else []
        if shells is None:
            pages = written(pages, "landing-pages")
            pages = pages.join(W.pages_with_shells(pages, lists.table("shell", "pattern")), "key", "left")
            shells = F.coalesce("has_shell", F.lit(False))
        base = W.with_web_features(base.join(pages, base[own] == pages["key"], "left"), F.col("reg_domain"), shells)
    cols = {
        "numberips": F.coalesce(F.col("numberips"), F.lit(0)) if "numberips" in need else None,
        "numbercountries": F.coalesce(F.col("numbercountries"), F.lit(0)) if "numbercountries" in need else None,
        "tor": (F.when(F.col("low").endswith(".onion") | F.coalesce(F.col("tor_ip"), F.lit(False)), 1).otherwise(0)
                if "tor" in need else None),
    }
    out = [F.col("domain")]
    for name in wanted:
        c = cols.get(name)
        c = F.col(name) if c is None else c
        out.append(c.cast(FEATURE_TYPES[name]).alias(name))
    return base.select(*out)


def filled_rows(answers: DataFrame, wide: DataFrame, names: Iterable[str] = CATALOG) -> DataFrame:
    """``(domain, features, filled, missing)``: the lookup service's number for each feature, and the native
    value where it gave none.

    ``answers`` is ``(domain, feature, result_num)``, ``wide`` the native features of the same names. ``filled``
    counts features with a native value, ``missing`` those that neither knows.
    """
    names = list(names)
    numbers = (answers.where(F.col("result_num").isNotNull() & F.col("feature").isin(names)).groupBy("domain")
               .agg(F.map_from_entries(F.collect_list(F.struct("feature", "result_num"))).alias("numbers")))
    number = lambda n: F.try_element_at("numbers", F.lit(n)).cast("double")
    rows = wide.join(numbers, "domain", "left").select(
        "domain", F.array(*[number(n) for n in names]).alias("given"),
        F.array(*[F.coalesce(number(n), F.col(n).cast("double")) for n in names]).alias("values"))
    nulls = lambda column: F.size(F.filter(column, lambda v: v.isNull()))
    return rows.select("domain", F.map_from_arrays(F.array(*[F.lit(n) for n in names]), "values").alias("features"),
                       (nulls("given") - nulls("values")).alias("filled"), nulls("values").alias("missing"))


def native_responses(wide: DataFrame, names: Iterable[str] = CATALOG) -> DataFrame:
    """Wide features as lookup-service responses ``(domain, feature, body)``.

    ``body`` is ``{"result":<value>}`` with the value as a JSON number; features whose
    value is NULL get no row.
    """
    names = list(names)
    entries = F.array(*[F.struct(F.lit(n).alias("feature"),
                                 F.when(F.col(n).isNotNull(), F.to_json(F.struct(F.col(n).alias("result")))).alias("body"))
                        for n in names])
    return (wide.select("domain", F.inline(entries))
            .where(F.col("body").isNotNull()))


def native_long(wide: DataFrame, names: Iterable[str] = CATALOG) -> DataFrame:
    """Wide features as ``(domain, feature, value DOUBLE)``, NULL values dropped."""
    names = list(names)
    entries = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names])
    return wide.select("domain", F.inline(entries)).where(F.col("value").isNotNull())
