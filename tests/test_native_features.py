"""The native route on small evidence tables written for these tests.

All names, addresses and pages below are made up for the tests.
"""

import datetime as dt

import pytest

from domainsignals.operators.features import native as NF
from domainsignals.operators.features.names import registered_domains

WATCH = [("suffix", "test"), ("suffix", "co.test"), ("suffix", "Example"), ("ddns", "dynhost.test"),
         ("tor_ip", "10.9.9.9"), ("shell", "kx shell panel")]
BRANDS = [("acmebank", "acmebank.test"), ("acmebank", "acme-bank.example"), ("globex", "globex.example")]
PRICES = [("test", 0.99), ("EXAMPLE", 12.5), ("onion", None)]
GEO = [(167772160, 167772415, "PT"), (167772416, 167772671, "US"), (167772672, 167772927, None)]
T0 = dt.datetime(2026, 3, 1)


def page(body):
    return f"<html><head></head><body>{body}</body></html>"


CRAWL = [
    # hop_id, domain, hop, url, status, sts, html
    (1, "www.acmebnak.test", 0, "http://www.acmebnak.test/", 302, None, None),
    (2, "www.acmebnak.test", 1, "https://www.acmebnak.test/login", 200, "MAX-AGE=600; includeSubDomains",
     page("<LINK Rel='Shortcut Icon' HREF=//cdn.other.example/f.ico><form action=''></form>"
          "<IFRAME src=x></IFRAME><script src=\"https://static.acmebnak.test/a.js\"></script>")),
    (3, "login.acmebank.co.test", 0, "https://login.acmebank.co.test/", 200, "max-age=abc",
     page("<!-- <iframe src=/old></iframe> --><form method=post action = \"MAILTO:drop@x.example\"></form>"
          "<meta content=\"//evil.example/x\" name=a><link href=/local.css>KX Shell Panel")),
    (4, "dyn.dynhost.test", 0, "https://dyn.dynhost.test/", 200, " max-age = 5 ", None),
    (5, "plain.test", 0, "https://plain.test/", 200, "max-age=0", page("<iframes></iframes><form></form>")),
]
DNS = [
    (1, "WWW.ACMEBNAK.TEST", "A", "10.0.0.1", 300), (2, "www.acmebnak.test", "A", "10.0.1.5", 60),
    (3, "www.acmebnak.test", "A", "10.0.0.1", 300), (4, "www.acmebnak.test", "AAAA", "fd00::1", 600),
    (5, "www.acmebnak.test", "CNAME", "edge.example", None), (6, "www.acmebnak.test", "A", "10.0.2.7", 120),
    (7, "login.acmebank.co.test", "A", "10.9.9.9", 30), (8, "login.acmebank.co.test", "A", "", 0),
    (9, "login.acmebank.co.test", "A", "192.168.1.1", 45),
]
REGS = [(1, "acmebnak.test", dt.date(2026, 3, 20), "r", T0), (2, "ACMEBNAK.test", dt.date(2026, 1, 1), "r",
                                                               T0 + dt.timedelta(days=1)),
        (3, "acmebank.co.test", None, "r", T0 + dt.timedelta(days=2)), (4, "acmebank.co.test", dt.date(2020, 4, 1),
                                                                        "r", T0)]
DOMAINS = ["www.acmebnak.test", "login.acmebank.co.test", "dyn.dynhost.test", "plain.test", "xn--ab.test",
           "café.example", "abc.onion", "co.test", "a.test.", "", "acmebank.test"]


@pytest.fixture(scope="module")
def wide(spark):
    ev = NF.Evidence(
        dns_records=spark.createDataFrame([(i, d, r, v, t, T0) for i, d, r, v, t in DNS],
                                          "record_id BIGINT, domain STRING, rtype STRING, value STRING, ttl BIGINT, "
                                          "observed_at TIMESTAMP"),
        registrations=spark.createDataFrame(REGS, "reg_id BIGINT, reg_domain STRING, created DATE, registrar STRING, "
                                                  "snapshot_at TIMESTAMP"),
        web_crawl=spark.createDataFrame([(*r, T0) for r in CRAWL],
                                        "hop_id BIGINT, domain STRING, hop INT, url STRING, http_status INT, "
                                        "sts_header STRING, html STRING, crawled_at TIMESTAMP"),
        ip_geo=spark.createDataFrame(GEO, "lo BIGINT, hi BIGINT, country STRING"),
        brands=spark.createDataFrame(BRANDS, "brand STRING, official_domain STRING"),
        tld_prices=spark.createDataFrame(PRICES, "tld STRING, price DOUBLE"),
        watch_lists=spark.createDataFrame(WATCH, "kind STRING, entry STRING"),
    )
    domains = spark.createDataFrame([(d,) for d in DOMAINS], "domain STRING")
    rows = NF.native_features(domains, ev).collect()
    return {r.domain: r.asDict() for r in rows}


def test_typosquat_page(wide):
    r = wide["www.acmebnak.test"]
    assert r["numberips"] == 4 and r["numbercountries"] == 2 and r["dnsttl"] == 60
    assert r["strcomparison"] == 2 and r["phishingbrands"] == 0 and r["subdomains"] == 1
    assert r["fw"] == 1 and r["hsts"] == 1 and r["iframe"] == 1 and r["favicon"] == 1 and r["sfh"] == 1
    assert r["formmail"] == 0 and r["msltags"] == pytest.approx(0.5) and r["webshell"] == 0
    assert r["domainage"] == 90 and r["tldprice"] == 0.99 and r["tor"] == 0 and r["ddns"] == 0


def test_brand_on_foreign_domain(wide):
    r = wide["login.acmebank.co.test"]
    assert r["phishingbrands"] == 1 and r["strcomparison"] == 0 and r["tor"] == 1
    assert r["numberips"] == 2 and r["numbercountries"] == 0 and r["dnsttl"] == 0
    assert r["iframe"] == 0 and r["formmail"] == 1 and r["sfh"] == 0 and r["webshell"] == 1
    assert r["msltags"] == pytest.approx(0.5) and r["favicon"] == 0 and r["hsts"] == 0
    assert r["domainage"] == 2191 and r["fw"] == 0


def test_name_only_cases(wide):
    assert wide["dyn.dynhost.test"]["ddns"] == 1 and wide["dyn.dynhost.test"]["hsts"] == 1
    assert wide["dyn.dynhost.test"]["iframe"] is None and wide["dyn.dynhost.test"]["fw"] == 0
    assert wide["plain.test"]["iframe"] == 0 and wide["plain.test"]["sfh"] == 0 and wide["plain.test"]["hsts"] == 0
    assert wide["xn--ab.test"]["idnhattack"] == 1 and wide["café.example"]["idnhattack"] == 1
    assert wide["café.example"]["tldprice"] == 12.5 and wide["plain.test"]["idnhattack"] == 0
    assert wide["abc.onion"]["tor"] == 1 and wide["abc.onion"]["tldprice"] is None
    for d in ("co.test", "a.test.", ""):
        assert wide[d]["strcomparison"] is None and wide[d]["subdomains"] is None, d
    assert wide["acmebank.test"]["phishingbrands"] == 0
    assert wide[""]["length"] == 0 and wide[""]["entropy"] == 0.0 and wide[""]["numberips"] == 0
    assert wide["plain.test"]["favicon"] == 0 and wide["plain.test"]["msltags"] == 0.0
    assert wide["xn--ab.test"]["fw"] is None and wide["xn--ab.test"]["hsts"] is None


def test_registered_domain_split(spark):
    watch = spark.createDataFrame([("suffix", "test"), ("suffix", "co.test"), ("ddns", "dyn.test")],
                                  "kind STRING, entry STRING")
    names = ["www.a.test", "a.co.test", "x.y.a.co.test", "co.test", ".test", "A.TEST", "a.test.", "a.unknown",
             "a.test ", "test", "xdyn.test", "b.dyn.test"]
    df = spark.createDataFrame([(n,) for n in names], "domain STRING")
    got = {r.domain: (r.suffix, r.reg_domain, r.label, r.sub, r.ddns)
           for r in registered_domains(df, watch).collect()}
    assert got["www.a.test"] == ("test", "a.test", "a", "www", 0)
    assert got["a.co.test"] == ("co.test", "a.co.test", "a", None, 0)
    assert got["x.y.a.co.test"] == ("co.test", "a.co.test", "a", "x.y", 0)
    assert got["co.test"][:4] == (None, None, None, None)
    assert got[".test"][:4] == (None, None, None, None)
    assert got["A.TEST"] == ("test", "a.test", "a", None, 0)
    for n in ("a.test.", "a.unknown", "a.test ", "test"):
        assert got[n][:4] == (None, None, None, None), n
    assert got["xdyn.test"][4] == 0 and got["b.dyn.test"][4] == 1
