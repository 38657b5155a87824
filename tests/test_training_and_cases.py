"""Jobs that put several sources together, against the single steps and brute force."""

import dataclasses

from pyspark.sql import functions as F

from domainsignals import jobs
from domainsignals.catalog import CATALOG
from domainsignals.operators.features.native import Evidence, native_features
from domainsignals.operators.features.network import address_blocks, locate_ips
from domainsignals.sources.tables import Tables
from tests.compare import norm


def test_blocks_cover_each_range_once(spark):
    ranges = [(0, 0, "a"), (1, 6, "b"), (7, 7, "c"), (9, 300, "d"), (2**32 - 5, 2**32 - 1, "e")]
    geo = spark.createDataFrame(ranges, "lo long, hi long, country string")
    covered = sorted((x, r.country) for r in address_blocks(geo).collect() for x in range(r.block << r.bits, (r.block + 1) << r.bits))
    assert covered == [(x, c) for lo, hi, c in ranges for x in range(lo, hi + 1)]
    assert address_blocks(spark.createDataFrame([(0, 2**32 - 1, "all")], geo.schema)).collect() == [(32, 0, "all")]
    asked = [None, 0, 8, 9, 9, 300, 301, 2**32 - 1]
    found = locate_ips(spark.createDataFrame([(x,) for x in asked], "ip_num long"), geo).collect()
    want = {x: c for lo, hi, c in ranges for x in range(lo, hi + 1) if x in asked}
    assert sorted(map(str, map(tuple, found))) == sorted(str((x, want.get(x))) for x in asked)


def test_training_rows_hold_only_what_was_known(spark, sf001):
    t = Tables(spark, sf001)
    table = {r.domain: r for r in jobs.point_in_time_training_set(spark, sf001).collect()}
    assert len(table) == t.verdicts.select("domain").distinct().count()
    ev = Evidence.from_tables(t)
    crawled = ev.web_crawl.join(t.verdicts.select("domain"), "domain").select("domain").distinct().orderBy("domain").limit(2)
    for name in [r.domain for r in crawled.collect()] + sorted(table)[:2]:
        row = table[name]
        then = F.lit(row.labeled_at)
        past = dataclasses.replace(ev, dns_records=ev.dns_records.where(F.col("observed_at") <= then),
                                   registrations=ev.registrations.where(F.col("snapshot_at") <= then),
                                   web_crawl=ev.web_crawl.where(F.col("crawled_at") <= then))
        one = native_features(spark.createDataFrame([(name,)], "domain string"), past, CATALOG, row.labeled_at.date()).first()
        assert {n: norm(row[n]) for n in CATALOG} == {n: norm(one[n]) for n in CATALOG}


def test_spellings_of_a_name_have_their_own_moment(spark, sf001):
    t = Tables(spark, sf001)
    name = t.dns_records.where("rtype = 'A'").groupBy("domain").agg(F.min("observed_at").alias("at")).orderBy("domain").first()
    both = spark.createDataFrame([(name.domain, name.at), (name.domain.upper(), None)], "domain string, known_at timestamp")
    found = {r.domain: r.numberips for r in native_features(both, Evidence.from_tables(t), ["numberips"]).collect()}
    assert found[name.domain] >= 1 and found[name.domain.upper()] == 0


def test_filled_rows_prefer_the_service(spark, sf001):
    given = {(r.domain, r.feature): r.result_num for r in jobs.feature_values_long(spark, sf001).collect()}
    native = {r.domain: r for r in jobs.feature_vector_wide(spark, sf001).collect()}
    rows = jobs.model_rows_filled(spark, sf001).collect()
    assert sorted(r.domain for r in rows) == sorted(native)
    for r in rows:
        want = {n: given[r.domain, n] if given[r.domain, n] is not None else native[r.domain][n] for n in CATALOG}
        assert norm({n: None if v is None else float(v) for n, v in want.items()}) == norm(r.features)
        assert r.filled == sum(given[r.domain, n] is None and v is not None for n, v in want.items())
        assert r.missing == sum(v is None for v in want.values())


def test_takedown_cases_are_live_imitations(spark, sf001):
    alive = {r.domain for r in jobs.alive_domains(spark, sf001).collect()}
    known = {r.domain: r for r in jobs.domain_dossier(spark, sf001).collect()}
    typos = {(r.brand, r.domain) for r in jobs.typosquat_candidates(spark, sf001).collect() if r.domain in alive}
    cases = {(r.brand, r.domain): r for r in jobs.brand_takedown_cases(spark, sf001).collect()}
    assert typos <= set(cases) and all(d in alive for _, d in cases)
    for (brand, domain), r in cases.items():
        assert r.reason == ("mention" if brand in domain.lower() else "typo") and ((brand, domain) in typos or r.reason == "mention")
        assert (r.registrar, r.addresses, r.landing_url) == (known[domain].registrar, known[domain].addresses, known[domain].landing_url)


def test_a_rollback_above_every_batch_changes_nothing(spark, sf001):
    assert jobs.status_batch_rollback(spark, sf001, 10**9).count() == 0
    everything = {r.domain for r in jobs.status_batch_rollback(spark, sf001, -1).collect() if r.status_after is None}
    assert everything
