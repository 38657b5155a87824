"""Sketch-based reports stay within their stated error of the exact answers."""

import os
from collections import Counter

from domainsignals import jobs
from domainsignals.sources.tables import Tables
from tests.conftest import data_root


def test_sketches_within_bounds(spark):
    base = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, base)
    feed = t.domain_feed.select("line_id", "received_at", "line").collect()
    exact_days = {}
    for r in feed:
        if r.line is not None:
            exact_days.setdefault(r.received_at.date(), set()).add(r.line)
    for r in jobs.approx_distinct_domains_daily(spark, base).collect():
        n = len(exact_days[r.day])
        assert abs(r.domains_est - n) <= 0.05 * n

    ids = {}
    for r in feed:
        ids.setdefault(r.line_id, r.line)
    total = len(ids)
    counts = Counter(line for line in ids.values() if line is not None)
    got = {r.domain: r.est_lines for r in jobs.approx_heavy_hitters(spark, base).collect()}
    for d, c in counts.items():
        if c >= 0.01 * total:
            assert d in got
    for d, est in got.items():
        assert counts[d] >= 0.005 * total and abs(est - counts[d]) <= 0.001 * total

    ttl = sorted(v for v in {r.record_id: r.ttl for r in t.dns_records.collect()}.values() if v is not None)
    length = sorted(len(d) for d in counts)
    for r in jobs.approx_feature_quantiles(spark, base).collect():
        values = ttl if r.metric == "ttl" else length
        n = len(values)
        ok = [i for i in range(1, n + 1) if abs(i / n - r.p) <= 0.01 and values[i - 1] == r.value]
        assert ok, (r.metric, r.p, r.value)
