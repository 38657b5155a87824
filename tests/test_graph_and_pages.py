"""Shared-address clusters, verdict propagation and near-duplicate pages against brute force."""

import itertools
import os
import re

from pyspark.sql import functions as F

from domainsignals import jobs
from domainsignals.operators import graph as G
from domainsignals.operators import near_duplicates as ND
from tests.conftest import data_root


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = {}
    for k, ip in edges:
        find(k)
        by_ip.setdefault(ip, []).append(k)
    for ks in by_ip.values():
        for k in ks[1:]:
            a, b = find(ks[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {k: find(k) for k in parent}


def test_components_small(spark):
    edges = [("e.test", "1"), ("a.test", "1"), ("b.test", "2"), ("a.test", "2"), ("c.test", "3"), ("d.test", "4"),
             ("c.test", "4"), ("f.test", "5")]
    df = spark.createDataFrame(edges, "key STRING, ip STRING")
    got = {r.key: (r.cluster_id, r.size) for r in G.connected_components(df).collect()}
    assert got == {"a.test": ("a.test", 3), "b.test": ("a.test", 3), "e.test": ("a.test", 3),
                   "c.test": ("c.test", 2), "d.test": ("c.test", 2), "f.test": ("f.test", 1)}


def test_components_match_union_find(spark):
    base = os.path.join(data_root(), "sf0.01")
    edges = [(r.key, r.ip) for r in G.address_edges(jobs.Tables(spark, base).dns_records).collect()]
    want = union_find(edges)
    got = {r.domain: r.cluster_id for r in jobs.shared_ip_clusters(spark, base).collect()}
    assert got == want


def test_propagation_keeps_labels_and_spreads(spark):
    edges = spark.createDataFrame([("bad.test", "1"), ("u1.test", "1"), ("u1.test", "2"), ("good.test", "3"),
                                   ("u2.test", "3"), ("lone.test", "9")], "key STRING, ip STRING")
    labels = spark.createDataFrame([("bad.test", 1.0), ("good.test", 0.0)], "key STRING, label DOUBLE")
    got = {r.key: r for r in G.propagate_verdicts(edges, labels, iterations=4).collect()}
    assert got["bad.test"].score == 1.0 and got["good.test"].score == 0.0
    assert got["u2.test"].score < 0.05 and got["u1.test"].score > 0.5
    assert got["lone.test"].score == 0.5 and got["lone.test"].shared_ips == 0
    assert got["u1.test"].labelled_neighbours == 1 and not got["u1.test"].labelled


def test_propagation_settles_along_a_chain(spark):
    # n0 is malicious, n9 benign, and neighbours share an address: settled scores fall evenly.
    edges = spark.createDataFrame([(f"n{k + d}.test", str(k)) for k in range(9) for d in (0, 1)], "key STRING, ip STRING")
    labels = spark.createDataFrame([("n0.test", 1.0), ("n9.test", 0.0)], "key STRING, label DOUBLE")
    got = {r.key: r.score for r in G.propagate_verdicts(edges, labels).collect()}
    assert all(abs(got[f"n{k}.test"] - (1 - k / 9)) < 1e-4 for k in range(10))


def test_propagation_settles_in_few_rounds(spark):
    # Averaging passes a verdict on by one address a round and would need hundreds of rounds here.
    edges = spark.createDataFrame([(f"n{k + d}.test", str(k)) for k in range(11) for d in (0, 1)], "key STRING, ip STRING")
    labels = spark.createDataFrame([("n0.test", 1.0), ("n11.test", 0.0)], "key STRING, label DOUBLE")
    got = {r.key: r.score for r in G.propagate_verdicts(edges, labels, iterations=11).collect()}
    assert all(abs(got[f"n{k}.test"] - (1 - k / 11)) < 1e-4 for k in range(12))


def brute_pairs(spark, base, low):
    pages = ND.landing_pages(jobs.Tables(spark, base).web_crawl, F.col("domain")).where(
        (F.col("http_status") == 200) & F.col("html").isNotNull()).select("key", "html").collect()
    sets = {}
    for r in pages:
        toks = re.findall(r"[^\W_]+", r.html.lower())
        if len(toks) >= 5:
            sets[r.key] = {" ".join(toks[i:i + 5]) for i in range(len(toks) - 4)}
    out = {}
    for a, b in itertools.combinations(sorted(sets, key=lambda s: s.encode()), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= low:
            out[(a, b)] = j
    return out


def test_near_duplicates_match_brute_force(spark):
    base = os.path.join(data_root(), "sf0.01")
    want = brute_pairs(spark, base, 0.7)
    got = {(r.domain_a, r.domain_b): r.similarity for r in jobs.landing_page_near_duplicates(spark, base).collect()}
    assert {p for p, j in want.items() if j >= 0.9} <= set(got)
    for p, j in got.items():
        assert p in want and abs(want[p] - j) < 1e-9


def test_near_duplicates_small(spark):
    # Page texts made up for the test.
    words = " ".join(f"w{i}" for i in range(200))
    rows = [(1, "a.test", 0, "u", 200, None, f"<p>{words}</p>"),
            (2, "b.test", 0, "u", 200, None, f"<p>{words} extra</p>"),
            (3, "c.test", 0, "u", 200, None, "<p>" + " ".join(f"z{i}" for i in range(200)) + "</p>"),
            (4, "d.test", 0, "u", 404, None, f"<p>{words}</p>"),
            (5, "e.test", 0, "u", 200, None, "<p>too short</p>")]
    crawl = spark.createDataFrame([(*r, None) for r in rows],
                                  "hop_id BIGINT, domain STRING, hop INT, url STRING, http_status INT, "
                                  "sts_header STRING, html STRING, crawled_at TIMESTAMP")
    got = [(r.domain_a, r.domain_b, round(r.similarity, 6))
           for r in ND.near_duplicate_pairs(ND.page_shingles(crawl)).collect()]
    # a has 198 shingles, b 199 (its extra word); they share 197 of 200.
    assert got == [("a.test", "b.test", round(197 / 200, 6))]


def test_near_duplicates_among_many_copies(spark):
    # Shingle sets made up for the test: 60 copies of one page, a close edit, and pages that share a template.
    template = list(range(1000, 1050))
    sets = [(f"copy{i:02}.test", list(range(100))) for i in range(60)]
    sets += [("edit.test", list(range(3, 103))), ("x.test", template + [1, 2]), ("y.test", template + list(range(2000, 2020)))]
    got = {(r.domain_a, r.domain_b): r.similarity
           for r in ND.near_duplicate_pairs(spark.createDataFrame(sets, "domain STRING, shingles ARRAY<BIGINT>")).collect()}
    assert len(got) == 60 * 59 // 2 + 60
    assert got["copy00.test", "copy59.test"] == 1.0 and abs(got["copy07.test", "edit.test"] - 97 / 103) < 1e-12
