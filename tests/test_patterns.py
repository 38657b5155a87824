"""Searches for long pattern lists: equal to comparing one by one, in results and in the features."""

import random

import pytest

from domainsignals import jobs
from domainsignals.operators import patterns as P
from domainsignals.operators.features import native as NF
from domainsignals.sources.feed import feed_domains
from domainsignals.sources.tables import Tables
from tests.test_plans import plan


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.fixture(scope="module")
def words():
    chance = random.Random(11)
    return [["".join(chance.choice("abé-") for _ in range(chance.randrange(0, top))) for _ in range(120)] for top in (7, 10)]


def test_near_labels_equal_a_full_comparison(spark, words):
    patterns, labels = words
    a = spark.createDataFrame([(x,) for x in [*labels, None, "abcdefghijklmnopqrstuvwxyz" * 3]], "label string")
    b = spark.createDataFrame([(x,) for x in [*patterns, *patterns, None]], "pattern string")
    near = {(r.label, r.pattern, r.distance) for r in P.within_two_edits(a, b).collect()}
    assert near == {(x, y, edits(x, y)) for x in labels for y in patterns if edits(x, y) <= 2}
    nearest = {r.label: r.distance for r in P.smallest_distance(a, b).collect()}
    assert nearest == {x: min(edits(x, y) for y in patterns) for x in [*labels, "abcdefghijklmnopqrstuvwxyz" * 3]}


def test_contained_patterns_equal_a_full_search(spark, words):
    patterns, texts = words
    a = spark.createDataFrame([*enumerate(texts), (-1, None)], "id int, text string")
    found = [tuple(r) for r in P.contained(a, spark.createDataFrame([(x,) for x in [*patterns, None]], "pattern string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(k, y) for k, x in enumerate(texts) for y in patterns if y in x}


def test_a_hundred_thousand_patterns(spark):
    patterns = spark.range(100_000).selectExpr("substring(md5(cast(id AS string)), 1, 9) AS pattern")
    known = patterns.limit(3).collect()
    texts = spark.createDataFrame([(0, f"www.{known[0][0]}.test"), (1, f"{known[1][0][1:]}"), (2, "zzzzzzzzz")], "id int, text string")
    assert [tuple(r) for r in P.contained(texts, patterns).collect()] == [(0, known[0][0])]
    near = P.within_two_edits(texts.selectExpr("text AS label"), patterns)
    assert (known[1][0][1:], known[1][0], 1) in [tuple(r) for r in near.collect()]
    assert "NestedLoop" not in plan(near) and "Cartesian" not in plan(near)


def test_features_do_not_depend_on_the_length_of_lists(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)

    def found():
        wide = NF.native_features(feed_domains(t.domain_feed), NF.Evidence.from_tables(t), ["strcomparison", "phishingbrands", "webshell"])
        return [sorted(map(str, x.collect())) for x in (wide, jobs.typosquat_candidates(spark, sf001), jobs.brand_impersonation_summary(spark, sf001))]

    short = found()
    monkeypatch.setattr(P, "SHORT", 0)
    assert found() == short


def test_names_are_split_and_pages_read_only_where_needed(spark, sf001):
    for name in ("numberips", "fw", "hsts", "iframe", "tldprice", "tor"):
        assert "Generate explode" not in plan(getattr(jobs, f"feature_{name}")(spark, sf001)).replace("Generate explode(sequence(shiftright", ""), name
    assert "html:string" not in plan(jobs.feature_hsts(spark, sf001))
