"""The lookup and native routes against each other, and queries without reference SQL."""

import os

import pytest

from domainsignals import jobs
from domainsignals.catalog import CATALOG
from domainsignals.operators import lookups as L
from domainsignals.sources.schemas import FEATURE_RESPONSES
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


def test_feature_map_has_the_catalog(spark, base):
    rows = jobs.feature_map(spark, base).collect()
    long = {(r.domain, r.feature): r.body for r in jobs.enrich_feature(spark, base, "tor").collect()}
    assert rows
    for r in rows:
        assert sorted(r.features) == sorted(CATALOG)
        assert r.features["tor"] == long[(r.domain, "tor")]


def test_native_responses_are_a_drop_in_provider(spark, base):
    wide = {r.domain: r.asDict() for r in jobs.feature_vector_wide(spark, base).collect()}
    written = jobs.native_feature_responses(spark, base)
    responses = written.selectExpr("xxhash64(domain, feature) AS response_id", "domain", "feature", "body",
                                   "current_timestamp() AS fetched_at")
    assert [f.name for f in responses.schema] == [f.name for f in FEATURE_RESPONSES]
    new = jobs.new_domains(spark, base)
    looked = L.feature_values_long(L.lookup_table(new, responses)).collect()
    for r in looked:
        value = wide[r.domain][r.feature]
        if value is None:
            assert r.result is None
        else:
            assert r.result_num == pytest.approx(float(value), rel=1e-9, abs=1e-12)


def test_route_agreement_counts(spark, base):
    wide = {r.domain: r.asDict() for r in jobs.feature_vector_wide(spark, base).collect()}
    looked = [r for r in jobs.feature_values_long(spark, base).collect() if r.result_num is not None]
    want = {f: [0, 0] for f in CATALOG}
    for r in looked:
        v = wide[r.domain][r.feature]
        if v is None:
            continue
        want[r.feature][0] += 1
        d = abs(r.result_num - v)
        if d <= 1e-6 or d <= 1e-6 * max(abs(r.result_num), abs(v)):
            want[r.feature][1] += 1
    got = {r.feature: [r.compared, r.agree] for r in jobs.route_agreement(spark, base).collect()}
    assert got == want
