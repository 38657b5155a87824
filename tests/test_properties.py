"""Any split of a feed into batches gives the one-batch result; replays add nothing."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from domainsignals.plans.enrich import feature_rows_written, process_batch
from domainsignals.plans.status_store import StatusStore

T0 = dt.datetime(2026, 3, 1)
POOL = ["a.test", "A.test", "b.test", "c.test ", "", "known.test"]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(st.sampled_from(POOL), min_size=1, max_size=12), cuts=st.lists(st.integers(0, 12), max_size=3))
def test_batch_split_and_replay(spark, tmp_path_factory, lines, cuts):
    root = str(tmp_path_factory.mktemp("split"))
    responses = spark.createDataFrame([(1, "a.test", "numberips", '{"result":1}', T0)],
                                      "response_id BIGINT, domain STRING, feature STRING, body STRING, "
                                      "fetched_at TIMESTAMP")
    rows = [(i, T0, None, "x", line) for i, line in enumerate(lines)]
    schema = "line_id BIGINT, received_at TIMESTAMP, seen_at TIMESTAMP, feed STRING, line STRING"
    bounds = sorted({0, len(rows), *[c for c in cuts if c <= len(rows)]})
    store = StatusStore(spark, f"{root}/status")
    store.seed(spark.createDataFrame([("known.test", "born")], "domain STRING, status STRING"))
    for b, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        batch = spark.createDataFrame(rows[lo:hi], schema)
        process_batch(spark, batch, b, store, responses, f"{root}/out", ["numberips"])
        process_batch(spark, batch, b, store, responses, f"{root}/out", ["numberips"])
    got = sorted((r.domain, r.status) for r in feature_rows_written(spark, f"{root}/out").collect())
    want = sorted((d, "alive" if d == "a.test" else "born") for d in set(lines) - {"known.test"})
    assert got == want
