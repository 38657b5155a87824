"""A two-batch run with hand-written answers, including a replay of each batch."""

import datetime as dt

from pyspark.sql import functions as F

from domainsignals.operators import lookups as L
from domainsignals.plans.enrich import feature_rows_written, process_batch, read_text_rows
from domainsignals.plans.status_store import StatusStore

NAMES = ["numberips", "ddns", "length"]
T0 = dt.datetime(2026, 3, 1)
RESPONSES = [
    ("a.test", "numberips", '{"result":1}'), ("a.test", "ddns", '{"result":0}'), ("a.test", "length", '{"result":6}'),
    ("b.test", "numberips", '{"result":0}'), ("b.test", "ddns", "<html>500</html>"), ("b.test", "length", '{"result":6}'),
    ("A.test", "numberips", '{"result":2}'), ("A.test", "ddns", '{"result":1}'), ("A.test", "length", '{"result":6}'),
    ("c.test", "ddns", '{"result":0}'), ("c.test", "length", '{"result":6}'),
    ("old.test", "numberips", '{"result":1}'),
]


def feed(spark, lines, first_id):
    rows = [(first_id + i, T0 + dt.timedelta(minutes=first_id + i), None, "ctlog", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id BIGINT, received_at TIMESTAMP, seen_at TIMESTAMP, feed STRING, line STRING")


def test_two_batches_with_replays(spark, scratch):
    responses = spark.createDataFrame([(i, d, f, b, T0) for i, (d, f, b) in enumerate(RESPONSES)],
                                      "response_id BIGINT, domain STRING, feature STRING, body STRING, "
                                      "fetched_at TIMESTAMP")
    store = StatusStore(spark, f"{scratch}/status")
    store.seed(spark.createDataFrame([("old.test", "born"), ("up.test", "alive")], "domain STRING, status STRING"))
    out = f"{scratch}/out"
    b0 = feed(spark, ["a.test", "a.test", "old.test", "up.test", "b.test"], 0)
    b1 = feed(spark, ["a.test", "A.test", "c.test"], 10)
    for _ in range(2):
        process_batch(spark, b0, 0, store, responses, out, NAMES)
    for _ in range(2):
        process_batch(spark, b1, 1, store, responses, out, NAMES)
    rows = {r.domain: (r.status, r.feature_keys, r.feature_values) for r in feature_rows_written(spark, out).collect()}
    keys = "numberips;ddns;length"
    assert rows == {
        "a.test": ("alive", keys, "1;0;6"),
        "b.test": ("born", keys, "0;;6"),
        "A.test": ("born", keys, "2;1;6"),
        "c.test": ("born", keys, ";0;6"),
    }
    status = {r.domain: r.status for r in store.current().collect()}
    assert status == {"old.test": "born", "up.test": "alive", "a.test": "alive", "b.test": "born",
                      "A.test": "born", "c.test": "born"}
    docs = store.documents().where(F.col("batch") >= 0).groupBy("domain", "status").count().collect()
    assert all(r["count"] == 1 for r in docs)
    text = sorted(r.value for r in read_text_rows(spark, f"{out}/text").collect())
    assert "(a.test,numberips;ddns;length,1;0;6)" in text and len(text) == 4


def test_compat_layout_drops_missing_slots(spark):
    responses = spark.createDataFrame([(i, d, f, b, T0) for i, (d, f, b) in enumerate(RESPONSES)],
                                      "response_id BIGINT, domain STRING, feature STRING, body STRING, "
                                      "fetched_at TIMESTAMP")
    new = spark.createDataFrame([("a.test",), ("b.test",), ("c.test",), ("z.test",)], "domain STRING")
    table = L.lookup_table(new, responses, NAMES)
    got = {r.domain: r.feature_values for r in L.feature_rows(table, NAMES, compat=True).collect()}
    assert got == {"a.test": "1;0;6", "b.test": "0;6", "c.test": "0;6", "z.test": ""}


def test_latest_response_wins_and_ties_go_to_greater_id(spark):
    rows = [(1, "a.test", "numberips", '{"result":1}', T0), (2, "a.test", "numberips", '{"result":0}',
                                                               T0 + dt.timedelta(hours=1)),
            (3, "b.test", "numberips", '{"result":0}', T0), (4, "b.test", "numberips", '{"result":1}', T0),
            (5, "c.test", "numberips", '{"result":1}', T0), (6, "c.test", "numberips", "not json",
                                                               T0 + dt.timedelta(hours=1))]
    responses = spark.createDataFrame(rows, "response_id BIGINT, domain STRING, feature STRING, body STRING, "
                                            "fetched_at TIMESTAMP")
    new = spark.createDataFrame([("a.test",), ("b.test",), ("c.test",)], "domain STRING")
    alive = {r.domain for r in L.alive_domains(new, responses).collect()}
    assert alive == {"b.test"}
