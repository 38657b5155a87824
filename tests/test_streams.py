"""Streams over small made-up feed files: restarts after injected stops, first sightings
and hourly counts with late lines."""

import datetime as dt
import os

from domainsignals.plans.enrich import feature_rows_written
from domainsignals.plans.status_store import StatusStore
from domainsignals.streaming.enrich_stream import run_until_done, start_enrichment_stream
from domainsignals.streaming.first_seen import first_seen_rows, hourly_rows, start_first_seen, start_hourly

SCHEMA = "line_id BIGINT, received_at TIMESTAMP, seen_at TIMESTAMP, feed STRING, line STRING"
T0 = dt.datetime(2026, 3, 2, 10, 0)
BATCHES = [
    [(0, T0, T0, "ctlog", "a.test"), (1, T0, T0, "pdns", "b.test"), (2, T0, T0, "pdns", "known.test")],
    [(3, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=1), "ctlog", "a.test"),
     (4, T0 + dt.timedelta(hours=1), T0 - dt.timedelta(days=2), None, "late.test"),
     (5, T0 + dt.timedelta(hours=1), None, "ctlog", "c.test")],
    [(6, T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=2), "pdns", "b.test"),
     (6, T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=2), "pdns", "b.test"),
     (7, T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=2), "zonediff", "d.test")],
]


def land(spark, folder):
    for rows in BATCHES:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_restarts_deliver_the_clean_result(spark, scratch):
    run_with_stops(spark, scratch, compact_every=None)


def test_restarts_with_compaction(spark, scratch):
    store = run_with_stops(spark, scratch, compact_every=1)
    assert store.version() >= 2


def run_with_stops(spark, scratch, compact_every):
    feed_dir = land(spark, os.path.join(scratch, "landing"))
    responses = spark.createDataFrame([(1, "a.test", "numberips", '{"result":1}', T0)],
                                      "response_id BIGINT, domain STRING, feature STRING, body STRING, "
                                      "fetched_at TIMESTAMP")
    store = StatusStore(spark, os.path.join(scratch, "status"))
    store.seed(spark.createDataFrame([("known.test", "alive")], "domain STRING, status STRING"))
    stops = {("features", 0), ("status", 1), ("text", 2)}

    def on_commit(stage, batch_id):
        if (stage, batch_id) in stops:
            stops.discard((stage, batch_id))
            raise RuntimeError("stop made up for the test")

    def start():
        return start_enrichment_stream(spark, feed_dir, store, lambda: responses, os.path.join(scratch, "out"),
                                       os.path.join(scratch, "ck"), names=["numberips"], max_files_per_trigger=1,
                                       on_commit=on_commit, compact_every=compact_every)

    assert run_until_done(start) == 3
    rows = sorted((r.domain, r.status) for r in feature_rows_written(spark, os.path.join(scratch, "out")).collect())
    assert rows == [("a.test", "alive"), ("b.test", "born"), ("c.test", "born"), ("d.test", "born"),
                    ("late.test", "born")]
    status = {r.domain: r.status for r in store.current().collect()}
    assert status == {"known.test": "alive", "a.test": "alive", "b.test": "born", "c.test": "born",
                      "d.test": "born", "late.test": "born"}
    return store


def test_first_sightings_and_hourly_counts(spark, scratch):
    feed_dir = land(spark, os.path.join(scratch, "landing"))
    known = spark.createDataFrame([("known.test",)], "domain STRING")
    start_first_seen(spark, feed_dir, known, os.path.join(scratch, "fs"), os.path.join(scratch, "ck1"),
                     max_files_per_trigger=1).awaitTermination()
    firsts = {r.domain: (r.first_line_id, r.first_feed) for r in first_seen_rows(spark, os.path.join(scratch, "fs")).collect()}
    assert firsts == {"a.test": (0, "ctlog"), "b.test": (1, "pdns"), "late.test": (4, None), "c.test": (5, "ctlog"),
                      "d.test": (7, "zonediff")}
    start_hourly(spark, os.path.join(scratch, "fs"), os.path.join(scratch, "hourly"),
                 os.path.join(scratch, "ck2")).awaitTermination()
    hours = {r.window_start: r.new_domains for r in hourly_rows(spark, os.path.join(scratch, "hourly")).collect()}
    assert hours == {T0: 2, T0 - dt.timedelta(days=2): 1, T0 + dt.timedelta(hours=2): 1}
