"""Enrichment with live lookups, repeated looks at known domains, and reports on small made-up rows."""

import datetime as dt
import os

from domainsignals.operators import dossier, drift, lookups, verdicts
from domainsignals.operators.fetch import live_answers
from domainsignals.plans.enrich import feature_rows_written, recheck_born
from domainsignals.plans.status_store import StatusStore
from domainsignals.streaming.enrich_stream import run_until_done, start_enrichment_stream

FEED = "line_id BIGINT, received_at TIMESTAMP, seen_at TIMESTAMP, feed STRING, line STRING"
ANSWERS = "response_id BIGINT, domain STRING, feature STRING, body STRING, fetched_at TIMESTAMP"
T0 = dt.datetime(2026, 3, 2, 10, 0)
DAY = dt.timedelta(days=1)


def test_a_restart_reuses_the_answers_of_a_live_lookup(spark, scratch):
    calls = os.path.join(scratch, "calls")

    def service(url):
        # A service made up for the test; it notes every call.
        with open(calls, "a") as f:
            f.write(url + "\n")
        if "flaky" in url:
            raise TimeoutError("timed out")
        return 200, '{"result":1}'

    landing = os.path.join(scratch, "landing")
    rows = [(i, T0, T0, "ctlog", d) for i, d in enumerate(["a1.test", "known.test", "flaky.test", "a1.test"])]
    spark.createDataFrame(rows, FEED).write.parquet(landing)
    store = StatusStore(spark, os.path.join(scratch, "status"))
    store.seed(spark.createDataFrame([("known.test", "born")], "domain STRING, status STRING"))
    names = ["numberips", "asn", "size"]
    lookup = live_answers(names, lookups.lookup_requests, service, {"size": lambda d: d.substr(2, 1)}, retries=2)
    stops = {"responses", "status"}

    def on_commit(stage, batch_id):
        if stage in stops:
            stops.discard(stage)
            raise RuntimeError("stop made up for the test")

    out = os.path.join(scratch, "out")
    assert run_until_done(lambda: start_enrichment_stream(
        spark, landing, store, lambda: lookup, out, os.path.join(scratch, "ck"), names, on_commit=on_commit)) == 2
    got = {r.domain: (r.status, r.feature_values) for r in feature_rows_written(spark, out).collect()}
    assert got == {"a1.test": ("alive", "1;1;1"), "flaky.test": ("born", ";;l")}
    asked = open(calls).read().split()
    assert len(asked) == 2 + 2 * 3 and not any("known" in url or "size" in url for url in asked)


def test_recheck_marks_domains_alive_once(spark, scratch):
    store = StatusStore(spark, os.path.join(scratch, "status"))
    store.seed(spark.createDataFrame([("up.test", "born", T0), ("old.test", "born", T0), ("odd.test", "born", T0),
                                      ("was.test", "alive", T0)], "domain STRING, status STRING, written_at TIMESTAMP"))
    answers = spark.createDataFrame([
        (1, "up.test", "numberips", '{"result":1}', T0 + DAY), (2, "old.test", "numberips", '{"result":1}', T0 - DAY),
        (3, "odd.test", "numberips", '{"result":1}', T0 + DAY), (4, "odd.test", "numberips", None, T0 + 2 * DAY)], ANSWERS)
    got = {r.domain: (r.status, r.checked_at) for r in recheck_born(store, answers).collect()}
    assert got == {"up.test": ("alive", T0 + DAY), "old.test": ("born", None), "odd.test": ("born", T0 + 2 * DAY)}
    now = sorted(map(tuple, store.current().collect()))
    assert now == [("odd.test", "born"), ("old.test", "born"), ("up.test", "alive"), ("was.test", "alive")]
    assert store.next_batch() == 0
    documents = store.documents().count()
    assert {r.domain for r in recheck_born(store, answers).collect()} == {"old.test", "odd.test"}
    assert store.documents().count() == documents


def test_blocklist_follows_the_last_verdict_of_a_day(spark):
    hour = dt.timedelta(hours=1)
    rows = spark.createDataFrame([
        (1, "Bad.test", 1, "a", T0), (2, "bad.test", 0, "b", T0 + DAY), (3, "bad.test", 1, "a", T0 + DAY),
        (4, "bad.test", 0, "a", T0 + 2 * DAY), (5, "brief.test", 1, "a", T0), (6, "brief.test", 0, "a", T0 + hour),
        (7, "new.test", 1, "a", T0)], "verdict_id BIGINT, domain STRING, malicious INT, source STRING, labeled_at TIMESTAMP")
    changes = verdicts.blocklist_changes(rows)
    assert sorted(map(tuple, changes.collect())) == [
        (T0.date(), "bad.test", "add"), (T0.date(), "new.test", "add"), ((T0 + 2 * DAY).date(), "bad.test", "remove")]
    assert [r.domain for r in verdicts.listed_domains(changes).collect()] == ["new.test"]


def test_status_history_is_regular_only_from_born_to_alive(spark):
    log = spark.createDataFrame([
        (2, None, "a.test", "alive", T0), (1, 5, "a.test", "born", T0), (1, 5, "a.test", "born", T0),
        (3, 1, "b.test", "alive", T0), (4, 2, "b.test", "born", T0 + DAY)],
        "log_id BIGINT, batch BIGINT, domain STRING, status STRING, written_at TIMESTAMP")
    got = {r.domain: ([tuple(h) for h in r.history], r.regular) for r in dossier.status_history(log).collect()}
    assert got == {"a.test": ([(5, "born", T0), (None, "alive", T0)], True),
                   "b.test": ([(1, "alive", T0), (2, "born", T0 + DAY)], False)}


def test_names_unlike_the_known_ones_score_higher(spark):
    known = spark.createDataFrame([("Baba",), ("bab",), (None,)], "domain STRING")
    new = spark.createDataFrame([("baba",), ("BABA",), ("xqz",), ("b",), ("",)], "domain STRING")
    got = {r.domain: r.score for r in drift.name_scores(new, known).collect()}
    assert got["baba"] == got["BABA"] < got["xqz"]
    assert got["b"] is None and got[""] is None


def test_drift_takes_exact_quartiles(spark):
    wide_columns = ["length", "entropy"]
    days = spark.createDataFrame([("a", T0.date()), ("b", T0.date()), ("c", None)], "domain STRING, day DATE")
    wide = spark.createDataFrame([("a", 1, None), ("b", 4, 2.0), ("c", 9, 9.0)], "domain STRING, length INT, entropy DOUBLE")
    got = sorted(map(tuple, drift.feature_drift(days, wide, wide_columns).collect()))
    assert got == [("entropy", T0.date(), 1, 2.0, 2.0, 2.0, 2.0), ("length", T0.date(), 2, 2.5, 1.75, 2.5, 3.25)]
