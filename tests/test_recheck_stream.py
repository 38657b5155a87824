"""Rechecks at growing intervals, over deliveries and restarts. Names and answers are made up."""

import datetime as dt

from domainsignals.plans.status_store import StatusStore
from domainsignals.streaming.recheck import recheck_rows, start_arrivals, start_rechecks

START = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def test_lookups_come_due_with_the_feed_and_survive_restarts(spark, scratch):
    def day(n):
        return START + dt.timedelta(days=n)

    deliveries = [[("late", 0), ("never", 0), ("now", 0), ("known", 0)], [("late", 2), ("x", 2)], [("tick", 16)]]
    bodies = [("now", -1, 1), ("late", -1, 0), ("late", 2, 1), ("never", 1, 0), ("x", 1, None)]
    answers = spark.createDataFrame([(k, d, "numberips", '{"result":%s}' % (r if r is not None else '"?"'), day(n)) for k, (d, n, r) in enumerate(bodies)],
                                    "response_id long, domain string, feature string, body string, fetched_at timestamp")
    known = spark.createDataFrame([("known",)], "domain string")
    store = StatusStore(spark, f"{scratch}/status")
    seen = []
    for k, lines in enumerate(deliveries):
        rows = [(10 * k + j, day(n), None, None, d) for j, (d, n) in enumerate(lines)]
        (spark.createDataFrame(rows, "line_id long, received_at timestamp, seen_at timestamp, feed string, line string")
         .write.mode("append").parquet(f"{scratch}/feed"))
        start_arrivals(spark, f"{scratch}/feed", known, scratch, f"{scratch}/c1").awaitTermination()
        start_rechecks(spark, store, answers, scratch, f"{scratch}/c2").awaitTermination()
        seen.append({r.domain: (r.status, r.lookups, r.next_lookup_at and r.next_lookup_at.astimezone(dt.timezone.utc)) for r in recheck_rows(spark, scratch).collect()})
    assert seen[0] == {"late": ("born", 1, day(1)), "never": ("born", 1, day(1)), "now": ("alive", 1, None)}
    assert seen[1] == {"late": ("born", 2, day(3)), "never": ("born", 2, day(3)), "now": ("alive", 1, None), "x": ("born", 1, day(3))}
    assert seen[2] == {"late": ("alive", 3, None), "never": ("born", 5, None), "now": ("alive", 1, None), "x": ("born", 4, day(17)),
                       "tick": ("born", 1, day(17))}
    assert {r.domain for r in store.current().where("status = 'alive'").collect()} == {"now", "late"}
