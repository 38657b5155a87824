"""What a stop, an empty store or another feed may not break."""

import pytest
from pyspark.sql import functions as F

from domainsignals.plans.enrich import process_batch, run_enrichment
from domainsignals.plans.name_filters import NameFilters
from domainsignals.plans.status_store import StatusStore
from domainsignals.session import delete, path_exists

FEED = "line string, line_id long, received_at timestamp, seen_at timestamp, feed string"
ANSWERS = "response_id long, domain string, feature string, body string, fetched_at timestamp"


def feed(spark, *lines):
    return spark.createDataFrame([(x, k, None, None, None) for k, x in enumerate(lines)], FEED)


@pytest.fixture()
def answers(spark):
    return spark.createDataFrame([(k, d, "numberips", '{"result":1}', None) for k, d in enumerate(["a", "b", "c"])], ANSWERS)


def test_answers_of_a_stopped_batch_are_not_taken_for_another_feed(spark, scratch, answers):
    store = StatusStore(spark, f"{scratch}/status")  # does not exist yet
    asked = []

    def service(domains):
        asked.append(sorted(r.domain for r in domains.collect()))
        return answers.join(domains, "domain", "left_semi")

    def stop(stage, batch):
        raise RuntimeError(stage)

    with pytest.raises(RuntimeError, match="responses"):
        process_batch(spark, feed(spark, "a", "x"), 0, store, service, f"{scratch}/out", on_commit=stop)
    rows = process_batch(spark, feed(spark, "a", "b", "x"), store.next_batch(), store, service, f"{scratch}/out")
    assert {(r.domain, r.status) for r in rows.collect()} == {("a", "alive"), ("b", "alive"), ("x", "born")}
    assert asked == [["a", "x"], ["b"]]


def test_a_first_run_needs_no_seed_and_a_broken_seed_is_done_again(spark, scratch, answers):
    feed(spark, "a", "b").write.parquet(f"{scratch}/feed")
    answers.write.parquet(f"{scratch}/answers")
    known = spark.createDataFrame([(1, "a", "born", None)], "doc_id long, domain string, status string, written_at timestamp")
    known.write.parquet(f"{scratch}/known")
    paths = f"{scratch}/feed", f"{scratch}/fresh", f"{scratch}/answers", f"{scratch}/out1"
    assert run_enrichment(spark, *paths, console_rows=0).count() == 2

    store = StatusStore(spark, f"{scratch}/broken").seed(known.limit(0))
    delete(spark, f"{store.root}/v=0/batch=-1/_SUCCESS")  # as a stop while seeding leaves it
    again = run_enrichment(spark, paths[0], store.root, paths[2], f"{scratch}/out2", seed_status_path=f"{scratch}/known", console_rows=0)
    assert [r.domain for r in again.collect()] == ["b"]


def test_compaction_leaves_one_version_and_goes_on_counting(spark, scratch):
    store = StatusStore(spark, f"{scratch}/store").seed(spark.createDataFrame([("a", "born")], "domain string, status string"))
    born = spark.createDataFrame([("b", "born", None, 0)], "domain string, status string, written_at timestamp, step int")
    store.write_batch(4, born)
    store.compact()
    assert store.versions() == [1] and store.next_batch() == 5 and not path_exists(spark, f"{store.root}/v=0")
    assert {r.domain for r in store.known_among(spark.createDataFrame([("b",), ("c",)], "domain string")).collect()} == {"b"}
    # Another run's version stays, since this object did not write it.
    assert StatusStore(spark, store.root).compact().count() == 2 and store.outdated() == [f"{store.root}/v=1"]


def test_filters_find_every_name_and_hardly_another(spark, scratch):
    filters = NameFilters(spark, f"{scratch}/names")
    names = spark.range(20_000).select(F.concat(F.lit("name"), "id").alias("domain"))
    filters.add(names, 3)
    filters.add(names.limit(0), 4)
    for name in ("name0", "name77", "name19999"):
        assert filters.may_hold(spark.createDataFrame([(name,)], "domain string"), [3, 4]) == [3]
    others = spark.range(2_000).select(F.concat(F.lit("other"), "id").alias("domain"))
    assert filters.may_hold(others, [3, 4]) == []
    assert filters.may_hold(others, [3, 9]) == [9]  # no filter: always read
