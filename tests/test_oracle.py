"""Each job that has a reference SQL file returns exactly the rows of that SQL."""

import os
from datetime import UTC, datetime

import pytest

from domainsignals import jobs, sql
from domainsignals.plans.enrich import backfill
from domainsignals.plans.status_store import StatusStore
from domainsignals.sources.schemas import FEATURE_RESPONSES
from tests.compare import diff, oracle_rows
from tests.conftest import data_root

CASES = [n for n in sql.names() if hasattr(jobs, n) and n != "backfill_from_empty_store"]  # runs once per day: see below


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root().rstrip("/")), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    got = getattr(jobs, name)(spark, base).collect()
    want = oracle_rows(base, sql.load(name))
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"


def test_backfill_matches_reference_sql(spark, sf001, scratch):
    feed = spark.read.parquet(f"{sf001}/domain_feed.parquet")
    feed.where("received_at < '2026-03-04'").coalesce(1).write.parquet(f"{scratch}/feed")
    os.makedirs(f"{scratch}/tables")
    part = next(name for name in os.listdir(f"{scratch}/feed") if name.endswith(".parquet"))
    os.symlink(f"{scratch}/feed/{part}", f"{scratch}/tables/domain_feed.parquet")
    os.symlink(f"{sf001}/feature_responses.parquet", f"{scratch}/tables/feature_responses.parquet")
    got = jobs.backfill_from_empty_store(spark, f"{scratch}/tables").collect()
    assert len(got) == 3 and diff(got, oracle_rows(f"{scratch}/tables", sql.load("backfill_from_empty_store"))) == ([], [])


def test_backfill_reads_the_answers_once(spark, scratch):
    at = [datetime(2026, 3, day, 12, tzinfo=UTC) for day in (1, 2, 3)]
    feed = spark.createDataFrame([(at[0], "a.test"), (at[0], None), (at[1], "a.test"), (at[1], "b.test"), (at[2], None)], "received_at timestamp, line string")
    rows = [(k, name, "numberips", '{"result": 1}', at[0]) for k, name in enumerate(("a.test", "b.test", "other.test"))]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    responses = spark.createDataFrame(rows, FEATURE_RESPONSES).mapInPandas(counted, FEATURE_RESPONSES)
    found = backfill(feed, StatusStore(spark, f"{scratch}/status"), responses, f"{scratch}/out", ["numberips"]).orderBy("day").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 1, 1), (1, 1, 2), (0, 0, 2)]
    assert read.value == len(rows)
