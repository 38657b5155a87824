"""Physical plans: no Python on the hot paths, no Cartesian products, pruned scans."""

import os

from domainsignals import jobs
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_paths_stay_in_the_jvm(spark):
    base = os.path.join(data_root(), "sf0.001")
    for name in ("feature_rows", "feature_vector_wide", "lookup_failure_report", "typosquat_candidates",
                 "country_exposure", "feed_overlap", "registered_domain"):
        p = plan(getattr(jobs, name)(spark, base))
        assert "PythonEval" not in p and "BatchEvalPython" not in p, name
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, name


def test_scans_are_pruned_and_filtered(spark):
    base = os.path.join(data_root(), "sf0.001")
    assert "ReadSchema: struct<line:string>" in plan(jobs.new_domains(spark, base))
    p = plan(jobs.feature_rows(spark, base))
    assert "PushedFilters: [IsNotNull(feature), In(feature" in p or "In(feature," in p


def test_lookups_start_from_written_new_domains(spark):
    # The feed is read once, when the new domains are written, and not again by what follows.
    base = os.path.join(data_root(), "sf0.001")
    assert plan(jobs.new_domains(spark, base)).count("domain_feed.parquet") == 1
    for name in ("feature_rows", "lookup_failure_report", "feature_values_long"):
        assert "domain_feed.parquet" not in plan(getattr(jobs, name)(spark, base)), name


def test_answers_are_restricted_and_reduced_before_the_shuffle(spark):
    base = os.path.join(data_root(), "sf0.001")
    steps = plan(jobs.feature_rows(spark, base)).splitlines()
    answers = next(i for i, s in enumerate(steps) if "FileScan" in s and "feature_responses" in s)
    shuffle = max(i for i, s in enumerate(steps[:answers]) if "Exchange hashpartitioning" in s)
    between = " ".join(steps[shuffle:answers])
    assert "BroadcastHashJoin" in between and "LeftSemi" in between and "partial_max" in between


def test_wide_features_scan_each_evidence_table_once(spark):
    base = os.path.join(data_root(), "sf0.001")
    p = plan(jobs.feature_vector_wide(spark, base))
    for table in ("domain_feed", "dns_records", "registrations", "web_crawl"):
        assert p.count(f"{table}.parquet") == 1, table
