"""Details that are easy to get wrong, each with rows written by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from domainsignals.functions import html, json
from domainsignals.functions.net import ipv4_to_int
from domainsignals.operators import feed_stats
from domainsignals.operators.features.names import registered_domains
from domainsignals.plans.status_store import StatusStore


def one_column(spark, values, column):
    rows = spark.createDataFrame(list(enumerate(values)), "k int, v string").select("k", column(F.col("v")).alias("r")).collect()
    return [r.r for r in sorted(rows, key=lambda r: r.k)]


def test_numbers_are_plain_decimals_and_texts_stay(spark):
    bodies = ['{"result":0.0001}', '{"result":12345678.5}', '{"result":"1.0E-4"}', '{"result":-2.5e-7}', '{"result":3.2776}', '{"result":7}',
              '{"result":1e21}', r'{"result":[1.0e-4,"1.0E-4",{"a\"1E5":12345678.5,"b":null}]}', '{"result":"[1.0E-4]"}']
    assert one_column(spark, bodies, json.result_text) == [
        "0.0001", "12345678.5", "1.0E-4", "-0.00000025", "3.2776", "7", "1000000000000000000000",
        r'[0.0001,"1.0E-4",{"a\"1E5":12345678.5,"b":null}]', "[1.0E-4]"]


def test_only_decimal_numbers_are_read(spark):
    texts = ["1", " 1.9 ", "-3", "1e2", "1d", "30D", "1f", "0x1p3", "NaN", "", None]
    assert one_column(spark, texts, json.result_int) == [1, 1, -3, 100] + [None] * 7


def test_attributes_and_quotes(spark):
    text = """<a title="1 > 0" href="/one"><a title=" href=/no " href='/two'><a title="x"href=/three><img alt="it's" src=/four>"""
    links = lambda v: F.flatten(F.transform(html.any_tags(v), lambda t: html.attrs(t, ("href", "src"))))["url"]
    assert one_column(spark, [text], links) == [["/one", "/two", "/three", "/four"]]


def test_addresses_end_where_the_text_ends(spark):
    assert one_column(spark, ["1.2.3.4", "1.2.3.4\n", "1.2.3.256"], ipv4_to_int) == [16909060, None, None]


def test_simple_case_mapping(spark):
    assert one_column(spark, ["ΟΔΟΣ.TEST.", "İ.test", " A.b\r\n"], feed_stats.canonical_name) == ["οδοσ.test", "i.test", "a.b"]


def test_long_suffix_lists(spark):
    entries = spark.range(50_000).select(F.lit("suffix").alias("kind"), F.concat(F.lit("s"), "id").alias("entry"))
    names = spark.createDataFrame([("a.b.s49999",), ("s1",), ("x.unknown",)], "domain string")
    found = {r.domain: r.reg_domain for r in registered_domains(names, entries).collect()}
    assert found == {"a.b.s49999": "b.s49999", "s1": None, "x.unknown": None}


def test_first_reporters_lists_only_first_feeds(spark):
    at = datetime(2026, 3, 1)
    feed = spark.createDataFrame([(1, at, at, "a", "x.test"), (2, at, at, "b", "x.test"), (3, at, at, "b", "old.test")],
                                 "line_id long, received_at timestamp, seen_at timestamp, feed string, line string")
    status = spark.createDataFrame([("old.test", "born")], "domain string, status string")
    assert [tuple(r) for r in feed_stats.first_reporters(feed, status).collect()] == [("a", 1, 1, 1)]


@pytest.fixture()
def store(spark, scratch):
    documents = spark.createDataFrame([("a", "born"), ("b", "alive")], "domain string, status string")
    return StatusStore(spark, scratch + "/store").seed(documents)


def test_unfinished_compaction_is_ignored(spark, store):
    # What a stop in the middle of a compaction leaves behind.
    spark.createDataFrame([], "domain string").write.parquet(f"{store.root}/v=1/batch=-1")
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{store.root}/v=1/batch=-1/_SUCCESS")
    done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(done, False)
    assert {r.domain for r in store.known().collect()} == {"a", "b"}
    store.compact()
    assert store.version() == 1 and {r.domain for r in store.known().collect()} == {"a", "b"}


def test_batches_are_numbered_on(spark, store):
    assert store.next_batch() == 0
    new = spark.createDataFrame([("c", "born", None, 0)], "domain string, status string, written_at timestamp, step int")
    store.write_batch(0, new)
    assert store.next_batch() == 1
    store.compact()
    assert store.next_batch() == 1
