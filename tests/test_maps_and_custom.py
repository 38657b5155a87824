"""Feature maps and caller-defined features."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from domainsignals.functions.maps import get_feature, join_feature_lists, put_feature
from domainsignals.operators import lookups as L
from domainsignals.operators.custom import custom_responses


def test_put_get_and_flatten(spark):
    df = spark.createDataFrame([("a.test",)], "domain STRING").select(
        "domain", F.create_map().cast("map<string,string>").alias("m"))
    df = df.select("domain", put_feature("m", "numberips", '{"result":2}').alias("m"))
    df = df.select("domain", put_feature("m", "numberips", '{"result":1}').alias("m"))
    df = df.select("domain", put_feature("m", "ddns", "{}").alias("m"))
    df = df.select("domain", put_feature("m", "length", '{"result":"a;b"}').alias("m"))
    r = df.select(get_feature("m", "numberips").alias("n"), get_feature("m", "tor").alias("t"),
                  join_feature_lists("m", ["numberips", "ddns", "length"]).alias("j"),
                  join_feature_lists("m", ["numberips", "ddns", "length"], compat=True).alias("c")).first()
    assert r.n == '{"result":1}' and r.t is None
    assert (r.j.feature_keys, r.j.feature_values) == ("numberips;ddns;length", "1;;a;b")
    assert r.c.feature_values == "1;a;b"


@pandas_udf(DoubleType())
def digit_share(s: pd.Series) -> pd.Series:
    return s.map(lambda d: None if not d else sum(ch.isdigit() for ch in d) / len(d))


def test_custom_features_feed_the_lookup_route(spark):
    domains = spark.createDataFrame([("a1.test",), ("",)], "domain STRING")
    custom = custom_responses(domains, {"labels": lambda d: F.size(F.split(d, r"\.")),
                                        "digits": digit_share})
    responses = custom.select(F.xxhash64("domain", "feature").alias("response_id"), "domain", "feature", "body",
                              F.lit(dt.datetime(2026, 3, 1)).alias("fetched_at"))
    names = ["labels", "digits", "numberips"]
    rows = {r.domain: r.feature_values for r in L.feature_rows(L.lookup_table(domains, responses, names), names).collect()}
    assert rows == {"a1.test": "2;0.14285714285714285;", "": "1;;"}
