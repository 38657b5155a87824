"""Column functions on hand-written values."""

import pytest
from pyspark.sql import functions as F

from domainsignals.functions import json as J
from domainsignals.functions.net import ipv4_to_int
from domainsignals.functions.text import (code_point_length, count_consonants, count_vowels, render_request_url,
                                          shannon_entropy)

BODIES = [
    # body, valid, result text, result int
    ('{"result":1}', True, "1", 1),
    ('{"result":"1"}', True, "1", 1),
    ('{"result":0}', True, "0", 0),
    ('{"result":2}', True, "2", 2),
    ('{"result":1.9}', True, "1.9", 1),
    ('{"result":3.50}', True, "3.5", 3),
    ('{"result":12.50}', True, "12.5", 12),
    ('{"result":1.0}', True, "1.0", 1),
    ('{"result":-0.5}', True, "-0.5", 0),
    ('{"result":true}', True, "true", None),
    ('{"result":"a;b"}', True, "a;b", None),
    ('{"result":[1, 2]}', True, "[1,2]", None),
    ('{"result":{"a": 1}}', True, '{"a":1}', None),
    ('{"result":99999999999}', True, "99999999999", None),
    ('{"result":null}', True, None, None),
    ('{"info":"x"}', True, None, None),
    ("{}", True, None, None),
    ('{\n  "result": 7\n}', True, "7", 7),
    (' {"result":5}\n', True, "5", 5),
    ("not json", False, None, None),
    ("[1]", False, None, None),
    ("{result:1}", False, None, None),
    ("{'result':1}", False, None, None),
    ('{"result":1} x', False, None, None),
    ('{"result":1}{"a":2}', False, None, None),
    ('{"result":1,}', False, None, None),
    ('{"result":01}', False, None, None),
    ('{"result":NaN}', False, None, None),
    ('"{\\"result\\":1}"', False, None, None),
    ("null", False, None, None),
    ("", False, None, None),
    (None, False, None, None),
    ("<html><body>502 Bad Gateway</body></html>", False, None, None),
]


def test_response_bodies(spark):
    df = spark.createDataFrame([(b,) for b, *_ in BODIES], "body STRING")
    got = df.select(J.is_json_object("body").alias("v"), J.result_text("body").alias("r"),
                    J.result_int(J.result_text("body")).alias("i"), J.normalize_body("body").alias("n")).collect()
    for (body, valid, text, num), row in zip(BODIES, got):
        assert (row.v, row.r, row.i) == (valid, text, num), body
        assert row.n == (body if valid else "{}"), body


def test_lookup_outcomes(spark):
    rows = [(True, '{"result":1}'), (False, None), (True, None), (True, "oops"), (True, "{}"),
            (True, '{"result":null}'), (True, '{"other":1}')]
    df = spark.createDataFrame(rows, "has BOOLEAN, body STRING")
    got = [r.o for r in df.select(J.lookup_outcome(F.col("has"), "body").alias("o")).collect()]
    assert got == ["ok", "no_row", "invalid", "invalid", "empty", "no_result", "no_result"]


LEXICAL = [
    ("example.com", 11, 4, 6, 3.095795),
    ("x7k-9q.test", 11, 1, 6, 3.277613),
    ("bücher.test", 11, 2, 7, 3.095795),
    ("abcd", 4, 1, 3, 2.0),
    ("aaaa", 4, 4, 0, 0.0),
    ("", 0, 0, 0, 0.0),
    ("A.TEST\r", 7, 2, 3, 2.521641),
]


def test_lexical(spark):
    df = spark.createDataFrame([(d,) for d, *_ in LEXICAL], "d STRING")
    got = df.select(code_point_length("d").alias("n"), count_vowels("d").alias("v"),
                    count_consonants("d").alias("c"), shannon_entropy("d").alias("e")).collect()
    for (d, n, v, c, e), row in zip(LEXICAL, got):
        assert (row.n, row.v, row.c) == (n, v, c), d
        assert row.e == pytest.approx(e, abs=1e-6), d


def test_request_url_is_literal_and_encoded(spark):
    df = spark.createDataFrame([("tor", "a$1 b/c.test"), ("ddns", "x.test\r"), ("length", "ü*~.test")],
                               "f STRING, d STRING")
    got = [r.u for r in df.select(render_request_url("https://intel.invalid/v1/FEATURE/DOMAIN", F.col("f"),
                                                     F.col("d")).alias("u")).collect()]
    assert got == ["https://intel.invalid/v1/tor/a%241+b%2Fc.test",
                   "https://intel.invalid/v1/ddns/x.test%0D",
                   "https://intel.invalid/v1/length/%C3%BC*%7E.test"]


def test_ipv4(spark):
    vals = ["10.0.0.1", "255.255.255.255", "0.0.0.0", "256.1.1.1", "1.2.3", " 1.2.3.4", "1.2.3.4.5", "a.b.c.d", ""]
    df = spark.createDataFrame([(v,) for v in vals], "v STRING")
    got = [r.i for r in df.select(ipv4_to_int("v").alias("i")).collect()]
    assert got == [167772161, 4294967295, 0, None, None, None, None, None, None]
