"""Archives written and read back, with payloads that look like archives."""

import base64
import hashlib

import pytest

from domainsignals.llm import warc
from domainsignals.llm.warc import read_archive, write_archive

# Made up to mislead a reader that looks for record starts alone.
INNER = ("x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
         "WARC/1.0\r\nContent-Length: 3000\r\n\r\n")
PAGES = [(1, "http://a", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "a b\n", INNER), (6, "u", "a\r\n\r\nb"), (7, "u", "é" * 70_000),
         (8, "u", "é" + INNER + "WARC/1.0\r\n"), (9, "u", "ends\r\n\r\n"), (10, "u", "WARC/1.0\r\n"), (11, "u", INNER)]


def expected(minimum):
    first, rows = {}, set()
    for key, _, payload in PAGES:
        data = (payload or "").encode()
        owner = first.setdefault(data, key) if len(data) >= minimum else key
        rows.add((str(key), len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                  "response" if owner == key else "revisit", None if owner == key else str(owner)))
    return rows


@pytest.mark.parametrize(("minimum", "parts"), [(0, 1), (5, 3)])
def test_round_trip(spark, scratch, minimum, parts):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(parts)
    write_archive(pages, f"{scratch}/warc", revisit_bytes=minimum)
    rows = read_archive(spark, f"{scratch}/warc").collect()
    assert len(rows) == len(PAGES)
    assert {(r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected(minimum)


def test_digests_do_not_depend_on_how_files_are_split(spark, scratch, monkeypatch):
    pages = [(k, "u", f"{k} {INNER if k % 3 else 'plain'} {'x' * 5000}") for k in range(60)]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"{scratch}/warc")
    setting, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    rejoined = warc._rejoined

    def split_anew(*args):
        spark.conf.set(setting, "20000")
        return rejoined(*args)

    monkeypatch.setattr(warc, "_rejoined", split_anew)
    try:
        found = {r.id: r.payload_digest for r in read_archive(spark, f"{scratch}/warc").collect()}
    finally:
        spark.conf.set(setting, before)
    assert found == {str(k): base64.b32encode(hashlib.sha1(text.encode()).digest()).decode() for k, _, text in pages}


def test_empty_table(spark, scratch):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/warc")
    assert read_archive(spark, f"{scratch}/warc").count() == 0
