"""The distributed fetch with a transport function in place of the network."""

import socket
import time
import urllib.error

from domainsignals.operators import fetch
from domainsignals.operators.fetch import fetch_responses

MULTILINE = '{\n  "result": 3\n}'


def fake_transport(url):
    # Canned service behaviour, made up for the test.
    if url.endswith("/ok.test"):
        return 200, MULTILINE
    if url.endswith("/html.test"):
        return 200, "<html><body>maintenance</body></html>"
    if url.endswith("/missing.test"):
        raise urllib.error.HTTPError(url, 404, "not found", None, None)
    if url.endswith("/broken.test"):
        return 500, '{"result":1}'
    raise TimeoutError("timed out")


def test_failures_become_empty_objects(spark):
    domains = ["ok.test", "html.test", "missing.test", "broken.test", "slow.test"]
    reqs = spark.createDataFrame([(d, "tor", f"https://svc.invalid/tor/{d}") for d in domains],
                                 "domain STRING, feature STRING, url STRING")
    got = {r.domain: (r.body, r.error) for r in fetch_responses(reqs, fake_transport, partitions=2, threads=2).collect()}
    assert got["ok.test"] == (MULTILINE, None)
    assert got["html.test"] == ("{}", "not a JSON object")
    assert got["missing.test"] == ("{}", "http 404")
    assert got["broken.test"] == ("{}", "http 500")
    assert got["slow.test"][0] == "{}" and got["slow.test"][1].startswith("TimeoutError")


def test_unresolved_host_is_looked_up_once_a_moment(monkeypatch):
    # Made-up outages of the name service: a lasting one, and one that ends before the second try.
    asked = []

    def unresolved(url, timeout):
        asked.append(url)
        raise urllib.error.URLError(socket.gaierror(-3, "Temporary failure in name resolution"))

    monkeypatch.setattr(fetch.urllib.request, "urlopen", unresolved)
    monkeypatch.setattr(fetch, "NAME_RETRY", 60)
    urls = [f"https://svc.invalid/tor/{k}.test" for k in range(500)]
    bodies, errors, _ = fetch._fetch_all(fetch.http_transport(), urls, retries=1, threads=4)
    assert bodies == [None] * 500 and len(asked) <= 4
    assert set(errors) == {"URLError: <urlopen error [Errno -3] Temporary failure in name resolution>"}


def test_failed_requests_wait_for_the_others():
    order = []

    def transport(url):
        order.append(url)
        if url == "a" and order.count("a") == 1:
            raise TimeoutError("timed out")
        return 200, "{}"

    before = time.time()
    bodies, errors, times = fetch._fetch_all(transport, ["a", "b", "c"], retries=1, threads=1)
    assert order == ["a", "b", "c", "a"] and bodies == ["{}"] * 3 and errors == [None] * 3
    assert all(before <= t <= time.time() for t in times)
