"""Distributed fetch of lookup-service answers.

Requests ``(domain, feature, url)`` are spread over ``partitions`` tasks; each task
works through its Arrow batches with a bounded thread pool, so the
load on the service is capped at ``partitions * threads`` requests in flight. A transport
failure (DNS, connect, timeout, HTTP status other than 200) gives the body ``{}`` and an
``error`` text. Failed requests are tried again once the others of their batch are through, when a short outage may
be over; the body of a successful call is kept as received and validated by the
same strict JSON-object check as recorded answers. The transport is a plain function and
can be replaced, for example in tests.

The fetch runs at least once per request; write its output before using it twice, since a
second action would call the service again.
"""

from __future__ import annotations

import socket
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsignals.functions import json as J
from domainsignals.operators.custom import custom_responses

# A transport takes a URL and returns (status code, body text); it raises on failure.
Transport = Callable[[str], "tuple[int, str]"]
NAME_RETRY = 0.1


def http_transport(timeout: float = 5.0) -> Transport:
    """Get a URL over HTTP. A host whose name could not be resolved is looked up again after ``NAME_RETRY`` seconds;
    until then, requests to it fail with the same error."""
    unresolved: dict[str, tuple[float, OSError]] = {}

    def get(url: str) -> tuple[int, str]:
        host = "/".join(url.split("/", 3)[:3])
        since, reason = unresolved.get(host, (-NAME_RETRY, None))
        if time.monotonic() < since + NAME_RETRY and reason:
            raise urllib.error.URLError(reason)
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.URLError as e:
            if isinstance(e.reason, socket.gaierror):
                unresolved[host] = time.monotonic(), e.reason
            raise
    return get


def _fetch_one(transport: Transport, url: str) -> tuple[str | None, str | None]:
    try:
        status, body = transport(url)
    except urllib.error.HTTPError as e:
        return None, f"http {e.code}"
    except Exception as e:
        return None, f"{type(e).__name__}: {e}"
    if status != 200:
        return None, f"http {status}"
    return body, None


def _fetch_all(transport: Transport, urls: Sequence[str], retries: int, threads: int) -> tuple[list, list, list]:
    """Each URL's answer, or its last error, and when that came in seconds since 1970."""
    bodies, errors, times = ([None] * len(urls) for _ in range(3))

    def work(waiting: Iterator[int]) -> None:
        for i in waiting:
            bodies[i], errors[i] = _fetch_one(transport, urls[i])
            times[i] = time.time()

    left = list(range(len(urls)))
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for _ in range(retries + 1):
            waiting = iter(left)  # shared, so that each thread takes the next request when it is free
            list(pool.map(work, [waiting] * threads))
            left = [i for i in left if errors[i] is not None]
    return bodies, errors, times


def fetch_responses(requests: DataFrame, transport: Transport | None = None, partitions: int | None = None,
                    threads: int = 16, retries: int = 1) -> DataFrame:
    """Fetch every request; returns ``(domain, feature, url, body, error, fetched_at)``.

    ``body`` is the response when it is one strict JSON object, else ``{}``. ``partitions``
    defaults to the cluster's default parallelism, so every executor core fetches.
    """
    partitions = partitions or requests.sparkSession.sparkContext.defaultParallelism
    get = transport or http_transport()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf[["domain", "feature", "url"]].copy()
            out["raw"], out["error"], times = _fetch_all(get, pdf["url"].tolist(), retries, threads)
            out["fetched_at"] = pd.to_datetime(times, unit="s", utc=True).as_unit("us")
            yield out

    schema = "domain STRING, feature STRING, url STRING, raw STRING, error STRING, fetched_at TIMESTAMP"
    fetched = requests.select("domain", "feature", "url").repartition(partitions).mapInPandas(run, schema)
    valid = J.is_json_object("raw")
    return fetched.select(
        "domain", "feature", "url",
        F.when(valid, F.col("raw")).otherwise(F.lit("{}")).alias("body"),
        F.when(F.col("error").isNull() & ~valid, F.lit("not a JSON object")).otherwise(F.col("error")).alias("error"),
        "fetched_at")


def as_response_table(fetched: DataFrame) -> DataFrame:
    """Fetched answers in the recorded-response shape ``(response_id, domain, feature, body, fetched_at)``."""
    return fetched.select(F.xxhash64("domain", "feature", "fetched_at").alias("response_id"),
                          "domain", "feature", "body", "fetched_at")


def live_answers(names: Sequence[str], requests_for: Callable[[DataFrame, Sequence[str]], DataFrame],
                 transport: Transport | None = None, computed: Mapping[str, Callable[[Column], Column]] | None = None,
                 **settings) -> Callable[[DataFrame], DataFrame]:
    """A function that answers the features ``names`` of the domains it is given, as a response table.

    ``requests_for(domains, names)`` gives the requests to make, for example
    ``lookups.lookup_requests``. Features in ``computed`` are the caller's own: they are
    computed from the domain and not asked for. ``settings`` go to ``fetch_responses``.
    """
    computed = computed or {}
    asked = [n for n in names if n not in computed]

    def answers(domains: DataFrame) -> DataFrame:
        found = as_response_table(fetch_responses(requests_for(domains, asked), transport, **settings))
        if not computed:
            return found
        own = custom_responses(domains, computed).withColumn("fetched_at", F.current_timestamp())
        return found.unionByName(as_response_table(own))

    return answers
