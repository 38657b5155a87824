"""The lookup route: recorded (or fetched) service answers joined to new domains.

A lookup of ``(domain, feature)`` is answered by the latest response row with exactly
that domain and feature (latest ``fetched_at``, ties to the greater ``response_id``).
Each task reduces its responses to the latest per pair before anything moves, so a domain that
was fetched a million times costs one row per task and feature. Answers of other domains go as
early as Spark can drop them: before the shuffle while the new domains are few enough to
broadcast, right after it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsignals.catalog import CATALOG, LIVENESS_FEATURE
from domainsignals.functions import json as J
from domainsignals.functions.text import render_request_url

DEFAULT_TEMPLATE = "https://intel.invalid/v1/FEATURE/DOMAIN"


def latest_responses(responses: DataFrame) -> DataFrame:
    """Latest row per exact ``(domain, feature)`` with ``n_fetches``, the pair's row count."""
    latest = F.max(F.struct("fetched_at", "response_id", "body")).alias("r")
    return (responses.groupBy("domain", "feature")
            .agg(latest, F.count(F.lit(1)).alias("n_fetches"))
            .select("domain", "feature", "r.response_id", "r.body", "r.fetched_at", "n_fetches"))


def latest_for(responses: DataFrame, names: Sequence[str], only: DataFrame | None = None) -> DataFrame:
    """Latest responses ``(domain, feature, response_id, body, fetched_at)`` for the listed
    feature names only, and for the domains of ``only`` if given."""
    wanted = responses.where(F.col("feature").isin(list(names)))
    latest = F.max(F.struct("fetched_at", "response_id", "body")).alias("r")
    found = (wanted.groupBy("domain", "feature").agg(latest)
             .select("domain", "feature", "r.response_id", "r.body", "r.fetched_at"))
    return found if only is None else found.join(only.select("domain"), "domain", "left_semi")


def _names(names: Sequence[str]) -> Column:
    return F.array(*[F.lit(n) for n in names])


def lookup_table(new: DataFrame, responses: DataFrame, names: Sequence[str] = CATALOG) -> DataFrame:
    """Per new domain, the resolved lookups of ``names`` as ``answers``: an array, in list
    order, of ``struct(feature, body, result, outcome)``.

    ``body`` is the response when it is a strict JSON object, else ``'{}'``; ``result`` the
    ``result`` member as text (NULL when none); ``outcome`` one of ``ok``, ``no_row``,
    ``invalid``, ``empty``, ``no_result``. ``new`` is read twice: to leave out the responses
    of other domains, and to keep domains without any. Pass a written table.
    """
    latest = latest_for(responses, names, new)
    valid = J.is_json_object("body")
    resolved = latest.select(
        "domain", "feature",
        F.struct(F.when(valid, F.col("body")).otherwise(F.lit("{}")).alias("body"),
                 J.result_text("body", valid).alias("result"),
                 J.lookup_outcome(F.lit(True), "body").alias("outcome")).alias("v"))
    per_domain = resolved.groupBy("domain").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "v"))).alias("m"))
    joined = new.select("domain").join(per_domain, "domain", "left")

    def answer(name):
        v = F.try_element_at(F.col("m"), name)
        return F.struct(name.alias("feature"),
                        F.coalesce(v.getField("body"), F.lit("{}")).alias("body"),
                        v.getField("result").alias("result"),
                        F.coalesce(v.getField("outcome"), F.lit("no_row")).alias("outcome"))

    return joined.select("domain", F.transform(_names(names), answer).alias("answers"))


def answers_long(table: DataFrame) -> DataFrame:
    """``lookup_table`` exploded to ``(domain, pos, feature, body, result, outcome)``."""
    return table.select("domain", F.posexplode("answers").alias("p", "a")).select(
        "domain", (F.col("p") + 1).cast("int").alias("pos"), "a.feature", "a.body", "a.result", "a.outcome")


def _liveness(table: DataFrame) -> Column:
    live = F.filter(F.col("answers"), lambda a: a.getField("feature") == LIVENESS_FEATURE)
    result = F.try_element_at(live, F.lit(1)).getField("result")
    return F.coalesce(J.result_int(result) == 1, F.lit(False))


def is_alive(table: DataFrame) -> Column:
    """Alive: the liveness feature's result, read as a number and truncated, equals 1."""
    return _liveness(table)


def feature_keys(names: Sequence[str]) -> Column:
    return F.lit(";".join(names))


def feature_values(compat: bool = False) -> Column:
    """Results joined by ``;`` in list order. By default a missing result leaves an empty
    slot so values never shift; ``compat=True`` drops the slot instead."""
    results = F.transform(F.col("answers"), lambda a: a.getField("result"))
    if compat:
        return F.array_join(results, ";")
    return F.array_join(results, ";", "")


def feature_rows(table: DataFrame, names: Sequence[str] = CATALOG, compat: bool = False) -> DataFrame:
    """Model rows ``(domain, feature_keys, feature_values)``."""
    return table.select("domain", feature_keys(names).alias("feature_keys"),
                        feature_values(compat).alias("feature_values"))


def enriched_rows(table: DataFrame, names: Sequence[str] = CATALOG) -> DataFrame:
    """Model rows with status: ``(domain, status, feature_keys, feature_values)``."""
    return table.select("domain",
                        F.when(is_alive(table), F.lit("alive")).otherwise(F.lit("born")).alias("status"),
                        feature_keys(names).alias("feature_keys"),
                        feature_values().alias("feature_values"))


def feature_map(table: DataFrame) -> DataFrame:
    """``(domain, features)``: feature name to normalized response body."""
    return table.select("domain", F.map_from_entries(
        F.transform(F.col("answers"), lambda a: F.struct(a.getField("feature"), a.getField("body")))).alias("features"))


def enrich_feature(new: DataFrame, responses: DataFrame, name: str = LIVENESS_FEATURE) -> DataFrame:
    """``(domain, feature, body)``: one feature's normalized response for each new domain."""
    return answers_long(lookup_table(new, responses, [name])).select("domain", "feature", "body")


def alive_domains(new: DataFrame, responses: DataFrame) -> DataFrame:
    table = lookup_table(new, responses, [LIVENESS_FEATURE])
    return table.where(is_alive(table)).select("domain")


def feature_values_long(table: DataFrame) -> DataFrame:
    """``(domain, pos, feature, result, result_num)`` for every domain and catalog feature."""
    return answers_long(table).select("domain", "pos", "feature", "result",
                                      J.result_number(F.col("result")).alias("result_num"))


def feature_coverage(table: DataFrame, names: Sequence[str] = CATALOG) -> DataFrame:
    answered = F.size(F.filter(F.col("answers"), lambda a: a.getField("result").isNotNull()))
    return table.select("domain", answered.cast("int").alias("answered"),
                        (F.lit(len(names)) - answered).cast("int").alias("missing"),
                        (answered == len(names)).alias("complete"))


OUTCOMES = ("ok", "no_row", "empty", "invalid", "no_result")


def failure_report(table: DataFrame) -> DataFrame:
    """Per catalog feature, counts of each lookup outcome over the new domains."""
    long = answers_long(table)
    counts = [F.sum(F.when(F.col("outcome") == o, 1).otherwise(0)).cast("bigint").alias(o) for o in OUTCOMES]
    return long.groupBy("pos", "feature").agg(*counts).select("pos", "feature", *OUTCOMES)


def retry_list(table: DataFrame) -> DataFrame:
    """Lookups ``(domain, feature, outcome)`` whose latest answer is missing or unusable."""
    return answers_long(table).where(F.col("outcome") != "ok").select("domain", "feature", "outcome")


def lookup_requests(new: DataFrame, names: Sequence[str] = CATALOG, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """One request ``(domain, feature, url)`` per new domain and catalog feature."""
    pairs = new.select("domain", F.explode(_names(names)).alias("feature"))
    return pairs.select("domain", "feature", render_request_url(template, F.col("feature"), F.col("domain")).alias("url"))
