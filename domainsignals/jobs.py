"""Ready-made jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, base)`` where ``base`` is a folder holding one Parquet path
per table (``domain_feed.parquet``, ``domain_status.parquet``, ...). Jobs that write
(status stores, text exports, models, stream outputs) write below the shared folder named
by ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsignals.catalog import CATALOG, catalog_frame
from domainsignals.functions import json as J
from domainsignals.operators import analytics as A
from domainsignals.operators import approx as AP
from domainsignals.operators import dossier, drift, idn
from domainsignals.operators import feed_stats as FS
from domainsignals.operators import fetch as F_
from domainsignals.operators import graph as G
from domainsignals.operators import lookups as L
from domainsignals.operators import near_duplicates as ND
from domainsignals.operators import novelty, status
from domainsignals.operators import verdicts as V
from domainsignals.operators.features import native as NF
from domainsignals.operators.features.network import DEFAULT_AS_OF
from domainsignals.plans import model as M
from domainsignals.plans.address_churn import AddressSummaries
from domainsignals.plans.enrich import backfill, process_batch, recheck_born, run_enrichment, write_text
from domainsignals.plans.status_store import StatusStore
from domainsignals.session import new_run_dir, path_exists, written
from domainsignals.sources.feed import feed_domains
from domainsignals.sources.feed import feed_lines as _feed_lines
from domainsignals.sources.schemas import FEATURE_RESPONSES
from domainsignals.sources.tables import Tables, table_path


def _new(t: Tables) -> DataFrame:
    return novelty.new_domains(t.domain_feed, t.domain_status)


def _written_new(t: Tables) -> DataFrame:
    """New domains as a written table, which lookups read twice."""
    return written(_new(t), "new-domains")


def _table(t: Tables, names=CATALOG) -> DataFrame:
    return L.lookup_table(_written_new(t), t.feature_responses, names)


# --- feed and novelty -------------------------------------------------------------------

def feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each feed row as a working record: the untouched line as ``domain`` and an empty feature map."""
    return _feed_lines(Tables(spark, base).domain_feed)


def new_domains(spark: SparkSession, base: str) -> DataFrame:
    """Distinct feed lines (exact text) that no status document names."""
    return _new(Tables(spark, base))


def current_status(spark: SparkSession, base: str) -> DataFrame:
    """Current status per exact domain of the store: alive if any document says so, else born."""
    return status.current_status(Tables(spark, base).domain_status)


# --- response bodies ----------------------------------------------------------------------

def normalize_response(spark: SparkSession, base: str) -> DataFrame:
    """Each recorded body kept when it is one strict JSON object, else ``'{}'``, with ``valid``."""
    r = Tables(spark, base).feature_responses
    valid = J.is_json_object("body")
    return r.select("response_id", F.when(valid, F.col("body")).otherwise(F.lit("{}")).alias("body"),
                    valid.alias("valid"))


def extract_result_int(spark: SparkSession, base: str) -> DataFrame:
    """Each response's ``result`` read as a number and truncated toward zero (NULL when not numeric)."""
    r = Tables(spark, base).feature_responses
    return r.select("response_id", J.result_int(J.result_text("body")).alias("result_int"))


def extract_result_string(spark: SparkSession, base: str) -> DataFrame:
    """Each response's ``result`` as the text that goes into a model row."""
    r = Tables(spark, base).feature_responses
    return r.select("response_id", J.result_text("body").alias("result"))


def latest_responses(spark: SparkSession, base: str) -> DataFrame:
    """The latest response per exact ``(domain, feature)`` with the pair's fetch count."""
    return L.latest_responses(Tables(spark, base).feature_responses)


# --- the lookup route ---------------------------------------------------------------------

def alive_domains(spark: SparkSession, base: str) -> DataFrame:
    """New domains whose latest ``numberips`` result truncates to exactly 1."""
    t = Tables(spark, base)
    return L.alive_domains(_written_new(t), t.feature_responses)


def enrich_feature(spark: SparkSession, base: str, name: str = "numberips") -> DataFrame:
    """One feature's normalized response (``'{}'`` when unusable or missing) for every new domain."""
    t = Tables(spark, base)
    return L.enrich_feature(_written_new(t), t.feature_responses, name)


def feature_map(spark: SparkSession, base: str) -> DataFrame:
    """All 23 catalog lookups of each new domain as one map of feature name to normalized body."""
    return L.feature_map(_table(Tables(spark, base)))


def feature_rows(spark: SparkSession, base: str) -> DataFrame:
    """Model rows: catalog names and results joined by ``;``, with empty slots for missing results."""
    return L.feature_rows(_table(Tables(spark, base)))


def feature_rows_compat(spark: SparkSession, base: str) -> DataFrame:
    """Model rows in the older layout, where a missing result loses its slot."""
    return L.feature_rows(_table(Tables(spark, base)), compat=True)


def feature_rows_custom_catalog(spark: SparkSession, base: str,
                                names=("numberips", "asn", "tor", "length")) -> DataFrame:
    """Model rows over a caller-supplied ordered list of feature names."""
    return L.feature_rows(_table(Tables(spark, base), list(names)), list(names))


def feature_values_long(spark: SparkSession, base: str) -> DataFrame:
    """One row per new domain and catalog feature with its result, as text and as a number."""
    return L.feature_values_long(_table(Tables(spark, base)))


def feature_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per new domain, how many catalog features came back with a usable result."""
    return L.feature_coverage(_table(Tables(spark, base)))


def lookup_failure_report(spark: SparkSession, base: str) -> DataFrame:
    """Per catalog feature, how the new domains' lookups turned out (ok, missing, empty, invalid, no result)."""
    counts = L.failure_report(_table(Tables(spark, base)))
    cat = catalog_frame(spark)
    zero = [F.coalesce(F.col(o), F.lit(0)).cast("bigint").alias(o) for o in L.OUTCOMES]
    return cat.join(counts.drop("pos"), "feature", "left").select("pos", "feature", *zero)


def lookup_retry_list(spark: SparkSession, base: str) -> DataFrame:
    """Lookups of new domains whose latest recorded answer is missing or unusable."""
    return L.retry_list(_table(Tables(spark, base)))


def lookup_requests(spark: SparkSession, base: str, template: str = L.DEFAULT_TEMPLATE) -> DataFrame:
    """One service request URL per new domain and catalog feature, rendered from a template."""
    return L.lookup_requests(_new(Tables(spark, base)), CATALOG, template)


def enriched_rows(spark: SparkSession, base: str) -> DataFrame:
    """New domains with status and model row, computed without writing anything."""
    return L.enriched_rows(_table(Tables(spark, base)))


# --- the native route ---------------------------------------------------------------------

def _native_feature(name: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        t = Tables(spark, base)
        wide = NF.native_features(feed_domains(t.domain_feed), NF.Evidence.from_tables(t), [name])
        return wide.select("domain", F.col(name).alias("value"))
    job.__name__ = f"feature_{name}"
    job.__doc__ = f"Native ``{name}`` of every distinct feed line: ``(domain, value)``."
    return job


feature_numberips = _native_feature("numberips")
feature_ddns = _native_feature("ddns")
feature_idnhattack = _native_feature("idnhattack")
feature_favicon = _native_feature("favicon")
feature_strcomparison = _native_feature("strcomparison")
feature_webshell = _native_feature("webshell")
feature_domainage = _native_feature("domainage")
feature_dnsttl = _native_feature("dnsttl")
feature_fw = _native_feature("fw")
feature_numbercountries = _native_feature("numbercountries")
feature_subdomains = _native_feature("subdomains")
feature_hsts = _native_feature("hsts")
feature_iframe = _native_feature("iframe")
feature_sfh = _native_feature("sfh")
feature_formmail = _native_feature("formmail")
feature_msltags = _native_feature("msltags")
feature_phishingbrands = _native_feature("phishingbrands")
feature_tor = _native_feature("tor")
feature_tldprice = _native_feature("tldprice")
feature_entropy = _native_feature("entropy")
feature_vowels = _native_feature("vowels")
feature_consonants = _native_feature("consonants")
feature_length = _native_feature("length")


def feature_vector_wide(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All 23 native features, typed, for every new domain."""
    t = Tables(spark, base)
    return NF.native_features(_new(t), NF.Evidence.from_tables(t), CATALOG, as_of)


def registered_domain(spark: SparkSession, base: str) -> DataFrame:
    """Suffix split of every distinct feed line."""
    from domainsignals.operators.features.names import registered_domains
    t = Tables(spark, base)
    return registered_domains(feed_domains(t.domain_feed), t.watch_lists).select(
        "domain", "suffix", "reg_domain", "label", "sub")


# --- reports ------------------------------------------------------------------------------

def feed_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: lines, distinct domains, first sightings of new domains and late lines."""
    t = Tables(spark, base)
    return FS.daily_summary(t.domain_feed, t.domain_status)


def domain_first_last_seen(spark: SparkSession, base: str) -> DataFrame:
    """Per feed domain: first and last sighting and reception, lines and reporting feeds."""
    return FS.first_last_seen(Tables(spark, base).domain_feed)


def top_feed_domains(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent feed lines with their share of all lines."""
    return FS.top_domains(Tables(spark, base).domain_feed, k)


def feed_first_reporter(spark: SparkSession, base: str) -> DataFrame:
    """Per source feed: new domains it reported first, new domains it reported, and their lines."""
    t = Tables(spark, base)
    return FS.first_reporters(t.domain_feed, t.domain_status)


def feed_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Per pair of source feeds: shared and exclusive domains and their Jaccard index."""
    return FS.feed_overlap(Tables(spark, base).domain_feed)


def feed_source_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per source feed: lines, redelivered copies, late lines, missing event times and
    malformed lines, to judge each source's hygiene."""
    return FS.source_quality(Tables(spark, base).domain_feed)


def case_variant_groups(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines that differ only by case, surrounding white space or a trailing dot."""
    return FS.case_variant_groups(Tables(spark, base).domain_feed)


def suffix_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per public suffix: distinct feed domains, new ones, and new ones alive."""
    t = Tables(spark, base)
    new = _written_new(t)
    return A.suffix_summary(t.domain_feed, t.domain_status, t.watch_lists, L.alive_domains(new, t.feature_responses))


def typosquat_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Feed domains whose main label is one or two edits from a brand they do not belong to."""
    t = Tables(spark, base)
    return A.typosquat_candidates(feed_domains(t.domain_feed), t.watch_lists, t.brands)


def brand_impersonation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per brand: feed domains and lines that mention it off the brand's own domains."""
    t = Tables(spark, base)
    return A.brand_impersonation_summary(t.domain_feed, t.domain_status, t.watch_lists, t.brands)


def fast_flux_candidates(spark: SparkSession, base: str, min_ips: int = 5, min_countries: int = 3,
                         max_ttl: int = 300) -> DataFrame:
    """Feed domains with many addresses in many countries and a short smallest TTL."""
    t = Tables(spark, base)
    wide = NF.native_features(feed_domains(t.domain_feed), NF.Evidence.from_tables(t),
                              ["numberips", "numbercountries", "dnsttl"])
    return A.fast_flux_candidates(wide, min_ips, min_countries, max_ttl)


def newly_registered_in_feed(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Feed domains first seen within ``days`` days of their registered domain's creation."""
    t = Tables(spark, base)
    return A.newly_registered(t.domain_feed, t.watch_lists, t.registrations, days)


def ip_country_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every resolved IPv4 address with its country and the names behind it."""
    t = Tables(spark, base)
    return A.ip_country_lookup(t.dns_records, t.ip_geo)


def country_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per country: new domains resolving to addresses located there, and those addresses."""
    t = Tables(spark, base)
    return A.country_exposure(_new(t), t.dns_records, t.ip_geo)


def redirect_chains(spark: SparkSession, base: str) -> DataFrame:
    """Per crawled domain: its URL chain, redirect count and where the chain ended."""
    return A.redirect_chains(Tables(spark, base).web_crawl)


def landing_page_links(spark: SparkSession, base: str) -> DataFrame:
    """Every link-like attribute of each landing page, in order, marked external or not."""
    t = Tables(spark, base)
    return A.landing_page_links(t.web_crawl, t.watch_lists)


def domain_dossier(spark: SparkSession, base: str) -> DataFrame:
    """One record per new domain with its sightings, addresses, registrar, landing page and verdict."""
    t = Tables(spark, base)
    return dossier.dossiers(_new(t), t.domain_feed, t.dns_records, t.registrations, t.web_crawl, t.verdicts, t.watch_lists)


def brand_takedown_cases(spark: SparkSession, base: str) -> DataFrame:
    """Live new domains that imitate a brand, with what a takedown request needs. Each brand's cases are written to a
    folder of their own; returns them all."""
    t = Tables(spark, base)
    alive = written(L.alive_domains(_written_new(t), t.feature_responses).select("domain"), "alive-domains")
    cases = dossier.brand_cases(alive, t.watch_lists, t.brands)
    known = dossier.dossiers(alive, t.domain_feed, t.dns_records, t.registrations, t.web_crawl, t.verdicts, t.watch_lists)
    cases = cases.join(known, "domain").select("brand", "domain", "reason", "registrar", "addresses", "landing_url")
    path = f"{new_run_dir(spark, 'takedown')}/cases"
    cases.repartition("brand").write.partitionBy("brand").parquet(path)
    return spark.read.schema(cases.schema).parquet(path).select(*cases.columns)


def address_reputation(spark: SparkSession, base: str) -> DataFrame:
    """Per hosting address: the domains it serves, and how many of them analysts judged malicious or benign."""
    t = Tables(spark, base)
    return V.address_reputation(t.dns_records, t.verdicts)


def registrar_abuse_report(spark: SparkSession, base: str) -> DataFrame:
    """Per registrar: its registered domains, those judged by analysts, and those with malicious names."""
    t = Tables(spark, base)
    return V.registrar_abuse(t.registrations, t.verdicts, t.watch_lists)


def model_rows_filled(spark: SparkSession, base: str) -> DataFrame:
    """Model rows of the new domains: the lookup service's numbers, and native values where it gave none."""
    t = Tables(spark, base)
    new = _written_new(t)
    answers = L.feature_values_long(L.lookup_table(new, t.feature_responses))
    return NF.filled_rows(answers, NF.native_features(new, NF.Evidence.from_tables(t)))


def status_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Per domain, its status documents in order, and whether they went from born to alive only."""
    return dossier.status_history(Tables(spark, base).status_log)


def verdict_lead_time(spark: SparkSession, base: str) -> DataFrame:
    """Per source feed: malicious domains it reported, and how long before the analysts' verdict."""
    t = Tables(spark, base)
    return V.lead_time(t.domain_feed, t.verdicts)


def generated_name_score(spark: SparkSession, base: str) -> DataFrame:
    """How unlike the names of the status store each new domain reads, to single out generated names."""
    t = Tables(spark, base)
    return drift.name_scores(_new(t), t.domain_status)


def feature_drift_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per native feature and day of first sighting: mean and quartiles over the new domains."""
    t = Tables(spark, base)
    seen = feed_domains(t.domain_feed, FS.utc_day(F.min("seen_at")).alias("day"))
    days = written(seen.join(t.domain_status, "domain", "left_anti"), "first-days")
    return drift.feature_drift(days, NF.native_features(days, NF.Evidence.from_tables(t)))


def approx_distinct_domains_daily(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct feed lines per UTC day."""
    return AP.distinct_domains_daily(Tables(spark, base).domain_feed)


def approx_heavy_hitters(spark: SparkSession, base: str, phi: float = 0.01) -> DataFrame:
    """Feed lines carrying at least ``phi`` of all lines, with their counts."""
    return AP.heavy_hitters(Tables(spark, base).domain_feed, phi)


def approx_feature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of record TTL and of name length."""
    t = Tables(spark, base)
    return AP.feature_quantiles(t.domain_feed, t.dns_records)


# --- jobs that write ----------------------------------------------------------------------

def _seeded_store(spark: SparkSession, base: str, run: str) -> StatusStore:
    store = StatusStore(spark, f"{run}/status")
    return store.seed(Tables(spark, base).domain_status.select("domain", "status", "written_at"))


def enrich_new_domains_batch(spark: SparkSession, base: str, console_rows: int = 20) -> DataFrame:
    """The whole job in batch: status documents, model rows, text files and console output.

    The store is seeded from ``domain_status`` in a fresh run folder; the model rows
    written are returned.
    """
    run = new_run_dir(spark, "enrich_batch")
    return run_enrichment(spark, table_path(base, "domain_feed"), f"{run}/status",
                          table_path(base, "feature_responses"), f"{run}/out", batch_id=0,
                          seed_status_path=table_path(base, "domain_status"), console_rows=console_rows)


def status_insert_born(spark: SparkSession, base: str) -> DataFrame:
    """Append one born document per new domain to a store seeded from ``domain_status``;
    returns the appended documents."""
    t = Tables(spark, base)
    store = _seeded_store(spark, base, new_run_dir(spark, "status_insert"))
    new = t.domain_feed.where(F.col("line").isNotNull()).select(F.col("line").alias("domain")).distinct() \
        .join(store.known(before=0), "domain", "left_anti")
    store.write_batch(0, status.born_documents(new).withColumn("step", F.lit(0))
                      .withColumn("written_at", F.lit(None).cast("timestamp")))
    return store.documents().where(F.col("batch") == 0).select("domain", "status")


def status_upsert_alive(spark: SparkSession, base: str) -> DataFrame:
    """Insert new domains as born, upsert alive ones, and return every domain's status."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "status_upsert")
    store = _seeded_store(spark, base, run)
    process_batch(spark, t.domain_feed, 0, store, t.feature_responses, f"{run}/out")
    return store.current()


def status_log_compaction(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite a store seeded from ``domain_status`` as one document per domain."""
    store = _seeded_store(spark, base, new_run_dir(spark, "status_compaction"))
    return store.compact()


def status_batch_rollback(spark: SparkSession, base: str, first_batch: int = 10_000) -> DataFrame:
    """Take back all status writes from ``first_batch`` on: write the store that results, and return the domains whose
    status this changes. The log stays as it is, so doing it again gives the same store."""
    after = written(status.rolled_back(Tables(spark, base).status_log, first_batch), "rolled-back")
    store = StatusStore(spark, f"{new_run_dir(spark, 'status_rollback')}/status")
    store.seed(after.where("status_after is not null").select("domain", F.col("status_after").alias("status")))
    return after.where(~F.col("status_before").eqNullSafe(F.col("status_after")))


def backfill_from_empty_store(spark: SparkSession, base: str) -> DataFrame:
    """Run the enrichment once per day of the feed, starting without any store; returns what each run found."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "backfill")
    return backfill(t.domain_feed, StatusStore(spark, f"{run}/status"), t.feature_responses, f"{run}/out")


def recheck_born_domains(spark: SparkSession, base: str) -> DataFrame:
    """Look again at the domains the store holds as born, and mark those that are alive by now."""
    store = _seeded_store(spark, base, new_run_dir(spark, "recheck"))
    return recheck_born(store, Tables(spark, base).feature_responses)


def blocklist_daily_changes(spark: SparkSession, base: str) -> DataFrame:
    """Write the blocklist that follows from the verdicts, one domain per line; returns its daily changes."""
    run = new_run_dir(spark, "blocklist")
    changes = written(V.blocklist_changes(Tables(spark, base).verdicts), "blocklist-changes")
    V.listed_domains(changes).write.text(f"{run}/listed")
    return changes


def export_feature_rows_text(spark: SparkSession, base: str) -> DataFrame:
    """Model rows of the batch job as tuple text in an output folder, read back."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "export_text")
    rows = L.enriched_rows(_table(t))
    return write_text(rows, f"{run}/text")


def feed_line_validation(spark: SparkSession, base: str) -> DataFrame:
    """Write valid lines, unchanged, and lines that fail host-name syntax to tables of their own;
    returns the latter, the quarantine."""
    checked = FS.line_validation(Tables(spark, base).domain_feed)
    path = f"{new_run_dir(spark, 'line_validation')}/lines"
    checked.withColumn("valid", F.col("reason").isNull()).write.partitionBy("valid").parquet(path)
    return spark.read.schema(checked.schema).parquet(f"{path}/valid=false") if path_exists(spark, f"{path}/valid=false") \
        else spark.createDataFrame([], checked.schema)


def idn_decoded_names(spark: SparkSession, base: str) -> DataFrame:
    """Internationalised feed lines as a reader sees them, and whether a label mixes scripts."""
    return idn.decoded_names(feed_domains(Tables(spark, base).domain_feed))


def address_churn_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per name and day, about how many addresses it used in the last 30 days, from stored daily summaries."""
    summaries = AddressSummaries(spark, f"{new_run_dir(spark, 'address_churn')}/summaries")
    summaries.add(Tables(spark, base).dns_records)
    return summaries.addresses()


# --- providers ----------------------------------------------------------------------------

def fetch_feature_responses(spark: SparkSession, base: str, template: str = L.DEFAULT_TEMPLATE,
                            transport=None, partitions: int | None = None, threads: int = 16) -> DataFrame:
    """Fetch every catalog feature of every new domain from the lookup service, write the
    answers once, and return them read back."""
    t = Tables(spark, base)
    requests = L.lookup_requests(_new(t), CATALOG, template)
    path = f"{new_run_dir(spark, 'fetch')}/responses"
    F_.fetch_responses(requests, transport, partitions, threads).write.parquet(path)
    return spark.read.parquet(path)


def native_feature_responses(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Native features of the new domains written as a response table, read back as
    ``(domain, feature, body)``. The table has the recorded-response columns, so the lookup
    route reads it unchanged."""
    t = Tables(spark, base)
    wide = NF.native_features(_new(t), NF.Evidence.from_tables(t), CATALOG, as_of)
    path = f"{new_run_dir(spark, 'native_responses')}/responses"
    NF.native_responses(wide).select(
        F.xxhash64("domain", "feature").alias("response_id"), "domain", "feature", "body",
        F.current_timestamp().alias("fetched_at")).write.parquet(path)
    return spark.read.schema(FEATURE_RESPONSES).parquet(path).select("domain", "feature", "body")


def route_agreement(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, tolerance: float = 1e-6) -> DataFrame:
    """Per catalog feature: how often the lookup result and the native value agree."""
    t = Tables(spark, base)
    new = _written_new(t)
    looked = L.feature_values_long(L.lookup_table(new, t.feature_responses)) \
        .where(F.col("result_num").isNotNull()).select("domain", "feature", "result_num")
    native = NF.native_long(NF.native_features(new, NF.Evidence.from_tables(t), CATALOG, as_of))
    both = looked.join(native, ["domain", "feature"])
    diff = F.abs(F.col("result_num") - F.col("value"))
    scale = F.greatest(F.abs("result_num"), F.abs("value"))
    agree = (diff <= tolerance) | (diff <= tolerance * scale)
    stats = both.groupBy("feature").agg(F.count(F.lit(1)).alias("compared"),
                                        F.count(F.when(agree, 1)).alias("agree"))
    return (catalog_frame(spark).join(stats, "feature", "left")
            .select("feature", F.coalesce("compared", F.lit(0)).cast("bigint").alias("compared"),
                    F.coalesce("agree", F.lit(0)).cast("bigint").alias("agree"))
            .select("feature", "compared", "agree",
                    F.when(F.col("compared") > 0, F.col("agree") / F.col("compared")).alias("share")))


# --- the verdict model --------------------------------------------------------------------

def _labelled_wide(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    labels = M.latest_verdicts(t.verdicts)
    wide = NF.native_features(labels.select("domain"), NF.Evidence.from_tables(t), CATALOG, as_of)
    return wide.join(labels, "domain")


def point_in_time_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Write the labelled domains with the 23 native features as they could be known when the verdict was
    given, so that a model never learns from later evidence; returns the table."""
    t = Tables(spark, base)
    latest = F.max(F.struct("labeled_at", "verdict_id", "malicious")).alias("v")
    labels = written(t.verdicts.groupBy("domain").agg(latest).select("domain", "v.malicious", "v.labeled_at"), "labels")
    wide = NF.native_features(labels.select("domain", F.col("labeled_at").alias("known_at")), NF.Evidence.from_tables(t))
    return written(labels.join(wide, "domain"), "training-set")


def train_risk_model(spark: SparkSession, base: str, model_path: str) -> DataFrame:
    """Train the verdict model on the labelled domains, save it at ``model_path``, report quality."""
    return M.train(_labelled_wide(Tables(spark, base)), model_path)


def risk_model_train(spark: SparkSession, base: str) -> DataFrame:
    """Train the verdict model, save it, and report held-out AUC and row counts."""
    path = f"{new_run_dir(spark, 'risk_model')}/model"
    return spark.createDataFrame(train_risk_model(spark, base, path).collect(), "metric STRING, value DOUBLE")


def score_new_domains(spark: SparkSession, base: str, model_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Score every new domain with a saved model; ``in_training`` marks training verdicts."""
    t = Tables(spark, base)
    wide = NF.native_features(_new(t), NF.Evidence.from_tables(t), CATALOG, as_of)
    trained = M.latest_verdicts(t.verdicts).where(~M.in_holdout(F.col("domain"))).select(
        "domain", F.lit(True).alias("trained"))
    return (M.score(wide, model_path).join(trained, "domain", "left")
            .select("domain", "score", F.coalesce("trained", F.lit(False)).alias("in_training")))


def risk_model_score(spark: SparkSession, base: str) -> DataFrame:
    """Train and save the model, then load it and score every new domain."""
    path = f"{new_run_dir(spark, 'risk_model')}/model"
    train_risk_model(spark, base, path).collect()
    return score_new_domains(spark, base, path)


# --- graphs and page similarity -----------------------------------------------------------

def shared_ip_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Connected components of names that share IPv4 addresses."""
    edges = G.address_edges(Tables(spark, base).dns_records)
    return G.connected_components(edges).select(F.col("key").alias("domain"), "cluster_id", "size")


def risk_propagation(spark: SparkSession, base: str, iterations: int | None = None) -> DataFrame:
    """Verdicts spread over the shared-address graph until scores settle, one score per name."""
    t = Tables(spark, base)
    out = G.propagate_verdicts(G.address_edges(t.dns_records), G.verdict_labels(t.verdicts), iterations)
    return out.withColumnRenamed("key", "domain")


def landing_page_near_duplicates(spark: SparkSession, base: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of landing pages whose shingle sets have Jaccard index at least ``threshold``."""
    return ND.near_duplicate_pairs(ND.page_shingles(Tables(spark, base).web_crawl), threshold)
