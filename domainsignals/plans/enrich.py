"""The enrichment run: new domains, their lookups, status documents and model rows.

One call processes one batch of feed rows (a whole table in batch mode, one micro-batch
in a stream) under a batch id:

1. the status store is read afresh, restricted to batches before this one;
2. the batch's distinct lines are anti-joined against it: these are the new domains;
3. the answers for the new domains, recorded ones or those that a live lookup fetches now, are
   written to ``<out>/responses/batch=<id>``; a batch that finds answers there, after a restart,
   uses them and asks only for domains that were not asked about yet;
4. model rows ``(domain, status, feature_keys, feature_values)`` are written to
   ``<out>/features/batch=<id>`` and read back, so that every sink below reads files
   instead of recomputing the join;
5. ``born`` and ``alive`` documents are written to the store's ``batch=<id>``;
6. the rows are written as tuple text to ``<out>/text/batch=<id>`` and shown on the console.

Every write overwrites its own batch folder, and step 1 never sees the batch's own
documents, so running the same batch again rewrites identical documents and rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domainsignals.catalog import CATALOG
from domainsignals.functions import json as J
from domainsignals.operators import lookups as L
from domainsignals.operators.feed_stats import utc_day
from domainsignals.plans.status_store import StatusStore
from domainsignals.session import checkpointed, list_dir, new_run_dir, path_exists, written
from domainsignals.sources.feed import feed_domains, read_feed
from domainsignals.sources.schemas import DOMAIN_STATUS, FEATURE_RESPONSES

FEATURE_ROW_SCHEMA = "domain STRING, status STRING, feature_keys STRING, feature_values STRING"


def tuple_text(rows: DataFrame) -> DataFrame:
    """``(domain,feature_keys,feature_values)`` lines, nothing escaped."""
    return rows.select(F.concat(F.lit("("), F.col("domain"), F.lit(","), F.col("feature_keys"), F.lit(","),
                                F.col("feature_values"), F.lit(")")).alias("value"))


def write_text(rows: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write model rows as tuple text under ``path``; an existing output is kept unless
    ``overwrite``. Returns the lines read back.

    Lines end with ``\n`` only, so a domain holding a carriage return stays on its line.
    """
    tuple_text(rows).write.mode("overwrite" if overwrite else "errorifexists").option("lineSep", "\n").text(path)
    return read_text_rows(rows.sparkSession, path)


def read_text_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)


def answers_kept(spark: SparkSession, new: DataFrame, responses: DataFrame | Callable[[DataFrame], DataFrame],
                 names: Sequence[str], path: str) -> DataFrame:
    """The answers for ``new``, kept below ``path``.

    Each call that asks writes a folder ``ask=<k>`` there: its answers, and for every domain it asked about a row
    without a feature. A later call, on the same feed or another, asks only about the domains that are missing.
    """
    asked = [f"{path}/{n}" for n in list_dir(spark, path) if n.startswith("ask=") and path_exists(spark, f"{path}/{n}/_SUCCESS")]
    missing = new
    if asked:
        missing = written(new.join(spark.read.schema(FEATURE_RESPONSES).parquet(*asked), "domain", "left_anti"), "not-asked")
    if not asked or not missing.isEmpty():
        found = responses(missing) if callable(responses) else L.latest_for(responses, names, missing)
        found = found.select(*FEATURE_RESPONSES.fieldNames()).unionByName(missing.select("domain"), allowMissingColumns=True)
        asked.append(f"{path}/ask={len(asked)}")
        found.write.mode("overwrite").parquet(asked[-1])
    return spark.read.schema(FEATURE_RESPONSES).parquet(*asked).where(F.col("feature").isNotNull())


def process_batch(spark: SparkSession, feed: DataFrame, batch_id: int, store: StatusStore,
                  responses: DataFrame | Callable[[DataFrame], DataFrame], out_dir: str, names: Sequence[str] = CATALOG,
                  console_rows: int = 0, on_commit: Callable[[str, int], None] | None = None,
                  compact_every: int | None = None) -> DataFrame:
    """Run steps 1-6 for one batch of feed rows; returns the batch's model rows.

    ``responses`` is a table of recorded answers, or a function that gets the answers for the new
    domains it is given, such as ``operators.fetch.live_answers``.
    With ``compact_every`` k, every k-th batch first compacts the documents of all
    earlier batches, which keeps the store's scan size at one document per domain.
    """
    out_dir = out_dir.rstrip("/")
    notify = on_commit or (lambda stage, bid: None)
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        store.compact(before=batch_id)
    # The batch's distinct domains are materialized once in the shared checkpoint folder,
    # so the feed is read once. Of the store, only batches that may know one of them are read, cut
    # down to these domains before the anti-join.
    received = F.max("received_at") if "received_at" in feed.columns else F.lit(None).cast("timestamp")
    seen = feed_domains(feed, received.alias("received_at")).transform(checkpointed)
    domains, stamp = seen.select("domain"), seen.agg(F.max("received_at")).first()[0]
    known = store.known_among(domains, before=batch_id)
    new = written(domains.join(known, "domain", "left_anti"), "new-domains")
    answers = answers_kept(spark, new, responses, names, f"{out_dir}/responses/batch={batch_id}")
    notify("responses", batch_id)
    rows = L.enriched_rows(L.lookup_table(new, answers, names), names)
    features_path = f"{out_dir}/features/batch={batch_id}"
    rows.write.mode("overwrite").parquet(features_path)
    notify("features", batch_id)
    model_rows = spark.read.schema(FEATURE_ROW_SCHEMA).parquet(features_path)
    born = model_rows.select("domain", F.lit("born").alias("status"), F.lit(0).alias("step"))
    alive = model_rows.where(F.col("status") == "alive").select("domain", F.lit("alive").alias("status"),
                                                             F.lit(1).alias("step"))
    docs = born.unionByName(alive).withColumn("written_at", F.lit(stamp).cast("timestamp"))
    store.write_batch(batch_id, docs)
    notify("status", batch_id)
    tuple_text(model_rows).write.mode("overwrite").option("lineSep", "\n").text(f"{out_dir}/text/batch={batch_id}")
    notify("text", batch_id)
    if console_rows:
        model_rows.show(console_rows, truncate=False)
    return model_rows


def recheck_born(store: StatusStore, responses: DataFrame) -> DataFrame:
    """Look again at the domains that ``store`` holds as born, and mark those now alive.

    Returns ``(domain, status, checked_at)`` for each. Only an answer fetched after the domain's
    last document counts, so a second run on the same answers changes nothing.
    """
    born = (store.documents().groupBy("domain").agg(F.max("written_at").alias("last"), F.count(F.when(F.col("status") == "alive", 1)).alias("alive"))
            .where("alive = 0").select("domain", "last"))
    born = written(born, "born-domains")
    answer = L.latest_for(responses, [L.LIVENESS_FEATURE], born).select("domain", "body", "fetched_at")
    checked = written(born.join(answer, "domain", "left").where(F.col("domain").isNotNull()).select(
        "domain", (F.col("fetched_at") > F.col("last")).alias("later"), "body", "fetched_at").select(
        "domain", F.when(F.col("later") & (J.result_int(J.result_text("body")) == 1), "alive").otherwise("born").alias("status"),
        F.when(F.col("later"), F.col("fetched_at")).alias("checked_at")), "rechecked")
    alive = checked.where(F.col("status") == "alive")
    if not alive.isEmpty():
        store.mark_alive(alive.select("domain", F.col("checked_at").alias("written_at")))
    return checked


def by_day(feed: DataFrame, responses: DataFrame, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The feed's lines ``(line, received_at, day)`` once per day, and the latest answers with the first day of
    their domain, the only one on which it can be new. Both are written in a folder per day, so that a day's run
    reads its own part only."""
    spark, path = feed.sparkSession, new_run_dir(feed.sparkSession, "by-day")

    def laid_out(rows: DataFrame, name: str) -> DataFrame:
        rows.write.partitionBy("day").parquet(f"{path}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}")

    lines = feed.groupBy("line", utc_day(F.col("received_at")).alias("day")).agg(F.max("received_at").alias("received_at"))
    seen = laid_out(lines.where("day IS NOT NULL").select("line", "received_at", "day"), "lines")
    first = seen.groupBy(F.col("line").alias("domain")).agg(F.min("day").alias("day"))
    latest = L.latest_for(responses, names).join(first, "domain")
    return seen, laid_out(latest.select(*FEATURE_RESPONSES.fieldNames(), "day"), "answers")


def backfill(feed: DataFrame, store: StatusStore, responses: DataFrame, out_dir: str, names: Sequence[str] = CATALOG) -> DataFrame:
    """Enrich a stored feed day by day, as if the job had run every day, and report each run.

    A day's batch is numbered by its date, so a run that stopped is finished by running it again, and a
    finished day that is run again rewrites what it wrote. The store may be empty or not exist. Returns
    ``(day, new_domains, alive_domains, known_domains)``, the last one counting the store after the run.
    """
    spark = feed.sparkSession
    seen, answers = by_day(feed, responses, names)
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    days = seen.select("day").distinct().select("day", number.cast("long").alias("batch"))
    for run in days.orderBy("day").collect():
        today = F.col("day") == F.lit(run["day"])
        process_batch(spark, seen.where(today), run["batch"], store, answers.where(today), out_dir, names)
    counts = store.documents().groupBy("batch").agg(F.count(F.when(F.col("step") == 0, 1)).alias("new"), F.count(F.when(F.col("step") == 1, 1)).alias("alive"),
                                                   F.countDistinct("domain").alias("domains"))
    known = F.coalesce(F.sum("domains").over(Window.orderBy("batch")), F.lit(0))  # one row per run
    report = counts.join(days, "batch", "full").select("day", F.coalesce("new", F.lit(0)).alias("new_domains"), F.coalesce("alive", F.lit(0)).alias("alive_domains"),
                                                       known.alias("known_domains"))
    return report.where(F.col("day").isNotNull())


def feature_rows_written(spark: SparkSession, out_dir: str) -> DataFrame:
    """All model rows written under ``out_dir`` by any batch."""
    path = f"{out_dir.rstrip('/')}/features"
    return spark.read.schema(FEATURE_ROW_SCHEMA + ", batch BIGINT").option("basePath", path).parquet(path) \
        .select("domain", "status", "feature_keys", "feature_values")


def run_enrichment(spark: SparkSession, feed_path: str, status_root: str, responses_path: str, out_dir: str,
                   batch_id: int | None = None, seed_status_path: str | None = None, names: Sequence[str] = CATALOG,
                   console_rows: int = 20) -> DataFrame:
    """Batch entry point: enrich every new domain of the feed at ``feed_path``.

    ``status_root`` is the store, which may not exist yet; when ``seed_status_path`` names a status
    table and no seed was finished so far, the store is seeded from it first. Without a ``batch_id`` the run is the store's next
    batch; name the id of a run that failed to do it again. Returns the model rows written.
    """
    store = StatusStore(spark, status_root)
    if seed_status_path and not store.seeded():
        store.seed(spark.read.schema(DOMAIN_STATUS).parquet(seed_status_path).select("domain", "status", "written_at"))
    feed = read_feed(spark, feed_path)
    responses = spark.read.schema(FEATURE_RESPONSES).parquet(responses_path)
    return process_batch(spark, feed, store.next_batch() if batch_id is None else batch_id, store, responses, out_dir, names, console_rows)

