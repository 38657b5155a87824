"""New domains looked up again at growing intervals until they are alive or given up.

A domain often resolves only days after its name first shows up. ``start_arrivals`` notes each new domain when it
first arrives; ``start_rechecks`` reads these notes as a second stream and keeps, per domain, how many lookups
were made and a timer for the next one. Timers follow the feed's own clock, the latest ``received_at`` so far, and
live in the stream's checkpoint, so a restart goes on where the last run stopped, without a lookup lost or made early.

Lookups that come due are made in batches. Once a domain has been found alive, its remaining timers run out without a
lookup. Every lookup is logged below ``<out>/lookups``, and the status store gets a ``born`` document
with a domain's first lookup and an ``alive`` one when it is found alive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from domainsignals.functions import json as J
from domainsignals.operators import lookups as L
from domainsignals.plans.name_filters import NameFilters
from domainsignals.plans.status_store import StatusStore
from domainsignals.session import list_dir, written
from domainsignals.streaming.first_seen import start_first_seen

DAYS = (0, 1, 3, 7, 15)  # after the first arrival
DISORDER = "3 days"  # how much later than others a note may be read and still count
ARRIVAL = "domain STRING, arrived_at TIMESTAMP"
LOOKUP = "domain STRING, lookup INT, due_at TIMESTAMP, alive BOOLEAN, batch BIGINT"
_DAY = 86_400_000_000
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class LookupSchedule(StatefulProcessor):
    """Emits ``(domain, lookup, due)``, the number of a lookup and its time in microseconds, when it is due."""

    def __init__(self, days: tuple[int, ...] = DAYS):
        self.days = days

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("lookups", "first BIGINT, made INT")

    def _due(self, domain: str, first: int, made: int, now_ms: int) -> Iterator[Row]:
        def timer(k: int) -> int:
            return -(-(first + self.days[k] * _DAY) // 1000)

        while made < len(self.days) and (made == 0 or timer(made) <= now_ms):
            yield Row(domain=domain, lookup=made + 1, due=first + self.days[made] * _DAY)
            made += 1
        if made < len(self.days):
            self.state.update((first, made))
            self.handle.registerTimer(timer(made))
        else:
            self.state.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        first = min(r["arrived"] for r in rows)
        if key[0] is not None and not self.state.exists():  # rows without a domain only move the clock
            yield from self._due(key[0], first, 0, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        first, made = self.state.get()
        yield from self._due(key[0], first, made, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def start_arrivals(spark: SparkSession, feed_dir: str, known: DataFrame, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write each never-seen domain's arrival below ``<out_dir>/arrivals``, and with every batch of the feed how far
    its clock has come."""
    def note(firsts: DataFrame, batch_id: int, latest) -> None:
        clock = spark.createDataFrame([(None, latest)], ARRIVAL)
        (firsts.select("domain", F.col("first_received_at").alias("arrived_at")).unionByName(clock)
         .write.mode("overwrite").parquet(f"{out_dir}/arrivals/batch={batch_id}"))

    return start_first_seen(spark, feed_dir, known, f"{out_dir}/first_seen", checkpoint, max_files_per_trigger, note)


def answered_alive(due: DataFrame, responses: DataFrame) -> DataFrame:
    """``due`` ``(domain, lookup, due_at)`` with ``alive``: what the liveness answer says that was the latest at ``due_at``."""
    latest = F.max(F.when(F.col("fetched_at") <= F.col("due_at"), F.struct("fetched_at", "response_id", "body")))
    asked = due.join(responses.where(F.col("feature") == L.LIVENESS_FEATURE).select("domain", "fetched_at", "response_id", "body"), "domain", "left")
    found = asked.groupBy("domain", "lookup", "due_at").agg(latest.alias("answer"))
    return found.select("domain", "lookup", "due_at", F.coalesce(J.result_int(J.result_text("answer.body")) == 1, F.lit(False)).alias("alive"))


def start_rechecks(spark: SparkSession, store: StatusStore, responses: DataFrame | Callable[[DataFrame], DataFrame], out_dir: str, checkpoint: str,
                   days: tuple[int, ...] = DAYS) -> StreamingQuery:
    """Make the lookups that are due. ``responses`` are recorded answers, of which a lookup sees those fetched by then, or a
    function that gives ``due`` ``(domain, lookup, due_at)`` its ``alive``, such as a live lookup."""
    log = f"{out_dir.rstrip('/')}/lookups"
    alive_names = NameFilters(spark, f"{out_dir.rstrip('/')}/alive_names")
    notes = (spark.readStream.schema(ARRIVAL).parquet(f"{out_dir}/arrivals/batch=*")
             # Shifted by the disorder allowed, so that timers follow the clock itself and not a delayed one.
             .select("domain", F.expr("unix_micros(arrived_at)").alias("arrived"), (F.col("arrived_at") + F.expr(f"INTERVAL {DISORDER}")).alias("clock"))
             .withWatermark("clock", DISORDER))
    due = notes.groupBy("domain").transformWithState(LookupSchedule(days), "domain STRING, lookup INT, due BIGINT", "append", "eventTime")

    def make(batch: DataFrame, batch_id: int) -> None:
        asked = written(batch.select("domain", "lookup", F.timestamp_micros("due").alias("due_at")), "due-lookups")
        if asked.isEmpty():
            return
        earlier = [b for b in (int(n[6:]) for n in list_dir(spark, log) if n.startswith("batch=")) if b < batch_id]
        again = asked.where("lookup > 1")
        held = alive_names.may_hold(again, earlier) if earlier and not again.isEmpty() else []
        if held:
            asked = asked.join(lookup_log(spark, out_dir).where(F.col("alive") & F.col("batch").isin(held)), "domain", "left_anti")
        answered = responses(asked) if callable(responses) else answered_alive(asked, responses)
        first_alive = F.min(F.when(F.col("alive"), F.col("lookup"))).over(Window.partitionBy("domain"))
        made = written(answered.withColumn("until", first_alive).where("until IS NULL OR lookup <= until").drop("until"), "made-lookups")
        alive_names.add(made.where("alive"), batch_id)
        made.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")
        document = [F.col("due_at").alias("written_at")]
        store.write_batch(batch_id, made.where("lookup = 1").select("domain", F.lit("born").alias("status"), F.lit(0).alias("step"), *document)
                          .unionByName(made.where("alive").select("domain", F.lit("alive").alias("status"), F.lit(1).alias("step"), *document)))

    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)  # timers need it; the query keeps the settings it starts with
    try:
        return (due.writeStream.foreachBatch(make).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set(_STATE_STORE, before)


def lookup_log(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir.rstrip('/')}/lookups"
    return spark.read.schema(LOOKUP).option("basePath", path).parquet(path)


def recheck_rows(spark: SparkSession, out_dir: str, days: tuple[int, ...] = DAYS) -> DataFrame:
    """``(domain, status, lookups, next_lookup_at)`` for each new domain so far."""
    found = lookup_log(spark, out_dir).groupBy("domain").agg(F.max("lookup").alias("lookups"), F.max("alive").alias("alive"), F.min("due_at").alias("first"))
    wait = F.array(*[F.lit(d) for d in days])[F.col("lookups")]
    left = ~F.col("alive") & (F.col("lookups") < len(days))
    return found.select("domain", F.when(F.col("alive"), "alive").otherwise("born").alias("status"), "lookups",
                        F.when(left, F.timestamp_micros(F.expr("unix_micros(first)") + F.when(left, wait).cast("long") * _DAY)).alias("next_lookup_at"))
