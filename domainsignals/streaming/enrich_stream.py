"""The enrichment job as a stream.

The feed folder is read incrementally with an explicit schema; each micro-batch runs the
same per-batch step as the batch job (``plans.enrich.process_batch``) inside
``foreachBatch``. Spark's checkpoint records which files each batch read, and a batch that
failed is replayed with the same id after a restart. Because the step reads the status
store only below its own batch id and overwrites only its own folders, a replay rewrites
the same documents and rows: no domain is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from domainsignals.catalog import CATALOG
from domainsignals.plans.enrich import process_batch
from domainsignals.plans.status_store import StatusStore
from domainsignals.session import path_exists
from domainsignals.sources.feed import read_feed_stream


def start_enrichment_stream(spark: SparkSession, feed_dir: str, store: StatusStore, responses: Callable[[], DataFrame | Callable[[DataFrame], DataFrame]],
                            out_dir: str, checkpoint: str, names: Sequence[str] = CATALOG,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            console_rows: int = 0,
                            on_commit: Callable[[str, int], None] | None = None,
                            compact_every: int | None = None) -> StreamingQuery:
    """Start the stream; ``responses`` is called per micro-batch and gives the current response
    table, or a function that looks up the new domains it is given. ``on_commit(stage, batch_id)`` is called after each write (for
    monitoring); an exception from it fails the batch, which is replayed on restart.
    ``compact_every`` compacts the status store every that many batches.

    A new checkpoint numbers its batches from 0, so it is refused for a store that other runs have
    written to: it would replace their documents."""
    if not path_exists(spark, checkpoint) and store.next_batch() > 0:
        raise ValueError(f"{store.root} holds batches of other runs; start the stream from their checkpoint or use a new store")
    feed = read_feed_stream(spark, feed_dir, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, store, responses(), out_dir, names, console_rows, on_commit,
                      compact_every)

    writer = feed.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_until_done(start: Callable[[], StreamingQuery], max_restarts: int = 10) -> int:
    """Run a stream to completion, restarting it from its checkpoint after a failure.

    ``start`` must start the query on the same checkpoint each time. Returns the number of
    restarts that were needed.
    """
    restarts, cause = 0, None
    while True:
        query = start()
        try:
            query.awaitTermination()
            if query.exception() is None:
                return restarts
        except Exception as failure:
            cause = failure
        finally:
            if query.isActive:
                query.stop()
        restarts += 1
        if restarts > max_restarts:
            raise RuntimeError(f"stream failed {restarts} times") from cause
