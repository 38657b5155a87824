"""The status store: resolving, compacting, inserting ``born`` and upserting ``alive``.

The only transition is ``born`` to ``alive``. A domain may carry several documents
(raced inserts); it is alive when any of them says so. Domains compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BORN = "born"
ALIVE = "alive"


def _status_of(any_alive):
    return F.when(any_alive, F.lit(ALIVE)).otherwise(F.lit(BORN))


def current_status(status: DataFrame) -> DataFrame:
    """One row ``(domain, status)`` per distinct domain of the store."""
    return (status.groupBy("domain")
            .agg(F.max(F.coalesce(F.col("status") == ALIVE, F.lit(False))).alias("a"))
            .select("domain", _status_of(F.col("a")).alias("status")))


def born_documents(new: DataFrame) -> DataFrame:
    """The ``born`` document to insert for each new domain, one per domain."""
    return new.select("domain", F.lit(BORN).alias("status"))


def rolled_back(status_log: DataFrame, first_batch: int) -> DataFrame:
    """``(domain, status_before, status_after)``: each domain's status by all writes of the log, and by those that stay
    when batch ``first_batch`` and all later ones are taken back; null if none stays.

    Writes without a batch stay. Only the largest status of either kind counts, so copies of a write do no harm.
    """
    stays = F.coalesce(F.col("batch") < first_batch, F.lit(True))
    alive = F.coalesce(F.col("status") == ALIVE, F.lit(False))
    return (status_log.groupBy("domain").agg(F.max(alive).alias("before"), F.max(F.when(stays, alive)).alias("after"))
            .select("domain", _status_of(F.col("before")).alias("status_before"),
                    F.when(F.col("after").isNotNull(), _status_of(F.col("after"))).alias("status_after")))
