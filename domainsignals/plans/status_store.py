"""A durable status store kept as an append-only Parquet log.

Layout: ``<root>/v=<version>/batch=<id>/`` holds the documents written by one batch
(``batch=-1`` is the seed, lower numbers are later looks at known domains). Documents are ``(domain, status, written_at, docs, step)``:
``born`` rows have step 0 and ``alive`` rows step 1, so born is always ordered before
alive. A domain's current status is ``alive`` if any of its documents says so.

Each batch writes only its own folder and overwrites it, and reads of batch ``N`` see
only batches before ``N``; replaying a batch therefore rewrites the same documents.
Compaction writes one document per domain as the seed of a new version; readers always
use the highest version. Old versions that the same ``StatusStore`` wrote go once the new one is complete;
``outdated`` names the others, which an operator can delete when nobody reads them any more.

Beside the documents lie Bloom filters of each batch's domains (``<root>/names``), so that a batch finds out
which of its domains are known without reading the documents of all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from domainsignals.operators import status as S
from domainsignals.plans.name_filters import NameFilters
from domainsignals.session import delete, list_dir, path_exists

DOCUMENT = StructType([
    StructField("domain", StringType(), True), StructField("status", StringType(), True),
    StructField("written_at", TimestampType(), True), StructField("docs", LongType(), True),
    StructField("step", IntegerType(), True), StructField("batch", LongType(), True),
])
SEED_BATCH = -1


class StatusStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own_versions: set[int] = set()

    # -- layout -----------------------------------------------------------------------
    def versions(self) -> list[int]:
        """Versions that can be read: the first, and those whose compacted seed was finished."""
        found = sorted(int(n[2:]) for n in list_dir(self.spark, self.root) if n.startswith("v="))
        return [v for v in found if v == 0 or path_exists(self.spark, f"{self._vdir(v)}/batch={SEED_BATCH}/_SUCCESS")]

    def version(self) -> int:
        v = self.versions()
        return v[-1] if v else 0

    def _vdir(self, version: int | None = None) -> str:
        return f"{self.root}/v={self.version() if version is None else version}"

    def outdated(self) -> list[str]:
        """Folders of versions that a later one replaces."""
        return [self._vdir(v) for v in self.versions()[:-1]]

    def batches(self) -> list[int]:
        """Batches whose documents were written to the end."""
        found = [n for n in list_dir(self.spark, self._vdir()) if n.startswith("batch=")]
        return sorted(int(n[6:]) for n in found if path_exists(self.spark, f"{self._vdir()}/{n}/_SUCCESS"))

    def seeded(self) -> bool:
        """Whether the seed was written to the end."""
        return SEED_BATCH in self.batches()

    def next_batch(self) -> int:
        """One more than the last finished batch."""
        return max([SEED_BATCH, *self.batches()]) + 1

    def _names(self, version: int | None = None) -> NameFilters:
        return NameFilters(self.spark, f"{self.root}/names/v={self.version() if version is None else version}")

    # -- writes -----------------------------------------------------------------------
    def _write(self, docs: DataFrame, batch: int, version: int | None = None) -> None:
        version = self.version() if version is None else version
        if not path_exists(self.spark, self._vdir(version)):
            self._own_versions.add(version)
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in DOCUMENT.fields if f.name != "batch"]
        self._names(version).add(docs, batch)
        docs.select(*cols).write.mode("overwrite").parquet(f"{self._vdir(version)}/batch={batch}")

    def seed(self, documents: DataFrame) -> "StatusStore":
        """Start the store from existing documents ``(domain, status[, written_at])``."""
        written = documents["written_at"] if "written_at" in documents.columns else F.lit(None)
        self._write(documents.select("domain", "status", written.alias("written_at"), F.lit(1).alias("docs"),
                                     F.lit(-1).alias("step")), SEED_BATCH, version=max(self.version(), 0))
        return self

    def write_batch(self, batch: int, docs: DataFrame) -> None:
        """Overwrite the documents of ``batch`` with ``docs`` ``(domain, status, written_at, step)``."""
        self._write(docs.withColumn("docs", F.lit(1)), batch)

    def mark_alive(self, domains: DataFrame) -> None:
        """Add an ``alive`` document for each of ``domains`` ``(domain, written_at)``, all known already.

        They get a number below the seed's, where the batches of the feed never write."""
        lowest = min([SEED_BATCH, *self.batches()])
        self._write(domains.select("domain", F.lit(S.ALIVE).alias("status"), "written_at", F.lit(1).alias("docs"),
                                   F.lit(1).alias("step")), lowest - 1)

    # -- reads ------------------------------------------------------------------------
    def documents(self, before: int | None = None) -> DataFrame:
        path = self._vdir()
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], DOCUMENT)
        df = self.spark.read.schema(DOCUMENT).option("basePath", path).parquet(path)
        return df if before is None else df.where(F.col("batch") < before)

    def known(self, before: int | None = None) -> DataFrame:
        return self.documents(before).select("domain")

    def known_among(self, domains: DataFrame, before: int | None = None) -> DataFrame:
        """Those of ``domains`` ``(domain)`` that the store knows. Only batches whose filter may hold one are
        read. ``domains`` is read several times; pass a written table."""
        batches = [b for b in self.batches() if before is None or b < before]
        held = self._names().may_hold(domains, batches)
        return self.documents().where(F.col("batch").isin(held)).select("domain").join(domains, "domain", "left_semi")

    def current(self, before: int | None = None) -> DataFrame:
        return S.current_status(self.documents(before))

    def compact(self, before: int | None = None) -> DataFrame:
        """Rewrite the store as one document per domain in a new version; returns it.

        Merged status is alive if any document said so; ``written_at`` is the latest and
        ``docs`` the number of documents merged. No domain is lost or added. With
        ``before``, only batches below it are merged; call it before batch ``before``
        writes, so that a replay of that batch rewrites its own documents.
        """
        docs = self.documents(before)
        merged = (docs.groupBy("domain")
                  .agg(F.max(F.coalesce(F.col("status") == S.ALIVE, F.lit(False))).alias("a"),
                       F.max("written_at").alias("written_at"), F.sum("docs").alias("docs"))
                  .select("domain", F.when(F.col("a"), S.ALIVE).otherwise(S.BORN).alias("status"),
                          "written_at", "docs", F.lit(-1).alias("step")))
        last = max([SEED_BATCH, *[b for b in self.batches() if before is None or b < before]])
        old, nxt = self.version(), self.version() + 1
        if last > SEED_BATCH:  # an empty batch keeps the count of batches
            self._write(merged.limit(0), last, version=nxt)
        self._write(merged, SEED_BATCH, version=nxt)
        if old in self._own_versions:
            delete(self.spark, self._vdir(old))
            delete(self.spark, self._names(old).root)
            self._own_versions.discard(old)
        return self.documents().select("domain", "status", "written_at", "docs")
