"""Bloom filters over the names that each batch of a log added.

To tell which of a batch's names are new, a job would have to read everything it ever saw. With a
filter per batch folder it reads the filters instead, about four bytes a name, and then only those folders
that may hold one of the names. A filter never misses a name it was built from, and takes one in about a
hundred thousand for another, which the exact check that follows sorts out.

A filter is a table of 256-bit blocks. A name's first hash picks its block, its second hash sets two bits in each
of the block's four words, so that a lookup is an equality join on the block. Filters lie in
``<root>/power=<p>/batch=<id>``, where 2^p is their number of blocks. A batch without a finished filter is always read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsignals.session import list_dir, path_exists

NAMES_PER_BLOCK = 8
WORDS = range(4)
SCHEMA = "block BIGINT, w0 BIGINT, w1 BIGINT, w2 BIGINT, w3 BIGINT, power INT, batch BIGINT"


def _block(power: Column) -> Column:
    return F.xxhash64("domain").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), power) - 1)


def _bits(word: int) -> Column:
    hashed = F.xxhash64("domain", F.lit(1))
    one = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(hashed, 12 * word + k).bitwiseAND(F.lit(63)).cast("int")) for k in (0, 6)]
    return one[0].bitwiseOR(one[1])


class NameFilters:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, names: DataFrame, batch: int) -> None:
        """Write the filter of a batch that adds ``names`` ``(domain)``. Do so before the names
        themselves are written: a filter too many costs a look, a missing one all its names."""
        names = names.select("domain").where(F.col("domain").isNotNull())
        power = max(0, math.ceil(math.log2(max(names.count(), 1) / NAMES_PER_BLOCK)))
        (names.groupBy(_block(F.lit(power)).alias("block")).agg(*[F.bit_or(_bits(w)).alias(f"w{w}") for w in WORDS])
         .write.mode("overwrite").parquet(f"{self.root}/power={power}/batch={batch}"))

    def _finished(self) -> list[tuple[int, int]]:
        found = [(int(p[6:]), int(b[6:])) for p in list_dir(self.spark, self.root) if p.startswith("power=")
                 for b in list_dir(self.spark, f"{self.root}/{p}") if b.startswith("batch=")]
        return [(p, b) for p, b in found if path_exists(self.spark, f"{self.root}/power={p}/batch={b}/_SUCCESS")]

    def may_hold(self, names: DataFrame, batches: list[int]) -> list[int]:
        """Those of ``batches`` that can hold any of ``names`` ``(domain)``."""
        finished = [(p, b) for p, b in self._finished() if b in set(batches)]
        unknown = set(batches) - {b for _, b in finished}
        if not finished:
            return sorted(unknown)
        filters = (self.spark.read.schema(SCHEMA).option("basePath", self.root)
                   .parquet(*[f"{self.root}/power={p}/batch={b}" for p, b in finished]))
        powers = F.array(*[F.lit(p) for p in sorted({p for p, _ in finished})])
        probes = (names.select("domain", F.explode(powers).alias("power"))
                  .select("power", _block(F.col("power")).alias("block"), *[_bits(w).alias(f"m{w}") for w in WORDS]))
        held = [F.col(f"w{w}").bitwiseAND(F.col(f"m{w}")) == F.col(f"m{w}") for w in WORDS]
        hits = filters.join(probes, ["power", "block"]).where(held[0] & held[1] & held[2] & held[3])
        return sorted(unknown | {r["batch"] for r in hits.select("batch").distinct().collect()})
