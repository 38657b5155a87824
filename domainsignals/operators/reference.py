"""Reference lists: suffixes, provider zones, relays, signatures, brands and prices.

Lists that names or addresses are looked up in stay tables of any length, which Spark joins
by their size. Web-shell signatures and brands, which every text is searched for, are read into
expressions while they are few, and stay tables too beyond that (``operators.patterns``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsignals.functions.text import ascii_lower
from domainsignals.operators.patterns import short_list


@dataclass
class ReferenceLists:
    """The watch lists, brands and prices, lower-cased (ASCII) and without repeats."""

    watch_lists: DataFrame
    brand_list: DataFrame | None = None
    tld_prices: DataFrame | None = None

    @classmethod
    def of(cls, lists) -> "ReferenceLists":
        return lists if isinstance(lists, ReferenceLists) else cls(lists)

    def table(self, kind: str, column: str = "entry") -> DataFrame:
        """One kind's distinct entries."""
        return (self.watch_lists.where((F.col("kind") == kind) & F.col("entry").isNotNull())
                .select(ascii_lower(F.col("entry")).alias(column)).distinct())

    def entries(self, kind: str) -> list[str] | None:
        """One kind's entries, or None if they are too many for an expression."""
        found = short_list(self.table(kind))
        return None if found is None else sorted(r[0] for r in found)

    def suffix_table(self) -> DataFrame:
        """``(entry, is_suffix, is_ddns)`` over the suffix and dynamic-DNS zone lists."""
        return (self.watch_lists.where(F.col("kind").isin("suffix", "ddns") & F.col("entry").isNotNull())
                .groupBy(ascii_lower(F.col("entry")).alias("entry"))
                .agg(F.max(F.col("kind") == "suffix").alias("is_suffix"), F.max(F.col("kind") == "ddns").alias("is_ddns")))

    def price_table(self) -> DataFrame:
        """The highest known price of each top-level domain."""
        return self.tld_prices.groupBy(ascii_lower(F.col("tld")).alias("tld")).agg(F.max("price").alias("tldprice"))

    def brand_table(self) -> DataFrame:
        """``(brand, officials)``: each brand with its official registered domains."""
        return (self.brand_list.where(F.col("brand").isNotNull()).groupBy(ascii_lower(F.col("brand")).alias("brand"))
                .agg(F.sort_array(F.collect_set(ascii_lower(F.col("official_domain")))).alias("officials")))

    @cached_property
    def brands(self) -> list[tuple[str, list[str]]] | None:
        """The brand table's rows, or None if they are too many for an expression."""
        found = short_list(self.brand_table())
        return None if found is None else sorted((r["brand"], list(r["officials"])) for r in found)

    def brand_names(self) -> DataFrame:
        return self.brand_list.where(F.col("brand").isNotNull()).select(ascii_lower(F.col("brand")).alias("brand")).distinct()
