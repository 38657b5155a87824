"""How the names and features of new domains differ from what was known before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsignals.catalog import CATALOG
from domainsignals.functions.text import ascii_lower
from domainsignals.operators.features.native import native_long
from domainsignals.session import written


def _characters(names: DataFrame) -> DataFrame:
    return names.select("*", F.regexp_extract_all("low", F.lit("(?s)."), 0).alias("chars"))


def _neighbours(names: DataFrame) -> DataFrame:
    """Each name's pairs ``(a, b)`` of neighbouring characters, every occurrence."""
    rest = F.greatest(F.size("chars") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("chars", F.lit(1), rest).alias("a"), F.slice("chars", F.lit(2), rest).alias("b"))
    return _characters(names).select("low", F.inline(pairs).alias("a", "b"))


def name_scores(new: DataFrame, known: DataFrame) -> DataFrame:
    """``(domain, score)``: how unlike the ``known`` names each new domain reads.

    The mean cost in bits of a character after its neighbour, under add-one smoothed pair counts of
    the known names; NULL for names of fewer than two characters. The counts have one row per pair of
    characters in use, whatever the number of names.
    """
    known = known.select(ascii_lower("domain").alias("low")).distinct()
    pairs = written(_neighbours(known).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")), "character-pairs")
    firsts = pairs.groupBy("a").agg(F.sum("n").alias("total"))
    size = _characters(known).select(F.explode("chars").alias("c")).distinct().count() + 1
    names = new.select("domain", ascii_lower("domain").alias("low"))
    seen, total = F.coalesce("n", F.lit(0)), F.coalesce("total", F.lit(0))
    scores = (_neighbours(names.select("low").distinct()).join(pairs, ["a", "b"], "left").join(firsts, "a", "left")
              .groupBy("low").agg(F.avg(-F.log2((seen + 1) / (total + size))).alias("score")))
    return names.join(scores, "low", "left").select("domain", "score")


def feature_drift(days: DataFrame, wide: DataFrame, names: Sequence[str] = CATALOG) -> DataFrame:
    """Per feature and day of first sighting: domains with a value, mean and exact quartiles.

    ``days`` holds ``(domain, day)``, ``wide`` the domains' native features. Equal values are counted
    before the quartiles are taken, so a group holds distinct values only.
    """
    values = (native_long(wide, names).join(days.where(F.col("day").isNotNull()), "domain")
              .groupBy("feature", "day", "value").agg(F.count(F.lit(1)).alias("n")))
    quartiles = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n"))
    return (values.groupBy("feature", "day")
            .agg(F.sum("n").alias("domains"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"), quartiles.alias("q"))
            .select("feature", "day", "domains", "mean", *[F.get("q", F.lit(i)).alias(c) for i, c in enumerate(("p25", "p50", "p75"))]))
