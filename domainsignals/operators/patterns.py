"""Searches for long lists of patterns: which texts contain one, which labels are close to one.

Lists of up to ``SHORT`` entries are best compared one by one inside an expression. Beyond that these
functions turn the search into equality joins, so that neither the driver nor any task holds the list, and
a text meets only the patterns that it shares something with. Results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 200
PIECE = 4
BLOCK = 1000


def short_list(rows: DataFrame) -> list | None:
    """The rows, or None if there are more than ``SHORT``."""
    found = rows.limit(SHORT + 1).collect()
    return found if len(found) <= SHORT else None


def _pieces(text: Column, size: int) -> Column:
    """Distinct substrings of ``size`` characters."""
    starts = F.when(F.char_length(text) >= size, F.sequence(F.lit(1), F.char_length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda k: F.substring(text, k, F.lit(size))))


def contained(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(id, pattern)`` for each text ``(id, text)`` that contains a ``pattern``.

    A pattern is listed under the one of its four-character pieces that the fewest patterns share, and met only by texts that
    have this piece. Patterns under four characters are their own piece. An empty pattern is in every text.
    """
    patterns = patterns.select("pattern").where(F.col("pattern").isNotNull()).distinct()
    pieces = patterns.where(F.col("pattern") != "").select("pattern", F.explode(F.when(
        F.char_length("pattern") < PIECE, F.array("pattern")).otherwise(_pieces(F.col("pattern"), PIECE))).alias("piece"))
    shared = pieces.groupBy("piece").agg(F.count("*").alias("sharing"))
    index = pieces.join(shared, "piece").groupBy("pattern").agg(F.min(F.struct("sharing", "piece")).alias("best")).select("pattern", "best.piece")
    sizes = [r[0] for r in index.select(F.char_length("piece")).distinct().collect()]  # four numbers at most
    texts = texts.select("id", "text").where(F.col("text").isNotNull())
    probes = texts.select("id", F.explode(F.flatten(F.array(*[_pieces(F.col("text"), n) for n in sorted(sizes)] or [F.array().cast("array<string>")]))).alias("piece"))
    met = probes.join(index, "piece").select("id", "pattern")  # a pattern has one piece, so no pair comes twice
    everywhere = patterns.where(F.col("pattern") == "").limit(1).select("pattern", F.lit(0).alias("all"))
    return (met.join(texts, "id").where(F.col("text").contains(F.col("pattern"))).select("id", "pattern")
            .unionByName(texts.withColumn("all", F.lit(0)).join(everywhere, "all").select("id", "pattern")))


def _shortened(text: Column) -> Column:
    """Hashes of the text and of what is left of it after one or two deletions."""
    def without_one(s: Column) -> Column:
        return F.transform(F.when(F.char_length(s) > 0, F.sequence(F.lit(1), F.char_length(s))).otherwise(F.array().cast("array<int>")),
                           lambda k: F.concat(F.substring(s, F.lit(1), k - 1), F.substring(s, k + 1, F.char_length(s))))
    once = F.array_distinct(without_one(text))
    return F.transform(F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, without_one)))), lambda s: F.xxhash64(s))


def within_two_edits(labels: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(label, pattern, distance)`` for each distinct ``label`` at most two edits away from a ``pattern``.

    Two such texts become equal by deleting at most two characters from each, so the shortened forms are joined
    and the pairs found are measured. Labels too long for any pattern are left out first.
    """
    patterns = patterns.select("pattern").where(F.col("pattern").isNotNull()).distinct()
    longest = patterns.agg(F.max(F.char_length("pattern"))).first()[0] or 0
    labels = labels.select("label").where(F.char_length("label") <= longest + 2).distinct()
    pairs = (labels.select("label", F.explode(_shortened(F.col("label"))).alias("form"))
             .join(patterns.select("pattern", F.explode(_shortened(F.col("pattern"))).alias("form")), "form").select("label", "pattern").distinct())
    return pairs.withColumn("distance", F.levenshtein("label", "pattern")).where("distance <= 2")


def smallest_distance(labels: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(label, distance)``: edits between each distinct ``label`` and the nearest ``pattern``.

    Labels within two edits are found by ``within_two_edits``. The others are far from every pattern and have to be
    measured against all, which is done in blocks of about a thousand, each of them a row.
    """
    labels = labels.select("label").where(F.col("label").isNotNull()).distinct()
    patterns = patterns.select("pattern").where(F.col("pattern").isNotNull()).distinct()
    near = within_two_edits(labels, patterns).groupBy("label").agg(F.min("distance").alias("distance"))
    blocks = -(-patterns.count() // BLOCK)
    if not blocks:
        return near
    lists = patterns.groupBy(F.pmod(F.xxhash64("pattern"), F.lit(blocks)).alias("block")).agg(F.collect_list("pattern").alias("list"))
    far = labels.join(near, "label", "left_anti").select("label", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    measured = far.join(lists, "block").select("label", F.array_min(F.transform("list", lambda p: F.levenshtein(F.col("label"), p))).alias("distance"))
    return near.unionByName(measured.groupBy("label").agg(F.min("distance").alias("distance")))
