"""Reports over the raw feed: daily volume, sightings, top domains, sources, hygiene.

Feed rows that repeat a ``line_id`` are redeliveries of the same line; counts of lines
are counts of distinct ``line_id``. Days and hours are UTC, computed from epoch
microseconds so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domainsignals.operators.novelty import new_first_occurrences

_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_US).cast("int"))


def unique_lines(feed: DataFrame) -> DataFrame:
    """One row per ``line_id`` (redelivered copies removed)."""
    return feed.dropDuplicates(["line_id"])


def daily_summary(feed: DataFrame, status: DataFrame) -> DataFrame:
    """Per UTC day of ``received_at``: ``lines, domains, new_first, late``."""
    rows = unique_lines(feed).select(
        utc_day(F.col("received_at")).alias("day"), "line_id", "line",
        (F.unix_micros("received_at") - F.unix_micros("seen_at") > _HOUR_US).alias("is_late"))
    per_day = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line").alias("domains"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"))
    firsts = (new_first_occurrences(feed, status)
              .groupBy(utc_day(F.col("first_received_at")).alias("day"))
              .agg(F.count(F.lit(1)).alias("new_first")))
    return (per_day.join(firsts, "day", "left")
            .select("day", "lines", "domains", F.coalesce("new_first", F.lit(0)).cast("bigint").alias("new_first"),
                    "late"))


def first_last_seen(feed: DataFrame) -> DataFrame:
    """Per distinct line: first and last ``seen_at`` / ``received_at``, lines and feeds."""
    return (feed.where(F.col("line").isNotNull()).groupBy(F.col("line").alias("domain")).agg(
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        F.count_distinct("line_id").alias("lines"), F.count_distinct("feed").alias("feeds")))


def line_counts(feed: DataFrame) -> DataFrame:
    """``(domain, lines)``: distinct ``line_id`` per exact line.

    Copies share their ``line_id``, so ``(line, line_id)`` pairs are deduplicated first;
    both groupings aggregate partially, which keeps a very frequent line from landing in
    one task whole.
    """
    pairs = feed.where(F.col("line").isNotNull()).select("line", "line_id").distinct()
    return pairs.groupBy(F.col("line").alias("domain")).agg(F.count(F.lit(1)).alias("lines"))


def top_domains(feed: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lines with their share of all distinct ``line_id``.

    Ties break on the domain in binary (UTF-8 byte) order, Spark's string order. Sorting
    and limiting keeps only ``k`` rows per task before the final merge; the total is a
    scalar subquery.
    """
    total = unique_lines(feed).select(F.count(F.lit(1))).scalar()
    order = [F.col("lines").desc(), F.col("domain").asc()]
    top = line_counts(feed).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "domain", "lines", (F.col("lines") / total).alias("share"))


def first_reporters(feed: DataFrame, status: DataFrame) -> DataFrame:
    """Per source feed: new domains it reported first, new domains it reported, and its lines
    carrying new domains.

    Lines are counted per ``(feed, line)`` before meeting the new domains, so a domain that
    fills a large share of the feed reaches the join as one row per source.
    """
    firsts = new_first_occurrences(feed, status)
    per_source = (unique_lines(feed).where(F.col("line").isNotNull())
                  .groupBy("feed", F.col("line").alias("domain")).agg(F.count(F.lit(1)).alias("n")))
    rows = per_source.join(firsts.select("domain"), "domain", "left_semi")
    reported = rows.groupBy("feed").agg(F.count(F.lit(1)).alias("reported"), F.sum("n").alias("lines"))
    first = firsts.groupBy(F.col("first_feed").alias("feed")).agg(F.count(F.lit(1)).alias("first_reports"))
    return (first.join(reported, reported["feed"].eqNullSafe(first["feed"]))
            .select(first["feed"], "first_reports", "reported", F.col("lines").cast("bigint").alias("lines")))


def _pairs(arr: Column) -> Column:
    """All ``struct(a, b)`` with ``a`` before ``b`` in a sorted array."""
    n = F.size(arr)
    return F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.transform(
        F.slice(arr, i + 1, F.greatest(n - i, F.lit(1))),
        lambda b: F.struct(F.element_at(arr, i).alias("a"), b.alias("b")))))


def feed_overlap(feed: DataFrame) -> DataFrame:
    """For each pair of source feeds: shared domains, domains of one only, and Jaccard.

    Domains are first grouped by the set of feeds that carried them; there are at most
    2^F such sets for F feeds, however many domains there are. Pair counts are summed
    from those few set counts, never by pairing domains.
    """
    sets = (feed.where(F.col("feed").isNotNull() & F.col("line").isNotNull())
            .select("feed", "line").distinct())
    combos = (sets.groupBy("line").agg(F.array_sort(F.collect_set("feed")).alias("fs"))
              .groupBy("fs").agg(F.count(F.lit(1)).alias("n")))
    combos = combos.where(F.size("fs") > 0)
    shared = (combos.select(F.explode(_pairs(F.col("fs"))).alias("p"), "n")
              .where(F.col("p.a").isNotNull() & F.col("p.b").isNotNull() & (F.col("p.a") != F.col("p.b")))
              .groupBy(F.col("p.a").alias("feed_a"), F.col("p.b").alias("feed_b")).agg(F.sum("n").alias("shared")))
    sizes = combos.select(F.explode("fs").alias("feed"), "n").groupBy("feed").agg(F.sum("n").alias("size"))
    names = sizes.agg(F.array_sort(F.collect_list("feed")).alias("fs"))
    all_pairs = (names.select(F.explode(_pairs(F.col("fs"))).alias("p"))
                 .where(F.col("p.a") != F.col("p.b"))
                 .select(F.col("p.a").alias("feed_a"), F.col("p.b").alias("feed_b")))
    sa = sizes.select(F.col("feed").alias("feed_a"), F.col("size").alias("na"))
    sb = sizes.select(F.col("feed").alias("feed_b"), F.col("size").alias("nb"))
    out = (all_pairs.join(shared, ["feed_a", "feed_b"], "left").join(sa, "feed_a").join(sb, "feed_b")
           .select("feed_a", "feed_b", F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"), "na", "nb"))
    union = F.col("na") + F.col("nb") - F.col("shared")
    return out.select("feed_a", "feed_b", "shared", (F.col("na") - F.col("shared")).cast("bigint").alias("only_a"),
                      (F.col("nb") - F.col("shared")).cast("bigint").alias("only_b"),
                      F.when(union > 0, F.col("shared") / union).alias("jaccard"))


_WS = "[ \\t\\r\\n]"


def line_fault(line: Column) -> Column:
    """The first rule of host-name syntax that a line breaks; NULL for a valid or null line."""
    labs = F.split(line, r"\.", -1)
    bad_label = ((F.size(labs) < 2)
                 | F.exists(labs, lambda x: (x == "") | (F.length(x) > 63) | x.startswith("-") | x.endswith("-")))
    return (F.when(line == "", "empty")
            .when(line.rlike(rf"^{_WS}|{_WS}\z"), "whitespace")
            .when(F.length(line) > 253, "too_long")
            .when(line.rlike(r"[^\p{L}\p{Nd}.\-]"), "bad_char")
            .when(bad_label, "bad_label"))


def line_validation(feed: DataFrame) -> DataFrame:
    """``(line_id, line, reason)``, one per ``line_id``; ``reason`` is NULL for a valid line."""
    return (unique_lines(feed).where(F.col("line").isNotNull())
            .select("line_id", "line", line_fault(F.col("line")).alias("reason")))


def canonical_name(line: Column) -> Column:
    """Trim space, tab, CR and LF at both ends, drop one trailing dot, lower-case."""
    trimmed = F.regexp_replace(line, rf"^{_WS}+|{_WS}+\z", "")
    # These two would depend on their neighbours, or become two characters.
    return F.lower(F.translate(F.regexp_replace(trimmed, r"\.\z", ""), "Σİ", "σi"))


def case_variant_groups(feed: DataFrame) -> DataFrame:
    """Canonical names that at least two distinct lines share, with the variants and lines."""
    counts = line_counts(feed)
    keyed = counts.select("domain", "lines", canonical_name(F.col("domain")).alias("canonical"))
    groups = keyed.where(F.col("canonical") != "").groupBy("canonical").agg(
        F.collect_list("domain").alias("variants"), F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("n"))
    return groups.where(F.col("n") >= 2).select("canonical", F.array_sort("variants").alias("variants"), "lines")


def source_quality(feed: DataFrame) -> DataFrame:
    """Per source feed (NULL included): distinct lines, redelivered copies, late lines,
    lines without an event time, and lines failing host-name syntax.

    ``copies`` counts rows beyond the first of each ``line_id``; the other counts are over
    distinct ``line_id``. Everything is one pass of map-side partial aggregates.
    """
    rows = feed.groupBy("feed").agg(F.count(F.lit(1)).alias("rows"))
    unique = unique_lines(feed)
    per_line = unique.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.unix_micros("received_at") - F.unix_micros("seen_at") > _HOUR_US, 1)).alias("late"),
        F.count(F.when(F.col("seen_at").isNull(), 1)).alias("no_seen_at"),
        F.count(line_fault(F.col("line"))).alias("invalid"))
    return (per_line.join(rows, per_line["feed"].eqNullSafe(rows["feed"]))
            .select(per_line["feed"], "lines", (F.col("rows") - F.col("lines")).alias("copies"), "late",
                    "no_seen_at", "invalid"))
