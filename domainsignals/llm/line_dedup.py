"""Removes lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared without regard to case and outer white space. Equal lines become one by
their hash. Of each distinct line, the hashes of 8-character shingles make a min-wise
signature: the circle of hash values is cut into 16 zones, and a coordinate is the first
shingle at or after a zone's start. Laid out as a square, the coordinates are read by rows,
columns and two kinds of diagonals, which gives 16 buckets of 4. Lines that share a bucket are checked
with the exact Jaccard similarity of all their shingles, links are joined into components, and
a component keeps its first line (smallest document, then position).

Signatures and the exact check use every shingle, so any alphabet is served alike. A line under
``MIN_CHARS`` has too few shingles to be nearly another and counts as repeated only when equal.
Blank lines separate paragraphs and hold nothing that could repeat, so they stay. Only built-in
expressions run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsignals.llm.linking import link
from domainsignals.llm.text import let
from domainsignals.session import Scratch, written

MIN_CHARS = 25
SIDE = 4
SLOPES = (0, 0, 0, 0), (0, 1, 2, 3), (0, 2, 3, 1)  # columns and two kinds of diagonals; two buckets share one coordinate at most


def signatures(lines: DataFrame) -> DataFrame:
    """``(line, copies, c0 ... c15)`` of each distinct line: how often it occurs, and its min-wise coordinates, which
    are null for a short one."""
    starts = F.when(F.length("text") >= MIN_CHARS, shingle_starts(F.col("text"))).otherwise(F.array(F.lit(0)))
    places = lines.select("line", F.encode("text", "UTF-32").alias("bytes"), starts.alias("starts")).select("line", "bytes", F.explode("starts").alias("start"))
    hashes = places.select("line", "start", F.when(F.col("start") > 0, shingle(F.col("bytes"), F.col("start"))).alias("hash"))
    zone = F.shiftright("hash", 28) + 8  # 0 to 15
    zones = hashes.groupBy("line").agg(F.count(F.when(F.col("start") <= 1, 1)).alias("copies"),
                                       *[F.min(F.when(zone == k, F.col("hash"))).alias(f"z{k}") for k in range(SIDE ** 2)])
    return zones.select("line", "copies", *[F.coalesce(*[f"z{(k + d) % SIDE ** 2}" for d in range(SIDE ** 2)]).alias(f"c{k}") for k in range(SIDE ** 2)])


def buckets() -> list[Column]:
    """The 16 bucket keys of a line's coordinates."""
    square = [[(r, c) for c in range(SIDE)] for r in range(SIDE)]
    square += [[(r, steps[r] ^ d) for r in range(SIDE)] for steps in SLOPES for d in range(SIDE)]
    return [F.xxhash64(F.lit(k), *[f"c{r * SIDE + c}" for r, c in cells]) for k, cells in enumerate(square)]


def lines_of(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc, position, text, line)``: every line that is not blank, and the hash of what is compared."""
    lines = documents.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n", -1)).alias("position", "text"))
    lines = lines.select("doc", "position", F.lower(F.trim("text")).alias("text"))
    return lines.where(F.col("text").rlike(r"\S")).withColumn("line", F.xxhash64("text"))


def line_texts(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, items)``: the texts of the given lines, a fraction of the size of their shingles."""
    return written(lines.select(F.col("line").alias("id"), F.col("text").alias("items")).join(ids, "id", "left_semi").dropDuplicates(["id"]), "texts")


def shingle_starts(text: Column) -> Column:
    """Where each run of 8 characters starts in a text of 4 bytes a character."""
    return F.sequence(F.lit(1), F.greatest(4 * F.length(text) - 31, F.lit(1)), F.lit(4))


def shingle(text: Column, start: Column) -> Column:
    """The hash of the 8 characters there."""
    return F.hash(F.substring(text, start, F.lit(32)))


def line_shingles(text: Column) -> Column:
    """All distinct shingles of a line."""
    return let(F.encode(text, "UTF-32"), lambda b: F.array_distinct(F.transform(shingle_starts(text), lambda start: shingle(b, start))))


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``(id, position, first_<id>, first_position)`` of each line to remove, with the line that
    stays in its place. A null text has no lines."""
    lines = lines_of(documents, id_col, text_col)
    scratch = Scratch(documents.sparkSession, "lines")
    distinct = scratch.keep(signatures(lines))
    members = distinct.where("c0 is not null").select(F.col("line").alias("id"), F.explode(F.array(*buckets())).alias("bucket"))
    component = link(members, partial(line_texts, lines), threshold, line_shingles).toDF("line", "component")
    again = distinct.where("copies > 1").select("line").join(component, "line", "left_anti").select("line", F.col("line").alias("component"))
    component = written(component.union(again), "components")
    scratch.drop(distinct)
    found = written(lines.select("doc", "position", "line").join(component, "line").select("doc", "position", "component"), "repeats")
    first = found.groupBy("component").agg(F.min(F.struct("doc", "position")).alias("first"))
    return (found.join(written(first, "first"), "component").where(F.struct("doc", "position") != F.col("first"))
            .select(F.col("doc").alias(id_col), "position", F.col("first.doc").alias(f"first_{id_col}"),
                    F.col("first.position").alias("first_position")))


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The documents without their repeated lines. A document of which nothing but white space
    is left goes, since other documents hold all of it; one that lost no line stays as it is."""
    taken = {c.lower() for c in documents.columns}
    free = next(name for k in range(len(taken) + 1) if (name := f"gone{k}") not in taken)
    gone = repeated_lines(documents, id_col, text_col, **settings).groupBy(id_col).agg(F.collect_set("position").alias(free))
    joined = documents.join(gone, id_col, "left")
    kept = F.filter(F.split(text_col, "\n", -1), lambda x, i: ~F.array_contains(free, i))
    text = F.when(F.col(free).isNull(), F.col(text_col)).otherwise(F.concat_ws("\n", kept))
    changed = joined.withColumn(text_col, text).where(F.col(free).isNull() | F.col(text_col).rlike(r"\S"))
    return changed.select(*[F.col(f"`{c}`") for c in documents.columns])
