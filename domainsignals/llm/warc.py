"""Writes pages as WARC archives and reads archives back.

``write_archive`` stores each payload once: of equal payloads the page with the smallest id is a
``response`` record, the others are ``revisit`` records that refer to it. Records go through
Spark's text writer, whose line separator is the blank line that ends a record, so files
appear only when a task commits.

``read_archive`` accepts a record only if the file's start leads to it. Tasks cut the files at
every place that looks like the start of a record and note where the record that begins
there would end. From the record at offset 0, pointer jumping doubles the length of the
known chain each round; what no chain reaches is text inside a payload and is put back
there. A file may hold any bytes in its payloads, a copy of an archive included.

A null payload is empty. A null or odd URL is written without line breaks.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domainsignals.session import written

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
GAP = len(END + MAGIC)
ID_PREFIX = "urn:page:"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, five hexadecimal digits becoming four characters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  revisit_bytes: int = 0, date: datetime | None = None) -> None:
    """Writes one record per page; payloads under ``revisit_bytes`` are always stored."""
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    page = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(url_col, F.lit("")), r"\s", "%20").alias("url"),
                        payload.alias("payload"), base32_sha1(payload).alias("digest"))
    # Only payloads that occur again are looked up, so that pages need no shuffle while those are few.
    first = (page.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times"))
    page = page.join(written(first, "payloads"), "digest", "left")
    revisit = F.coalesce((F.col("id") != F.col("first")) & (F.octet_length("payload") >= revisit_bytes), F.lit(False))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record_id = lambda c: F.concat(F.lit(f"<{ID_PREFIX}"), c, F.lit(">"))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("id"))), F.lit(f"WARC-Date: {stamp}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                                 record_id(F.col("first")))),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length("block")))
    page.withColumn("block", block).select(F.concat(head, F.lit(END), "block").alias("value")) \
        .write.option("lineSep", END).text(folder)


def _header(head: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The files cut at every possible start of a record; ``place`` orders a file's chunks."""
    raw = spark.read.option("lineSep", END + MAGIC).text(folder)
    opening = F.col("value").startswith(MAGIC)  # only the first chunk of a file keeps its own magic
    return raw.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"),
                      F.col("_metadata.file_block_start").alias("part"),
                      F.when(opening, F.expr(f"substring(value, {len(MAGIC) + 1})")).otherwise(F.col("value")).alias("value"))


def _offset() -> Column:
    """Where each chunk begins in its file. ``place`` depends on how a read splits the files, so it orders the chunks of that
    read only; the offset is the same in all."""
    before = Window.partitionBy("file").orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(F.col("size") + GAP).over(before), F.lit(0))


def reachable(records: DataFrame) -> DataFrame:
    """Rows ``(file, offset, next)`` that the chain from offset 0 of their file passes."""
    state = written(records.select("file", "offset", "next", (F.col("offset") == 0).alias("reached")), "chain")
    known = -1
    while (now := state.where("reached").count()) != known:
        known = now
        onward = state.select("file", F.col("offset").alias("next"), F.col("next").alias("after"))
        hit = state.where("reached").select("file", F.col("next").alias("offset"), F.lit(True).alias("hit"))
        state = written(state.join(onward, ["file", "next"], "left").join(hit, ["file", "offset"], "left")
                        .select("file", "offset", F.coalesce("after", F.lit(-1)).alias("next"),
                                (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached")), "chain")
    return state.where("reached").select("file", "offset")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: id, type, URL, payload bytes and digest, and what a revisit refers to.

    Digest and length of a stored payload are computed from its bytes; a revisit has those of the
    payload that it stands for.
    """
    chunks = _chunks(spark, folder)
    head = F.substring_index("value", END, 1)
    length = _header(head, "Content-Length").try_cast("bigint")
    stored = F.octet_length("value") - F.octet_length(head) - len(END)
    fields = chunks.select(
        "file", "part", "place", F.octet_length("value").cast("bigint").alias("size"), length.alias("length"), stored.alias("stored"),
        F.octet_length(head).alias("head"), _header(head, "WARC-Type").alias("record_type"),
        _header(head, "WARC-Record-ID").alias("record_id"), _header(head, "WARC-Target-URI").alias("url"),
        _header(head, "WARC-Refers-To").alias("refers_to"), _header(head, "WARC-Payload-Digest").alias("declared"),
        _header(_http_head(F.col("value")), "Content-Length").try_cast("bigint").alias("http_length"), base32_sha1(_payload(F.col("value"))).alias("digest"),
        F.octet_length(_payload(F.col("value"))).cast("bigint").alias("payload_bytes"))
    fields = fields.withColumn("offset", _offset())
    fields = written(fields.withColumn("next", F.col("offset") + F.col("head") + len(END) + F.col("length") + GAP), "records")

    records = fields.join(reachable(fields.where("length is not null")), ["file", "offset"])
    records = records.withColumn("cut", (F.col("length") > F.col("stored")) & (F.col("record_type") != "revisit"))
    if records.where("cut").limit(1).count():
        whole = _rejoined(chunks, records.where("cut")).toDF("file", "offset", "whole_digest", "whole_bytes")
        records = records.join(whole, ["file", "offset"], "left").withColumns({
            "digest": F.coalesce("whole_digest", "digest"), "payload_bytes": F.coalesce("whole_bytes", "payload_bytes")})
    revisit = F.col("record_type") == "revisit"
    page = lambda c: F.regexp_extract(c, rf"<{ID_PREFIX}(.*)>", 1)
    return records.select(
        page("record_id").alias("id"), "record_type", "url",
        F.when(revisit, F.col("http_length")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("declared", "^sha1:", "")).otherwise(F.col("digest")).alias("payload_digest"),
        F.when(revisit, page("refers_to")).alias("refers_to"))


def _http_head(record: Column) -> Column:
    """The header of the HTTP message in a record's block; it ends at the first blank line."""
    after = F.substr(record, F.length(F.substring_index(record, END, 1)) + len(END) + 1)
    return F.substring_index(after, END, 1)


def _payload(record: Column) -> Column:
    """The bytes of the block that follow its HTTP header, as many as the record declares."""
    head = F.substring_index(record, END, 1)
    before = F.octet_length(_http_head(record)) + len(END)
    declared = F.coalesce(_header(head, "Content-Length").try_cast("int"), F.lit(0))
    return F.substr(record.cast("binary"), F.octet_length(head) + len(END) + before + 1, F.greatest(declared - before, F.lit(0)))


def _rejoined(chunks: DataFrame, cut: DataFrame) -> DataFrame:
    """Digest and length of payloads that hold text like the start of a record. Their files are read again."""
    spans = written(cut.select("file", "offset", F.struct("offset", "next").alias("span")), "cut-records")
    again = chunks.join(spans.select("file").distinct(), "file", "left_semi").withColumn("size", F.octet_length("value").cast("bigint"))
    so_far = Window.partitionBy("file").orderBy("offset")
    parts = (again.select("file", "value", _offset().alias("offset")).join(spans, ["file", "offset"], "left")
             .withColumn("span", F.last("span", ignorenulls=True).over(so_far)).where("offset < span.next"))
    whole = parts.groupBy("file", F.col("span.offset").alias("owner")).agg(F.sort_array(F.collect_list(F.struct("offset", "value"))).alias("p"))
    payload = _payload(F.concat_ws(END + MAGIC, F.transform("p", lambda x: x["value"])))
    return whole.select("file", "owner", base32_sha1(payload), F.octet_length(payload).cast("bigint"))
