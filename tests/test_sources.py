"""Feed sources: plain-text lines in batch and as a stream."""

import os

from domainsignals.plans.enrich import feature_rows_written, process_batch
from domainsignals.plans.status_store import StatusStore
from domainsignals.sources.feed import read_text_feed_stream, read_text_lines

TEXT = b"a.test\r\nb.test \n\nA.test\nc.test"


def test_text_lines_keep_blank_and_spaces(spark, scratch):
    path = os.path.join(scratch, "lines")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "wb") as f:
        f.write(TEXT)
    assert [r.domain for r in read_text_lines(spark, path).collect()] == ["a.test", "b.test ", "", "A.test", "c.test"]


def test_text_stream_through_the_enrichment_step(spark, scratch):
    path = os.path.join(scratch, "landing")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "wb") as f:
        f.write(TEXT)
    store = StatusStore(spark, os.path.join(scratch, "status"))
    store.seed(spark.createDataFrame([("c.test", "born")], "domain STRING, status STRING"))
    responses = spark.createDataFrame([], "response_id BIGINT, domain STRING, feature STRING, body STRING, "
                                          "fetched_at TIMESTAMP")
    out = os.path.join(scratch, "out")

    def each(batch, batch_id):
        process_batch(spark, batch, batch_id, store, responses, out, ["numberips"])

    q = (read_text_feed_stream(spark, path).writeStream.foreachBatch(each)
         .option("checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(r.domain for r in feature_rows_written(spark, out).collect())
    assert got == ["", "A.test", "a.test", "b.test "]
