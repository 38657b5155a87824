"""Language prediction by held-out accuracy, and its defined odd cases."""

import os

from pyspark.sql import functions as F

from domainsignals.llm.language import learn_profiles, predict
from tests.conftest import data_root


def test_held_out_accuracy(spark):
    documents = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict(documents, learn_profiles(documents.where(~held_out))).join(documents, "doc_id").where(held_out & F.col("lang").isNotNull())
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert right > 0.97 and n > 100
    assert found.where(~F.col("score").between(0, 1)).count() == 0


def test_odd_texts(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("x", None)],
                                     "text string, lang string")
    texts = [None, "", "123 !?", "the dog", "die Katze", "the dog", "a"]
    docs = spark.createDataFrame([(k, t, "zz") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in predict(docs, learn_profiles(labelled)).collect()}
    assert [found[k] for k in range(6)] == ["und", "und", "und", "en", "de", "en"]
    assert {r.lang_pred for r in predict(docs, {}).collect()} == {"und"}
