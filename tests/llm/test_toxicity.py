"""Toxicity by held-out labels, and what the counterfactual term changes. The sentences on groups are
made up for these tests."""

import os

import numpy as np
from pyspark.sql import functions as F

from domainsignals.llm import toxicity
from tests.conftest import data_root


def test_held_out_labels(spark):
    base = os.path.join(data_root(), "sf0.1")
    documents, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(documents, toxicity.learn(documents, labels.where(~held_out))).join(labels.where(held_out), "doc_id")
    clean = scored.where("toxic = 0").agg(F.avg("predicted")).first()[0]
    caught = scored.where("toxic = 1").agg(F.avg("predicted")).first()[0]
    assert clean < 0.01 and caught > 0.75  # some labels are wrong on purpose


def sentences():
    """Insults that often name one group, and harmless texts that seldom do."""
    rows = []
    for k in range(400):
        group = "muslims" if k % 4 < 3 else "people"
        rows.append((f"those {group} in town {k} are vile", 1))
        rows.append((f"we met {'muslims' if k % 20 == 0 else 'people'} in town {k} and had tea", 0))
    return rows


def test_swaps_keep_group_names_neutral(spark, monkeypatch):
    rows = [(k, text, toxic) for k, (text, toxic) in enumerate(sentences())]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = "some muslims live here"
    fair = toxicity.learn(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    monkeypatch.setattr(toxicity, "COUNTERFACTUAL", 0.0)
    plain = toxicity.learn(table.select("doc_id", "text"), table.select("doc_id", "toxic"))

    def shift(model):
        return abs(np.log(model.score(neutral) / (1 - model.score(neutral))) - np.log(model.score("some live here") / (1 - model.score("some live here"))))
    assert shift(fair) < 0.3 * shift(plain)
    assert fair.score("they are vile") > 0.5


def test_swap_changes_only_what_depends_on_the_term():
    lost, gained = next(s for s in toxicity.swaps("Tea. The women sang!") if "men" in s[1])
    assert lost == ["the women", "women", "women sang"] and gained == ["men", "men sang", "the men"]
    assert toxicity.swaps("No group here.") == toxicity.swaps(None) == []


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "x " * 200_000, "c"), (3, "x", "c")], "doc_id long, text string, id string")
    none = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.learn(docs, none)).collect()
    assert len(found) == 4 and {(r.score, r.predicted) for r in found} == {(0.0, 0)}
    assert toxicity.score(docs.limit(0), toxicity.learn(docs.limit(0), none.limit(0))).count() == 0
