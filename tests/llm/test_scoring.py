"""Language-model scores against plain counts and a sum over all continuations."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from domainsignals.llm.scoring import PRIOR, Automaton, Runs, distinct_pairs, hash_order, score

TEXTS = [None, "", "The cat sat. The cat ran.", "the dog\tsat\x1fdown", "unknown words here", "A a A a a", "The cat sat on the mat"] + ["the cat sat on the mat"] * 20


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [""]


def test_counts_and_base_score(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r for r in score(docs, F.col("doc_id").isin(4, 6), block_bytes=100).collect()}
    train = Counter(t for k, text in enumerate(TEXTS) if k not in (4, 6) for t in tokens(text))
    total = sum(train.values())
    assert sorted(found) == list(range(len(TEXTS)))
    for k, text in enumerate(TEXTS):
        r, own = found[k], tokens(text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (k in (4, 6), len(own), sum(t in train for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((train[t] + 1) / (total + len(train) + 1)) for t in own))
        assert r.score <= 0
    assert found[6].score > found[6].base_score


def test_probabilities_after_any_words_add_up_to_one():
    runs = Runs(pd.Series(["a b c a b", "b c c a", "", "a b c"]), np.ones(4, bool))
    alone = np.log10(runs.n[0] / runs.n[0].sum())
    model = Automaton(alone, runs)
    for before in ([1], [1, 2], [2, 3], [3, 3], [3, 1, 2], [2, 1]):
        first = model.traverse(np.array(before), np.array([len(before)]))[0]
        following = [model.traverse(np.array([*before, w]), np.array([len(before) + 1]))[0] - first for w in range(4)]
        assert sum(10 ** x for x in following) == pytest.approx(1)


def test_cut_texts_score_as_whole_ones():
    words = np.random.default_rng(1).integers(0, 9, 400).astype(str)
    runs = Runs(pd.Series([" ".join(words), "1 2 3", "", "4 5 6 7 8 9 10"]), np.array([True, False, True, False]))
    model = Automaton(np.log10((runs.n[0] + 0.1) / 500), runs)
    whole = model.traverse(runs.tokens, runs.sizes)
    for stride in (2, 3, 7, 401):
        assert model.traverse(runs.tokens, runs.sizes, stride=stride) == pytest.approx(whole)


def test_every_run_counts_however_rare(spark):
    # Each pair of words occurs once among many others, and still makes its order likelier.
    texts = [f"w{k} x{k} y{k}" for k in range(300)] + ["w7 x7 y7", "y7 w7 x8"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [{r.doc_id: r.score for r in score(docs, F.col("doc_id") >= 300, block_bytes=size).collect()} for size in (500, 10**6)]
    assert scores[0] == pytest.approx(scores[1])  # however the documents are dealt
    # By hand: all words but the end occur once among 1200 tokens, so single words are discounted by 0.9.
    after = lambda shorter, context=1: (1 + PRIOR * shorter) / (context + PRIOR)
    single, end = 0.1 / 1200, (300 - 0.9) / 1200
    want = after(single, 300) * after(after(single)) ** 2 * after(after(end))
    assert scores[0][300] == pytest.approx(math.log10(want))
    assert scores[0][300] > scores[0][301] + 3


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_known, r.train_tokens) for r in score(docs, F.lit(True)).collect()} == {(1, 0, 0), (2, 0, 0)}
    assert score(docs.limit(0), F.lit(False)).count() == 0


def test_sorted_with_places_equals_sorted_places():
    rng = np.random.default_rng(2)
    for high, low in ((900, 70), (2**31 - 1, 2**24 - 1)):  # the second pair is too wide to carry places
        a, b = rng.integers(0, high, 5000, np.int32), rng.integers(0, low, 5000, np.int32)
        a[::2], b[::2] = a[0], b[0]
        keys, which = np.unique((a.astype(np.int64) << 24) | b, return_inverse=True)
        before, last, place = distinct_pairs(a, b)
        assert (before == keys >> 24).all() and (last == keys & (2**24 - 1)).all() and (place == which).all()
    ids = rng.integers(0, 2**64 - 1, 5000, np.uint64)
    assert (hash_order(ids) == np.argsort(ids)).all()
    assert not len(hash_order(ids[:0])) and not len(distinct_pairs(a[:0], b[:0])[2])
