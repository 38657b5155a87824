"""Benchmark leaks on made-up items and documents."""

import random

import numpy as np

from domainsignals.llm.decontaminate import align, drop_leaks, leaks
from tests.llm.texts import edited, made_up_text


def plain_alignment(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (2 if a[i - 1] == b[j - 1] else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
    return table.max()


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(0)
    items, passages = rng.integers(0, 4, (50, 12)), rng.integers(0, 4, (50, 30))
    assert list(align(items, passages)) == [plain_alignment(a, b) for a, b in zip(items, passages, strict=True)]


def test_copies_and_edited_copies_are_found(spark):
    rng = random.Random(2)
    items = [made_up_text(rng, rng.randint(15, 60)) for _ in range(30)]
    texts = [None, "", "a few words"] + [made_up_text(rng, 300) for _ in range(40)]
    planted = {}
    for k, item in enumerate(items):
        copy = item.upper() if k % 3 == 0 else edited(rng, item, len(item.split()) // 8)
        planted[len(texts)] = k
        texts.append(f"{made_up_text(rng, 50)}. {copy}! {made_up_text(rng, 80)}")
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, item long")
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    found = leaks(docs, bench).collect()
    assert {r.doc_id: r.item_id for r in found} == planted and len(found) == len(planted)
    kept = drop_leaks(docs, bench)
    assert kept.columns == docs.columns and kept.count() == len(texts) - len(planted)
    assert leaks(docs, bench.limit(0)).count() == 0 and leaks(docs.limit(0), bench).count() == 0


def test_short_items_match_word_for_word(spark):
    docs = spark.createDataFrame([(1, "Intro. Who wrote the first novel? More."), (2, "who wrote the second novel"), (3, "Yes!"), (4, "yes and no"), (5, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "Who wrote the first novel"), (8, "yes"), (9, ""), (10, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks(docs, items).collect()} == {(1, 7), (3, 8)}
