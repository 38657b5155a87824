"""Near-duplicate documents and repeated lines against comparisons of all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from domainsignals.llm import linking
from domainsignals.llm.decontaminate import drop_leaks
from domainsignals.llm.line_dedup import drop_repeated_lines, repeated_lines
from domainsignals.llm.linking import common_elements, link, may_resemble, outlines
from domainsignals.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, signatures
from domainsignals.operators.components import connected_components
from tests.llm.texts import edited, made_up_text


def similarity(a, b):
    runs = lambda t: {tuple(t[i:i + 5]) for i in range(max(len(t) - 4, 1))} if t else set()
    a, b = runs((a or "").lower().split()), runs((b or "").lower().split())
    return len(a & b) / len(a | b) if a | b else 0.0


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "...", "two words", "Two, words!", "other"]
    for _ in range(12):
        base = made_up_text(rng, 120)
        texts += [base, base.upper(), edited(rng, base, 1), edited(rng, base, 2), edited(rng, base, 9)]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, bucket int")
    found = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    label = list(range(len(texts)))
    clean = [(t or "").replace(",", "").replace("!", "").replace(".", "") for t in texts]
    for a in range(len(texts)):
        for b in range(a):
            if similarity(clean[a], clean[b]) >= 0.8 and label[a] != label[b]:
                lo, hi = sorted((label[a], label[b]))
                label = [lo if x == hi else x for x in label]
    assert found == dict(enumerate(label))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(label)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(-2**62, 2**62, 60)
    for a, b in ((np.ones(60), np.r_[np.ones(45), np.zeros(15)]), (rng.uniform(0.1, 9, 60), rng.uniform(0.1, 9, 60))):
        x, y = signatures([elements[a > 0], elements[b > 0]], [a[a > 0], b[b > 0]], size=4000)
        assert abs((x == y).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_repeated_lines_keep_the_first(spark):
    rng = random.Random(5)
    line, other = made_up_text(rng, 40), made_up_text(rng, 40)
    near = line[:100] + "X" + line[101:]
    docs = [(1, f"intro one\n{line}\nend", "a"), (2, f"{near}\n{other}", "b"), (3, f"  {line.upper()} ", "c"), (4, None, "d"), (5, "", "e"),
            (6, "short\nshort\nshort", "f"), (7, f"{other}\nown text of this document, seen nowhere else", "g")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, line string")
    found = {(r.doc_id, r.position, r.first_doc_id, r.first_position) for r in repeated_lines(docs).collect()}
    assert found == {(2, 0, 1, 1), (3, 0, 1, 1), (7, 0, 2, 1), (6, 1, 6, 0), (6, 2, 6, 0)}
    left = drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {
        1: f"intro one\n{line}\nend", 2: other, 4: None, 5: "", 6: "short", 7: "own text of this document, seen nowhere else"}
    assert repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_repeat_only_when_equal(spark):
    docs = spark.createDataFrame([(1, "Read more\n\nown"), (2, " read MORE\n\nRead more."), (3, "全部保留。\n \n全部保留。")], "doc_id long, text string")
    found = {(r.doc_id, r.position, r.first_doc_id, r.first_position) for r in repeated_lines(docs).collect()}
    assert found == {(2, 0, 1, 0), (3, 2, 3, 0)}


def test_lines_of_any_alphabet_repeat_nearly(spark):
    # Made-up serial numbers, codes and Cyrillic letters, each with a copy that differs in one character.
    rng = random.Random(11)
    rows = []
    for letters in ("0123456789", "bcdfghjk-", "бвгджзкл"):
        for _ in range(6):
            line = "".join(rng.choices(letters, k=120))
            rows += [line, line[:60] + "#" + line[61:]]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {(r.doc_id, r.first_doc_id) for r in repeated_lines(docs).collect()}
    assert found == {(k + 1, k) for k in range(0, len(rows), 2)}


def test_linking_equals_all_pairs_of_a_bucket(spark):
    # Sliding windows: an item is similar only to its next neighbours, never to a common centre.
    near = lambda a, b: len(a & b) / len(a | b) >= 0.8
    sets = {k: set(range(k, k + 20)) for k in range(0, 300, 2)} | {k: set(range(k, k + 20)) for k in range(1001, 1100, 3)}
    items = spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()], "id long, items array<int>")
    members = items.select("id", F.lit(7).alias("bucket"))
    found = {r.node: r.component for r in link(members, lambda ids: items.join(ids, "id", "left_semi"), 0.8).collect()}
    want = {k: 0 for k in range(0, 300, 2)}
    assert all(near(sets[k], sets[k + 2]) for k in range(0, 298, 2)) and not near(sets[1001], sets[1004])
    assert found == want


def test_heavily_edited_copies_cost_no_pairs(spark):
    # One large group: light edits belong together, heavy ones to nobody, and all share a bucket.
    rng = random.Random(8)
    base = list(range(200))
    sets = {k: [x if rng.random() > share else 1000 * k + x for x in base] for k, share in ((k, 0.02 if k % 2 else 0.3) for k in range(1, 400))}
    items = spark.createDataFrame([(k, s) for k, s in sets.items()], "id long, items array<int>")
    found = {r.node: r.component for r in link(items.select("id", F.lit(7).alias("bucket")), lambda ids: items.join(ids, "id", "left_semi"), 0.8).collect()}
    assert found == {k: 1 for k in range(1, 400, 2)}
    common = {r.id: (r.n, r.common) for r in common_elements(items).collect()}
    assert all(common[k] == (200, sum(x < 200 for x in s)) for k, s in sets.items())


def test_outlines_rule_out_edited_copies_only(spark):
    # Copies of one set, each with its own share of other elements; every pair shares most of the original.
    rng = random.Random(4)
    sets = {k: [x if rng.random() > k / 200 else 1000 * k + x for x in range(300)] for k in range(60)}
    outline = outlines(spark.createDataFrame(list(sets.items()), "id long, items array<int>")).cache()
    pairs = outline.toDF("a", "n", "bits").join(outline.toDF("b", "other_n", "other_bits"), F.col("a") < F.col("b"))
    left = {(r.a, r.b) for r in pairs.where(may_resemble("n", "bits", "other_n", "other_bits", 0.8)).select("a", "b").collect()}
    near = {(a, b) for a in sets for b in range(a + 1, 60) if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    assert near <= left and len(left) < 2 * len(near) < 60 * 59 / 4


def test_clashing_columns_and_repeated_rows(spark):
    rng = random.Random(9)
    text, other = made_up_text(rng, 60), made_up_text(rng, 60)
    rows = [(1, text, 1, 1, 1, 1), (1, text, 1, 1, 1, 1), (2, edited(rng, text, 1), 2, 2, 2, 2), (3, other, 3, 3, 3, 3), (None, None, 4, 4, 4, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, _dropped int, _leak int, gone0 int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]
    left = drop_repeated_lines(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {1, 3, None}
    benchmark = spark.createDataFrame([(7, other)], "item_id long, text string")
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == {1, 2, None}


def test_links_grow_with_the_items(spark, monkeypatch):
    # Copies of one set that share several buckets: a link for each copy joins them, not one for each pair.
    sets = {k: [*range(100), 1000 + k] for k in range(60)}
    items = spark.createDataFrame(list(sets.items()), "id long, items array<int>")
    members = items.select("id", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("b")).where("(id * 7 + b * b) % 5 < 3").select("id", F.col("b").alias("bucket"))
    counts = []
    monkeypatch.setattr(linking, "connected_components", lambda edges: counts.append(edges.count()) or connected_components(edges))
    assert {r.node: r.component for r in link(members, lambda ids: items.join(ids, "id", "left_semi"), 0.8).collect()} == dict.fromkeys(sets, 0)
    assert max(counts) < 2 * len(sets)


def test_lines_just_similar_enough_are_found(spark):
    # Pairs of short lines barely above the threshold, where signatures are least certain.
    rng = random.Random(12)
    runs = lambda t: {t[i:i + 8] for i in range(len(t) - 7)}
    rows = []
    while len(rows) < 1200:
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=rng.randint(80, 160))).strip()
        at = rng.randint(8, len(line) - 9)
        other = line[:at] + "#" + line[at + 1:]
        if 0.8 <= len(runs(line) & runs(other)) / len(runs(line) | runs(other)) < 0.88:
            rows += [line, other]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {(r.doc_id, r.first_doc_id) for r in repeated_lines(docs).collect()}
    wanted = {(k + 1, k) for k in range(0, len(rows), 2)}
    assert found <= wanted and len(found) >= 0.995 * len(wanted)
