"""The dataset manifest against plainly built trees, and its layout."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from domainsignals.llm import merkle

SCHEMA = "doc_id long, source string, text string, id string, rank int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_over(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k:k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def expected(rows):
    """``{doc_id: (subroot, root, proof)}`` by building every level as a list."""
    sources = {}
    for doc_id, source, leaf in sorted(rows, key=lambda r: r[0]):
        sources.setdefault(source, []).append((doc_id, leaf))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_over([leaf for _, leaf in sources[s]]) for s in order}
    top = levels_over([trees[s][-1][0] for s in order])
    found = {}
    for place, source in enumerate(order):
        for rank, (doc_id, _) in enumerate(sources[source]):
            proof = []
            for levels, k in ((trees[source], rank), (top, place)):
                for row in levels[:-1]:
                    start = k // 16 * 16
                    proof += row[start:k] + row[k + 1:start + 16]
                    k //= 16
            found[doc_id] = trees[source][-1][0], top[-1][0], digest(*proof)
    return found


@pytest.mark.parametrize("height", [1, 3])
def test_every_proof_equals_that_of_plain_trees(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "BLOCK_HEIGHT", height)  # 1: trees of several tiers from few rows
    monkeypatch.setattr(merkle, "_BLOCK_BITS", 4 * height)
    chance = random.Random(5)
    sources = [None, "", "é", "z", *map(str, range(20))]
    rows = [(k, "big" if k % 2 else chance.choice(sources), chance.choice([None, "", "Text", "text"]), "x", 1) for k in range(700)]
    chance.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    received = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = merkle.audit(docs, merkle.record_digest("doc_id", "text"), merkle.record_digest("doc_id", received)).collect()
    value = {d: t for d, _, t, *_ in rows}
    leaf = {d: digest(f"{len(str(d))}:{d}", "-" if t is None else f"{len(t)}:{t}") for d, t in value.items()}
    want = expected([(d, s, leaf[d]) for d, s, *_ in rows])
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf[r.doc_id], *want[r.doc_id])
        assert r.verified == (r.folded_root == r.root) == (r.doc_id % 3 != 0 or value[r.doc_id] != "Text")


def test_small_odd_and_repeated_tables(spark):
    leaf = merkle.record_digest("doc_id", "text")
    assert merkle.audit(spark.createDataFrame([], SCHEMA), leaf).count() == 0
    only = merkle.audit(spark.createDataFrame([(1, "a", "b", "x", 1)], SCHEMA), leaf).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified and only.proof_sha256 == digest()
    repeated = merkle.audit(spark.createDataFrame([(1, "a", "b", "x", 1)] * 2 + [(None, "a", None, None, None)], SCHEMA), leaf).collect()
    assert len(repeated) == 3 and all(r.verified for r in repeated)


def test_layout_places_every_node_once_and_subtrees_together():
    for levels in range(1, 5):
        places = np.concatenate([merkle.address(d, np.arange(16 ** d), levels) for d in range(levels)])
        assert sorted(places) == list(range(merkle.nodes_in(levels)))
    # A lower subtree of a four-level tree: one node and its 16 children, side by side.
    assert sorted([merkle.address(2, 7, 4), *merkle.address(3, np.arange(7 * 16, 8 * 16), 4)]) == list(range(17 + 7 * 17, 17 + 8 * 17))
