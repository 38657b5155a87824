"""Token counts and packing against the tokenizer library itself."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from domainsignals.llm.packing import pack
from domainsignals.llm.tokens import count_tokens, default_vocabulary, parts, patient_encoder

TEXTS = [None, "", " ", "Hello world", "a\n\n b\t c  ", "<|endoftext|> x", "naïve café 東京 🙂", "word " * 3000, "x" * 5000,
         "It's 2024, isn't it?", "It's 2024, isn't it?"] + [f"text number {k} " * (k % 37) for k in range(200)]


@pytest.fixture(scope="module")
def ids():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_counts_equal_the_library(spark, ids):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, limit=512).collect()}
    assert found == {k: (len((t or "").encode()), len(i), len(i) > 512) for k, (t, i) in enumerate(zip(TEXTS, ids, strict=True))}
    assert count_tokens(docs.limit(0)).count() == 0


def test_cuts_keep_the_text():
    text = "some words  with\n odd   gaps " * 500
    assert "".join(parts(text, 100)) == text and len(list(parts(text, 100))) > 50


@pytest.mark.parametrize("settings", [{}, {"rule": "dot"}, {"max_pieces": 3}, {"size": 64, "max_attention": 64 * 64}])
def test_every_token_is_packed_once(spark, ids, settings):
    size = settings.get("size", 1024)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(2)
    rows = pack(docs, **settings).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for k, own in enumerate(ids):
        own, at = np.array([*own, 2], "<u4"), 0
        pieces = sorted(by_doc[k], key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(len(pieces))) and all(p.length == size for p in pieces[1:])
        for p in pieces:
            assert p.start == at and p.ids_crc32 == zlib.crc32(own[at:at + p.length].tobytes())
            at += p.length
        assert at == len(own)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([p.length for p in pieces])
        assert [p.offset for p in pieces] == [0, *ends[:-1]] and ends[-1] <= size
        assert len(pieces) <= settings.get("max_pieces", size)
    if not settings:
        assert len(by_sequence) <= 1.05 * sum(len(i) + 1 for i in ids) / size + 3


def test_long_runs_of_white_space(spark):
    texts = ["\n" * 2_000_000, "a" + " " * 300_000 + "b <|endoftext|> c", "\t\n " * 9_000 + "é"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    plain = patient_encoder(default_vocabulary())
    want = {k: len(plain.encode(t, add_special_tokens=False).ids) for k, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs).collect()} == want
    packed = pack(docs).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n for r in packed} == {k: n + 1 for k, n in want.items()}
