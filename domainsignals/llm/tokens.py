"""Token counts of whole documents, and the tokenizers behind them.

Texts are encoded inside Arrow functions that return numbers only. A scan already splits the
input by bytes; inside a task the texts are encoded in groups of about equal bytes, and a
long text is cut where the tokenizer starts a new piece anyway, so memory stays bounded
and the count is that of the uncut text.

A null text counts as empty: zero bytes and zero tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How byte-level BPE vocabularies of this family split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PART_CHARS = 50_000
GROUP_BYTES = 4_000_000


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@cache
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, for a rank file of a byte-level vocabulary.

    The end-of-text string inside a text becomes its special token, which follows the ranks.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


# The fast encoder's pattern matcher runs out of stack on longer runs of white space.
LONG_SPACE = 10_000
_LONG_SPACE = regex.compile(rf"\s{{{LONG_SPACE}}}")


@cache
def patient_encoder(path: str) -> Tokenizer:
    """The same vocabulary in the tokenizers library, from the JSON file beside the rank file."""
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


_SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cuts a long text before single spaces between words, where a new piece always starts."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str | None, path: str) -> np.ndarray:
    """Token ids of a whole text; null is empty."""
    if text and len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
        return np.array(patient_encoder(path).encode(text, add_special_tokens=False).ids, np.uint32)
    one = encoder(path)
    return np.concatenate([one(part) for part in parts(text or "")])


def groups(batches: Iterator[pa.RecordBatch], column: int, limit: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into slices whose texts hold about ``limit`` bytes each."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, done + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def count_tokens(documents: DataFrame, vocabulary: str | None = None, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of each whole text, and whether it has more than ``limit`` tokens."""
    path = vocabulary or default_vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, 1):
            tokens = [len(encode(text, path)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64()), pa.array(tokens, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    kind = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
