"""Finds documents that contain benchmark items, edited or paraphrased copies included.

An item's 3-word runs are its seeds. One pass over the corpus counts in how many documents
each seed occurs; seeds that are rare, and in any case the rarer half of each item's, are
looked up in a second pass. Where a document holds such a seed, the item is aligned with the
passage around it by Smith-Waterman over words (match 2, mismatch -1, gap -1), and the score
over the score of a perfect copy decides.

The benchmark is taken in blocks of at most ``BLOCK_WORDS`` words, so what tasks hold has a fixed
bound whatever its size; all documents meet every block. Items under ``SHORTEST`` words are too short to
align and are found as exact runs of words, those of one or two words only if they are a whole document.
Documents and items without words match nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsignals.llm.text import plain_words

SEED_WORDS = 3
SHORTEST = 8
BLOCK_WORDS = 1_000_000
RARE_SHARE = 0.0005
BIN = 16
MARGIN = 12


def _runs(words: np.ndarray) -> np.ndarray:
    """A 64-bit key for the run of ``SEED_WORDS`` words that starts at each word."""
    w = words.view(np.uint64)
    n = max(len(w) - SEED_WORDS + 1, 0)
    key = np.zeros(n, np.uint64)
    for k in range(SEED_WORDS):
        key = (key ^ w[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of each item (row) with its passage (row of the other table).

    Rows are padded with values that match nothing. All pairs advance together, one item word at
    a time; gaps along the passage follow from a running maximum.
    """
    steps = np.arange(passages.shape[1])
    before = np.zeros(passages.shape, np.int32)
    best = np.zeros(len(items), np.int32)
    for k in range(items.shape[1]):
        diagonal = np.pad(before, ((0, 0), (1, 0)))[:, :-1] + np.where(items[:, k, None] == passages, 2, -1)
        score = np.maximum(np.maximum(diagonal, before - 1), 0)
        before = np.maximum.accumulate(score + steps, axis=1) - steps
        best = np.maximum(best, before.max(axis=1))
    return best


class Items:
    """A block of benchmark items and the seeds that lead to them."""

    def __init__(self, keys: list, words: list[np.ndarray]):
        self.keys, self.words = keys, words
        seeds = [_runs(w) for w in words]
        self.seed = np.concatenate(seeds)
        self.item = np.repeat(np.arange(len(words)), [len(s) for s in seeds])
        self.at = np.concatenate([np.arange(len(s)) for s in seeds])
        self._sort()

    def _sort(self) -> None:
        order = np.argsort(self.seed, kind="stable")
        self.seed, self.item, self.at = self.seed[order], self.item[order], self.at[order]
        self.distinct = np.unique(self.seed)

    def keep_rare(self, counts: np.ndarray, limit: float) -> None:
        """``counts``: documents that hold each distinct seed."""
        n = counts[np.searchsorted(self.distinct, self.seed)]
        order = np.lexsort((n, self.item))
        rank = np.empty(len(n), np.int64)
        sizes = np.bincount(self.item, minlength=len(self.words))
        rank[order] = np.arange(len(n)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        keep = (n <= limit) | (rank < (sizes[self.item] + 1) // 2)
        self.seed, self.item, self.at = self.seed[keep], self.item[keep], self.at[keep]
        self._sort()

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``words`` where a seed starts, with its index among the distinct ones."""
        runs = _runs(words)
        index = np.minimum(np.searchsorted(self.distinct, runs), len(self.distinct) - 1)
        where = np.flatnonzero(self.distinct[index] == runs)
        return where, index[where]

    def candidates(self, where: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (item, start of the passage) pairs behind the found seeds."""
        lo = np.searchsorted(self.seed, self.distinct[index], side="left")
        many = np.searchsorted(self.seed, self.distinct[index], side="right") - lo
        entry = np.repeat(lo - (np.cumsum(many) - many), many) + np.arange(many.sum())
        start = (np.repeat(where, many) - self.at[entry]) // BIN * BIN
        pairs = np.unique(np.stack([self.item[entry], start], axis=1), axis=0)
        return pairs[:, 0], pairs[:, 1]

    def scores(self, texts: list[np.ndarray], item: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Share of a perfect copy's score that each passage reaches."""
        out = np.zeros(len(item))
        lengths = np.array([len(w) for w in self.words])[item]
        for long in np.unique((lengths + 31) // 32 * 32):  # items of about equal length go together
            group = np.flatnonzero((lengths + 31) // 32 * 32 == long)
            step = max(1, 4_000_000 // int(long + BIN + 2 * MARGIN))
            for part in (group[i:i + step] for i in range(0, len(group), step)):
                left = np.full((len(part), long), -1, np.int64)
                right = np.full((len(part), long + BIN + 2 * MARGIN), -2, np.int64)
                for row, k in enumerate(part):
                    words, a = self.words[item[k]], max(start[k] - MARGIN, 0)
                    passage = texts[k][a:start[k] + BIN + len(words) + MARGIN]
                    left[row, :len(words)], right[row, :len(passage)] = words, passage
                out[part] = align(left, right) / (2 * lengths[part])
        return out


def _documents(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    lists = batch.column(1)
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    return (values[a:b] for a, b in zip(offsets, offsets[1:], strict=False))


def leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id, item, score)`` for each document and benchmark item found in it."""
    hashed = lambda c: F.transform(plain_words(F.col(c)), lambda w: F.xxhash64(w))
    texts = documents.select(F.col(id_col).alias("id"), hashed(text_col).alias("w"))
    items = benchmark.select(F.col(item_col).alias("id"), hashed(item_text_col).alias("w"))
    short, items = items.where(F.size("w") < SHORTEST), items.where(F.size("w") >= SHORTEST)
    kind = f"id {documents.schema[id_col].dataType.simpleString()}, item {benchmark.schema[item_col].dataType.simpleString()}, score double"
    total, size = documents.count(), items.agg(F.sum(F.size("w"))).first()[0] or 0
    found = [documents.sparkSession.createDataFrame([], kind)]
    lengths = [r[0] for r in short.select(F.size("w")).distinct().collect() if r[0]]
    if lengths:
        found.append(_short_leaks(texts, short, sorted(lengths)))
    blocks = math.ceil(size / BLOCK_WORDS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "w"), F.lit(blocks)) == block).collect()
        if rows:
            found.append(_leaks_of_block(texts, Items([r["id"] for r in rows], [np.array(r["w"], np.int64) for r in rows]),
                                         RARE_SHARE * total, threshold, kind))
    return reduce(DataFrame.union, found).toDF(id_col, item_col, "score")


def _short_leaks(texts: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """``(id, item, score)`` of short items that stand in a document word for word."""
    def runs(n: int) -> Column:
        if n < SEED_WORDS:
            return F.when(F.size("w") == n, F.array(F.xxhash64("w"))).otherwise(F.array().cast("array<bigint>"))
        starts = F.when(F.size("w") >= n, F.sequence(F.lit(1), F.size("w") - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda k: F.xxhash64(F.slice("w", k, F.lit(n))))

    keys = items.select(F.col("id").alias("item"), F.xxhash64("w").alias("run"))
    every = texts.select("id", F.explode(F.array_distinct(F.flatten(F.array(*map(runs, lengths))))).alias("run"))
    return every.join(keys, "run").select("id", "item", F.lit(1.0).alias("score"))


def _leaks_of_block(texts: DataFrame, items: Items, limit: float, threshold: float, kind: str) -> DataFrame:
    context = texts.sparkSession.sparkContext
    every = context.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(every.value.distinct), np.int64)
        for batch in batches:
            for words in _documents(batch):
                seen[np.unique(every.value.find(words)[1])] += 1
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], names=["seed", "n"])

    counts = np.zeros(len(items.distinct), np.int64)
    for row in texts.mapInArrow(count, "seed bigint, n bigint").groupBy("seed").agg(F.sum("n").alias("n")).collect():
        counts[row["seed"]] = row["n"]
    items.keep_rare(counts, limit)
    rare = context.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, item, start, passages = [], [], [], []
            for k, words in enumerate(_documents(batch)):
                where, index = rare.value.find(words)
                if len(where):
                    i, s = rare.value.candidates(where, index)
                    row.append(np.full(len(i), k))
                    item.append(i)
                    start.append(s)
                    passages += [words] * len(i)
            if not row:
                continue
            row, item, start = map(np.concatenate, (row, item, start))
            score = rare.value.scores(passages, item, start)
            best: dict[tuple[int, int], float] = {}
            for k in np.flatnonzero(score >= threshold):
                at = int(row[k]), int(item[k])
                best[at] = max(best.get(at, 0.0), float(score[k]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r for r, _ in best], pa.int64())),
                 pa.array([rare.value.keys[i] for _, i in best], item_type), pa.array(list(best.values()), pa.float64())],
                names=["id", "item", "score"])

    item_type = pa.array(items.keys).type
    return texts.mapInArrow(search, kind)


def drop_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = leaks(documents, benchmark, id_col=id_col, **settings).select(id_col).distinct()
    return documents.join(found, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
