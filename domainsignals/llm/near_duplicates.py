"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is the set of its 5-word shingles, regardless of case and punctuation. Each
shingle throws the same hashed darts at its strip of the weight-rank plane wherever it occurs;
darts below the shingle's weight count, each belongs to one coordinate, and a coordinate
keeps its earliest dart. Two documents then agree in a coordinate with probability equal to
their (weighted) Jaccard similarity, at a cost that depends on the number of darts, not
on coordinates times shingles. Bands of coordinates are the buckets in which documents meet,
and candidates are checked with their exact Jaccard similarity.

Exact copies are reduced to one document before any of this. With 25 bands of 5 coordinates a
pair at similarity 0.8 is missed with probability 5e-5. A document without words has no
shingles and is near no other; a shorter text than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsignals.llm.linking import link
from domainsignals.llm.text import plain_words, shingles
from domainsignals.session import written

BANDS, ROWS = 25, 5


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def signatures(sets: list[np.ndarray], weights: list[np.ndarray] | None = None, size: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``size`` coordinates per non-empty set of 64-bit elements."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets).astype(np.int64).view(np.uint64)
    weight = np.ones(len(element)) if weights is None else np.concatenate(weights).astype(float)
    out = np.zeros((len(sets), size), np.uint64)
    total = np.bincount(owner, weight, len(sets))
    reach = size * (np.log(size) + 3) / total  # ranks up to here fill all coordinates, mostly
    todo = np.arange(len(sets))
    while len(todo):
        mine = np.isin(owner, todo) if len(todo) < len(sets) else np.ones(len(owner), bool)
        ranks, darts, places = [], [], []
        low, high, cell = 0.0, 1.0, 1
        while (inside := mine & (weight > low)).any():
            # A strip is cut into regions [0,1), [1,2), [2,4), ... of weight, each with its own darts
            # that arrive one after another at exponential gaps of rank.
            seed, o, w = _mix(element[inside] + np.uint64(cell)), owner[inside], weight[inside]
            rank = np.zeros(len(seed))
            while len(seed):
                seed = _mix(seed + np.uint64(0x9E3779B97F4A7C15))
                rank = rank - np.log(_uniform(seed)) / (high - low)
                near = rank < reach[o]
                seed, o, w, rank = seed[near], o[near], w[near], rank[near]
                hit = low + (high - low) * _uniform(_mix(seed ^ np.uint64(0x5851F42D4C957F2D))) < w
                ranks.append(rank[hit])
                darts.append(seed[hit])
                places.append(o[hit])
            low, high, cell = high, 2 * high, cell + 1
        rank, dart, place = np.concatenate(ranks), np.concatenate(darts), np.concatenate(places)
        order = np.argsort(-rank, kind="stable")  # the earliest dart is written last and stays
        coordinate = (_mix(dart) % np.uint64(size)).astype(np.int64)
        filled = np.zeros(out.shape, bool)
        out[place[order], coordinate[order]] = dart[order]
        filled[place, coordinate] = True
        todo = todo[~filled[todo].all(axis=1)]
        reach[todo] *= 2
    return out


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """The bucket of each band for each set."""
    signature = signatures(sets, size=bands * rows).reshape(len(sets), bands, rows)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(sets), bands)).copy()
    for k in range(rows):
        key = _mix(key * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, k])
    return key.view(np.int64)


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(id, group_id)`` for every document: groups are connected by pairs at or above the
    threshold and named by their smallest id; a document like no other is its own group."""
    def buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start:start + 500]
                yield pd.DataFrame({"id": part["id"].repeat(bands), "bucket": band_keys(list(part["s"]), bands, rows).ravel()})

    kind = documents.schema[id_col].dataType.simpleString()
    tokens = plain_words(F.col(text_col))
    texts = documents.select(F.col(id_col).alias("id"), F.when(F.size(tokens) > 0, F.md5(F.concat_ws(" ", tokens))).alias("same"))
    texts = written(texts, "texts")
    copies = texts.where("same is not null").groupBy("same").agg(F.min("id").alias("first"))
    copies = written(texts.join(written(copies, "copies"), "same", "left").select("id", F.coalesce("first", "id").alias("first")), "copies")

    # Buckets of all documents; only one document of each set of equal ones stays.
    members = (documents.select(F.col(id_col).alias("id"), shingles(tokens).alias("s")).where(F.size("s") > 0)
               .mapInPandas(buckets, f"id {kind}, bucket bigint")
               .join(copies.where(F.col("id") == F.col("first")).select("id"), "id", "left_semi"))
    component = link(members, partial(shingle_sets, documents, id_col, text_col), threshold)
    return (copies.join(component.toDF("first", "component"), "first", "left")
            .select(F.col("id").alias(id_col), F.coalesce("component", "first").alias("group_id")))


def shingle_sets(documents: DataFrame, id_col: str, text_col: str, ids: DataFrame) -> DataFrame:
    """``(id, items)`` of the given ids; half of each hash is enough to compare two sets."""
    texts = written(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(ids, "id", "left_semi"), "texts")
    return texts.select("id", F.array_distinct(F.transform(shingles(plain_words(F.col("text"))),
                                                           lambda x: F.shiftright(x, 32).cast("int"))).alias("items"))


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns. Of rows that repeat
    this id, one stays. A null id belongs to no group; such rows stay."""
    groups = near_duplicate_groups(documents, id_col, text_col, **settings)
    others = groups.where(F.col(id_col) != F.col("group_id")).select(id_col).distinct()
    kept = documents.join(others, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
    repeated = documents.groupBy(id_col).agg(F.count(F.lit(1)).alias("times")).where(F.col(id_col).isNotNull() & (F.col("times") > 1)).select(id_col)
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, id_col, "left_anti").unionByName(kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col])).select(kept.columns)
