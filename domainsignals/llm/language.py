"""Language identification by rank-order profiles.

The most frequent character n-grams (one to three letters, with word ends) of each language,
in order, are its profile. A document is compared with each profile by the out-of-place
distance: how far each of its own frequent n-grams stands from its place in the profile, or
the profile's length when it is missing. The closest language wins.

Profiles count every n-gram of every labelled text; tasks add up their own counts first, and
only the ``PROFILE`` best n-grams per language reach the driver. A null text, or one without
a letter, is ``und`` with score 0. Ties go to the language first in order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400
UNKNOWN = "und"
_BITS = 21  # a code point fits into 21 bits, so three of them make one exact 64-bit key
_GAP = ord("_")


def letter_codes(text: str | None) -> np.ndarray:
    """Code points of the lower-cased letters, with one gap before, between and after words."""
    kept = "".join(c if c.isalpha() else "_" for c in (text or "").lower())
    codes = np.frombuffer(f"_{kept}_".encode("utf-32-le"), np.uint32).astype(np.int64)
    return codes[np.concatenate([[True], (codes[1:] != _GAP) | (codes[:-1] != _GAP)])]


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text as integer keys, and how often each occurs."""
    c = letter_codes(text)
    if len(c) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    two = (c[:-1] << _BITS) | c[1:]
    three = (c[:-2] << 2 * _BITS) | two[1:]
    across = c[1:-1] == _GAP  # a window over two words says nothing about either
    return np.unique(np.concatenate([c[c != _GAP], two, three[~across]]), return_counts=True)


def ranked(keys: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The most frequent keys in order; ties by key."""
    return keys[np.lexsort((keys, -counts))[:size]]


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE) -> dict[str, np.ndarray]:
    """The ordered n-grams of each language, from all given texts with a language."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = defaultdict(list)
            for lang, text in zip(frame["lang"], frame["text"], strict=True):
                found[lang].append(ngrams(text))
            for lang, each in found.items():
                keys, where = np.unique(np.concatenate([k for k, _ in each]), return_inverse=True)
                total = np.bincount(where, np.concatenate([n for _, n in each]), len(keys)).astype(np.int64)
                yield pd.DataFrame({"lang": lang, "gram": keys, "n": total})

    texts = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    totals = texts.mapInPandas(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    profiles = defaultdict(list)
    for row in totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles[row["lang"]].append(row["gram"])
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


def predict(documents: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text",
            size: int = PROFILE) -> DataFrame:
    """``(id, lang_pred, score)``; the score is one minus the distance over its largest value."""
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.empty(0, np.int64), *profiles.values()]))
    place = np.full((len(known) + 1, len(langs)), -1, np.int64)  # the last row stands for all other n-grams
    for k, lang in enumerate(langs):
        place[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def one(text: str | None) -> tuple[str, float]:
        grams = ranked(*ngrams(text), size)
        if not len(grams) or not langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, grams)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != grams)] = len(known)
        ranks = place[at]
        apart = np.where(ranks < 0, size, np.abs(ranks - np.arange(len(grams))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return langs[best], 1.0 - float(apart[best]) / (size * len(grams))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [one(text) for text in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "lang_pred": [x for x, _ in found], "score": [x for _, x in found]})

    kind = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col))
