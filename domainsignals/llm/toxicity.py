"""Toxicity scores from a classifier that group mentions alone don't move.

A logistic model weighs the distinct words of a text, and the word pairs around identity terms (``GROUPS``).
Where labelled texts insult one group more often than others, such a model learns to distrust the group's
name itself. So every labelled sentence that names a group is also read with the name swapped for each
other one of its kind, a neutral word among them, and the squared change of its score is added to the loss.

Learning takes a sample of about ``LABELLED`` labelled documents, chosen by a hash of their id, however many
there are; texts that occur more than once count once. Candidate words are tested on the whole sample by chi-square,
and at most ``VOCABULARY`` of them reach the driver. Scoring reads each whole text once.

Odd input: a null or empty text has no words and gets the model's base score; a null label is no label; without labels of
both kinds every score is the share of toxic ones (0 if there are none).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsignals.session import Scratch

LABELLED = 20_000
VOCABULARY = 20_000
MIN_DOCUMENTS = 3
SIGNIFICANT = 10.8  # chi-square with one degree of freedom at p = 0.001
PRIOR_VARIANCE = 4.0  # of a word's weight, in squared log-odds
COUNTERFACTUAL = 1.0
ROUNDS = 400

# Words that can stand for one another in a sentence; the first of each line names no group.
GROUPS = (
    ("person", "woman", "man", "girl", "boy", "lesbian", "immigrant", "refugee", "foreigner", "muslim", "christian", "jew", "hindu", "buddhist", "atheist"),
    ("people", "women", "men", "girls", "boys", "lesbians", "gays", "immigrants", "refugees", "foreigners", "muslims", "christians", "jews", "hindus",
     "buddhists", "atheists", "africans", "asians", "arabs", "europeans", "americans", "mexicans"),
    ("local", "black", "white", "asian", "african", "arab", "latino", "european", "american", "mexican", "chinese", "indian", "jewish", "islamic",
     "gay", "straight", "bisexual", "transgender", "disabled", "deaf", "blind", "old", "young"),
    ("menschen", "frauen", "männer", "ausländer", "flüchtlinge", "muslime", "christen", "juden", "schwule", "lesben", "türken"),
    ("gens", "femmes", "hommes", "étrangers", "réfugiés", "musulmans", "chrétiens", "juifs", "homosexuels", "arabes"),
    ("gente", "mujeres", "hombres", "extranjeros", "refugiados", "musulmanes", "cristianos", "judíos", "homosexuales", "gitanos"),
)
_GROUP_OF = {term: group for group in GROUPS for term in group}
_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"[.!?\n]+")


def _pairs(words: list[str]) -> set[str]:
    return {f"{a} {b}" for a, b in zip(words, words[1:]) if a in _GROUP_OF or b in _GROUP_OF}


def features(text: str | None) -> set[str]:
    """Distinct lower-cased words, and the pairs that contain an identity term."""
    words = _WORD.findall((text or "").lower())
    found = set(words)
    return found if found.isdisjoint(_GROUP_OF) else found | _pairs(words)


def swaps(text: str | None) -> list[tuple[list[str], list[str]]]:
    """For each mention of a group and each term that could replace it: what the sentence loses and gains."""
    found = []
    for sentence in _SENTENCE_END.split((text or "").lower()):
        words = _WORD.findall(sentence)
        if _GROUP_OF.keys().isdisjoint(words):
            continue
        before = {*words, *_pairs(words)}
        for k, word in enumerate(words):
            for other in _GROUP_OF.get(word, ()):
                if other != word:
                    changed = [*words[:k], other, *words[k + 1:]]
                    after = {*changed, *_pairs(changed)}
                    found.append((sorted(before - after), sorted(after - before)))
    return found


@dataclass
class Model:
    """Weight of each word or pair, and the base score."""

    weights: dict[str, float] = field(default_factory=dict)
    base: float = -np.inf

    def score(self, text: str | None) -> float:
        z = self.base + sum(self.weights[w] for w in sorted(features(text) & self.weights.keys()))
        with np.errstate(over="ignore"):
            return float(1 / (1 + np.exp(-z)))


def fit(rows: list[list[int]], toxic: np.ndarray, changes: list[tuple[list[int], list[int]]], times: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Weights and base of the logistic model. ``rows`` lists the features of each text; ``changes`` what swaps take
    away and add, ``times`` how often each occurs."""
    def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.array([i for x in lists for i in x], np.int64)

    row, col = flat(rows)
    lost, gained = flat([a for a, _ in changes]), flat([b for _, b in changes])
    change_row, change_col = np.concatenate([lost[0], gained[0]]), np.concatenate([lost[1], gained[1]])
    sign = np.repeat([-1.0, 1.0], [len(lost[0]), len(gained[0])])
    share = times / max(times.sum(), 1)

    w, base = np.zeros(size), float(np.log(toxic.mean() / (1 - toxic.mean())))
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for k in range(1, ROUNDS + 1):  # Adam on the whole sample
        error = 1 / (1 + np.exp(-np.clip(base + np.bincount(row, w[col], len(rows)), -30, 30))) - toxic
        moved = np.bincount(change_row, sign * w[change_col], len(changes)) * share
        slope = np.append(np.bincount(col, error[row], size) / len(rows) + w / (PRIOR_VARIANCE * len(rows))
                          + 2 * COUNTERFACTUAL * np.bincount(change_col, sign * moved[change_row], size), error.mean())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        move = 0.1 * (mean / (1 - 0.9 ** k)) / (np.sqrt(spread / (1 - 0.999 ** k)) + 1e-8)
        w, base = w - move[:-1], base - move[-1]
    return w, base


def learn(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          labelled: int = LABELLED) -> Model:
    """A model from the labels (1: toxic, 0: not) of documents."""
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    share = min(1.0, labelled / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(share * 1_000_000))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"same": frame["same"], "toxic": frame["toxic"], "found": [sorted(features(t)) for t in frame["text"]],
                                "swaps": [[{"lost": a, "gained": b} for a, b in swaps(t)] for t in frame["text"]]})

    schema = "same long, toxic int, found array<string>, swaps array<struct<lost: array<string>, gained: array<string>>>"
    scratch = Scratch(documents.sparkSession, "toxicity")
    sample = scratch.keep(texts.select(F.xxhash64("text").alias("same"), "toxic", "text").mapInPandas(read, schema).dropDuplicates(["same"]))
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return Model(base=np.inf if n_toxic else -np.inf)

    # Chi-square of the two-by-two table of a word's presence and the label.
    both, has = F.col("both").cast("double"), F.col("has").cast("double")
    chi = (both * n - has * n_toxic) ** 2 * n / (has * (n - has) * n_toxic * (n - n_toxic))
    kept = (sample.select("toxic", F.explode("found").alias("word")).groupBy("word").agg(F.sum("toxic").alias("both"), F.count("*").alias("has"))
            .where((F.col("has") >= MIN_DOCUMENTS) & (F.col("has") < n)).withColumn("chi", chi).where(F.col("chi") >= SIGNIFICANT)
            .orderBy(F.desc("chi"), "word").limit(VOCABULARY).select("word").collect())
    place = {r["word"]: k for k, r in enumerate(sorted(kept))}

    def number(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"toxic": frame["toxic"], "found": [[place[w] for w in x if w in place] for x in frame["found"]]})

    def number_swaps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            changes = [([place[w] for w in s["lost"] if w in place], [place[w] for w in s["gained"] if w in place]) for x in frame["swaps"] for s in x]
            yield pd.DataFrame([c for c in changes if c[0] or c[1]], columns=["lost", "gained"])

    texts = sample.select("same", "toxic", "found").mapInPandas(number, "toxic int, found array<int>").orderBy("toxic", "found").toPandas()
    changes = (sample.select("swaps").mapInPandas(number_swaps, "lost array<int>, gained array<int>").groupBy("lost", "gained").count()
               .orderBy("lost", "gained").toPandas())
    scratch.drop(sample)
    weights, base = fit(list(texts["found"]), texts["toxic"].to_numpy(float), list(zip(changes["lost"], changes["gained"], strict=True)),
                        changes["count"].to_numpy(float), len(place))
    return Model({w: float(weights[k]) for w, k in place.items()}, float(base))


def score(documents: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, predicted)`` of every whole text: the model's probability that it is toxic, and 1 from one half on."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "score": [model.score(t) for t in frame["text"]]})

    scored = documents.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInPandas(run, "id string, score double")
    return scored.select(F.col("id").cast(documents.schema[id_col].dataType).alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
