"""Scores documents with a language model learned from the corpus.

A token is a word, with A-Z in lower case, or the end of the text. The model is a weighted
backoff automaton: the words before a token are the state; an arc leads from a state to a
token with its smoothed log-probability; a failure arc leads to the state's longest suffix at
the cost of backing off. One traversal from left to right carries the state through a text and
adds up. After a context seen ``c`` times, a token seen ``n`` times there has the probability ``(n + prior * p) / (c + prior)``,
where ``p`` is its probability after the shorter context. Single tokens give up a discount, which is the probability of the
class of unknown words.

Every token and every run of up to ``ORDER`` tokens in the training texts is in the model,
which grows with the corpus and is never gathered in one place. Documents are dealt by a hash of
their id into blocks of about ``BLOCK_BYTES``. A block counts its runs and sends the counts, packed in the order of the runs'
64-bit hashes, to the tasks that add up a range of hashes each. Sums return in the same order, and so need no hashes.
Hashes have as many bits as make one run in a million share its own with another, and texts travel compressed.
Then each block builds the part of the automaton that its documents walk through. A null text is the end token alone.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsignals.functions.text import ascii_lower
from domainsignals.session import written

ORDER = 3
PRIOR = 30.0
BLOCK_BYTES = 8_000_000
STRIDE = 500
END = ""  # no word is empty, so this stands for the end of a text, and for what precedes its start
_BITS = 24  # a block has fewer distinct words
_STEP = np.uint64(0x9E3779B97F4A7C15)


def tokens_of(text: str) -> list[bytes]:
    """The words of a text and its end. Bytes, unlike strings, are split at ASCII white space only."""
    return [*text.encode().split(), END.encode()]


def distinct_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays of whole numbers from 0, in order, and which of them is at each place."""
    low_bits, place_bits = int(low.max(initial=0)).bit_length(), len(low).bit_length()
    keys = (high.astype(np.int64) << low_bits) | low
    if int(keys.max(initial=0)).bit_length() + place_bits > 63:
        keys, which = np.unique(keys, return_inverse=True)
    else:  # plain numbers that carry their place sort several times faster than places do
        keys = np.sort((keys << place_bits) | np.arange(len(keys)))
        place = keys & ((1 << place_bits) - 1)
        keys >>= place_bits
        new = np.diff(keys, prepend=-1) != 0
        which = np.empty(len(keys), np.int64)
        which[place] = np.cumsum(new) - 1
        keys = keys[new]
    return (keys >> low_bits).astype(np.int32), (keys & ((1 << low_bits) - 1)).astype(np.int32), which


def hash_order(ids: np.ndarray) -> np.ndarray:
    """Places of 64-bit hashes in the order of their first bits; where these are equal, the earlier place comes first."""
    bits = np.uint64(len(ids).bit_length())
    keys = np.sort((ids >> bits << bits) | np.arange(len(ids), dtype=np.uint64))
    return (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


class Runs:
    """The distinct runs of 1 to ``ORDER`` tokens in some texts, by length.

    ``ids``: hashes that are the same in every block; ``n``: occurrences in training texts;
    ``before``: the place of the run without its last token among the shorter runs; ``last``: the
    number of the last token.
    """

    def __init__(self, texts: pd.Series, train: np.ndarray):
        place: defaultdict[bytes, int] = defaultdict(None, {END.encode(): 0})
        place.default_factory = place.__len__  # a new word gets the next number
        found = [np.array([0, *map(place.__getitem__, tokens_of(text))], np.int32) for text in texts]
        place.default_factory = None
        self.sizes = np.array([len(x) - 1 for x in found])
        text, inside = np.concatenate(found), np.concatenate([np.arange(len(x), dtype=np.int32) for x in found])
        del found
        learn = np.repeat(np.asarray(train, bool), self.sizes + 1)
        self.tokens = text[inside > 0]
        words = np.empty(len(place), object)
        words[:] = list(place)
        self.ids = [pd.util.hash_array(words, categorize=False)]
        del words, place
        self.n = [np.bincount(text[learn & (inside > 0)], minlength=len(self.ids[0])).astype(np.int32)]
        self.before, self.last = [np.zeros(len(self.ids[0]), np.int32)], [np.arange(len(self.ids[0]), dtype=np.int32)]
        run = text  # of the run that ends at each token
        for size in range(2, ORDER + 1):
            ends = np.flatnonzero(inside >= size - 1)
            before, last, which = distinct_pairs(run[ends - 1], text[ends])
            self.ids.append(self.ids[-1][before] * _STEP + self.ids[0][last])
            self.n.append(np.bincount(which[learn[ends]], minlength=len(before)).astype(np.int32))
            self.before.append(before)
            self.last.append(last)
            if size < ORDER:
                run = np.zeros(len(text), np.int32)
                run[ends] = which

    def packed(self, parts: int, bits: int) -> Iterator[tuple[bool, int, bytes, bytes]]:
        """``(single, part, runs, n)`` for each of ``parts`` ranges of hashes that has any, ``parts`` being a power of two.
        Hashes are cut to their first ``bits`` bits."""
        for single, ids, n in ((True, self.ids[0], self.n[0]), (False, np.concatenate(self.ids[1:]), np.concatenate(self.n[1:]))):
            order = hash_order(ids)
            ids, n = ids[order], n[order].astype(np.int64)
            short = ids >> np.uint64(64 - bits)
            part = (ids >> np.uint64(33)) * np.uint64(parts) >> np.uint64(31)
            for at in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(part)) + 1):
                if len(at):
                    yield single, int(part[at[0]]), to_planes(np.diff(short[at], prepend=np.uint64(0))), to_planes(n[at])

    def set_counts(self, single: np.ndarray, longer: np.ndarray) -> None:
        """Takes counts from the whole corpus, given in the order of the hashes."""
        counts = np.empty(len(longer), np.int64)
        counts[hash_order(np.concatenate(self.ids[1:]))] = longer
        self.n = [np.empty(len(single), np.int64), *np.split(counts, np.cumsum([len(x) for x in self.ids[1:-1]]))]
        self.n[0][hash_order(self.ids[0])] = single


def to_planes(numbers: np.ndarray) -> bytes:
    """Eight-byte numbers compressed: the lowest byte of each first, then the next ones."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def from_planes(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


class Automaton:
    """Arrays of arcs and failure arcs. State 0 knows nothing of what came before; there a token has
    its own probability. Every other state is a run shorter than ``ORDER``."""

    def __init__(self, log_p: np.ndarray, runs: Runs, prior: float = PRIOR):
        """``log_p`` by word number. A token follows wherever a run shorter than ``ORDER`` occurs, or a text starts, of which
        there are as many as ends; so a run's own count is that of all that follows it."""
        self.alone = log_p
        first = np.cumsum([1, *[len(n) for n in runs.n]])  # the state of the first run of each length
        free = [prior / (n + prior) for n in runs.n[:-1]]
        self.back = np.log10(np.concatenate([[1.0], *free]))
        keys, weights, following = [], [], []
        fail, shorter_p = [np.zeros(1 + len(log_p), np.int64)], 10.0 ** log_p
        suffix = np.zeros(len(log_p), np.int64)  # state of each run without its first token
        for k in range(1, ORDER):
            before, last, n = runs.before[k].astype(np.int64), runs.last[k], runs.n[k]
            # The run without its first token: that of its context, and the same last token.
            if k == 1:
                ending = last
            else:
                ending = np.searchsorted((runs.before[k - 1].astype(np.int64) << _BITS) | runs.last[k - 1], ((suffix[before] - first[k - 2]) << _BITS) | last)
            p = n / (runs.n[k - 1][before] + prior) + free[k - 1][before] * shorter_p[ending]
            known, suffix = n > 0, first[k - 1] + ending
            keys.append((((first[k - 1] + before) << _BITS) | last)[known])
            weights.append(np.log10(p[known]))
            following.append((first[k] + np.arange(len(n)) if k < ORDER - 1 else suffix)[known])
            if k < ORDER - 1:
                fail.append(suffix)
            shorter_p = p
        self.fail = np.concatenate(fail)
        self.key, self.log_p, self.next = (np.concatenate(x) for x in (keys, weights, following))

    def traverse(self, number: np.ndarray, sizes: np.ndarray, start: int = 0, stride: int = STRIDE) -> np.ndarray:
        """Log10 probability of each text after the word ``start``. The texts lie one after another in
        ``number`` and advance together. Long ones are cut every ``stride`` tokens; as a state knows ``ORDER - 1`` tokens only, a piece finds
        its state by reading those before it again."""
        pieces = -(-sizes // stride)
        text = np.repeat(np.arange(len(sizes)), pieces)
        ahead = (np.arange(len(text)) - (np.cumsum(pieces) - pieces)[text]) * stride
        again = np.where(ahead > 0, ORDER - 2, 0)
        begin = (np.cumsum(sizes) - sizes)[text] + ahead - again
        sizes = np.minimum(stride, sizes[text] - ahead) + again
        out, state = np.zeros(len(sizes)), 1 + np.where(ahead > 0, number[begin - 1], start).astype(np.int64)
        longest = np.argsort(-sizes, kind="stable")
        for at in range(sizes.max(initial=0)):
            longest = longest[:np.searchsorted(-sizes[longest], -at, side="left")]
            todo = longest
            while len(todo):
                word, now = number[begin[todo] + at], state[todo]
                root, found = now == 0, np.zeros(len(todo), bool)
                if len(self.key):
                    key = (now << _BITS) | word
                    arc = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
                    found = self.key[arc] == key
                    out[todo[found]] += self.log_p[arc[found]]
                    state[todo[found]] = self.next[arc[found]]
                out[todo[~found]] += np.where(root, self.alone[word], self.back[now])[~found]
                state[todo[~found]] = np.where(root, 1 + word, self.fail[now])[~found]
                todo = todo[~(found | root)]
            out[at < again] = 0
        return np.bincount(text, out, len(pieces))


def score(documents: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
          block_bytes: int = BLOCK_BYTES, prior: float = PRIOR) -> DataFrame:
    """One row per document: its tokens, how many are known, and its log10 probability.

    Learns from documents for which ``held_out`` is false. ``base_score`` is that of single tokens
    with add-one smoothing, for comparison. Repeated rows count and are scored each.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(ascii_lower(F.col(text_col)), F.lit("")).alias("text"),
                             F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_blocks = math.ceil(size / block_bytes) or 1
    parts = 1 << (n_blocks - 1).bit_length()
    bits = min(64, int(size).bit_length() + 20)
    squeeze = F.pandas_udf(lambda text: text.map(lambda t: zstandard.compress(t.encode(), 1)), "binary")
    expand = lambda text: text.map(lambda t: zstandard.decompress(t).decode())
    blocks = texts.withColumn("text", squeeze("text")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs = pd.concat(frames)
        block, runs = docs["block"].iloc[0], Runs(expand(docs["text"]), ~docs["held_out"].to_numpy(bool))
        del docs
        for row in runs.packed(parts, bits):
            yield pd.DataFrame([(block, *row)], columns=["block", "single", "part", "runs", "n"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        ids = [np.cumsum(from_planes(data, np.uint64), dtype=np.uint64) for data in rows["runs"]]
        ends = np.cumsum([len(x) for x in ids])[:-1]
        distinct, which = np.unique(np.concatenate(ids), return_inverse=True)
        del ids
        # Whole numbers up to 2 ** 53 are exact in floating point.
        c = np.bincount(which, np.concatenate([from_planes(data) for data in rows["n"]]), len(distinct)).astype(np.int64)
        facts = [(c.sum(), (c > 0).sum(), (c == 1).sum(), (c == 2).sum())] + [(0, 0, 0, 0)] * (len(rows) - 1)
        return pd.DataFrame({"block": rows["block"].to_numpy(), "single": rows["single"].to_numpy(), "part": rows["part"].to_numpy(),
                             "n": [to_planes(x) for x in np.split(c[which], ends)]}).join(
            pd.DataFrame(facts, columns=["tokens", "words", "once", "twice"]))

    counts = (blocks.groupBy("block").applyInPandas(count, "block int, single boolean, part int, runs binary, n binary")
              .groupBy("single", "part").applyInPandas(
                  add_up, "block int, single boolean, part int, n binary, tokens bigint, words bigint, once bigint, twice bigint"))
    counts = written(counts, "runs")
    total, distinct, once, twice = (int(x or 0) for x in counts.where("single").agg(*map(F.sum, ("tokens", "words", "once", "twice"))).first())
    discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
    unknown = math.log10(discount * distinct / total) if total else 0.0
    alone = lambda c: np.where(c > 0, np.log10(np.maximum(c - discount, 0.01) / max(total, 1)), unknown)

    def walk(docs: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        runs = Runs(expand(docs["text"]), ~docs["held_out"].to_numpy(bool))
        sums = sums.sort_values("part")
        runs.set_counts(*[np.concatenate([np.empty(0, np.int64), *map(from_planes, sums["n"][sums["single"] == single])]) for single in (True, False)])
        c, every, sizes = runs.n[0], runs.tokens, runs.sizes
        base, begin = np.log10(c + 1) - math.log10(total + distinct + 1), np.cumsum(sizes) - sizes
        return pd.DataFrame({
            "id": docs["id"], "held_out": docs["held_out"], "n_tokens": sizes, "n_known": np.add.reduceat((c[every] > 0).astype(np.int64), begin),
            "train_tokens": total, "base_score": np.add.reduceat(base[every], begin),
            "score": Automaton(alone(c), runs, prior).traverse(every, sizes)})

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return (blocks.groupBy("block").cogroup(counts.select("block", "single", "part", "n").groupBy("block")).applyInPandas(walk, schema)
            .withColumnRenamed("id", id_col))
