"""Packs documents into training sequences by vector best fit.

A sequence has three capacities: tokens, pieces, and attention cost (the sum of squared
piece lengths). A piece goes to the open sequence that has room in all three and whose
remaining room afterwards has the smallest weighted norm; with ``rule="dot"`` to the one whose
used room points most in the direction of the piece. Only when none fits, a new one opens.

Only a document longer than a sequence is cut. Its first piece takes the remainder and the
others fill a sequence each, so just one piece of any document needs packing. Each task packs
its own part of the input in blocks of bounded size, longest pieces first, and keeps its
sequences open between blocks: nothing is shuffled, no task sees more than its part, and a
task that runs again gives the same sequences.

A null text is empty: one piece that holds the end token alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsignals.llm.tokens import default_vocabulary, encode

END_TOKEN = 2
BLOCK = 8192


class Sequences:
    """The open sequences of one task: room left, and tokens used so far."""

    def __init__(self, capacity: np.ndarray, weights: np.ndarray, rule: str):
        self.capacity, self.weights, self.rule = capacity, weights, rule
        self.room = np.empty((0, 3))
        self.ids = np.empty(0, np.int64)
        self.next_id = 0

    def open(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece, longest first."""
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        if not len(lengths):
            return sequence, offset
        self.close(lengths.min())
        held = len(self.ids)
        room = np.vstack([self.room, np.full((len(lengths), 3), -1.0)]) / self.capacity
        ids = np.concatenate([self.ids, np.empty(len(lengths), np.int64)])
        for k in np.argsort(-lengths, kind="stable"):
            need = np.array([lengths[k], 1.0, float(lengths[k]) ** 2]) / self.capacity
            left = room[:held] - need
            fits = (left >= -1e-9).all(axis=1)
            if fits.any():
                if self.rule == "dot":
                    value = np.where(fits, -((1 - room[:held]) * need) @ self.weights, np.inf)
                else:
                    value = np.where(fits, (left * left) @ self.weights, np.inf)
                at = int(value.argmin())
            else:
                at, held = held, held + 1
                room[at], ids[at] = 1.0, self.open()
            sequence[k] = ids[at]
            offset[k] = round((1 - room[at, 0]) * self.capacity[0])
            room[at] -= need
        self.room, self.ids = room[:held] * self.capacity, ids[:held]
        return sequence, offset

    def close(self, shortest: int) -> None:
        """Forgets sequences without room for the shortest piece to come."""
        useful = self.room[:, 0] >= shortest - 0.5
        self.room, self.ids = self.room[useful], self.ids[useful]


def pieces(text: str | None, vocabulary: str, size: int) -> list[tuple[int, int, int, int]]:
    """``(piece, start, length, crc32 of the ids)`` of a document with its end token."""
    ids = np.append(encode(text, vocabulary), END_TOKEN).astype("<u4")
    first = len(ids) % size or size
    bounds = [0, *range(first, len(ids) + 1, size)]
    return [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]


def pack(documents: DataFrame, size: int = 1024, max_pieces: int | None = None, max_attention: int | None = None,
         weights: tuple[float, float, float] = (1.0, 0.01, 0.01), rule: str = "norm", vocabulary: str | None = None,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: where it starts in its document and where it lies in its sequence.

    By default pieces and attention cost steer the choice but never bind: a sequence may hold
    ``size`` one-token pieces, and one piece may fill it.
    """
    path = vocabulary or default_vocabulary()
    if max_attention is not None and max_attention < size * size:
        raise ValueError("the attention capacity must admit one piece that fills a sequence")
    capacity = np.array([size, max_pieces or size, max_attention or size * size], float)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_id = TaskContext.get().partitionId() << 40
        open_ones, rows = Sequences(capacity, np.array(weights), rule), []

        def placed() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])
            lengths = out["length"].to_numpy()
            whole = lengths == size
            sequence, offset = np.empty(len(out), np.int64), np.zeros(len(out), np.int64)
            sequence[whole] = [open_ones.open() for _ in range(int(whole.sum()))]
            sequence[~whole], offset[~whole] = open_ones.place(lengths[~whole])
            rows.clear()
            return out.assign(sequence_id=sequence + first_id, offset=offset)

        for frame in frames:
            for key, text in zip(frame["id"], frame["text"], strict=True):
                rows += [(key, *piece) for piece in pieces(text, path, size)]
                if len(rows) >= BLOCK:
                    yield placed()
        if rows:
            yield placed()

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, schema)
            .withColumnRenamed("id", id_col))
