"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. Each turn can be kept (``K``, costs 0), given the role that fits (``R``, 1) or deleted
(``D``, 2), and an empty turn can be inserted anywhere (``I``, 5). Blank and duplicate turns must be deleted; a
truncated one costs 5 more unless it is. The cheapest edits win, ties the first in alphabetical order.

This is a shortest path, found from the end of a conversation to its start: a vector holds the
cost of what follows for each place in the pattern. Conversations are cut into chunks that all start at once
from a speculative vector, that of a conversation's end. Fix-up passes then run chunks again from what follows
them, over growing stretches, until every chunk's vector differs from the one it started with by a constant only;
its choices are then final. One pass over the turns in order follows the cheapest edits and digests the result.
A conversation of any length is so judged in parallel, and its texts only stream through that last pass.

Odd input: null roles and texts count as one space, null turn numbers come first, rows equal in turn are
ordered by role and text, and an empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domainsignals.session import Scratch

ASCII_SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
INITIALS = "sua"  # any other initial has code 3

# Places in the pattern: nothing yet, after the system turn, after a user's, after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
FITTING = ("user", "user", "assistant", "user")  # the role that an inserted or rerolled turn takes at each place
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

CHUNK_BITS = 12
_REACH = (33, 39, 45, 51, 57, 63)  # bits of a row's number that one fix-up pass runs over: first the rows of a partition

_RESULT = ("conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


@lru_cache(maxsize=100_000)
def step(after: tuple[int, ...], code: str) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """The costs before a turn, less their smallest, and the edit to begin with at each place, given those after it."""
    fault, initial = divmod(int(code, 16), 4)
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    ways = []
    for place in range(4):
        found = {DELETE: DELETE_COST + after[place]}
        if fault not in (BLANK, DUPLICATE):
            kept = NEXT[place].get(INITIALS[initial:initial + 1])
            if kept is not None:
                found[KEEP] = extra + after[kept]
            found[REROLE] = REROLE_COST + extra + after[NEXT[place][FITTING[place][0]]]
        ways.append(found)
    costs = [min(w.values()) for w in ways]
    for _ in range(3):
        for place in range(4):
            ways[place][INSERT] = INSERT_COST + costs[NEXT[place][FITTING[place][0]]]
            costs[place] = min(costs[place], ways[place][INSERT])
    least = min(costs)
    return tuple(c - least for c in costs), tuple(min(e for e, c in sorted(w.items()) if c == cost) for w, cost in zip(ways, costs, strict=True))


def backward(codes: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], list[tuple[str, ...]]]:
    """The costs before a chunk, and for each of its turns the edit to begin with at each place."""
    edits = []
    for code in reversed(codes):
        after, edit = step(after, code)
        edits.append(edit)
    return after, edits[::-1]


class Tracer:
    """Follows the cheapest edits of one conversation, turn by turn."""

    def __init__(self, conv: str):
        self.conv, self.place, self.cost, self.audit = conv, START, 0, []
        self.faults, self.illegal, self.before = [0] * 4, 0, None
        self.first_turn = self.last_turn = None
        self.turns = 0
        self.digest, self.empty = sha256(), True

    def chunk(self, codes: str, after: tuple[int, ...]) -> None:
        self.codes, self.edits = iter(codes), iter(backward(codes, after)[1])

    def _emit(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def _insert(self) -> None:
        self._emit(FITTING[self.place], "")
        self.audit.append(INSERT)
        self.cost += INSERT_COST
        self.place = NEXT[self.place][FITTING[self.place][0]]

    def turn(self, number: int | None, role: str, text: str) -> None:
        code, edits = next(self.codes), next(self.edits)
        fault, initial = int(code, 16) // 4, role[:1]
        self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if number is not None and number != self.last_turn:
            self.turns += 1
            self.first_turn = number if self.first_turn is None else self.first_turn
            self.last_turn = number
        while edits[self.place] == INSERT:
            self._insert()
        edit = edits[self.place]
        self.audit.append(edit)
        if edit == DELETE:
            self.cost += DELETE_COST
            return
        if edit == REROLE:
            role = FITTING[self.place]
            self.cost += REROLE_COST
        self.cost += TRUNCATED_COST if fault == TRUNCATED else 0
        self._emit(role, text)
        self.place = NEXT[self.place][role[0]]

    def result(self) -> tuple:
        while self.place in (SYSTEM, USER):
            self._insert()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.faults[BLANK:], self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _coded(rows: DataFrame) -> DataFrame:
    """Chunks of at most 4,096 turns: one character per turn for its first fault and its role's initial."""
    visible = F.rtrim("text", F.lit(ASCII_SPACE))
    turns = rows.select("conv", "at", F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text")).alias("same"), (visible == "").alias("blank"),
                        (~F.right(visible, F.lit(1)).isin(*".!?")).alias("cut"), F.substring("role", 1, 1).alias("initial"))
    first = turns.groupBy("conv", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    fault = (F.when(F.col("blank"), BLANK).when(F.col("is_first").isNull(), DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(SOUND))
    initial = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    coded = turns.join(first, "at", "left").select("conv", "at", F.hex((fault * 4 + initial).cast("long")).alias("code"))
    inside = F.sort_array(F.collect_list(F.struct("at", "code")))
    return (coded.groupBy("conv", F.shiftright("at", CHUNK_BITS)).agg(inside.alias("inside"))
            .select("conv", F.col("inside")[0]["at"].alias("at"), F.array_join(F.col("inside")["code"], "").alias("codes")))


def _sweep(chunks: DataFrame, reach: int) -> DataFrame:
    """Run chunks from last to first. The last one of each stretch starts from ``follows``, the others from
    what their successor just gave."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stretch, after = None, AT_END
        for frame in frames:
            used, given = [], []
            for conv, at, codes, follows in zip(frame["conv"], frame["at"], frame["codes"], frame["follows"], strict=True):
                if stretch != (conv, at >> reach):
                    stretch, after = (conv, at >> reach), AT_END if follows is None else tuple(map(int, follows))
                used.append(list(after))
                after, _ = backward(codes, after)
                given.append(list(after))
            yield frame[["conv", "at", "codes"]].assign(used=used, given=given)

    stretches = chunks.withColumn("stretch", F.shiftright("at", reach)).repartition("conv", "stretch").sortWithinPartitions("conv", F.desc("at"))
    return stretches.select("conv", "at", "codes", "follows").mapInPandas(run, "conv string, at long, codes string, used array<int>, given array<int>")


def _settled(chunks: DataFrame, scratch: Scratch) -> DataFrame:
    """Chunks with the cost vector behind them (``used``), right up to a constant."""
    def followed(swept: DataFrame) -> DataFrame:
        behind = swept.select("at", F.lead("given").over(Window.partitionBy("conv").orderBy("at")).alias("follows"),
                              F.lag("at").over(Window.partitionBy("conv").orderBy("at")).isNotNull().alias("inner"))
        return scratch.keep(swept.join(behind, "at"))

    chunks = followed(_sweep(chunks.withColumn("follows", F.lit(None).cast("array<int>")), CHUNK_BITS))
    split = F.col("follows").isNotNull() | F.col("inner")
    whole, parts = chunks.where(~split), chunks.where(split)
    for reach in _REACH:
        if parts.where(F.col("follows") != F.col("used")).isEmpty():
            break
        parts = followed(_sweep(parts, reach))
    return whole.unionByName(parts)


def repair(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: missing turn numbers (``gaps``), turns by first fault (``blank``, ``duplicate``,
    ``truncated``), neighbours whose roles may not follow each other (``illegal``), the ``cost`` of the
    repair, its edits (``audit``) and the SHA-256 of the repaired ``role:text`` lines."""
    scratch = Scratch(conversations.sparkSession, "conversations")
    space = F.lit(" ")
    rows = conversations.select(
        F.coalesce(F.concat(F.lit("="), F.col(conv_col).cast("string")), F.lit("")).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), space).alias("role"), F.coalesce(F.col(text_col), space).alias("text"))
    rows = scratch.keep(rows.orderBy("conv", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id()))
    chunks = _settled(_coded(rows), scratch)

    def trace(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tracer = None
        for frame in frames:
            done = []
            for conv, turn, role, text, codes, used in zip(*(frame[c] for c in ("conv", "turn", "role", "text", "codes", "used")), strict=True):
                if codes is None:
                    tracer.turn(None if turn is None else int(turn), role, text)
                    continue
                if tracer is None or tracer.conv != conv:
                    if tracer:
                        done.append(tracer.result())
                    tracer = Tracer(conv)
                tracer.chunk(codes, tuple(map(int, used)))
            yield pd.DataFrame(done, columns=names)
        if tracer:
            yield pd.DataFrame([tracer.result()], columns=names)

    names = [field.split()[0] for field in _RESULT.split(", ")]
    # Each chunk's costs travel just ahead of its turns.
    stream = rows.withColumn("turn", F.col("turn").cast("string")).unionByName(chunks.select("conv", "at", "codes", "used"), allowMissingColumns=True)
    traced = (stream.repartition("conv").sortWithinPartitions("conv", "at", F.col("codes").isNull())
              .select("conv", "turn", "role", "text", "codes", "used").mapInPandas(trace, _RESULT))
    conv = F.when(F.col("conv") != "", F.substr("conv", F.lit(2))).cast(conversations.schema[conv_col].dataType)
    return traced.select(conv.alias(conv_col), *names[1:])
