"""Merkle manifest of a dataset: one root that any document can be checked against.

Every document is a leaf. The leaves of one source, in order of their id, form a tree: runs of
16 nodes (the last run may be shorter) are hashed into their parent until one node, the
source's subroot, remains. The subroots, in order of their source, form a tree of the same kind,
whose top is the dataset's root.

The manifest stores trees as blocks. A block is an aligned subtree of up to three levels of
hashing (4,096 leaves) and lies in one row, its nodes in Van Emde Boas order: the upper half of
its levels first, then each subtree of the lower half, every one laid out in the same way.
``address`` finds a node in that order by arithmetic alone, so that siblings lie together at
every scale. The roots of the blocks are the leaves of the next tier, which is built likewise; no
task ever holds more than one block, however many documents a source has.

Odd input: a null id or source sorts first; rows equal in id are ordered by their digest, and each
is a leaf of its own. An empty table gives no blocks and no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domainsignals.session import Scratch

FANOUT = 16
BLOCK_HEIGHT = 3
_BLOCK_BITS = 4 * BLOCK_HEIGHT
_PARTITION_BITS = 33  # monotonically_increasing_id: the partition stands above these bits


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a record in hexadecimal: each value as its UTF-8 length, ``:`` and text, or
    ``-`` if it is null, so that no two records share one encoding."""
    def part(c: str | Column) -> Column:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)).cast("binary"), 256)


def nodes_in(levels: int) -> int:
    """Nodes of a complete tree with so many levels."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


def address(depth: int, index, levels: int):
    """Place, in Van Emde Boas order, of the node at ``depth`` (the root has 0) and ``index`` (a
    number or an array) in a tree with so many levels."""
    if levels == 1:
        return index * 0
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    lower = levels - upper
    subtree, inside = index // FANOUT ** (depth - upper), index % FANOUT ** (depth - upper)
    return nodes_in(upper) + subtree * nodes_in(lower) + address(depth - upper, inside, lower)


def widths(leaves: int, height: int) -> list[int]:
    """Nodes at each depth of a tree, root first."""
    found = [leaves]
    for _ in range(height):
        found.append(-(-found[-1] // FANOUT))
    return found[::-1]


def build_block(leaves: list[str], height: int) -> bytes:
    """All nodes over some leaves (digests in hexadecimal), laid out in Van Emde Boas order."""
    width = widths(len(leaves), height)
    nodes = np.zeros((1 + max(int(address(d, n - 1, height + 1)) for d, n in enumerate(width)), 32), np.uint8)
    row = "".join(leaves)
    for depth in range(height, -1, -1):
        nodes[address(depth, np.arange(width[depth]), height + 1)] = np.frombuffer(bytes.fromhex(row), np.uint8).reshape(-1, 32)
        row = "".join(sha256(row[k:k + 64 * FANOUT].encode()).hexdigest() for k in range(0, len(row), 64 * FANOUT))
    return nodes.tobytes()


class Siblings:
    """Reads the siblings on the way from any leaf of a stored block up to its root."""

    def __init__(self, nodes: bytes, leaves: int, height: int):
        stored = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
        self.rows = [stored[address(d, np.arange(n), height + 1)].tobytes().hex() for d, n in enumerate(widths(leaves, height))]

    def of(self, leaf: int) -> tuple[list[str], list[str]]:
        """Per level, from the leaf up: the siblings before and those after the node on the way."""
        left, right = [], []
        for row in self.rows[:0:-1]:
            start = leaf // FANOUT * FANOUT * 64
            left.append(row[start:leaf * 64])
            right.append(row[leaf * 64 + 64:start + FANOUT * 64])
            leaf //= FANOUT
        return left, right


def fold(leaf: str, left: list[str], right: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    return reduce(lambda node, pair: sha256((pair[0] + node + pair[1]).encode()).hexdigest(), zip(left, right, strict=True), leaf)


def _ranked(rows: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """Rows with their ``rank`` in their ``tree`` and the tree's ``height``. They are sorted across
    all partitions, so that a tree of any size is shared out."""
    sorted_rows = scratch.keep(rows.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id()))
    sorted_rows = sorted_rows.withColumn("part", F.shiftright("at", _PARTITION_BITS))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = (sorted_rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("leaves")))
    height = reduce(lambda c, k: c + (F.col("leaves") > FANOUT ** k).cast("int"), range(15), F.lit(0))
    return sorted_rows.join(shares, ["tree", "part"]).withColumns({"rank": F.col("at") + F.col("shift"), "height": height}).drop("at", "part", "shift", "leaves")


def _tiers(leaves: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Blocks over ``(tree, rank, height, digest)``, lowest tier first: ``height`` counts the levels
    from a block's leaves to the top of its tree, ``digest`` is the block's own root."""
    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("rank")
        height = int(frame["height"].iloc[0])
        own = min(height, BLOCK_HEIGHT)
        nodes = build_block(list(frame["digest"]), own)
        return pd.DataFrame({"tree": frame["tree"].iloc[:1], "block": int(frame["rank"].iloc[0]) >> _BLOCK_BITS, "height": height,
                             "n": len(frame), "nodes": [nodes], "digest": nodes[:32].hex()})

    tiers = []
    tallest = leaves.agg(F.max("height")).first()[0] or 0
    while not tiers or tallest > BLOCK_HEIGHT * len(tiers):
        blocks = (leaves.select("tree", "rank", "height", "digest").groupBy("tree", F.shiftright("rank", _BLOCK_BITS))
                  .applyInPandas(build, "tree string, block long, height int, n int, nodes binary, digest string"))
        tiers.append(scratch.keep(blocks))
        leaves = tiers[-1].where(F.col("height") > BLOCK_HEIGHT).select(
            "tree", F.col("block").alias("rank"), (F.col("height") - BLOCK_HEIGHT).alias("height"), "digest")
    return tiers


def _tops(tiers: list[DataFrame]) -> DataFrame:
    """``(tree, digest)``: the root of every tree."""
    return reduce(DataFrame.unionByName, [t.where(F.col("height") <= BLOCK_HEIGHT).select("tree", "digest") for t in tiers])


def _ways_down(tiers: list[DataFrame], tops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The way up to the root, from the blocks of the lowest tier and from each of their leaves.
    ``tops`` has the way on from the root of each tree."""
    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for b in frame.itertuples():
                siblings = Siblings(b.nodes, b.n, min(b.height, BLOCK_HEIGHT))
                ways = [siblings.of(k) for k in range(b.n)]
                yield pd.DataFrame({"tree": b.tree, "block": (b.block << _BLOCK_BITS) + np.arange(b.n), "left": [[*x, *b.left] for x, _ in ways],
                                    "right": [[*x, *b.right] for _, x in ways], "subroot": b.subroot, "root": b.root})

    above = None
    for tier in reversed(tiers):
        placed = tier.where(F.col("height") <= BLOCK_HEIGHT).join(tops, "tree")
        if above is not None:
            placed = placed.unionByName(tier.where(F.col("height") > BLOCK_HEIGHT).join(above, ["tree", "block"]))
        above = placed.mapInPandas(spread, "tree string, block long, left array<string>, right array<string>, subroot string, root string")
    return placed, above


def audit(documents: DataFrame, leaf: Column, received: Column | None = None, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Build the manifest over ``leaf`` (a digest per document) and check a copy of each document.

    ``received`` is the digest of the copy, by default that of the document itself. Returns per
    document: its id, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of all siblings on its
    way to the root, level by level, left to right), ``folded_root`` (what the copy and these siblings
    lead to) and ``verified``, whether that is the root.
    """
    scratch = Scratch(documents.sparkSession, "merkle")
    rows = documents.select(
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("tree"),  # null sorts before any text
        F.col(id_col).alias("id"), leaf.alias("digest"), (leaf if received is None else received).alias("received"))
    leaves = _ranked(rows, ["id", "digest"], scratch)
    tiers = _tiers(leaves, scratch)

    subroots = _ranked(_tops(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), ["source"], scratch)
    upper = _tiers(subroots, scratch)
    end = F.array().cast("array<string>")
    _, ways = _ways_down(upper, _tops(upper).select("tree", end.alias("left"), end.alias("right"), F.col("digest").alias("subroot"), F.col("digest").alias("root")))
    tops = scratch.keep(subroots.join(ways.select(F.col("block").alias("rank"), "left", "right", "root"), "rank")
                        .select(F.col("source").alias("tree"), "left", "right", F.col("digest").alias("subroot"), "root"))
    blocks, _ = _ways_down(tiers, tops)

    def follow(items: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        b = next(blocks.itertuples())
        siblings = Siblings(b.nodes, b.n, min(b.height, BLOCK_HEIGHT))
        found = []
        for item, rank, digest, copy in zip(items["id"], items["rank"], items["digest"], items["received"], strict=True):
            left, right = siblings.of(rank % FANOUT ** BLOCK_HEIGHT)
            left, right = [*left, *b.left], [*right, *b.right]
            proof = sha256("".join(x for pair in zip(left, right, strict=True) for x in pair).encode()).hexdigest()
            found.append((item, digest, b.subroot, b.root, proof, fold(copy, left, right)))
        return pd.DataFrame(found, columns=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    return (leaves.select("tree", F.shiftright("rank", _BLOCK_BITS).alias("block"), "rank", F.col("id").cast("string").alias("id"), "digest", "received")
            .groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
            .applyInPandas(follow, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
            .select(F.col("id").cast(documents.schema[id_col].dataType).alias(id_col), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
