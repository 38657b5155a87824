"""Conversation repair against a plain search over all edits. All turns are made up for these tests."""

import random
from hashlib import sha256

import pytest

from domainsignals.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, at long, codes string"
ALLOWED = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_repair(turns):
    """(cost, audit, digest) by keeping the best way to each place, turn after turn."""
    def offer(ways, place, way):
        if place and (place not in ways or way < ways[place]):
            ways[place] = way

    def with_inserts(ways):
        for _ in range(3):
            for place, (cost, audit, lines) in list(ways.items()):
                for role in ("user", "assistant"):
                    offer(ways, ALLOWED.get((place.strip(), role[0])), (cost + 5, audit + "I", (*lines, f"{role}:")))
        return ways

    ways, seen = {" ": (0, "", ())}, set()
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        extra = 0 if bare[-1:] in tuple(".!?") else 5
        after = {}
        for place, (cost, audit, lines) in with_inserts(ways).items():
            offer(after, place, (cost + 2, audit + "D", lines))
            if bare and (role, text) not in seen:
                offer(after, ALLOWED.get((place.strip(), role[:1])), (cost + extra, audit + "K", (*lines, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    offer(after, ALLOWED.get((place.strip(), other[0])), (cost + extra + 1, audit + "R", (*lines, f"{other}:{text}")))
        seen.add((role, text))
        ways = after
    cost, audit, lines = min(way for place, way in with_inserts(ways).items() if place in (" ", "a"))
    return cost, audit, sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("bits", [2, 12])
def test_repairs_equal_a_plain_search(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "CHUNK_BITS", bits)  # 2: chunks of four turns, so that most vectors are speculative
    chance = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "cut off", " ", "", "Well. ", "One.", "Two.", "Three."]
    rows = [(c, t, chance.choice(["user", "user", "assistant", "assistant", "system", "tool"]), f"{chance.choice(texts)}")
            for c in range(150) for t in range(chance.randrange(1, 14))]
    rows += [(1000, t, "user", f"Question {t}?") for t in range(301)]  # never settles by itself: every chunk depends on its successor
    rows += [(1001, t, "user", "Again?") for t in range(200)]
    found = {r.conv_id: r for r in conversations.repair(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(role, text) for c, _, role, text in rows if c == conv]
        assert (found[conv].cost, found[conv].audit, found[conv].repaired_sha256) == plain_repair(turns), conv


def test_faults_are_counted_once_and_nulls_have_a_place(spark):
    rows = [(1, 2, "user", "Hi."), (1, None, "system", "Rules."), (1, 5, "user", "Hi."), (1, 6, None, None), (1, 7, "assistant", "half"),
            (None, None, None, None)]
    found = {r.conv_id: r for r in conversations.repair(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 3)
    assert one.audit == "RRDDD" and one.cost == 8  # cheaper than to keep the truncated turn
    assert (found[None].gaps, found[None].blank, found[None].audit) == (0, 1, "D")
    assert found[None].repaired_sha256 == sha256(b"").hexdigest()
    assert conversations.repair(spark.createDataFrame([], SCHEMA)).count() == 0
