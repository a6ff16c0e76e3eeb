"""Conversation repair against a search of all edits, on turns made up for these tests."""

import hashlib
import random
import re

import pytest

from cyclewise.llm.conversations import Repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
NAMES = {"u": "user", "a": "assistant"}


def all_repairs(turns):
    """Every way to edit the turns, with at most one insert before each and at the end."""
    if not turns:
        yield from ((0, "", []), *((5, "I", [(NAMES[r], "")]) for r in "ua"))
        return
    (role, text, fault), rest = turns[0], turns[1:]
    stays = 5 if fault == 3 else 0
    first = [(2, "D", [])]
    if fault in (0, 3):
        first += [(stays, "K", [(role, text)]), *((1 + stays, "R", [(NAMES[r], text)]) for r in "ua")]
    first += [(c + 5, "I" + e, [(NAMES[r], ""), *t]) for c, e, t in list(first) for r in "ua"]
    for cost, edits, kept in first:
        for more, others, end in all_repairs(rest):
            yield cost + more, edits + others, kept + end


def cheapest(turns):
    sound = (r for r in all_repairs(turns) if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in r[2])))
    cost, edits, kept = min(sound, key=lambda r: r[:2])
    text = "\n".join(f"{role}:{text}" for role, text in kept)
    return cost, edits, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("block_turns", [1, 2, 24])
def test_repair_equals_a_search_of_all_edits(block_turns):
    rng = random.Random(5)
    for _ in range(60):
        turns = [
            (rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), str(k), rng.choice([0, 0, 0, 1, 2, 3]))
            for k in range(rng.randrange(5))
        ]
        repair = Repair(block_turns)
        for turn in turns:
            repair.add(*turn)
        assert repair.result() == cheapest(turns), turns


def test_long_conversations_are_repaired_in_blocks():
    rng = random.Random(6)
    turns = [(rng.choice(["user", "assistant"]), "x", rng.choice([0, 0, 3])) for _ in range(3000)]
    results = set()
    for block_turns in (7, 24):
        repair = Repair(block_turns)
        for turn in turns:
            repair.add(*turn)
        results.add(repair.result())
    assert len(results) == 1


def test_faults_and_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi?", "x"), (1, 2, "assistant", "Hello.", "x"),
        (2, 0, "user", "Hi?", "x"), (2, 0, "user", "Hi?", "x"), (2, 4, "assistant", "cut \u000b\n", "x"), (2, 5, "assistant", " \t", "x"),
        (3, None, None, None, None), (None, None, "user", "Who?", None), (None, 1, "assistant", "No id!", None),
    ]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1][1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hi?\nassistant:Hello.").hexdigest()
    assert found[2][1:8] == (3, 1, 1, 1, 2, 8, "DDDD")
    assert found[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[3][1:8] == (0, 1, 0, 0, 0, 2, "D")
    assert found[None][1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
