"""Repair the structure of chat conversations with the fewest and cheapest edits.

A sound conversation is empty, or has turns of user and assistant in alternation from a user's to
an assistant's, after at most one system turn. Each turn can be kept, given another role or
deleted, and empty turns can be inserted. Depth-first branch and bound finds the cheapest edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs of edits, and of a truncated turn that stays
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)  # the first fault of a turn

# Where a conversation can stand, and where each role that may come next leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# The place after a turn whose role can be chosen: a user's or an assistant's.
SPOKEN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (START, ASSISTANT)

SPACE = " \t\n\x0b\x0c\r"


class Way(NamedTuple):
    """Edits that lead to a place: cheaper ones first, then those least in ASCII order."""

    cost: int
    begun: int  # rank of the edits before this block
    edits: str  # initials of Keep, Rerole, Delete and Insert


def _moves(turn: tuple[str, int] | None, place: int) -> Iterator[tuple[int, str, int]]:
    """Cost, initial and next place of every edit of a turn; without one, only an insert."""
    yield INSERT, "I", SPOKEN[place]
    if turn is None:
        return
    initial, fault = turn
    yield DELETE, "D", place
    if fault not in (BLANK, DUPLICATE):
        stays = TRUNCATED if fault == CUT_OFF else 0
        yield REROLE + stays, "R", SPOKEN[place]
        if initial in NEXT[place]:
            yield stays, "K", NEXT[place][initial]


def cheapest_edits(turns: list[tuple[str, int]], begins: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple[int, Way]]:
    """The best way through ``turns``, pairs of a role's initial and a fault.

    ``begins`` has the cost and edits of the best way to each place before these turns. Returns,
    for each place that can be reached, the place begun at and the way; after the ``last`` turns,
    only the best way to a sound conversation.

    Of two ways to a node, the better one stays better whatever follows: both have edited the same
    turns, so neither's edits are the beginning of the other's unless it costs less. The table of
    the best ways to all nodes therefore cuts off every other one.
    """
    ranks = {place: k for k, place in enumerate(sorted(begins, key=lambda p: begins[p][1]))}
    # What the turns from each one on cost at least, wherever they stand.
    least = [0] * (len(turns) + 1)
    for k in range(len(turns) - 1, -1, -1):
        initial, fault = turns[k]
        least[k] = least[k + 1] + (DELETE if fault else 0 if initial in ("s", "u", "a") else REROLE)
    found: dict[int, tuple[int, Way]] = {}
    reached: dict[tuple[int, int], Way] = {}
    starts = sorted(((Way(cost, ranks[p], ""), p) for p, (cost, _) in begins.items()), reverse=True)
    stack = [(way, 0, place, place) for way, place in starts]
    goals = 1 if last else len(NEXT)
    while stack:
        way, k, place, origin = stack.pop()
        if (k, place) in reached and reached[k, place] <= way:
            continue
        if len(found) == goals and all(best.cost < way.cost + least[k] for _, best in found.values()):
            continue
        reached[k, place] = way
        if k == len(turns):
            goal = START if last else place
            if (not last or place in COMPLETE) and (goal not in found or way < found[goal][1]):
                found[goal] = origin, way
            if not last:
                continue  # inserts belong to the turn after them
        steps = [
            (Way(way.cost + cost, way.begun, way.edits + edit), k + (edit != "I"), after, origin)
            for cost, edit, after in _moves(turns[k] if k < len(turns) else None, place)
        ]
        # The most promising edit is followed first.
        stack += sorted(steps, reverse=True)
    return found


class Repair:
    """One conversation, searched in blocks of turns: a long one is never held whole, and the
    search, which can grow steeply with the number of turns, stays short.

    After a block, the best edits so far are kept for each place, with a running digest of the
    repaired turns.
    """

    def __init__(self, block_turns: int):
        self._size = block_turns
        self._turns: list[tuple[str, str, int]] = []
        self._ways = {START: (0, "", hashlib.sha256())}

    def add(self, role: str, text: str, fault: int) -> None:
        if len(self._turns) == self._size:
            self._search(last=False)
        self._turns.append((role, text, fault))

    def result(self) -> tuple[int, str, str]:
        """Cost, edits and digest of the whole conversation."""
        self._search(last=True)
        cost, audit, digest = self._ways[START]
        return cost, audit, digest.hexdigest()

    def _search(self, last: bool) -> None:
        begins = {place: (cost, audit) for place, (cost, audit, _) in self._ways.items()}
        ways = {}
        for place, (origin, way) in cheapest_edits([(r[:1], f) for r, _, f in self._turns], begins, last).items():
            _, before, digest = self._ways[origin]
            digest = digest.copy()
            written = bool(before.strip("D"))
            for line in self._repaired(way.edits, origin):
                digest.update(f"{chr(10) if written else ''}{line}".encode("utf-8", "replace"))
                written = True
            ways[place] = way.cost, before + way.edits, digest
        self._ways, self._turns = ways, []

    def _repaired(self, edits: str, place: int) -> Iterator[str]:
        turns = iter(self._turns)
        for edit in edits:
            role, text, _ = ("", "", SOUND) if edit == "I" else next(turns)
            if edit == "D":
                continue
            place = NEXT[place][role[:1]] if edit == "K" else SPOKEN[place]
            yield f"{role if edit == 'K' else ROLES[place]}:{text}"


def first_fault(text: Column, seen: Column) -> Column:
    """The first fault of a turn; ``seen`` tells whether its role and text came before."""
    said = F.rtrim(text, F.lit(SPACE))
    return (
        F.when(said == "", BLANK).when(seen, DUPLICATE)
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(SOUND)
    )


class _Conversation:
    """Counts and repair of the turns of one conversation, taken in order."""

    def __init__(self, conv_id, block_turns: int):
        self.conv_id, self._repair = conv_id, Repair(block_turns)
        self._faults, self._illegal, self._initial = [0] * 4, 0, None
        self._first = self._last = None
        self._numbers = 0

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        if turn is not None and turn != self._last:
            self._first = turn if self._first is None else self._first
            self._last = turn
            self._numbers += 1
        self._faults[fault] += 1
        self._illegal += self._initial is not None and self._initial + role[:1] not in ("su", "ua", "au")
        self._initial = role[:1]
        self._repair.add(role, text, fault)

    def row(self) -> tuple:
        gaps = self._last - self._first + 1 - self._numbers if self._numbers else 0
        return self.conv_id, gaps, *self._faults[1:], self._illegal, *self._repair.result()


def repair_conversations(turns: DataFrame, block_turns: int = 24) -> DataFrame:
    """Find the faults of every conversation and the cheapest edits that mend its structure.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are taken in order of ``turn`` (nulls first), then role and text. Null roles and texts count as
    one space. A role is known by its initial; a turn without a known one can't be kept as it is.
    Repeated rows are duplicates, and rows without ``conv_id`` form one conversation. An empty
    table gives an empty result.

    Returns per conversation: ``gaps`` (missing numbers between the first and last turn), how many
    turns are ``blank``, else ``duplicate`` (role and text came before), else ``truncated`` (no
    final ``.``, ``!`` or ``?``), ``illegal`` (neighbours whose roles may not follow each other),
    ``cost`` and ``audit``, the initials of the edits, and ``repaired_sha256`` of the repaired
    turns as lines ``role:text``.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    # One shuffle: the search for repeated turns and the final order both sort within it.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = (
        rows.repartition("conv_id")
        .withColumn("fault", first_fault(F.col("text"), F.row_number().over(same) > 1))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names = ["conv_id", *counts, "audit", "repaired_sha256"]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done, types = None, [], []

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        for batch in batches:
            types = [batch["conv_id"].type, *[pa.int64()] * len(counts), pa.string(), pa.string()]
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = _Conversation(conv_id, block_turns)
                current.add(*turn)
            if done:
                yield table()
                done = []
        if current is not None:
            done = [current.row()]
            yield table()

    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = ", ".join([f"conv_id {kind}", *(f"{c} long" for c in counts), "audit string", "repaired_sha256 string"])
    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInArrow(repaired, schema)
