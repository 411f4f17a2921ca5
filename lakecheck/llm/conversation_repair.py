"""Repair the structure of chat conversations with the cheapest edits.

A repaired conversation is an optional system message and then one or more exchanges of a user and an assistant
message, or it is empty.  A Viterbi search over the messages finds the edits of least total cost: every message is
kept, given another role or deleted, and empty messages can be inserted.  The best edits to each state so far form
a tree of steps that point back to the step before them and count the steps that follow.  Once all states share an
ancestor, the edits up to it are final and leave memory.  So a worker holds the undecided end of one conversation
only, however long the conversation is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACES = " \t\n\x0b\f\r"

#: What the repaired messages end with so far: nothing, a system, a user or an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
#: A conversation may end here.
COMPLETE = (START, ASSISTANT)
#: The message that must come next, as its state and role; at the start a system message may be kept as well.
NEXT = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
_INITIALS = {"user": "u", "assistant": "a"}


class Move(NamedTuple):
    """Edits from one state to another: some insertions, then the edit of the next message if there is one."""

    source: int
    target: int
    cost: int
    edits: str


def _insertions() -> list[Move]:
    """None, one or two insertions from each state; more would lead back to a state already passed."""
    moves = []
    for source in NEXT:
        state = source
        for count in range(3):
            moves.append(Move(source, state, INSERT_COST * count, INSERT * count))
            state = NEXT[state][0]
    return moves


def moves_over(initial: str, fault: str | None) -> list[Move]:
    """The best move between each two states over a message with this role initial and fault."""
    best: dict[tuple[int, int], Move] = {}
    for before in _insertions():
        after = [(before.target, DELETE_COST, DELETE)]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            state, role = NEXT[before.target]
            after.append((state, extra, KEEP) if initial == _INITIALS[role] else (state, extra + REROLE_COST, REROLE))
            if initial == "s" and before.target == START:
                after.append((SYSTEM, extra, KEEP))
        for target, cost, edit in after:
            move = Move(before.source, target, before.cost + cost, before.edits + edit)
            key = move.source, target
            if key not in best or (move.cost, move.edits) < (best[key].cost, best[key].edits):
                best[key] = move
    return list(best.values())


_MOVES = {(initial, fault): moves_over(initial, fault)
          for initial in ("s", "u", "a", "") for fault in (None, BLANK, DUPLICATE, TRUNCATED)}
_ENDINGS = [move for move in _insertions() if move.target in COMPLETE]


class Step:
    """One move in the tree: it points back to the step before it and lists the steps that follow it."""

    __slots__ = ("before", "followers", "edits", "message", "source")

    def __init__(self, before: Step | None, source: int = START, edits: str = "", message: object = None):
        self.before, self.source, self.edits, self.message = before, source, edits, message
        self.followers: list[Step] = []
        if before is not None:
            before.followers.append(self)


class Edit(NamedTuple):
    """One edit: its letter, the role after it and the message, which an insertion does not have."""

    letter: str
    role: str | None
    message: object


class Repair:
    """The cheapest edits of one conversation, found while its messages arrive.

    Of equally cheap edits the ones whose letters come first in ASCII order are taken.  No survivor's letters begin
    with all letters of another one, because each covers the same messages and ends with the edit of the last one.
    Their order therefore stays what it was at their first difference, and the rank kept with every survivor
    compares the whole undecided edits.
    """

    def __init__(self) -> None:
        self.root = Step(None)
        #: state -> cost, rank among the survivors' letters, last step
        self.survivors = {START: (0, 0, self.root)}

    def add(self, initial: str, fault: str | None, message: object) -> Iterator[Edit]:
        """Take the next message; return the edits that have become final."""
        self._advance(_MOVES[initial if initial in ("s", "u", "a") else "", fault], message)
        return self._settled()

    def finish(self) -> Iterator[Edit]:
        """All edits that are left, with the messages missing at the end inserted."""
        self._advance(_ENDINGS, None)
        _, _, step = min(self.survivors.values(), key=lambda x: x[:2])
        steps = []
        while step is not self.root:
            steps.append(step)
            step = step.before
        for step in reversed(steps):
            yield from _edits(step)

    def _advance(self, moves: list[Move], message: object) -> None:
        best: dict[int, tuple[int, int, str, Move]] = {}
        for move in moves:
            if move.source in self.survivors:
                cost, rank, _ = self.survivors[move.source]
                found = cost + move.cost, rank, move.edits, move
                if move.target not in best or found[:3] < best[move.target][:3]:
                    best[move.target] = found
        done = best.get(ASSISTANT)
        if done is not None:
            # After a complete exchange everything is possible that is possible from these states, but for keeping
            # one system message, which saves one deletion at most.
            for state, saved in ((START, DELETE_COST), (SYSTEM, 0)):
                if state in best and best[state][0] > done[0] + saved:
                    del best[state]
        order = sorted(best, key=lambda state: best[state][1:3])
        before = self.survivors
        self.survivors = {}
        for rank, state in enumerate(order):
            cost, _, edits, move = best[state]
            self.survivors[state] = cost, rank, Step(before[move.source][2], move.source, edits, message)
        for _, _, step in before.values():
            if not step.followers:
                _drop(step)

    def _settled(self) -> Iterator[Edit]:
        """Emit the moves that all survivors share."""
        while len(self.root.followers) == 1 and self.root.followers[0].followers:
            step = self.root.followers[0]
            self.root.followers = []
            step.before = None
            self.root = step
            yield from _edits(step)


def _drop(step: Step) -> None:
    """Free a step that nothing follows, and those before it that only led to it."""
    while step.before is not None and not step.followers:
        before, step.before = step.before, None
        before.followers.remove(step)
        step = before


def _edits(step: Step) -> Iterator[Edit]:
    state = step.source
    for letter in step.edits:
        if letter == INSERT:
            state, role = NEXT[state]
            yield Edit(letter, role, None)
        else:
            yield Edit(letter, NEXT[state][1] if letter == REROLE else None, step.message)


def find_faults(turns: DataFrame) -> DataFrame:
    """Add ``fault`` to each message: its first fault of blank, duplicate and truncated, or NULL.

    A blank text has nothing but ASCII white space.  A duplicate has the role and text of an earlier message of its
    conversation; messages are in the order of ``turn`` (NULL first), and of role and text where turns are equal.  The
    last character of a truncated text, before white space, is not a full stop, question or exclamation mark.
    """
    text = F.rtrim(F.col("text"), F.lit(_SPACES))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(F.coalesce(text, F.lit("")) == "", BLANK)
             .when(F.row_number().over(copies) > 1, DUPLICATE)
             .when(~F.right(text, F.lit(1)).isin(".", "?", "!"), TRUNCATED))
    return turns.withColumn("fault", fault)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order.

    ``turns`` has conv_id, turn, role and text; other columns are not read.  Returns one row per edit: conv_id, place
    (from 0), edit ('K' keep, 'R' change the role, 'D' delete, 'I' insert), cost, role and text after the edit,
    and turn, old_role and fault of the message (see :func:`find_faults`), which an insertion does not have.
    Without the rows whose edit is 'D' this is the repaired conversation.  All rows of a conversation are in one
    partition, in order.

    A role counts by its first letter.  NULL texts are blank, NULL roles are none of the three, NULL conv_ids are one
    conversation, and repeated rows are duplicates.  No messages give no rows.  One task reads a whole conversation, as
    its edits depend on each other, but holds only the undecided ones.
    """
    name = next(x for x in turns.columns if x.lower() == "conv_id")
    kind = turns.schema[name].dataType.simpleString()
    parted = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = find_faults(parted).sortWithinPartitions(
        *(F.col(x).asc_nulls_first() for x in ("conv_id", "turn", "role", "text")))
    return ordered.withColumn("turn", F.col("turn").cast("long")).mapInArrow(
        _repair_rows, f"conv_id {kind}, place long, edit string, cost int, role string, text string, turn long, "
                      "old_role string, fault string")


_OUTPUT_ROWS = 2048


def _repair_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    repair, current, place, kinds = None, None, 0, None

    def take(edits: Iterable[Edit]) -> None:
        nonlocal place
        for edit in edits:
            turn, role, text, fault = edit.message or (None, None, "", None)
            cost = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit.letter]
            if fault == TRUNCATED and edit.letter != DELETE:
                cost += TRUNCATED_COST
            rows.append((current, place, edit.letter, cost, edit.role or role, text, turn, role, fault))
            place += 1

    def batch() -> pa.RecordBatch:
        columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)]
        rows.clear()
        return pa.record_batch(columns, ["conv_id", "place", "edit", "cost", "role", "text", "turn", "old_role", "fault"])

    text_type = pa.string()
    for part in batches:
        kinds = [part.schema.field("conv_id").type, pa.int64(), text_type, pa.int32(), text_type, text_type,
                 pa.int64(), text_type, text_type]
        for low in range(0, part.num_rows, _OUTPUT_ROWS):
            columns = part.slice(low, _OUTPUT_ROWS).to_pydict()
            for conv, turn, role, text, fault in zip(*(columns[x] for x in ("conv_id", "turn", "role", "text", "fault")),
                                                     strict=True):
                if repair is None or conv != current:
                    if repair is not None:
                        take(repair.finish())
                    repair, current, place = Repair(), conv, 0
                take(repair.add((role or "")[:1], fault, (turn, role, text, fault)))
                if len(rows) >= _OUTPUT_ROWS:
                    yield batch()
    if repair is not None:
        take(repair.finish())
    if rows:
        yield batch()

