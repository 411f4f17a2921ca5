"""Conversation repair against a search over all edit sequences, on made-up chat messages."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from lakecheck.llm.conversation_repair import BLANK, DUPLICATE, TRUNCATED, Repair, Step, repair_conversations

SPACES = " \t\n\x0b\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def faults_of(messages):
    seen, faults = set(), []
    for role, text in messages:
        end = (text or "").rstrip(SPACES)
        faults.append(BLANK if not end else DUPLICATE if (role, text) in seen
                      else TRUNCATED if end[-1] not in ".?!" else None)
        seen.add((role, text))
    return faults


def cheapest(messages):
    """(cost, letters, messages after the edits) by trying every edit, with at most two insertions in a row."""
    faults = faults_of(messages)
    best = None
    insertions = [x for n in range(3) for x in itertools.product(("user", "assistant"), repeat=n)]

    def search(at, cost, letters, out):
        nonlocal best
        if best is not None and cost > best[0]:
            return
        for added in insertions:
            roles = [*out, *((role, "") for role in added)]
            price, edits = cost + 3 * len(added), letters + "I" * len(added)
            if at == len(messages):
                if re.fullmatch("(s?(ua)+)?", "".join((role or " ")[:1] for role, _ in roles)):
                    found = price, edits, roles
                    if best is None or found[:2] < best[:2]:
                        best = found
                continue
            role, text = messages[at]
            search(at + 1, price + 4, edits + "D", roles)
            if faults[at] not in (BLANK, DUPLICATE):
                price += 3 * (faults[at] == TRUNCATED)
                search(at + 1, price, edits + "K", [*roles, (role, text)])
                for new in ("user", "assistant"):
                    search(at + 1, price + 3, edits + "R", [*roles, (new, text)])

    search(0, 0, "", [])
    return best


def repaired(rows):
    """conv_id -> (cost, letters, messages) of the operator's output."""
    out = {}
    for r in sorted(rows, key=lambda r: (str(r.conv_id), r.place)):
        cost, letters, messages = out.get(r.conv_id, (0, "", []))
        kept = [] if r.edit == "D" else [(r.role, r.text)]
        out[r.conv_id] = cost + r.cost, letters + r.edit, messages + kept
    return out


def test_edits_are_the_cheapest_of_all(spark):
    pick = random.Random(3)
    # Made-up messages: few roles and texts, so that faults and ties are common.
    made_up = [[(pick.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                 pick.choice(["Yes.", "No?", "Well", "Fine! ", "\t", "", None, "a.", "b.", "c.", "d.", "e."]))
                for _ in range(pick.randint(1, 4))] for _ in range(120)]
    rows = [(conv, turn, role, text, "x") for conv, messages in enumerate(made_up)
            for turn, (role, text) in enumerate(messages)]
    pick.shuffle(rows)
    got = repaired(repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == {conv: cheapest(messages) for conv, messages in enumerate(made_up)}


def test_missing_values_equal_turns_and_no_rows(spark):
    rows = [(None, None, "user", "Hi.", ""), (None, None, "assistant", "Hello.", ""), (7, 2, "assistant", "b.", ""),
            (7, 2, "user", "a.", ""), (7, None, "system", "s.", ""), (7, 2, "user", "a.", "")]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "place").collect()
    # Equal turns are ordered by role: assistant before user.
    assert repaired(found)[None] == (6, "IKKI", [("user", ""), ("assistant", "Hello."), ("user", "Hi."), ("assistant", "")])
    assert [r.fault for r in found if r.conv_id == 7 and r.edit != "I"] == [None, None, None, DUPLICATE]
    assert repaired(found)[7][:2] == (10, "KIKKDI")
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def tree_size(step: Step) -> int:
    size, waiting = 0, [step]
    while waiting:
        step = waiting.pop()
        size += 1
        waiting += step.followers
    return size


@pytest.mark.parametrize("kinds", ["ua", "uaa", "uuaau"])
def test_decided_edits_leave_memory(kinds):
    repair, given = Repair(), 0
    for at in range(30_000):
        given += sum(edit.letter != "I" for edit in repair.add(kinds[at % len(kinds)], None, at))
        assert at - given < 50
    assert tree_size(repair.root) < 100
    assert given + sum(edit.letter != "I" for edit in repair.finish()) == 30_000


def test_a_long_tie_is_decided_at_the_end():
    # Users only: changing every second role costs as much as starting with one inserted answer.
    repair = Repair()
    letters = "".join(edit.letter for at in range(20_001) for edit in repair.add("u", None, at))
    letters += "".join(edit.letter for edit in repair.finish())
    assert letters == "KI" + "KR" * 10_000
