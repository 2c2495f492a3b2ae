"""Conversation repair against a search over all edits, on made-up conversations."""

import hashlib
import random
import re

import pytest

from tests.helpers import rows_of
from wayfold.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string"


def _sort_key(row):
    return (row[1] is not None, row[1] or 0, *((" " if x is None else x).encode() for x in row[2:]))


def _plain(rows):
    """The expected report row of one conversation, by trying every edit with memory of the best endings."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for _, t, r, x in sorted(rows, key=_sort_key)]
    seen, faults = set(), []
    for _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    places = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {(len(rows), p): (0, "", ()) if p in ("", "a") else None for p in places}

    def better(options):
        return min((o for o in options if o), default=None, key=lambda o: o[:2])

    def then(cost, edit, message, rest):
        return rest and (rest[0] + cost, edit + rest[1], (message, *rest[2]) if message else rest[2])

    for i in range(len(rows), -1, -1):
        options = {p: [] for p in places}
        for p in places:
            if i == len(rows):
                options[p].append(best[i, p])
                continue
            _, role, text = rows[i]
            options[p].append(then(4, "D", None, best[i + 1, p]))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                if role[:1] and role[:1] in places[p]:
                    options[p].append(then(extra, "K", f"{role}:{text}", best[i + 1, role[0]]))
                new = "assistant" if p == "u" else "user"
                options[p].append(then(3 + extra, "R", f"{new}:{text}", best[i + 1, new[0]]))
        for _ in range(3):  # Insertions lead from one place to another before the same message.
            for p in places:
                best[i, p] = better(options[p])
            for p in places:
                new = "assistant" if p == "u" else "user"
                options[p].append(then(3, "I", f"{new}:", best[i, new[0]]))
        for p in places:
            best[i, p] = better(options[p])
    cost, audit, repaired = best[0, ""]
    turns = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, faults.count("blank"), faults.count("duplicate"),
        faults.count("truncated"), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest(),
    )


def _conversations(count, longest, seed):
    """Made-up conversations with every fault, odd roles, nulls, repeated turns and repeated rows."""
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 6 + ["system", "system", "tool", None, "", "agent", "User"]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Été …", "Fine. \t", *(f"Text {i}." for i in range(30))]
    rows = []
    for conv in range(count):
        for turn in range(rng.randint(1, longest)):
            at = rng.choice([turn] * 8 + [None, turn + 5])
            rows += [(conv or None, at, rng.choice(roles), rng.choice(texts))] * rng.choice([1] * 9 + [2])
    return rows


@pytest.mark.parametrize("batch,spill", [("10000", 32 << 20), ("7", 300)])
def test_repairs_equal_a_full_search(spark, batch, spill):
    rows = _conversations(400, 12, seed=1) + [(9000, *r[1:]) for r in _conversations(1, 400, seed=5)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = C.summarise_repairs(C.repair_conversations(spark.createDataFrame(rows, SCHEMA), spill_bytes=spill)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    by_conversation = {}
    for row in rows:
        by_conversation.setdefault(row[0], []).append(row)
    assert {r.conv_id: tuple(r)[1:] for r in found} == {k: _plain(v) for k, v in by_conversation.items()}
    assert len(found) == len(by_conversation)


def test_pages_come_back_in_any_order_after_a_spill():
    pages = C._Pages(10)
    for k in range(9):
        pages.append([k], 4)
    assert pages.file and [pages[k] for k in reversed(range(9))] == [[k] for k in reversed(range(9))]


def test_a_script_shows_every_message_and_insertion(spark):
    # A made-up chat: its opening question is missing, and one answer came twice.
    rows = [(1, 1, "assistant", "Hello."), (1, 2, "user", "Bye."), (1, 3, "assistant", "Bye!"), (1, 3, "assistant", "Bye!")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", edit string")
    assert rows_of(C.repair_conversations(frame)) == rows_of(
        spark.createDataFrame(
            [
                (1, 0, "I", None, None, None, "user", ""), (1, 1, "K", None, 1, "assistant", "assistant", "Hello."),
                (1, 2, "K", None, 2, "user", "user", "Bye."), (1, 3, "K", None, 3, "assistant", "assistant", "Bye!"),
                (1, 4, "D", "duplicate", 3, "assistant", None, "Bye!"),
            ],
            "conv_id long, place long, edit string, fault string, turn long, sent_role string, role string, text string",
        )
    )
    assert C.summarise_repairs(C.repair_conversations(frame.limit(0))).count() == 0
