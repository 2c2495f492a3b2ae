"""Cheapest repair of broken conversations.

A sound conversation may open with a system message and then alternates between user and assistant,
ending with an assistant; it may also be empty.  Damaged ones are repaired by keeping, deleting,
reassigning (to user or assistant) and inserting messages, at least total cost.

Rows are dealt by conversation and sorted by turn, and each task streams through them.  The search for
the cheapest edits only needs to know, for each of four places in the grammar, the cost of the best
edits that lead there and how these rank among equals.  Up to a common cost there are few such states,
so a step is one table lookup, and what leads back to the best edits takes two bytes a message.  For a
conversation that runs over many batches, these and its messages spill to the task's scratch disk.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Costs of an edit, and of leaving a truncated message in.
DELETE, REASSIGN, INSERT, TRUNCATED = 4, 3, 3, 3

#: Bytes of one conversation that a task keeps in memory before it spills.
SPILL_BYTES = 32 << 20

# The last character of ``text`` that is not white space, or nothing.
_END = r"right(trim(TRAILING ' \t\n\u000b\u000c\r' FROM text), 1)"

# Places in the grammar: nothing yet, after the system message, after a user, after an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# Edits of one message, as written in ``_Steps``: small letters put it, or a new message, under "assistant".
_NAMES = str.maketrans("ir", "IR")


def _next_place(place: int, initial: str) -> int | None:
    """Where a message by a role of this initial leads; None if the grammar forbids it there."""
    if initial == "s":
        return _SYSTEM if place == _START else None
    if initial == "u":
        return _USER if place != _USER else None
    return _ASSISTANT if initial == "a" and place == _USER else None


def _inserted(place: int, count: int) -> tuple[int, str]:
    """The place after inserting ``count`` messages, and their edits."""
    edits = ""
    for _ in range(count):
        edits += "i" if place == _USER else "I"
        place = _ASSISTANT if place == _USER else _USER
    return place, edits


class _Steps:
    """The search for the cheapest edits as a table of states, filled as they are met.

    A state holds each place's cost above the cheapest, and its rank by the order of the edits that lead
    there.  Ranks settle ties for good: two ways to edit the same messages differ before either ends.
    A place that costs over 7 more than another can be dropped, since inserting one message and deleting
    another makes up for any difference between places.
    """

    _KEEP_WITHIN = 7

    def __init__(self) -> None:
        self.states = [((0, 0), None, None, None)]
        self.numbers = {self.states[0]: 0}
        self.known: dict[int, tuple[int, int]] = {}
        self.ways: list[tuple] = []
        self.way_numbers: dict[tuple, int] = {}
        self.moves = [self._moves(*kind) for kind in product("sua-", range(3))]

    @staticmethod
    def _moves(initial: str, fault: int) -> list[tuple[int, int, int, str]]:
        """All edits of a message as ``(from, to, cost, edits)``; ``fault`` is 1 for truncated, 2 for must go."""
        moves = {}
        for place, count in product(range(4), range(3)):
            at, before = _inserted(place, count)
            ways = [(at, DELETE, "D")]
            if fault < 2:
                other = _ASSISTANT if at == _USER else _USER
                ways.append((other, REASSIGN + fault * TRUNCATED, "r" if at == _USER else "R"))
                if (kept := _next_place(at, initial)) is not None:
                    ways.append((kept, fault * TRUNCATED, "K"))
            for to, cost, edit in ways:
                way = (cost + count * INSERT, (before + edit).translate(_NAMES), before + edit)
                moves[place, to] = min(moves.get((place, to), way), way)
        return [(a, b, cost, edits) for (a, b), (cost, _, edits) in moves.items()]

    def step(self, state: int, kind: int) -> tuple[int, int]:
        """The next state and the number of the ways back from it."""
        key = state * len(self.moves) + kind
        if key not in self.known:
            best = {}
            for a, b, cost, edits in self.moves[kind]:
                if self.states[state][a]:
                    above, rank = self.states[state][a]
                    way = (above + cost, rank, edits.translate(_NAMES), a, edits)
                    best[b] = min(best.get(b, way), way)
            least = min(way[0] for way in best.values())
            best = {b: way for b, way in best.items() if way[0] <= least + self._KEEP_WITHIN}
            order = sorted(best, key=lambda b: best[b][1:3])
            places = tuple((best[b][0] - least, order.index(b)) if b in best else None for b in range(4))
            back = tuple(best[b][3:] if b in best else None for b in range(4))
            if places not in self.numbers:
                self.numbers[places] = len(self.states)
                self.states.append(places)
            if back not in self.way_numbers:
                self.way_numbers[back] = len(self.ways)
                self.ways.append(back)
            self.known[key] = self.numbers[places], self.way_numbers[back]
        return self.known[key]

    def finish(self, state: int) -> tuple[int, str]:
        """The place where the cheapest edits end, and the messages to insert behind the last one."""
        missing = {_START: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}
        reached = [p for p in range(4) if self.states[state][p]]
        place = min(reached, key=lambda p: (self.states[state][p][0] + missing[p] * INSERT, self.states[state][p][1]))
        return place, _inserted(place, missing[place])[1]


class _Pages:
    """A list of arrays or frames that moves to the task's scratch disk once it outgrows its memory."""

    def __init__(self, limit: int) -> None:
        self.limit = limit
        self.kept: list = []
        self.places: list[int] = []
        self.size, self.file = 0, None

    def append(self, page: object, size: int) -> None:
        self.size += size
        self.kept.append(page)
        if self.size > self.limit:
            # The file has no name and goes with its task; a repeated task writes its own.
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            for kept in self.kept:
                self.places.append(self.file.tell())
                pickle.dump(kept, self.file, pickle.HIGHEST_PROTOCOL)
            self.kept, self.size = [], 0

    def __len__(self) -> int:
        return len(self.places) + len(self.kept)

    def __getitem__(self, k: int) -> object:
        if k >= len(self.places):
            return self.kept[k - len(self.places)]
        self.file.seek(self.places[k])
        return pickle.load(self.file)


def _ways_back(steps: _Steps, ways: list[int], place: int, after: str) -> tuple[int, list[str]]:
    """The edits of each message of a run that ends in ``place``, and the place before the run.

    ``after`` holds the edits behind its last message.
    """
    edits = []
    for way in reversed(ways):
        place, edit = steps.ways[way][place]
        edits.append(edit + after)
        after = ""
    return place, edits[::-1]


def _edited(rows: pd.DataFrame, edits: list[str], places: list[int]) -> pd.DataFrame:
    """The script for ``rows``: one row per edit.  ``places`` has the number of each row's first edit."""
    sizes = np.array([len(e) for e in edits])
    flat = np.array(list("".join(edits)), dtype="U1")
    source = np.repeat(np.arange(len(rows)), sizes)
    within = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    new = np.isin(flat, ["I", "i"])
    made = rows.take(source).reset_index(drop=True)
    role = np.where(np.isin(flat, ["I", "R"]), "user", "assistant").astype(object)
    role = np.where(flat == "K", made["sent_role"].to_numpy(object), role)
    return pd.DataFrame(
        {
            "conv": made["conv"],
            "has_conv": made["has_conv"],
            "place": np.repeat(np.array(places, np.int64), sizes) + within,
            "edit": np.char.upper(flat).astype(object),
            "fault": np.where(new, None, made["fault"].to_numpy(object)),
            "turn": made["turn"],
            "has_turn": made["has_turn"].to_numpy() & ~new,
            "sent_role": np.where(new, None, made["sent_role"].to_numpy(object)),
            "role": np.where(flat == "D", None, role),
            "text": np.where(new, "", made["text"].to_numpy(object)),
        }
    )


def _places(edits: list[str], first: int = 0) -> list[int]:
    """The number of each message's first edit in its conversation."""
    return (first + np.cumsum([0, *(len(e) for e in edits[:-1])])).tolist() if edits else []


class _OpenConversation:
    """The conversation that a task is in the middle of, over any number of batches."""

    def __init__(self, steps: _Steps, key: tuple, limit: int) -> None:
        self.steps, self.key, self.limit, self.state = steps, key, limit, 0
        self.rows, self.ways = _Pages(limit), _Pages(limit)

    def add(self, rows: pd.DataFrame) -> None:
        ways = np.empty(len(rows), np.uint16)
        for i, kind in enumerate(rows["kind"].tolist()):
            self.state, ways[i] = self.steps.step(self.state, kind)
        self.rows.append(rows, int(rows["text"].str.len().sum()) * 2 + 200 * len(rows))
        self.ways.append(ways, ways.nbytes)

    def script(self) -> Iterator[pd.DataFrame]:
        """Its edits, traced back from the end and then written from the beginning."""
        place, after = self.steps.finish(self.state)
        edits = _Pages(self.limit)
        for k in reversed(range(len(self.ways))):
            place, page = _ways_back(self.steps, self.ways[k].tolist(), place, after)
            edits.append(page, 60 * len(page))
            after = ""
        first = 0
        for k in range(len(self.rows)):
            page = edits[len(edits) - 1 - k]
            yield _edited(self.rows[k], page, _places(page, first))
            first += sum(map(len, page))


def _repair(frames: Iterator[pd.DataFrame], spill_bytes: int) -> Iterator[pd.DataFrame]:
    """The scripts of all conversations of a task, whose rows arrive in order."""
    steps, open_ = _Steps(), None
    for frame in frames:
        if frame.empty:
            continue
        keys = list(zip(frame["has_conv"].tolist(), frame["conv"].tolist()))
        heads = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1])]
        if open_ and open_.key == keys[0]:
            begun = heads[1] if len(heads) > 1 else len(keys)
            open_.add(frame.iloc[:begun])
            heads = heads[1:]
        if not heads:
            continue
        if open_:
            yield from open_.script()
        # All but the last conversation of a batch are whole, and are written together.
        kinds, edits, places = frame["kind"].tolist(), [], []
        for a, b in zip(heads, heads[1:]):
            state, ways = 0, []
            for kind in kinds[a:b]:
                state, way = steps.step(state, kind)
                ways.append(way)
            own = _ways_back(steps, ways, *steps.finish(state))[1]
            edits += own
            places += _places(own)
        if edits:
            yield _edited(frame.iloc[heads[0] : heads[-1]], edits, places)
        open_ = _OpenConversation(steps, keys[heads[-1]], spill_bytes)
        open_.add(frame.iloc[heads[-1] :])
    if open_:
        yield from open_.script()


def _kind(role: Column, fault: Column) -> Column:
    """The number of a message's kind in ``_Steps``: its role's initial, and whether it may stay."""
    initial = F.substring(role, 1, 1)
    initial = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return initial * 3 + F.when(fault.isNull(), 0).when(fault == "truncated", 1).otherwise(2)


def repair_conversations(
    conversations: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    spill_bytes: int = SPILL_BYTES,
) -> DataFrame:
    """The cheapest edits that make every conversation sound, as one row per message and insertion.

    Messages are taken by turn, nulls first, and rows of one turn by role and text.  A message's first
    ``fault`` is ``blank`` (nothing but white space), ``duplicate`` (role and text seen earlier in the
    conversation) or ``truncated`` (it does not end in ``. ! ?``).  Blank and duplicate ones must go.  A
    null role or text counts as one space.  Of several cheapest repairs, the one whose edits sort first
    is taken.

    Returns ``conv_id, place`` (from 0), ``edit`` (K keep, D delete, R reassign, I insert), ``fault,
    turn, sent_role`` (null for insertions), ``role`` (after the repair; null if deleted) and ``text``.
    The rows of a conversation follow one another in order within one partition.  Other columns are not
    read.  A conversation of over ``spill_bytes`` is held on the task's scratch disk.
    """
    conv, turn = F.col(conversation_column), F.col(turn_column)
    types = {c: conversations.schema[c].dataType for c in (conversation_column, turn_column)}
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_column, text_column))
    # Nulls travel beside their column, so that pandas keeps whole numbers whole.
    rows = conversations.select(
        F.coalesce(conv.cast("string"), F.lit("")).alias("conv"), conv.isNotNull().alias("has_conv"),
        F.coalesce(turn.cast("long"), F.lit(0)).alias("turn"), turn.isNotNull().alias("has_turn"),
        role.alias("sent_role"), text.alias("text"),
    ).repartition("conv", "has_conv")
    same = Window.partitionBy("conv", "has_conv", "sent_role", "text").orderBy("has_turn", "turn")
    end = F.expr(_END)
    fault = (
        F.when(end == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")
    )
    judged = rows.withColumn("fault", fault).withColumn("kind", _kind(F.col("sent_role"), F.col("fault")))
    ordered = judged.sortWithinPartitions("has_conv", "conv", "has_turn", "turn", "sent_role", "text")
    script = ordered.mapInPandas(
        lambda frames: _repair(frames, spill_bytes),
        "conv string, has_conv boolean, place long, edit string, fault string, turn long, has_turn boolean, "
        "sent_role string, role string, text string",
    )
    return script.select(
        F.when(F.col("has_conv"), F.col("conv")).cast(types[conversation_column]).alias("conv_id"),
        "place", "edit", "fault",
        F.when(F.col("has_turn"), F.col("turn")).cast(types[turn_column]).alias("turn"),
        "sent_role", "role", "text",
    )


class _Summary:
    """Running figures of one conversation's script."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.initial = None
        self.audit: list[str] = []
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, edit: str, fault: str | None, turn: int | None, sent_role: str | None, role: str | None, text: str) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "D": DELETE, "R": REASSIGN, "I": INSERT}[edit]
        if fault:
            self.faults[fault] += 1
            self.cost += TRUNCATED * (fault == "truncated" and edit != "D")
        if sent_role is not None:
            self.illegal += self.initial is not None and self.initial + sent_role[:1] not in ("su", "ua", "au")
            self.initial = sent_role[:1]
        if turn is not None:
            self.turns += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        if role is not None:
            self.digest.update(f"{chr(10) * self.begun}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        # A gap may be wider than a long can tell.
        return (min(gaps, 2**63 - 1), *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def summarise_repairs(script: DataFrame) -> DataFrame:
    """One row per conversation of a script that comes straight from ``repair_conversations``.

    ``gaps`` counts the turns missing between the first and the last, ``blank, duplicate, truncated`` the
    messages with that fault, ``illegal`` the neighbours as sent whose roles may not follow each other.
    ``cost`` and ``audit`` are those of the edits; ``repaired_sha256`` digests the repaired messages as
    ``role:text`` lines.  Texts are digested as they pass, never gathered.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, summary = None, None
        for frame in frames:
            done = []
            columns = (frame[c].tolist() for c in ("conv", "edit", "fault", "turn", "sent_role", "role", "text", "place"))
            for conv, edit, fault, turn, sent_role, role, text, place in zip(*columns):
                if place == 0:
                    if summary:
                        done.append((current, *summary.row()))
                    current, summary = conv, _Summary()
                summary.add(edit, fault, None if turn is None else int(turn), sent_role, role, text)
            yield pd.DataFrame(done, columns=["conv", *names])
        if summary:
            yield pd.DataFrame([(current, *summary.row())], columns=["conv", *names])

    conv_type = script.schema["conv_id"].dataType
    texts = script.withColumn("conv", F.col("conv_id").cast("string")).withColumn("turn", F.col("turn").cast("string"))
    numbers = ", ".join(f"{n} long" for n in names[:6])
    report = texts.drop("conv_id").mapInPandas(run, f"conv string, {numbers}, audit string, repaired_sha256 string")
    return report.select(F.col("conv").cast(conv_type).alias("conv_id"), *names)
