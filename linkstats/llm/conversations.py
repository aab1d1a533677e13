"""Repair of conversations whose rows are blank, repeated, cut off or out of turn.

A repaired conversation has an optional system turn and then user and assistant in turns, or nothing.
The cheapest edits that lead there are found by a Viterbi search over the four places a conversation
can be at. Each place has one survivor, the best way to reach it. The survivors' edits form a tree; as
soon as all of them go back to one common ancestor, the edits up to there are settled and leave the
task, so memory holds only what is still open, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn leads from each place, by the first letter of its role.
MOVES = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
#: Survivors this much above the cheapest can't win: it could end as they do for the price of deleting a
#: system turn and inserting two turns.
HOPELESS = COSTS["D"] + 2 * COSTS["I"]
WHITE_SPACE = " \t\n\x0b\x0c\r"


class Survivor(NamedTuple):
    """The best way to a place: its cost, and its rank and tail among the survivors' edits in ASCII order.

    Of two survivors, the one with the smaller rank has the smaller edits whatever follows. With equal
    ranks one's edits begin with the other's, and the tails are what comes after the shorter one's.
    """

    cost: int
    rank: int
    tail: str
    origin: int
    edits: tuple[tuple[str, int], ...]  # letters with the place each leads to, since the row before


def _with_inserts(best: dict[int, Survivor]) -> dict[int, Survivor]:
    """The survivors after turns without text were put in wherever that is the best way to a place."""
    changed = True
    while changed:
        changed = False
        for place, way in list(best.items()):
            for initial in "ua":
                to = MOVES[initial].get(place)
                if to is not None:
                    new = Survivor(way.cost + COSTS["I"], way.rank, way.tail + "I", way.origin, (*way.edits, ("I", to)))
                    if to not in best or new[:3] < best[to][:3]:
                        best[to], changed = new, True
    return best


def _ranked(best: dict[int, Survivor]) -> tuple[int, dict[int, Survivor]]:
    """The least cost, and the survivors with costs above it and fresh ranks."""
    least = min(way.cost for way in best.values())
    best = {place: way for place, way in best.items() if way.cost <= least + HOPELESS}
    rank, base, out = -1, None, {}
    for place, way in sorted(best.items(), key=lambda item: item[1][1:3]):
        if base is None or way.rank != base.rank or not way.tail.startswith(base.tail):
            rank, base = rank + 1, way
        out[place] = way._replace(cost=way.cost - least, rank=rank, tail=way.tail[len(base.tail) :])
    return least, out


@lru_cache(maxsize=100_000)
def advance(ways: tuple[tuple[int, int, int, str], ...], initial: str, fault: str | None) -> tuple[int, dict[int, Survivor]]:
    """The survivors after one more row, given each place's cost, rank and tail before it.

    Equal costs go to the edits that come first in ASCII order, compared in full. Results are
    remembered: only few situations differ.
    """
    best: dict[int, Survivor] = {}

    def offer(place: int, way: tuple[int, int, int, str], letter: str, more: int = 0) -> None:
        new = Survivor(way[1] + COSTS[letter] + more, way[2], way[3] + letter, way[0], ((letter, place),))
        if place not in best or new[:3] < best[place][:3]:
            best[place] = new

    for way in ways:
        offer(way[0], way, "D")
        if fault in ("blank", "duplicate"):
            continue
        more = TRUNCATED_COST if fault == "truncated" else 0
        if way[0] in MOVES.get(initial, {}):
            offer(MOVES[initial][way[0]], way, "K", more)
        for role in "ua":
            if way[0] in MOVES[role]:
                offer(MOVES[role][way[0]], way, "R", more)
    return _ranked(_with_inserts(best))


class Node:
    """An edit in the tree of survivors; ``refs`` counts the edits and survivors that go back to it."""

    __slots__ = ("edit", "parent", "children", "refs")

    def __init__(self, edit: tuple | None, parent: Node | None) -> None:
        self.edit, self.parent, self.children, self.refs = edit, parent, [], 0
        if parent is not None:
            parent.children.append(self)
            parent.refs += 1


def _release(node: Node) -> None:
    node.refs -= 1
    while not node.refs and node.parent is not None:
        node.parent.children.remove(node)
        node.parent.refs -= 1
        node = node.parent


class Repair:
    """The search over one conversation: ``add`` rows in order, then ``finish``; both give settled edits."""

    def __init__(self) -> None:
        self.root = Node(None, None)
        self.cost = 0
        self.places = {START: (0, 0, "", self.root)}
        self.root.refs = 1
        self._move(*_ranked(_with_inserts({START: Survivor(0, 0, "", START, ())})), None)

    def _move(self, least: int, best: dict[int, Survivor], row: dict | None) -> None:
        self.cost += least
        places = {}
        for place, way in best.items():
            node = self.places[way.origin][3]
            for letter, to in way.edits:
                node = Node((letter, to, None if letter == "I" else row), node)
            node.refs += 1
            places[place] = (way.cost, way.rank, way.tail, node)
        for *_, node in self.places.values():
            _release(node)
        self.places = places

    def _settled(self) -> Iterator[tuple]:
        while self.root.refs == 1 and self.root.children:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root.edit

    def add(self, row: dict) -> Iterator[tuple]:
        ways = tuple((place, cost, rank, tail) for place, (cost, rank, tail, _) in self.places.items())
        self._move(*advance(ways, (row["role"] or "")[:1], row["fault"]), row)
        return self._settled()

    def finish(self) -> Iterator[tuple]:
        ends = {place: way for place, way in self.places.items() if place in (START, ASSISTANT)}
        best = min(ends, key=lambda place: ends[place][:3])
        self.cost += ends[best][0]
        for place, way in self.places.items():
            if place != best:
                _release(way[3])
        return self._settled()


def _edits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, dict | None, int]]:
    """Edits in order as ``(conv_id, edit, cost)``; a conversation ends with an edit of None and its cost."""
    repair = conv_id = None
    row_of = lambda letter, place, row: {
        "edit": letter,
        "role": None if letter == "D" else row["role"] if letter == "K" else ROLES[place],
        "text": None if letter == "D" else "" if letter == "I" else row["text"],
        "turn": row and row["turn"],
        "fault": row and row["fault"],
        "former_role": row and (row["role"] or ""),
    }
    for batch in batches:
        for row in batch.to_pylist():
            if repair is None or row["conv_id"] != conv_id:
                if repair is not None:
                    for edit in repair.finish():
                        yield conv_id, row_of(*edit), 0
                    yield conv_id, None, repair.cost
                repair, conv_id = Repair(), row["conv_id"]
            for edit in repair.add(row):
                yield conv_id, row_of(*edit), 0
    if repair is not None:
        for edit in repair.finish():
            yield conv_id, row_of(*edit), 0
        yield conv_id, None, repair.cost


EDITS = "conv_id long, step long, edit string, role string, text string, turn long, fault string, former_role string"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in EDITS.split(", "))])
    rows, step = [], 0
    for conv_id, edit, _ in _edits(batches):
        if edit is None:
            step = 0
            continue
        step += 1
        rows.append({"conv_id": conv_id, "step": step, **edit})
        if len(rows) == 1000:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema)


def _report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fresh = lambda: ({"blank": 0, "duplicate": 0, "truncated": 0}, [], hashlib.sha256())
    faults, letters, digest = fresh()
    illegal, n_turns, first_turn, last_turn, last_role, written, rows = 0, 0, None, None, None, False, []
    for conv_id, edit, cost in _edits(batches):
        if edit is None:
            gaps = last_turn - first_turn + 1 - n_turns if n_turns else 0
            rows.append({"conv_id": conv_id, "gaps": gaps, **faults, "illegal": illegal, "cost": cost, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()})
            faults, letters, digest = fresh()
            illegal, n_turns, first_turn, last_turn, last_role, written = 0, 0, None, None, None, False
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
            continue
        letters.append(edit["edit"])
        if edit["edit"] != "I":
            initial, turn = edit["former_role"][:1], edit["turn"]
            illegal += last_role is not None and last_role + initial not in ("su", "ua", "au")
            last_role = initial
            if edit["fault"]:
                faults[edit["fault"]] += 1
            if turn is not None and turn != last_turn:  # rows come by turn
                n_turns, first_turn, last_turn = n_turns + 1, turn if first_turn is None else first_turn, turn
        if edit["edit"] != "D":
            digest.update((("\n" if written else "") + f"{edit['role'] or ''}:{edit['text'] or ''}").encode())
            written = True
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _in_order(rows: DataFrame) -> DataFrame:
    """Rows dealt by conversation, sorted by turn, each with its first fault."""
    rows = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")).repartition("conv_id")
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(F.coalesce(end, F.lit("")) == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    return rows.withColumn("copy", F.row_number().over(earlier)).withColumn("fault", fault).sortWithinPartitions(*order).drop("copy")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``conv_id, turn, role, text`` at the least cost.

    One row per edit in the order of ``step``: ``edit`` is K (keep), R (give the role user or assistant), D
    (delete) or I (insert a turn without text); ``role`` and ``text`` are the repaired turn's, null where it
    is deleted. ``turn``, ``fault`` and ``former_role`` describe the row it was. A blank text or one repeated
    in its role must go; one that doesn't end in ``.``, ``!`` or ``?`` is truncated and costs more to keep. Of equally
    cheap repairs, the one whose letters come first in ASCII order is taken.

    Rows go by ``turn``, those without one first, then by role and text. A null role fits nowhere and a null
    text is blank; rows without a ``conv_id`` are one conversation. An empty table gives no edits.
    """
    return _in_order(rows).mapInArrow(_edit_rows, EDITS)


def repair_report(rows: DataFrame) -> DataFrame:
    """What :func:`repair_conversations` finds and does, one row per conversation.

    ``gaps`` counts missing turn numbers between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` rows by their first fault; ``illegal`` neighbours whose roles can't follow each other.
    ``audit`` holds the edits' letters, ``cost`` what they cost, and ``repaired_sha256`` the digest of the
    repaired turns as lines of ``role:text``.
    """
    return _in_order(rows).mapInArrow(_report_rows, REPORT)
