"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then turns of user and assistant
in alternation.  Every turn may stay, get another role or go, and turns may be inserted.  A
dynamic program finds the cheapest edits and, of those, the ones whose initials come first in
ASCII.  Edit histories are linked nodes that share their beginnings.  Each node knows its
ancestors at distances of 1, 2, 4, ... and a rolling hash of its whole history, so two histories
of equal cost are compared by a search for their longest common beginning.  What the hashes call
equal is verified.

Conversations may have any length.  Their turns are cut into stretches, for which all ways to pass
are found in parallel.  Joining the stretches of one conversation is the same program again,
with a stretch in the place of a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyscan.llm.common import written

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # of a truncated turn that is not deleted
ROLES = {"s": "system", "u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")
STRETCH = 4096  # turns that one call of the program passes
_MODULUS = (1 << 61) - 1


class Histories:
    """Edit histories as linked nodes; node 0 is the empty history.

    Histories that are compared have the same number of steps, and at no step is one
    step's text the beginning of another's, so the first step that differs decides.
    """

    def __init__(self) -> None:
        self.step, self.hash, self.ancestors = [""], [0], [()]
        self._equal: set[tuple[int, int]] = set()

    def add(self, parent: int, step: str) -> int:
        ancestors, k = [parent], 0
        while len(above := self.ancestors[ancestors[k]]) > k:
            ancestors.append(above[k])
            k += 1
        self.step.append(step)
        self.hash.append((self.hash[parent] * 1_000_003 + hash(step)) % _MODULUS)
        self.ancestors.append(tuple(ancestors))
        return len(self.step) - 1

    def before(self, a: int, b: int) -> bool:
        """Whether the text of history ``a`` comes before that of ``b``."""
        first = None
        if self.hash[a] != self.hash[b]:
            for k in range(len(self.ancestors[a]) - 1, -1, -1):
                if k < len(self.ancestors[a]) and self.hash[self.ancestors[a][k]] != self.hash[self.ancestors[b][k]]:
                    a, b = self.ancestors[a][k], self.ancestors[b][k]
            first = self.step[a], self.step[b]
            a, b = self.ancestors[a][0], self.ancestors[b][0]
        first = self._difference(a, b) or first
        return first is not None and first[0] < first[1]

    def _difference(self, a: int, b: int) -> tuple[str, str] | None:
        """The first steps in which two histories with equal hashes differ after all; None if they are equal."""
        start, found = (a, b), None
        while a != b and (a, b) not in self._equal:
            if self.step[a] != self.step[b]:
                found = self.step[a], self.step[b]
            a, b = self.ancestors[a][0], self.ancestors[b][0]
        if found is None:
            self._equal.add(start)
        return found

    def steps(self, node: int) -> list[str]:
        out = []
        while node:
            out.append(self.step[node])
            node = self.ancestors[node][0]
        return out[::-1]


# What a conversation ends with so far: nothing, "s", "u" or "a".  The inserted turns that must come before a turn
# of a role, and before the end; where there is no entry, no insertion helps.
_INSERTED = {("", "s"): "", ("", "u"): "", ("s", "u"): "", ("a", "u"): "", ("u", "u"): "a",
             ("u", "a"): "", ("", "a"): "u", ("s", "a"): "u", ("a", "a"): "u"}
_AT_END = {"": "", "a": "", "u": "a", "s": "ua"}


def _cheapest(ways: Iterator[tuple[str, int, int, str]], histories: Histories) -> dict[str, tuple[int, int]]:
    """Of all ``state, cost, parent, step``, the best ``cost, history`` per state."""
    best: dict[str, tuple[int, int]] = {}
    for state, cost, parent, step in ways:
        if state not in best or cost <= best[state][0]:
            node = histories.add(parent, step)
            if state not in best or cost < best[state][0] or histories.before(node, best[state][1]):
                best[state] = cost, node
    return best


@lru_cache(maxsize=50_000)
def passages(turns: str, start: str) -> dict[str, tuple[int, str]]:
    """Per state after ``turns``, the cheapest edits that lead there from ``start``, as ``cost, initials``.

    ``turns`` has a character per turn: the initial of its role (``o`` for others), as a
    capital if the turn is truncated, or ``x`` if it must go.
    """
    histories = Histories()
    states = {start: (0, 0)}
    for turn in turns:
        def ways() -> Iterator[tuple[str, int, int, str]]:
            for state, (cost, node) in states.items():
                yield state, cost + COSTS[DELETE], node, DELETE
                for role in "sua" if turn != "x" else "":
                    edit = KEEP if role == turn.lower() else REROLE
                    inserted = _INSERTED.get((state, role))
                    if inserted is not None and (edit == KEEP or role != "s"):
                        yield (role, cost + COSTS[edit] + COSTS[INSERT] * len(inserted) + TRUNCATED_COST * turn.isupper(),
                               node, INSERT * len(inserted) + edit)
        states = _cheapest(ways(), histories)
    return {state: (cost, "".join(histories.steps(node))) for state, (cost, node) in states.items()}


def join_stretches(stretches: Iterator[dict[str, dict[str, tuple[int, str]]]]) -> tuple[int, list[tuple[str, str]]]:
    """The cheapest way through all stretches: its cost, and per stretch the state before it and its edits.

    Each stretch gives its passages per start.  Turns inserted at the end belong to the last one.
    """
    histories, states, reached = Histories(), {"": (0, 0)}, {0: ""}
    for stretch in stretches:
        states = _cheapest(((state, cost + more, node, edits) for before, (cost, node) in states.items()
                            for state, (more, edits) in stretch[before].items()), histories)
        reached |= {node: state for state, (_, node) in states.items()}
    cost, end = _cheapest((("", cost + COSTS[INSERT] * len(_AT_END[state]), node, INSERT * len(_AT_END[state]))
                           for state, (cost, node) in states.items()), histories)[""]
    path, node = [], histories.ancestors[end][0]
    while node:
        before = histories.ancestors[node][0]
        path.append((reached[before], histories.step[node] + (histories.step[end] if not path else "")))
        node = before
    return cost, path[::-1]


def repaired_turns(turns: str, state: str, edits: str) -> Iterator[tuple[int, str, str]]:
    """``number, edit, role`` of every turn that is there after the edits.

    An inserted turn has the number of the turn that follows, or of the last one.
    """
    number = 0
    for edit in edits:
        at = min(number, len(turns) - 1)
        if edit != DELETE:
            state = turns[at].lower() if edit == KEEP else "a" if state == "u" else "u"
            yield at, edit, state
        number += edit != INSERT


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """The sorted rows of each conversation, read batch by batch."""
    return groupby((row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id"))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conversation, rows in _by_conversation(batches):
        while part := list(islice(rows, STRETCH)):
            kinds = "".join(r["kind"] for r in part)
            roles = "".join(r["initial"] for r in part)
            turns = [r["turn"] for r in part if r["turn"] is not None]
            yield {"conv_id": conversation, "turn": part[0]["turn"], "row": part[0]["row"], "rows": [r["row"] for r in part],
                   "kinds": kinds, "roles": roles[0] + roles[-1], "illegal": sum(map(_illegal, roles, roles[1:])),
                   "low": min(turns, default=None), "high": max(turns, default=None), "turns": len(set(turns)),
                   **{fault: sum(r["fault"] == fault for r in part) for fault in FAULTS},
                   "ways": [{"start": start, "state": state, "cost": cost, "edits": edits}
                            for start in ("", "s", "u", "a") for state, (cost, edits) in passages(kinds, start).items()]}


def _illegal(role: str, following: str) -> bool:
    return role + following not in ("su", "ua", "au")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conversation, parts in _by_conversation(batches):
        total = dict.fromkeys((*FAULTS, "illegal", "turns"), 0)
        first, last, last_role, rows = None, None, None, []

        def passing() -> Iterator[dict]:
            nonlocal first, last, last_role
            for part in parts:
                for name in total:
                    total[name] += part[name]
                if part["low"] is not None:
                    total["turns"] -= part["low"] == last
                    first, last = part["low"] if first is None else first, part["high"]
                if last_role:
                    total["illegal"] += _illegal(last_role, part["roles"][0])
                last_role = part["roles"][1]
                rows.append(part["row"])
                ways: dict = {start: {} for start in ("", "s", "u", "a")}
                for way in part["ways"]:
                    ways[way["start"]][way["state"]] = way["cost"], way["edits"]
                yield ways

        cost, path = join_stretches(passing())
        distinct = total.pop("turns")
        yield {"conv_id": conversation, "gaps": 0 if first is None else last - first + 1 - distinct, **total, "cost": cost,
               "audit": "".join(edits for _, edits in path),
               "path": [{"row": row, "state": state, "edits": edits} for row, (state, edits) in zip(rows, path)]}


def _turns_after(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for r in batch.to_pylist():
            for place, (number, edit, role) in enumerate(repaired_turns(r["kinds"], r["state"], r["edits"])):
                yield {"row": r["rows"][number], "place": place, "edit": edit, "new_role": ROLES.get(role)}


def _mapped(df: DataFrame, rows_of: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """``df`` with each partition passed through a function from Arrow batches to rows."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = rows_of(batches)
        while some := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_pylist(some, schema=arrow)

    return df.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation of ``turns`` (``conv_id, turn, role, text``), and the repaired turns.

    The first table has a row per conversation: ``conv_id``, the numbers of missing turn numbers
    (``gaps``), of ``blank``, ``duplicate`` and ``truncated`` turns (each counts for the first that
    fits) and of neighbours whose roles may not follow each other (``illegal``), the ``cost`` of
    the cheapest repair and its ``audit``, the initials of its edits in order.  The second has the turns
    after the repair, ``conv_id, turn, row, place, edit, role, text``, in the order of ``turn, row, place``.

    Turns are taken in the order of ``turn``, nulls first; equal ones in the order of the table.
    A turn is blank without any character but white space, duplicate if the conversation had the
    same role and text before, truncated if its last character does not end a sentence.

    Defined cases: a null role or text counts as one space, so such a text is blank and such a role
    must change; turns without a ``conv_id`` form one conversation; of turns that are equal in
    everything all but the first are duplicates; other columns are ignored.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    turns = written(turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.monotonically_increasing_id().alias("row"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]), "turns")
    same = [F.xxhash64("conv_id", "role", "text"), F.xxhash64(F.lit(1), "text", "conv_id", "role")]
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    initial = F.left("role", F.lit(1))
    light = turns.select("conv_id", "turn", "row", end.alias("end"), same[0].alias("h1"), same[1].alias("h2"),
                         F.when(initial.isin(*ROLES), initial).otherwise("o").alias("initial"))
    repeated = light.groupBy("h1", "h2").agg(F.min(F.struct("turn", "row"))["row"].alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    fault = F.when(F.col("end") == "", "blank").when(F.col("row") != F.col("first"), "duplicate").when(
        ~F.col("end").isin(".", "!", "?"), "truncated")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(
        F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    judged = light.join(repeated, ["h1", "h2"], "left").withColumn("fault", fault).select(
        "conv_id", "turn", "row", "initial", "fault", kind.alias("kind"))

    order = ["conv_id", "turn", "row"]
    counts = "".join(f", {name} long" for name in (*FAULTS, "illegal"))
    # Ranges of the whole order, so a long conversation is spread over several tasks.
    stretches = written(_mapped(
        judged.repartitionByRange(*order).sortWithinPartitions(*order), _stretches,
        f"conv_id {key}, turn long, row long, rows array<long>, kinds string, roles string, low long, high long, turns long{counts}, "
        "ways array<struct<start:string,state:string,cost:long,edits:string>>"), "stretches")
    reports = written(_mapped(
        stretches.drop("rows", "kinds").repartition("conv_id").sortWithinPartitions(*order), _reports,
        f"conv_id {key}, gaps long{counts}, cost long, audit string, path array<struct<row:long,state:string,edits:string>>"), "reports")
    edited = _mapped(reports.select(F.inline("path")).join(stretches.select("row", "rows", "kinds"), "row"), _turns_after,
                     "row long, place int, edit string, new_role string")
    inserted, kept = F.col("edit") == INSERT, F.col("edit") == KEEP
    return reports.drop("path"), turns.join(edited, "row").select(
        *order, "place", "edit", F.when(kept, F.col("role")).otherwise(F.col("new_role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's turns as ``role:text`` lines, read in order and never held whole."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conversation, turns in _by_conversation(batches):
            digest = hashlib.sha256()
            for number, turn in enumerate(turns):
                digest.update(f"{'' if number == 0 else chr(10)}{turn['role']}:{turn['text']}".encode())
            yield {"conv_id": conversation, "sha256": digest.hexdigest()}

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "row", "place")
    return _mapped(ordered.select("conv_id", "role", "text"), digests,
                   f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
