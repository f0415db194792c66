"""Repair of damaged conversations: the cheapest edits that restore the order of roles.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The search goes through the turns once and keeps, for each role that the
repaired part may end on, the cheapest edits so far (a Viterbi search). What these survivors
have in common is decided. Their edits hang in a tree of back pointers that counts the
branches at each edit; as soon as one branch is left, its edits are emitted and forgotten, so
only the unresolved end of a conversation is held. Of equally cheap edits the first in ASCII
order wins, compared over the complete undecided ends: the survivors stay sorted by them.

A conversation may hold most of the rows, so the turns are cut into slices of equal size
wherever that falls. For each conversation that goes across a border, a slice first reports
what every role before it costs and leads to, a few numbers. Joined in order, they tell each
slice on which roles its part begins and ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.tables import shared_folder

SPACES = " \t\n\x0b\x0c\r"
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials of the roles that may follow; "" is the start
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
CUT_OFF = 1  # for a truncated turn that stays
CLOSINGS = {"": "", "a": "", "u": "I", "s": "II"}  # inserts that complete the last pair
APART = 5  # from any role, edits of this cost lead on as well as from any other
ROLES = {"u": "user", "a": "assistant"}
HELD_BYTES = 1 << 20

Survivors = tuple[tuple[str, int], ...]  # (last role, cost above the cheapest), in the ASCII order of their edits
START: Survivors = (("", 0),)


def _next_role(last: str) -> str:
    """The only role that can be inserted, or given to a turn, after this one."""
    return "a" if last == "u" else "u"


def _moves(last: str, initial: str, fault: str | None) -> Iterator[tuple[str, int, str]]:
    """(edits, cost, role then last) for one turn."""
    yield "D", COSTS["D"], last
    if fault in ("blank", "duplicate"):
        return
    stays = CUT_OFF if fault == "truncated" else 0
    for inserts in ("", "I"):
        cost = len(inserts) * COSTS["I"] + stays
        if initial and initial in FOLLOWERS[last]:
            yield inserts + "K", cost, initial
        last = _next_role(last)
        yield inserts + "R", cost + COSTS["R"], last


def _chosen(offers: list[tuple[str, int, int, str | int]]) -> tuple[Survivors, int, tuple[tuple[int, str | int], ...]]:
    """The cheapest of the offers (role, cost, survivor continued, edits) for each role, earlier edits winning ties.

    Returns the new survivors, the cost all of them share, and what each continues with which edits.
    """
    best: dict[str, tuple] = {}
    for role, *offer in offers:
        best[role] = min(best.get(role, offer), offer)
    least = min(cost for cost, _, _ in best.values())
    order = sorted((place, edits, role, cost - least) for role, (cost, place, edits) in best.items() if cost - least <= APART)
    return tuple((role, cost) for _, _, role, cost in order), least, tuple((place, edits) for place, edits, _, _ in order)


@cache  # few survivors differ by few amounts, so there are not many steps
def _step(survivors: Survivors, initial: str, fault: str | None):
    return _chosen(
        [(to, above + cost, i, edits) for i, (last, above) in enumerate(survivors) for edits, cost, to in _moves(last, initial, fault)]
    )


def _initial(role: str) -> str:
    return role[:1] if role[:1] in ("s", "u", "a") else ""


class _Edit:
    """What one survivor does at one turn; ``after`` lists the edits that continue it."""

    __slots__ = ("after", "before", "edits", "last", "turn")

    def __init__(self, before: _Edit | None, edits: str, last: str, turn: tuple | None):
        self.before, self.edits, self.last, self.turn, self.after = before, edits, last, turn, []


class Repair:
    """The search through one conversation, or the part of it that begins after the role ``last``."""

    def __init__(self, last: str = ""):
        self.survivors: Survivors = ((last, 0),)
        self.decided = _Edit(None, "", last, None)
        self.ends = [self.decided]

    def add(self, turn: tuple, role: str, fault: str | None) -> Iterator[_Edit]:
        """Take the next turn; yields the edits that this decides."""
        self.survivors, _, moves = _step(self.survivors, _initial(role), fault)
        old, self.ends = self.ends, []
        for (place, edits), (last, _) in zip(moves, self.survivors, strict=True):
            self.ends.append(_Edit(old[place], edits, last, turn))
            old[place].after.append(self.ends[-1])
        for edit in old:
            while not edit.after and edit.before:
                edit.before.after.remove(edit)
                edit = edit.before
        while len(self.decided.after) == 1:
            self.decided = self.decided.after[0]
            self.decided.before = None
            yield self.decided

    def finish(self, last: str | None = None) -> Iterator[_Edit]:
        """The undecided rest, so that it ends on the role ``last``, or by default completes the conversation."""
        if last is None:
            closing = [(above + len(CLOSINGS[role]) * COSTS["I"], i) for i, (role, above) in enumerate(self.survivors)]
            end = self.ends[min(closing)[1]]
        else:
            end = self.ends[[role for role, _ in self.survivors].index(last)]
        rest = [_Edit(None, CLOSINGS[end.last], "a", None)] if last is None else []
        while end is not self.decided:
            rest.append(end)
            end = end.before
        return reversed(rest)


def _judged(turns: DataFrame) -> DataFrame:
    """The turns in order, in slices, each with its first fault; equal turns share a slice."""
    text, trimmed = F.col("text"), F.rtrim(F.col("text"), F.lit(SPACES))
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plain = plain.select(
        "*",
        F.when(trimmed == "", "blank").when(~F.right(trimmed, F.lit(1)).isin(*".!?"), "truncated").alias("fault"),
        F.sha2(text, 256).alias("digest"),
    )
    keys = ["conv_id", "role", "digest"]
    again = plain.groupBy(*keys).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = again.toDF("_conv_id", "_role", "_digest", "first")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    later = F.coalesce(place > F.col("first"), F.lit(False)).alias("later")
    found = plain.join(again, same, "left").select("conv_id", "turn", "role", "text", "fault", later)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part = None, TaskContext.get().partitionId()
        for batch in batches:
            faults = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                repeated = row[5] or row[:4] == before
                faults.append("duplicate" if repeated and row[4] != "blank" else row[4])
                before = row[:4]
            columns = [*batch.columns[:4], pa.array(faults, pa.string()), pa.array([part] * len(faults), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "role", "text", "fault", "slice"])

    shared_folder(turns.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = found.repartitionByRange(n, *order[:3], F.left("text", F.lit(32)).asc()).sortWithinPartitions(*order)
    types = dict(plain.dtypes)
    kinds = f"conv_id {types['conv_id']}, turn {types['turn']}, role string, text string, fault string, slice bigint"
    return sliced.mapInArrow(run, kinds).checkpoint()


def _border_roles(turns: DataFrame) -> dict[int, dict]:
    """By slice and conversation, the roles (before, last) of each part of a conversation that lies in several slices.

    The driver gets two ids and a few numbers for each slice.
    """
    ends = turns.groupBy("slice").agg(F.min(F.struct("conv_id")).alias("first"), F.max(F.struct("conv_id")).alias("last"))
    ends = sorted((r.slice, r.first[0], r.last[0]) for r in ends.collect())
    parts: dict[int, set] = {}
    for (a, _, last), (b, first, _) in zip(ends, ends[1:], strict=False):
        if last == first:
            parts.setdefault(a, set()).add(last)
            parts.setdefault(b, set()).add(first)
    if not parts:
        return {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reports: dict = {}
        for batch in batches:
            for number, conversation, role, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conversation in parts.get(number, ()):
                    report = reports.setdefault((number, conversation), {r: (((r, 0),), 0) for r in FOLLOWERS})
                    for before, (survivors, total) in report.items():
                        survivors, cost, _ = _step(survivors, _initial(role), fault)
                        report[before] = survivors, total + cost
        rows = [(n, c, b, r, total + above, i) for (n, c), x in reports.items() for b, (s, total) in x.items() for i, (r, above) in enumerate(s)]
        if rows:
            kinds = [pa.int64(), batch.schema.field("conv_id").type, pa.string(), pa.string(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["slice", "conv_id", "before", "last", "cost", "place"])

    kind = dict(turns.dtypes)["conv_id"]
    made = turns.select("slice", "conv_id", "role", "fault").mapInArrow(
        run, f"slice bigint, conv_id {kind}, before string, last string, cost bigint, place bigint"
    )
    reports: dict = {}
    for r in made.collect():
        reports.setdefault(r.conv_id, {}).setdefault(r.slice, []).append(r)
    roles: dict[int, dict] = {number: {} for number in parts}
    for conversation, slices in reports.items():
        survivors, steps = START, []
        for number in sorted(slices):
            place = {role: (i, above) for i, (role, above) in enumerate(survivors)}
            offers = [(r.last, place[r.before][1] + r.cost, place[r.before][0], r.place) for r in slices[number] if r.before in place]
            before = survivors
            survivors, _, moves = _chosen(offers)
            steps.append((number, before, survivors, moves))
        at = min((above + len(CLOSINGS[role]) * COSTS["I"], i) for i, (role, above) in enumerate(survivors))[1]
        last = None  # the last part completes the conversation
        for number, before, after, moves in reversed(steps):
            at = moves[at][0]
            roles[number][conversation] = before[at][0], last
            last = before[at][0]
    return roles


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each edit: (conv_id, place, edit, fault, turn, found_role, role, text).

    ``turns`` has (conv_id, turn, role, text) and is taken in the order of turn (NULL first), role and text.
    A turn is faulty if it is ``blank``, else a ``duplicate`` of an earlier role and text, else
    ``truncated`` when it does not end in a full stop, an exclamation or a question mark. The edits are K (keep, free),
    R (give it the role user or assistant, 2), D (delete, 3; a must for blank and duplicate turns) and
    I (insert an empty turn, 2); a truncated turn that stays costs 1.

    ``place`` orders the edits of a conversation. A deleted turn has no role and text afterwards; an inserted one has no
    turn and found role. NULL roles and texts count as empty ones, and NULL ids as one conversation.
    Roles count by their first letter: s, u and a, others have to change. Other columns are not read.
    """
    rows = _judged(turns)
    roles = turns.sparkSession.sparkContext.broadcast(_border_roles(rows))  # at most two entries for each slice
    kinds = dict(rows.dtypes)
    schema = (
        f"conv_id {kinds['conv_id']}, place bigint, edit string, fault string, turn {kinds['turn']}, "
        "found_role string, role string, text string"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[tuple] = []
        place = held = 0
        types: list = []

        def put(conversation, edits: Iterator[_Edit]) -> None:
            nonlocal place, held
            for e in edits:
                turn, found, text, fault = e.turn or (None, None, "", None)
                role = e.last  # of the last edit; an insert before it has the other role
                for i, edit in enumerate(e.edits, 1):
                    place += 1
                    if edit == "I":
                        own = role if (len(e.edits) - i) % 2 == 0 else _next_role(role)
                        made.append((conversation, place, "I", None, None, None, ROLES[own], ""))
                    elif edit == "D":
                        made.append((conversation, place, "D", fault, turn, found, None, None))
                    else:
                        made.append((conversation, place, edit, fault, turn, found, found if edit == "K" else ROLES[role], text))
                held += 200 + len(text)

        def flush() -> pa.RecordBatch:
            nonlocal made, held
            columns = [pa.array(c, k) for c, k in zip(zip(*made, strict=True), types, strict=True)]
            made, held = [], 0
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "edit", "fault", "turn", "found_role", "role", "text"])

        now, repair, last = None, None, None
        for batch in batches:
            a, b, text = batch.schema.field("conv_id").type, batch.schema.field("turn").type, pa.string()
            types = [a, pa.int64(), text, text, b, text, text, text]
            for conversation, turn, role, content, fault, number in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if repair is None or conversation != now:
                    if repair:
                        put(now, repair.finish(last))
                    place = place or number << 40
                    now = conversation
                    first, last = roles.value.get(number, {}).get(conversation, ("", None))
                    repair = Repair(first)
                put(now, repair.add((turn, role, content, fault), role, fault))
                if held >= HELD_BYTES:
                    yield flush()
        if repair:
            put(now, repair.finish(last))
        if made:
            yield flush()

    return rows.mapInArrow(run, schema)


class _Summary:
    """Counts and digest of one conversation's edits, taken in order."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.turns = 0
        self.lowest = self.highest = self.before = None
        self.audit: list[str] = []
        self.digest, self.between = hashlib.sha256(), ""

    def add(self, edit: str, fault: str | None, turn: int | None, found: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            if self.before is not None and self.before[:1] + found[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = found
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.highest:
                self.turns, self.highest = self.turns + 1, turn
                self.lowest = turn if self.lowest is None else self.lowest
        if edit != "D":
            self.digest.update(f"{self.between}{role}:{text}".encode())
            self.between = "\n"

    def row(self) -> tuple:
        gaps = self.highest - self.lowest + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``: what was wrong, the edits, and a digest of the result.

    (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256). ``gaps`` are the numbers missing between the
    lowest and the highest turn, ``illegal`` the neighbouring turns whose roles may not follow each other. The digest
    is that of the repaired ``role:text`` lines. It has to read a conversation in order, so one task
    streams it, an edit at a time.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    counts = "".join(f", {n} bigint" for n in names[1:7])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        now, summary, kind = None, None, None
        for batch in batches:
            rows, kind = [], batch.schema.field("conv_id").type
            for conversation, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if summary is None or conversation != now:
                    if summary:
                        rows.append((now, *summary.row()))
                    now, summary = conversation, _Summary()
                summary.add(*edit)
            if rows:
                yield batch_of(rows, kind)
        if summary:
            yield batch_of([(now, *summary.row())], kind)

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    ordered = ordered.select("conv_id", "edit", "fault", "turn", "found_role", "role", "text")
    kind = dict(edits.dtypes)["conv_id"]
    return ordered.mapInArrow(run, f"conv_id {kind}{counts}, audit string, repaired_sha256 string")
