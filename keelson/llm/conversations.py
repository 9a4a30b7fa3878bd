"""Repairing the structure of damaged conversations with the fewest changes.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, the last one by the assistant.  Turns that are blank or repeat an
earlier one have to go.  The cheapest edits that make a conversation sound are
found by depth-first branch and bound, with an explicit stack.  The least cost of
all later turns, known for every place and role that came last, bounds each branch
from below.

Every conversation arrives twice in one sorted stream: first its outline of roles
and faults, from which the edits follow, then its texts, which pass through one
by one.  So memory holds a few bytes per turn, not the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelson.llm.tables import SPACE

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
ROLES = {"u": "user", "a": "assistant"}

#: What came last: nothing, a system turn, a user turn or an assistant turn.  A conversation may end after the
#: first and the last; the role that an inserted or changed turn takes follows from it.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ENDS = (_START, _ASSISTANT)
_NAMED = {("s", _START): _SYSTEM, ("a", _USER): _ASSISTANT} | {("u", s): _USER for s in (_START, _SYSTEM, _ASSISTANT)}


def _branches(outline: list[tuple[str, int]], i: int, state: int) -> list[tuple[str, int, int, int]]:
    """Edits possible before turn ``i``: letter, cost, next turn and what came last then."""
    found = [(INSERT, INSERT_COST, i, _NEXT[state])]
    if i < len(outline):
        role, fault = outline[i]
        found.append((DELETE, DELETE_COST, i + 1, state))
        if fault < BLANK:
            kept = TRUNCATED_COST * (fault == TRUNCATED)
            found.append((REROLE, REROLE_COST + kept, i + 1, _NEXT[state]))
            if (role, state) in _NAMED:
                found.append((KEEP, kept, i + 1, _NAMED[role, state]))
    return found


def _least_costs(outline: list[tuple[str, int]]) -> list[list[int]]:
    """For every turn and state, the least cost of the rest of the conversation."""
    never = sum((DELETE_COST, INSERT_COST)) * (len(outline) + 2)
    costs: list[list[int]] = [[]] * len(outline) + [[0 if s in _ENDS else never for s in range(4)]]
    for i in range(len(outline), -1, -1):
        if i < len(outline):
            costs[i] = [min(c + costs[i + 1][t] for _, c, at, t in _branches(outline, i, s) if at > i) for s in range(4)]
        for _ in range(2):  # two inserted turns lead back to where they began
            costs[i] = [min(costs[i][s], INSERT_COST + costs[i][_NEXT[s]]) for s in range(4)]
    return costs


def cheapest_edits(outline: list[tuple[str, int]]) -> tuple[int, str]:
    """Least cost of making a conversation sound, and the first of the cheapest edits' letters in ASCII order.

    ``outline`` has the first letter of each turn's role and its fault.
    """
    bounds = _least_costs(outline)
    best_cost, best_edits = None, ""
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(bounds[0][_START], "", 0, 0, 0, _START)]
    while stack:
        bound, letter, depth, cost, i, state = stack.pop()
        # Of branches with equal bounds the first letter is followed first, so a later one with the same cost is no better.
        if (best_cost is not None and bound >= best_cost) or reached.get((i, state), cost + 1) <= cost:
            continue
        reached[i, state] = cost
        del path[max(depth - 1, 0):]
        path.append(letter)
        if i == len(outline) and state in _ENDS:
            best_cost, best_edits = cost, "".join(path)
            continue
        found = [(cost + c + bounds[at][s], x, depth + 1, cost + c, at, s) for x, c, at, s in _branches(outline, i, state)]
        stack.extend(sorted(found, reverse=True))
    return best_cost, best_edits


def _edited(turns: Iterator[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn after ``edits``."""
    state = _START
    for letter in edits:
        role, text = ("", "") if letter == INSERT else next(turns)
        if letter == DELETE:
            continue
        if letter == KEEP:
            state = _NAMED[role[:1], state]
        else:
            state = _NEXT[state]
            role = ROLES["u" if state == _USER else "a"]
        yield role, text


_ROW = ("conv_id", "texts", "turn", "role", "mark", "fault", "text")


def _conversations(batches: Iterator[pa.RecordBatch]):
    """Each conversation of the sorted stream: its id, turns, outline and an iterator over its roles and texts."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in _ROW)))
    row = next(rows, None)
    while row:
        key, turns, outline, seen = row[0], [], [], set()
        while row[1] == 0:
            _, _, turn, role, mark, fault, _ = row
            again = (role, mark) in seen
            seen.add((role, mark))
            turns.append(turn)
            outline.append((role[:1], DUPLICATE if again and fault != BLANK else fault))
            row = next(rows)

        def texts():
            nonlocal row
            while row and row[0] == key and row[1] == 1:
                now, row = row, next(rows, None)
                yield now[3], now[6]

        rest = texts()
        yield key, turns, outline, rest
        for _ in rest:  # what the caller left unread
            pass


def _mapped(df: DataFrame, rows: Callable[..., Iterator[tuple]], columns: str) -> DataFrame:
    """``rows`` of every conversation of ``df``, as the id and ``columns``."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(columns).fields])
    types = to_arrow_schema(schema)

    def batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types.types)], schema=types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for conversation in _conversations(batches) for row in rows(*conversation))
        while found := list(islice(every, 1000)):
            yield batch(found)

    return _dealt(df).mapInArrow(run, schema)


def _dealt(df: DataFrame) -> DataFrame:
    """Outline and texts of every conversation, together in one partition and in order."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    end = F.regexp_extract(text, rf"([^{SPACE}])[{SPACE}]*\z", 1)
    fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    rows = df.select(F.col("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"),
                     F.md5(text).alias("mark"), fault.alias("fault"), text.alias("text"))
    twice = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("texts"))
    twice = twice.withColumn("text", F.when(F.col("texts") == 1, F.col("text")))
    order = ["conv_id", "texts", F.asc_nulls_first("turn"), "role", "mark"]
    return twice.repartition("conv_id").sortWithinPartitions(*order).select(*_ROW)


def repaired_turns(df: DataFrame) -> DataFrame:
    """The turns of all conversations after repair: ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    ``df`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken by
    number, null first, then by role and text; a null role or text counts as one
    space.  A conversation of which nothing is left has no rows.
    """
    def turns(key, numbers, outline, texts) -> Iterator[tuple]:
        edited = _edited(texts, cheapest_edits(outline)[1])
        return ((key, place, role, text) for place, (role, text) in enumerate(edited))

    return _mapped(df, turns, "place bigint, role string, text string")


def repair_report(df: DataFrame) -> DataFrame:
    """One row per conversation of ``df``: its faults, the cheapest edits and a hash of the repaired turns.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbouring roles that may not follow each other, and ``audit``
    has one letter per edit: keep, rerole, delete or insert.  The input is read as
    in :func:`repaired_turns`.  A conversation is read by one task, as its edits
    and its hash are single values.
    """
    def report(key, numbers, outline, texts) -> Iterator[tuple]:
        known = {t for t in numbers if t is not None}
        faults = [fault for _, fault in outline]
        pairs = [a + b for (a, _), (b, _) in zip(outline, outline[1:])]
        cost, audit = cheapest_edits(outline)
        digest, gap = hashlib.sha256(), b""
        for role, text in _edited(texts, audit):
            digest.update(gap + f"{role}:{text}".encode())
            gap = b"\n"
        yield (key, max(known) - min(known) + 1 - len(known) if known else 0, faults.count(BLANK), faults.count(DUPLICATE),
               faults.count(TRUNCATED), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest.hexdigest())

    return _mapped(df, report, "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
                               "audit string, repaired_sha256 string")
