"""Repair conversations: find faulty turns and make the roles alternate at the least cost.

A turn's first fault counts: ``blank`` (nothing but white space), ``duplicate``
(the same role and text came earlier) or ``truncated`` (it doesn't end with a
full stop, exclamation or question mark). The edits are Keep (0), Rerole to
user or assistant (1), Delete (2; blank and duplicate turns must go) and Insert
an empty turn (5). A truncated turn that stays costs 5 more. The roles that are
left are an optional system turn and then pairs of user and assistant, or nothing.

What a turn costs depends only on its role, its fault and what came before: the
start, a system, a user or an assistant turn. Each kind of turn is thus a small
matrix of costs, and a run of equal turns is a power of it, which is built from
remembered squares. Costs are added up from the last run to the first. Then the
edits are read off from the first to the last; of equally cheap ones, those whose
initials sort first.

One task reads a conversation in order, because its result has one digest. It
keeps the runs and edits of the conversation, never its texts, and the turns
are sorted by Spark, which can spill them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_FAULTS = ("blank", "duplicate", "truncated")
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_INF = 1 << 60
#: States by the last role: start, system, user, assistant. What may be added next, and where a conversation may end.
_NEXT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
_ADDED = (2, 2, 3, 2)
_ENDS = (0, _INF, _INF, 0)
_LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}


def repair(turns: DataFrame) -> DataFrame:
    """The repaired turns of all conversations: ``conv_id``, ``position`` from 1, ``role``, ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken by
    ``turn``, nulls first, then by role and text. Null roles and texts count as
    empty, and a role whose initial is none of s, u and a has to change or go.
    A conversation of which nothing is left gives no rows.
    """
    def rows(conversations: Iterator) -> Iterator[tuple]:
        for found, kept in conversations:
            for position, (role, text) in enumerate(kept, 1):
                yield found["conv_id"], position, role, text

    return _edited(turns, rows, {"position": "long", "role": "string", "text": "string"})


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and edits of each conversation of ``turns``, as :func:`repair` takes them.

    Gives ``conv_id``, ``gaps`` (turn numbers missing between the first and the
    last), the turns by fault, ``illegal`` (neighbours whose roles don't follow
    each other), ``cost``, ``audit`` (the edits' initials in order) and
    ``repaired_sha256`` of the repaired turns, each ``role:text``, joined by line ends.
    """
    def rows(conversations: Iterator) -> Iterator[tuple]:
        for found, kept in conversations:
            digest, between = hashlib.sha256(), b""
            for role, text in kept:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
            yield (found["conv_id"], *(found[name] for name in _COUNTS), found["audit"], digest.hexdigest())

    return _edited(turns, rows, dict.fromkeys(_COUNTS, "long") | {"audit": "string", "repaired_sha256": "string"})


def _edited(turns: DataFrame, rows, columns: dict[str, str]) -> DataFrame:
    """Run ``rows`` over pairs of a conversation's findings and its repaired (role, text), one after the other."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    audits = _audits(turns)
    findings = F.struct(*_COUNTS, "audit").alias("found")
    # Each conversation's edits come before its turns.
    both = (audits.select("conv_id", findings).unionByName(turns, allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("found").isNull(), "turn", "role", "text"))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, " + ", ".join(f"{name} {kind}" for name, kind in columns.items())

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(rows(_conversations(batches)), names, types)

    names, types = ["conv_id", *columns], [None, *({"long": pa.int64(), "string": pa.string()}[kind] for kind in columns.values())]
    types[0] = pa.int64() if schema.startswith("conv_id bigint") else None
    return both.mapInArrow(edit, schema)


def _audits(turns: DataFrame) -> DataFrame:
    """One row per conversation with its counts and edits."""
    equal = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    sorted_turns = (turns.repartition("conv_id").withColumn("again", F.row_number().over(equal) > 1)
                    .sortWithinPartitions("conv_id", "turn", "role", "text", "again"))
    fault = F.when(last == "", 0).when(F.col("again"), 1).when(~last.isin(".", "!", "?"), 2).otherwise(3)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        audited = ((conv_id, *_audit(turns)) for conv_id, turns in groupby(rows, key=lambda row: row[0]))
        return _batches(audited, ["conv_id", *_COUNTS, "audit"], [pa.int64() if kind == "bigint" else None, *[pa.int64()] * len(_COUNTS), pa.string()])

    return (sorted_turns.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
            .mapInArrow(audit, f"conv_id {kind}, " + ", ".join(f"{name} long" for name in _COUNTS) + ", audit string"))


def _audit(turns: Iterator[tuple]) -> tuple:
    """Counts and edits of one conversation from its turns' number, role initial and fault, in order."""
    counts, illegal, before = [0, 0, 0, 0], 0, None
    first = last = None
    distinct = 0
    runs: list[list] = []
    for _, turn, initial, fault in turns:
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        counts[fault] += 1
        illegal += before is not None and (before, initial) not in _LEGAL
        before = initial
        kind = initial if initial in _NEXT else "", fault
        if runs and runs[-1][0] == kind:
            runs[-1][1] += 1
        else:
            runs.append([kind, 1])
    gaps = 0 if first is None else last - first + 1 - distinct
    cost, edits = cheapest_edits(runs)
    return gaps, *counts[:3], illegal, cost, edits


def cheapest_edits(runs: list) -> tuple[int, str]:
    """The least cost and its edits for runs of (role initial, fault) and their length."""
    costs = _after_inserts(_ENDS)
    total, after = 0, []
    for kind, length in reversed(runs):
        after.append(costs)
        costs = _advance(kind, length, costs)
        low = min(costs)
        total += low
        costs = tuple(cost - low for cost in costs)  # Equal runs then meet equal costs, which are remembered.
    total += costs[0]
    state, edits = 0, []
    for (kind, length), costs in zip(runs, reversed(after)):
        made, state = _choices(kind, length, state, costs)
        edits.append(made)
    while _ENDS[state]:
        edits.append("I")
        state = _ADDED[state]
    return total, "".join(edits)


def _times(a: tuple, b: tuple) -> tuple:
    """The product of two cost matrices: the cheapest way by any state between."""
    return tuple(tuple(min(_INF, *(row[k] + b[k][j] for k in range(4))) for j in range(4)) for row in a)


def _after_inserts(costs: tuple) -> tuple:
    """The costs when turns may be inserted first; more than two in a row never help."""
    for _ in range(2):
        costs = tuple(min(cost, 5 + costs[_ADDED[state]]) for state, cost in enumerate(costs))
    return costs


def _edits(kind: tuple, state: int) -> list[tuple]:
    """The edits of one turn in a state as (initial, cost, next state), by initial; inserts aside."""
    initial, fault = kind
    edits = [("D", 2, state)]
    if fault > 1:
        extra = 5 if fault == 2 else 0
        kept = _NEXT[initial][state] if initial else None
        if kept is not None:
            edits.append(("K", extra, kept))
        edits.append(("R", 1 + extra, _ADDED[state]))
    return edits


@lru_cache(maxsize=None)
def _power(kind: tuple, doublings: int) -> tuple:
    """The costs of a run of 2^doublings equal turns, from the state before it to the state after it."""
    if doublings:
        half = _power(kind, doublings - 1)
        return _times(half, half)
    columns = []
    for after in range(4):
        step = tuple(min([_INF, *(cost for _, cost, to in _edits(kind, state) if to == after)]) for state in range(4))
        columns.append(_after_inserts(step))
    return tuple(tuple(min(_INF, column[state]) for column in columns) for state in range(4))


def _advance(kind: tuple, length: int, costs: tuple) -> tuple:
    """The costs before a run of equal turns, given those after it."""
    for bit in range(length.bit_length()):
        if length >> bit & 1:
            costs = tuple(min(_INF, *(row[k] + costs[k] for k in range(4))) for row in _power(kind, bit))
    return costs


@lru_cache(maxsize=100_000)
def _choices(kind: tuple, length: int, state: int, costs: tuple) -> tuple[str, int]:
    """The edits of a run of equal turns from ``state`` on, given the costs after it, and the state they lead to."""
    if length > 1:
        half = length // 2
        first, state = _choices(kind, length - half, state, _advance(kind, half, costs))
        second, state = _choices(kind, half, state, costs)
        return first + second, state
    edits, before = "", _advance(kind, 1, costs)
    while True:
        ways = [(initial, cost + costs[to], to) for initial, cost, to in _edits(kind, state)]
        ways.append(("I", 5 + before[_ADDED[state]], _ADDED[state]))
        initial, _, state = min(way for way in ways if way[1] == before[state])
        edits += initial
        if initial != "I":
            return edits, state


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str]]]]:
    """Each conversation's findings, with its repaired turns to be read next."""
    rows = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "found", "role", "text"))))
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        found = next(turns)[1]
        kept = _repaired(found["audit"], turns)
        yield found | {"conv_id": conv_id}, kept
        for _ in kept:
            pass


def _repaired(audit: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    state = 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)[2:]
        if edit == "D":
            continue
        if edit == "K":
            state = _NEXT[role[0]][state]
        else:
            state = _ADDED[state]
            role = "assistant" if state == 3 else "user"
        yield role, text


def _batches(rows: Iterator[tuple], names: list[str], types: list, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``size`` characters."""
    held, n = [], 0
    for row in rows:
        held.append(row)
        n += 64 + sum(len(value) for value in row if isinstance(value, str))
        if n > size:
            yield _batch(held, names, types)
            held, n = [], 0
    if held:
        yield _batch(held, names, types)


def _batch(rows: list[tuple], names: list[str], types: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)
