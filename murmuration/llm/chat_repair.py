"""Conversations repaired to a legal order of roles at the least cost, then rendered.

A legal conversation is a path of an automaton: an optional system turn, then user
and assistant by turns. Each given turn may keep its role, take another one, or be
joined to the turn before; empty turns may be put in between. Dynamic programming
over the automaton's states finds the cheapest way.

The cost of a stretch of turns is a small matrix from the state before it to the
state after it, and matrices of neighbouring stretches combine. So a conversation
may lie in several partitions: their matrices meet on the driver (two stretches per
partition at most), which tells each stretch the states it starts and ends in.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.session import cut_lineage, ship_library
from murmuration.sources.tables import read_table

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: A conversation may end after these states.
ENDS = (USER, ASSISTANT)
JOIN, JOIN_OTHER_ROLE, RELABEL, INSERT = 2, 5, 4, 3
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"

#: (cost, action, roles of empty turns put before, state after) of a turn, by its role and the state before it.
Step = tuple[int, str, tuple[int, ...], int]


def _steps(role: int, state: int) -> list[Step]:
    """The cheapest step to every reachable state; ``role`` is START where the given role is unknown."""
    found: list[Step] = []
    if state != START:
        found.append((JOIN if role == state else JOIN_OTHER_ROLE, "join", (), state))
    for empty in [(), *((x,) for x in FOLLOWS[state])]:
        for to in FOLLOWS[empty[-1] if empty else state]:
            found.append((INSERT * len(empty) + RELABEL * (to != role), "keep" if to == role else "relabel", empty, to))
    best: dict[int, Step] = {}
    for step in sorted(found, key=lambda s: (s[0], len(s[2]), s[3])):
        best.setdefault(step[3], step)
    return list(best.values())


STEPS = {(role, state): _steps(role, state) for role in range(4) for state in range(4)}


def cheapest(roles: bytes, start: int, ends: tuple[int, ...]) -> tuple[int, list[Step]] | None:
    """Cost and steps of the cheapest way through ``roles`` from state ``start`` to one of ``ends``, if there is one."""
    costs, back = {start: 0}, []
    for role in roles:
        reached: dict[int, tuple[int, int, Step]] = {}
        for state, cost in costs.items():
            for step in STEPS[role, state]:
                if step[3] not in reached or (cost + step[0], state) < reached[step[3]][:2]:
                    reached[step[3]] = (cost + step[0], state, step)
        back.append(reached)
        costs = {state: x[0] for state, x in reached.items()}
    possible = [(costs[e], e) for e in ends if e in costs]
    if not possible:
        return None
    total, state = min(possible)
    steps = []
    for reached in reversed(back):
        _, state, step = reached[state]
        steps.append(step)
    return total, steps[::-1]


#: Most conversations share a few orders of roles.
_short = functools.lru_cache(maxsize=50_000)(cheapest)


def _way(roles: bytes, start: int, ends: tuple[int, ...]) -> tuple[int, list[Step]] | None:
    return (_short if len(roles) <= 64 else cheapest)(roles, start, ends)


def _stretches(conversations: list, roles: list[int]) -> Iterator[tuple[int, int, bytes]]:
    """First row, end row and roles of each conversation in sorted rows; a turn of no conversation stands alone."""
    at = 0
    for conversation, rows in itertools.groupby(conversations):
        n = len(list(rows))
        for a, b in [(at, at + n)] if conversation is not None else [(k, k + 1) for k in range(at, at + n)]:
            yield a, b, bytes(roles[a:b])
        at += n


def _join_ends(stretches: list) -> dict[int, dict]:
    """For each partition, the states in which its split conversations start and end there.

    ``stretches``: (part, conv_id, first, costs by state before and after), in order; only the first and the last
    conversation of a partition.
    """
    states: dict[int, dict] = {}
    for conversation, pieces in itertools.groupby(stretches, key=lambda r: r["conv_id"]):
        pieces = list(pieces)
        if conversation is None or len(pieces) < 2:
            continue
        costs, back = {START: 0}, []
        for piece in pieces:
            reached: dict[int, tuple[int, int]] = {}
            for state, cost in costs.items():
                for to in range(4):
                    step = piece["costs"][4 * state + to]
                    if step is not None:
                        reached[to] = min(reached.get(to, (cost + step, state)), (cost + step, state))
            back.append(reached)
            costs = {s: c for s, (c, _) in reached.items()}
        state = min((costs[e], e) for e in ENDS if e in costs)[1]
        for k, (piece, reached) in reversed(list(enumerate(zip(pieces, back, strict=True)))):
            before = reached[state][1]
            states.setdefault(piece["part"], {})[conversation] = (before, state, k == len(pieces) - 1)
            state = before
    return states


def _escape(text: str | None) -> str:
    """Markers inside a text must not read as turns."""
    return (text or "").replace(OPEN, "< |im_start|>").replace(CLOSE, "< |im_end|>")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair and render ``turns`` (conv_id, turn, role, text; other columns are ignored), one row per distinct turn.

    Returns the columns of the turn and

    * ``copies``: how often the row was given; repeated rows count once;
    * ``action``: keep, relabel or join (to the turn before, after a line break);
    * ``new_role``: the role it ends up in;
    * ``inserted``: roles of the empty turns put before it;
    * ``rendered``: its part of the conversation. In order of turn, role and text's hash, the parts make up the
      whole conversation, each turn between markers.

    Roles are read without regard to case and outer spaces; unknown and null roles are relabelled. Null texts are
    empty. Null turn numbers come first. A row without conv_id is a conversation of its own.
    """
    spark = turns.sparkSession
    ship_library(spark)
    order = ["conv_id", "turn", "role", "tie"]
    distinct = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("tie", F.xxhash64("text"))
    ordered = distinct.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    known = F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim("role")))
    stored = cut_lineage(ordered.withColumns({"part": F.shiftright("number", 33), "state": F.coalesce(known, F.lit(START)).cast("int")}))

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Costs of the first and the last conversation of the partition that Spark reads here."""
        for table in _by_part(batches):
            rows = list(_stretches(table.column("conv_id").to_pylist(), table.column("state").to_pylist()))
            for a, _, roles in {rows[0], rows[-1]}:
                ways = [_way(roles, s, (e,)) for s in range(4) for e in range(4)]
                yield pa.RecordBatch.from_pylist(
                    [{"part": table.column("part")[a].as_py(), "conv_id": table.column("conv_id")[a].as_py(), "first": a, "costs": [w and w[0] for w in ways]}],
                    schema=pa.schema({"part": pa.int64(), "conv_id": table.schema.field("conv_id").type, "first": pa.int64(), "costs": pa.list_(pa.int64())}),
                )

    kind = dict(stored.dtypes)["conv_id"]
    narrow = _parts_together(stored.select("conv_id", "part", "number", "state"))
    ends = narrow.mapInArrow(costs, f"part long, conv_id {kind}, first long, costs array<long>")
    states = _join_ends(sorted(ends.collect(), key=lambda r: (r["part"], r["first"])))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_part(batches):
            conversations = table.column("conv_id").to_pylist()
            own = states.get(table.column("part")[0].as_py(), {})
            texts = table.column("text").to_pylist()
            out: dict[str, list] = {"action": [], "new_role": [], "inserted": [], "rendered": []}
            for a, b, roles in _stretches(conversations, table.column("state").to_pylist()):
                state, end, last = own.get(conversations[a], (START, None, True))
                for k, (_, action, inserted, to) in enumerate(_way(roles, state, ENDS if end is None else (end,))[1], a):
                    if action == "join":
                        part = "\n"
                    else:
                        empty = "".join(f"{OPEN}{ROLES[x - 1]}\n{CLOSE}\n" for x in inserted)
                        part = f"{CLOSE}\n" * (state != START) + f"{empty}{OPEN}{ROLES[to - 1]}\n"
                    state = to
                    values = action, ROLES[to - 1], [ROLES[x - 1] for x in inserted], part + _escape(texts[k]) + f"{CLOSE}\n" * (last and k == b - 1)
                    for column, value in zip(out.values(), values, strict=True):
                        column.append(value)
            added = [pa.array(out["action"], pa.string()), pa.array(out["new_role"], pa.string()), pa.array(out["inserted"], pa.list_(pa.string())), pa.array(out["rendered"], pa.string())]
            table = table.select(["conv_id", "turn", "role", "text", "copies"])
            for name, column in zip(out, added, strict=True):
                table = table.append_column(name, column)
            yield from table.to_batches()

    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.select("conv_id", "turn", "role", "text", "copies").schema)
    return _parts_together(stored).mapInArrow(render, f"{given}, action string, new_role string, inserted array<string>, rendered string")


def _parts_together(stored: DataFrame) -> DataFrame:
    """Each stored part whole and in order in one task."""
    return stored.repartition("part").sortWithinPartitions("number")


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each part, which Spark has cut to fit a task."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        parts = batch.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
        for a, b in itertools.pairwise(cuts):
            if held and b > a and held[-1].column("part")[0].as_py() != parts[a]:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def corpus_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and render every turn of the conversations table."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))
