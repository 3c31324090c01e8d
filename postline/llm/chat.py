"""Chat formatting with the cheapest repair of the speakers' order.

A conversation must be an optional system turn followed by user and assistant
turns in alternation, ending with the assistant.  Real ones break this: roles
are missing or misspelled, one speaker has several turns in a row, an answer is
missing.  Dynamic programming over the automaton of legal orders finds the
cheapest way to mend a conversation by merging a turn into the one before,
giving it another role, or putting in an empty turn.

Turns are sorted over the whole table and cut into pieces, so a very long
conversation is worked on by many tasks: each piece gives the costs between
every two states of the automaton, and these small tables are chained.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.tables import conversations, stored

ROLES = ("system", "user", "assistant")
#: costs of the repairs; naming a role that is none of ROLES costs as much as a merge
MERGE, INSERT, RELABEL = 1, 2, 4
START, ASSISTANT, STATES = 0, 3, 4
#: which turn may follow which; a state is 0 at the start and else the number of the last turn's role
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
_FAR = 1 << 40


@lru_cache(maxsize=1)
def inserted_turns() -> dict[tuple[int, int], tuple[int, ...]]:
    """For each state and next role, the fewest empty turns that make the step legal."""
    found: dict[tuple[int, int], tuple[int, ...]] = {}
    for state in range(STATES):
        paths: list[tuple[int, ...]] = [()]
        for path in paths:
            for role in NEXT[path[-1] if path else state]:
                if (state, role) not in found:
                    found[state, role] = path
                    paths.append((*path, role))
    return found


@lru_cache(maxsize=16)
def steps(role: str | None) -> list[tuple[int, int, int, str]]:
    """All ways to place a turn of ``role``: (cost, state before, state after, repair), cheapest first."""
    own = ROLES.index(role) + 1 if role in ROLES else 0
    found = []
    for new in range(1, STATES):
        named = 0 if new == own else RELABEL if own else MERGE
        label = "keep" if new == own else "relabel"
        for state in range(STATES):
            if state == new:
                found.append((named + MERGE, state, new, "merge"))
            if (state, new) in inserted_turns():
                found.append((named + INSERT * len(inserted_turns()[state, new]), state, new, label))
    return sorted(found)


def costs(roles: list[str | None]) -> np.ndarray:
    """The least cost from each state (row) to each state (column) over successive turns."""
    table = np.where(np.eye(STATES, dtype=bool), 0, _FAR)
    for role in roles:
        after = np.full((STATES, STATES), _FAR)
        for cost, a, b, _ in steps(role):
            after[:, b] = np.minimum(after[:, b], table[:, a] + cost)
        table = np.minimum(after, _FAR)
    return table


def closing_cost(state: int) -> int:
    """What it takes to end a conversation in ``state``."""
    return 0 if state in (START, ASSISTANT) else INSERT * (len(inserted_turns()[state, ASSISTANT]) + 1)


def repair(roles: list[str | None], start: int, end: int) -> list[tuple[int, int, str]]:
    """The cheapest repairs that lead from one state to another: (state before, after, repair) for each turn."""
    totals, back = [0 if s == start else _FAR for s in range(STATES)], []
    for role in roles:
        after, came = [_FAR] * STATES, [None] * STATES
        for cost, a, b, what in steps(role):
            if totals[a] + cost < after[b]:
                after[b], came[b] = totals[a] + cost, (a, b, what)
        totals = after
        back.append(came)
    path = []
    for came in reversed(back):
        path.append(came[end])
        end = came[end][0]
    return path[::-1]


def _turn(role: int, text: str = "") -> str:
    return f"<|{ROLES[role - 1]}|>\n{text}"


_CLOSE = "<|end|>\n"


def render(text: str | None, before: int, after: int, what: str, last: bool) -> str:
    """What a turn adds to the rendered conversation, empty turns before it and the end after it included."""
    if what == "merge":
        out = "\n" + (text or "")
    else:
        out = _CLOSE if before else ""
        out += "".join(_turn(role) + _CLOSE for role in inserted_turns()[before, after]) + _turn(after, text or "")
    if last:
        missing = () if after == ASSISTANT else (*inserted_turns()[after, ASSISTANT], ASSISTANT)
        out += _CLOSE + "".join(_turn(role) + _CLOSE for role in missing)
    return out


def _chain(group: pa.Table) -> pa.Table:
    """The states between the pieces of one conversation on its cheapest path."""
    group = group.sort_by("piece")
    tables = [np.array(c).reshape(STATES, STATES) for c in group.column("costs").to_pylist()]
    totals, back = np.where(np.arange(STATES) == START, 0, _FAR), []
    for table in tables:
        ways = totals[:, None] + table
        back.append(ways.argmin(0))
        totals = ways.min(0)
    state = int(np.argmin(totals + [closing_cost(s) for s in range(STATES)]))
    ends, starts = [], []
    for came in reversed(back):
        ends.append(state)
        state = int(came[state])
        starts.append(state)
    last = [False] * (len(tables) - 1) + [True]
    return pa.table({
        "conv_id": group.column("conv_id"), "piece": group.column("piece"),
        "start": pa.array(starts[::-1], pa.int32()), "end": pa.array(ends[::-1], pa.int32()), "last": last,
    })


def _piece_costs(group: pa.Table) -> pa.Table:
    roles = group.sort_by("position").column("role").to_pylist()
    return pa.table({
        "conv_id": group.column("conv_id")[:1], "piece": group.column("piece")[:1],
        "costs": pa.array([costs(roles).ravel().tolist()], pa.list_(pa.int64())),
    })


def _render_piece(group: pa.Table) -> pa.Table:
    group = group.sort_by("position")
    start, end, last = (group.column(name)[0].as_py() for name in ("start", "end", "last"))
    path = repair(group.column("role").to_pylist(), start, end)
    texts = group.column("text").to_pylist()
    ends = [False] * (len(path) - 1) + [last]
    return pa.table({
        **{name: group.column(name) for name in ("conv_id", "position", "turn", "role")},
        "new_role": [ROLES[after - 1] for _, after, _ in path], "repair": [what for *_, what in path],
        "rendered": [render(text, *step, is_last) for text, step, is_last in zip(texts, path, ends, strict=True)],
    })


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per row of ``turns`` (conv_id, turn, role, text), repaired and rendered.

    Columns: conv_id, ``position`` (its order puts the turns of a conversation
    in sequence), turn, role, ``new_role``, ``repair`` (keep, relabel or merge)
    and ``rendered``.  The rendered parts of a conversation, one after the
    other, are its text.  Turns go by turn number, nulls first, and equal ones
    by role and text.  Roles are compared without case and outer white space;
    a null text is empty; rows with a null conv_id are one conversation.
    """
    role = F.lower(F.trim("role"))
    ordered = turns.select("conv_id", "turn", role.alias("role"), "text").orderBy("conv_id", "turn", "role", "text")
    placed = stored(
        ordered.select("*", F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().alias("position")), "turns"
    )
    kinds = {name: placed.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    tables = placed.select("conv_id", "piece", "position", "role").groupBy("conv_id", "piece").applyInArrow(
        _piece_costs, f"conv_id {kinds['conv_id']}, piece int, costs array<long>"
    )
    states = tables.groupBy("conv_id").applyInArrow(
        _chain, f"conv_id {kinds['conv_id']}, piece int, start int, end int, last boolean"
    ).select(F.col("conv_id").alias("of"), F.col("piece").alias("at"), "start", "end", "last")
    on = placed["conv_id"].eqNullSafe(states["of"]) & (placed["piece"] == states["at"])
    return placed.join(states, on).drop("of", "at").groupBy("conv_id", "piece").applyInArrow(
        _render_piece,
        f"conv_id {kinds['conv_id']}, position long, turn {kinds['turn']}, role string, new_role string, "
        "repair string, rendered string",
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of every conversation in its legal place, rendered for training."""
    return format_chats(conversations(spark, folder))
