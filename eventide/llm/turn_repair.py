"""Repair of conversations whose turns don't alternate as a chat needs.

A good conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Faulty ones get there by the cheapest edits: keep,
rerole or delete a turn, or insert an empty one. Blank turns and repeats of an
earlier turn are always deleted; a truncated turn that stays costs extra.

Each conversation is sorted by turn and streamed, never held. A first pass from
its last turn to its first carries, across Arrow batches, the cost to finish from
each state (nothing yet, after a system, user or assistant turn) and leaves one
byte with every turn: the best edit in each state. Spark sorts, and if need be
spills, the turns with these bytes; a second pass from the first turn on follows
them. A conversation is therefore shuffled once, as a whole, to one task that
needs the memory of a batch however long the conversation is.

A null role or text counts as empty, a null turn number comes first, and turns
with one number go by role and text. An empty table gives no edits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# States: nothing yet, then the initial of the last turn.
STATES = ("", "s", "u", "a")
COMPLETE = ("", "a")
# The turn that may be inserted, or that any turn may become, in each state.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
# A byte holds two bits for each state: the place of its best edit in EDITS, which
# is also the order in which edits of equal cost are preferred.
EDITS = (DELETE, INSERT, KEEP, REROLE)

EDITED = "conv_id string, step long, edit string, turn long, fault string, was string, role string, text string"


def _after(state: str, initial: str) -> str | None:
    """The state after a turn with this initial, None if it can't follow."""
    return initial if initial == NEXT[state] or (state == "" and initial == "s") else None


@lru_cache(maxsize=None)
def _one_back(costs: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs to finish from before a turn, given those from behind it, and the byte of best edits.

    Costs are relative to the least, so only a few different ones occur and
    nearly every turn is answered from the cache.
    """
    behind = dict(zip(STATES, costs))
    options: dict[str, dict[str, int]] = {}
    for state in STATES:
        found = options[state] = {DELETE: DELETE_COST + behind[state]}
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            if (kept := _after(state, initial)) is not None:
                found[KEEP] = extra + behind[kept]
            found[REROLE] = extra + REROLE_COST + behind[NEXT[state]]
    best = {state: min(found.values()) for state, found in options.items()}
    for _ in STATES:  # insertions may follow one another
        for state in STATES:
            options[state][INSERT] = INSERT_COST + best[NEXT[state]]
            best[state] = min(best[state], options[state][INSERT])
    code = 0
    for place, state in enumerate(STATES):
        edit = min(EDITS.index(e) for e, cost in options[state].items() if cost == best[state])
        code |= edit << (2 * place)
    least = min(best.values())
    return tuple(best[state] - least for state in STATES), code


# From behind the last turn: an unanswered user turn lacks one, a system turn two.
AT_END = tuple({"": 0, "s": 2 * INSERT_COST, "u": INSERT_COST, "a": 0}[state] for state in STATES)


def _with_best_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the byte of best edits; conversations come whole, from the last turn to the first."""
    conversation, costs = None, AT_END
    for batch in batches:
        codes = []
        for found, initial, fault in zip(batch["conv_id"], batch["initial"], batch["fault"]):
            if found != conversation:
                conversation, costs = found, AT_END
            costs, code = _one_back(costs, initial, fault)
            codes.append(code)
        yield batch.assign(best=codes)


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow the best edits; conversations come whole, from the first turn to the last."""
    columns = [field.split()[0] for field in EDITED.split(", ")]
    conversation, state, step = None, "", 0
    out: list[tuple] = []

    def insert() -> None:
        nonlocal state, step
        state = NEXT[state]
        out.append((conversation, step, INSERT, None, None, None, ROLES[state], ""))
        step += 1

    for batch in batches:
        for found, place, turn, fault, role, text, initial, best in batch.itertuples(index=False):
            if found != conversation:
                while state not in COMPLETE:
                    insert()
                conversation, state, step = found, "", 0
            while (edit := EDITS[best >> (2 * STATES.index(state)) & 3]) == INSERT:
                insert()
            new_role, new_text = role, text
            if edit == DELETE:
                new_role = new_text = None
            elif edit == KEEP:
                state = initial
            else:
                state = NEXT[state]
                new_role = ROLES[state]
            out.append((found, step, edit, turn, fault, role, new_role, new_text))
            step += 1
        yield _frame(out, columns)
        out = []
    while state not in COMPLETE:
        insert()
    yield _frame(out, columns)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns)
    return frame.astype({"turn": "Int64"})  # null stays apart from numbers, which stay exact


def faults(last_visible: Column, earlier: Column) -> Column:
    """The first fault of a turn, null if it has none."""
    return (
        F.when(last_visible == "", BLANK)
        .when(earlier > 0, DUPLICATE)
        .when(~last_visible.isin(".", "!", "?"), TRUNCATED)
    )


def edited_turns(turns: DataFrame, then: Callable | None = None, schema: str = EDITED) -> DataFrame:
    """Every edit of every conversation in order: ``turns`` holds conv_id, turn, role and text.

    A row tells the edit, the turn's number, fault and former role, and the role
    and text that it has now (null if deleted). ``then`` may turn the stream of
    edits, in which each conversation comes whole, into rows of another ``schema``.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(
        F.col("conv_id").cast("string").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")
    # All windows and sorts below keep to the conversations that a task holds.
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    last_visible = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    placed = (
        rows.withColumn("place", F.row_number().over(in_order))
        .withColumn("fault", faults(last_visible, F.row_number().over(same) - 1))
        .select("conv_id", "place", "turn", "fault", "role", "text", F.substring("role", 1, 1).alias("initial"))
    )
    backward = placed.sortWithinPartitions("conv_id", F.desc("place"))
    types = ", ".join(f"{name} {kind}" for name, kind in placed.dtypes)
    coded = backward.mapInPandas(_with_best_edits, f"{types}, best int")
    run = _edits if then is None else lambda batches: then(_edits(batches))
    return coded.sortWithinPartitions("conv_id", "place").mapInPandas(run, schema)


def cost_of(edit: str, fault: str | None) -> int:
    """What one edit costs."""
    cost = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
    return cost + (TRUNCATED_COST if fault == TRUNCATED and edit in (KEEP, REROLE) else 0)
