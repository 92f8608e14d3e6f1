"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by turns
of user and assistant in pairs.  Keeping a turn is free, a new role costs 3,
deleting costs 4 and an inserted empty turn 3; blank and repeated turns must
go, and a truncated turn that stays costs 3 more.  Of the cheapest repairs the
one whose initials (Delete, Insert, Keep, Rerole) come first in ASCII order is taken.

The costs are those of a shortest path, found backwards.  Only the cost vectors
at block borders are stored; inside a block they are computed again while the
path is walked forward.  Blocks hold a few thousand turns each and run side by
side, however long one conversation is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.llm.common import digest, ship_package, stored

SPACES = " \t\n\x0b\x0c\r"

# States of a repaired conversation: empty, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT = [USER, USER, ASSISTANT, USER]  # where an inserted turn, or one with a new role, leads
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
# How edits are written down: D and K, and for Insert and Rerole the role's initial, small or capital.
INSERTED, REROLED = ["u", "u", "a", "u"], ["U", "U", "A", "U"]
END = [0, 2 * INSERT, INSERT, 0]


def _options(initial: str, fault: str | None) -> list[list[tuple[int, str, int]]]:
    """For each state, what can be done with a turn besides inserting before it: cost, edit, next state."""
    options = []
    for state in range(4):
        found = [(DELETE, "D", state)]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault else 0
            if state in FOLLOWS.get(initial, {}):
                found.append((extra, "K", FOLLOWS[initial][state]))
            found.append((extra + REROLE, REROLED[state], NEXT[state]))
        options.append(found)
    return options


OPTIONS = {(i, f): _options(i, f) for i in ("s", "u", "a", "") for f in (None, "blank", "duplicate", "truncated")}


def _back(turns: list[tuple[str, str | None]], ends: list[float]) -> list[list[float]]:
    """Cost to go from every state before each turn, and after the last one."""
    costs = [ends]
    for turn in reversed(turns):
        after = costs[-1]
        empty, system, user, assistant = (min(c + after[to] for c, _, to in options) for options in OPTIONS[turn])
        user, assistant = min(user, assistant + INSERT), min(assistant, user + INSERT)
        costs.append([min(empty, user + INSERT), min(system, user + INSERT), user, assistant])
    return costs[::-1]


def _walk(turns: list[tuple[str, str | None]], costs: list[list[float]], state: int, last: bool) -> tuple[list[str], int]:
    """The edits at every turn and the state after them; ``last`` adds the turns inserted at the end."""
    edits = []
    for i, turn in enumerate(turns):
        done = ""
        while True:
            left, after = costs[i][state], costs[i + 1]
            tight = [(edit, to) for cost, edit, to in OPTIONS[turn][state] if cost + after[to] == left]
            if tight and tight[0][0] == "D" or costs[i][NEXT[state]] + INSERT != left:
                done, state = done + tight[0][0], tight[0][1]
                break
            done, state = done + INSERTED[state], NEXT[state]
        edits.append(done)
    while last and END[state]:
        edits[-1] += INSERTED[state]
        state = NEXT[state]
    return edits, state


def _parts(block: pa.Table) -> tuple[pa.Table, list[tuple[int, int]], list[tuple[str, str | None]]]:
    """A block in order, the stretch of each of its conversations, and its turns."""
    block = block.sort_by("at")
    ids = block["conv_id"].to_pylist()
    borders = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]] + [len(ids)]
    return block, list(zip(borders, borders[1:], strict=False)), list(zip(block["initial"].to_pylist(), block["fault"].to_pylist(), strict=True))


def _border_costs(block: pa.Table) -> pa.Table:
    """For the first and the last conversation of a block: the cost from each state before it to each after it."""
    block, parts, turns = _parts(block)
    rows = []
    for start, stop in dict.fromkeys((parts[0], parts[-1])):
        ways = [_back(turns[start:stop], [0 if to == q else math.inf for q in range(4)])[0] for to in range(4)]
        rows.append({"conv_id": block["conv_id"][start].as_py(), "block": block["block"][0].as_py(), "start": start,
                     "initial": turns[stop - 1][0], "costs": [c for way in ways for c in way]})
    return pa.Table.from_pylist(rows, pa.schema([("conv_id", block.schema.field("conv_id").type), ("block", pa.int64()), ("start", pa.int32()),
                                                 ("initial", pa.string()), ("costs", pa.list_(pa.float64()))]))


BORDER = "block long, start int, before string, ends array<double>"


def _join_borders(conversation: pa.Table) -> pa.Table:
    """Costs to go after each part of one conversation, and the initial of the turn before the part."""
    parts = conversation.sort_by("block").to_pylist()
    ends, rows = END, []
    for part, earlier in zip(reversed(parts), [*reversed(parts[:-1]), None], strict=True):
        rows.append({"block": part["block"], "start": part["start"], "before": earlier and earlier["initial"],
                     "ends": None if part is parts[-1] else ends})
        ways = [part["costs"][4 * to:4 * to + 4] for to in range(4)]
        ends = [min(ways[to][q] + ends[to] for to in range(4)) for q in range(4)]
    return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("start", pa.int32()), ("before", pa.string()), ("ends", pa.list_(pa.float64()))]))


def _edit_block(block: pa.Table, borders: pa.Table) -> pa.Table:
    """The edits at every turn.  Where a conversation began in an earlier block there are four, one for
    each state that it may be in; the last turn tells the states after them."""
    block, parts, turns = _parts(block)
    known = {b["start"]: b for b in borders.to_pylist()}
    edits, leaves, illegal = [], [], []
    for start, stop in parts:
        border = known.get(start, {"before": None, "ends": None})
        part = turns[start:stop]
        costs = _back(part, border["ends"] or END)
        ways = [_walk(part, costs, state, border["ends"] is None) for state in (range(4) if border["before"] is not None else (EMPTY,))]
        edits += map(list, zip(*(way for way, _ in ways), strict=True))
        leaves += [None] * (stop - start - 1) + [[to for _, to in ways]]
        initials = [border["before"], *(initial for initial, _ in part)]
        illegal += [a is not None and a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)]
    return pa.table({"conv_id": block["conv_id"], "at": block["at"], "block": block["block"], "illegal": pa.array(illegal, pa.bool_()),
                     "edits": pa.array(edits, pa.list_(pa.string())), "leaves": pa.array(leaves, pa.list_(pa.int32()))})


def _enter(conversation: pa.Table) -> pa.Table:
    """The state in which one conversation enters each later block."""
    state, rows = EMPTY, []
    for part in conversation.sort_by("block").to_pylist():
        rows.append({"block": part["block"], "state": state if len(part["leaves"]) > 1 else None})
        state = part["leaves"][state if len(part["leaves"]) > 1 else 0]
    return pa.Table.from_pylist([r for r in rows if r["state"] is not None], pa.schema([("block", pa.int64()), ("state", pa.int32())]))


def repair_turns(turns: DataFrame, block_bits: int = 12) -> DataFrame:
    """Every turn of ``conv_id, turn, role, text`` with its fault and its edits.

    Turns stand in the order of ``turn`` (nulls first), ties in the order of role and text.
    ``at`` rises in that order.  ``fault`` is blank, duplicate, truncated or null; ``illegal``
    says that the turn's role can't follow the one before it.  ``edits`` holds in order what
    happens at the turn: D or K for the turn deleted or kept, U or A for its new role user or
    assistant, u or a for an empty turn inserted before it (or after it, at the end).

    A null text is blank, a null or unknown role can't be kept, and turns with a null ``conv_id``
    are one conversation.  Repeated rows are duplicates.  Very long texts count as any other.
    Other columns are not read; an empty table gives an empty one.  A block holds up to
    ``2 ** block_bits`` turns.
    """
    spark = turns.sparkSession
    ship_package(spark)
    order = ["conv_id", "turn", "role", "text"]
    # the row number tells equal rows apart, so that many of them don't end in one task
    sorted_turns = turns.select(*order, F.monotonically_increasing_id().alias("row")).repartitionByRange(*order, "row").sortWithinPartitions(*order, "row")
    ordered = stored(sorted_turns.select(*order, F.monotonically_increasing_id().alias("at")), "turns")

    same = digest(F.to_json(F.struct("conv_id", "role", "text"))).alias("same")
    repeated = ordered.select(same, "at").groupBy("same").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    end = F.substring(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES)), -1, 1)
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    fault = F.when(F.col("end") == "", "blank").when(F.col("at") > F.col("first"), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    faults = stored(ordered.select("conv_id", "at", end.alias("end"), F.when(initial.isin("s", "u", "a"), initial).otherwise("").alias("initial"), same)
                    .join(repeated, "same", "left")
                    .select("conv_id", "at", F.shiftright("at", block_bits).alias("block"), "initial", fault.alias("fault")), "faults")

    kind = ordered.schema["conv_id"].dataType.simpleString()
    costs = faults.groupBy("block").applyInArrow(_border_costs, f"conv_id {kind}, block long, start int, initial string, costs array<double>")
    borders = costs.groupBy("conv_id").applyInArrow(_join_borders, BORDER)
    edited = stored(faults.groupBy("block").cogroup(borders.groupBy("block")).applyInArrow(
        _edit_block, f"conv_id {kind}, at long, block long, illegal boolean, edits array<string>, leaves array<int>"), "edits")
    leaves = edited.where("leaves is not null")
    # only the first and the last conversation of a block can go on in another
    ends = leaves.groupBy("block").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    open_parts = leaves.join(ends, "block").where("at = low or at = high").select("conv_id", "block", "leaves")
    enters = open_parts.groupBy("conv_id").applyInArrow(_enter, "block long, state int")
    chosen = edited.join(enters, "block", "left").select(
        "at", "illegal", F.when(F.size("edits") > 1, F.get("edits", F.col("state"))).otherwise(F.get("edits", F.lit(0))).alias("edits"))
    return ordered.join(faults.select("at", "fault"), "at").join(chosen, "at")


def repaired_turns(edited: DataFrame) -> DataFrame:
    """The repaired conversations, ``conv_id, at, part, role, text``, from the result of ``repair_turns``; order by ``at, part``."""
    each = edited.select("conv_id", "at", "role", "text", F.posexplode(F.split("edits", "")).alias("part", "edit")).where("edit not in ('', 'D')")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    return each.select("conv_id", "at", "part", role.alias("role"), F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))


REPORT = "audit string, repaired_sha256 string"


def repair_report(edited: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost of its repair, the edits' initials and a hash of the outcome.

    ``gaps`` counts the turn numbers missing between the first and the last.
    The hash is taken over lines ``role:text`` while the turns pass by, so no conversation is held in memory.
    """
    kind = edited.schema["conv_id"].dataType.simpleString()

    edits = F.col("edits")
    cost = DELETE * F.regexp_count(edits, F.lit("D")) + REROLE * F.regexp_count(edits, F.lit("[UA]")) + INSERT * F.regexp_count(edits, F.lit("[ua]")) \
        + F.when((F.col("fault") == "truncated") & ~F.contains(edits, F.lit("D")), TRUNCATED).otherwise(0)
    span = F.max("turn").cast("long") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = edited.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"), F.sum(cost).cast("long").alias("cost"))

    def hashed(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, audit, lines, text = None, [], 0, hashlib.sha256()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([now, pa.array(["".join(audit)]), pa.array([text.hexdigest()])], ["conv_id", "audit", "repaired_sha256"])

        for batch in it:
            ids = batch.column(0)
            for i, (role, said, edits) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)), strict=True)):
                if now is None or now[0] != ids[i] and now[0].as_py() != ids[i].as_py():
                    if now is not None:
                        yield row()
                    now, audit, lines, text = ids.slice(i, 1), [], 0, hashlib.sha256()
                for edit in edits:
                    audit.append({"u": "I", "a": "I", "U": "R", "A": "R"}.get(edit, edit))
                    if edit != "D":
                        new = role if edit == "K" else "user" if edit in "uU" else "assistant"
                        text.update(f"{chr(10) * (lines > 0)}{new}:{'' if edit in 'ua' else said}".encode())
                        lines += 1
        if now is not None:
            yield row()

    texts = edited.select("conv_id", "role", "text", "edits", "at").repartition("conv_id").sortWithinPartitions("conv_id", "at")
    reports = texts.mapInArrow(hashed, f"conv_id {kind}, {REPORT}").withColumnRenamed("conv_id", "id")
    return counts.join(reports, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
