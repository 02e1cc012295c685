"""Repairs the turn structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns in alternation. Rows are kept, given another role or deleted,
and empty turns are inserted, so that the edits cost as little as possible.

The rows of a conversation travel sorted by turn. A first pass goes through
them backwards and carries only the cost of finishing from each of four
states; it leaves with every row the cheapest edit for each state, in two bits
each. A second pass goes forwards and follows them. Both are plain streams
over Arrow batches, and Spark's own sort holds, and spills, what lies between
them. So memory does not grow with the length of a conversation.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
FAULTS = (None, "truncated", "blank", "duplicate")
INITIALS = "sua"
ROLES = {"u": "user", "a": "assistant"}

# What the repaired turns end with: nothing yet, a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that follows each of them, and the state after it.
FOLLOWS = ("u", "u", "a", "u")
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
EDITS = "DIKR"  # delete, insert, keep, give another role; in the order that breaks ties
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# Costs of finishing after the last row, and its edits there: insert until the last turn is an assistant's.
FINISH = (0, 2 * INSERT, INSERT, 0)
LAST = 256


@lru_cache(maxsize=None)
def step_back(costs: tuple[int, ...], code: int) -> tuple[tuple[int, ...], int]:
    """Costs of finishing before a row, from those after it, and the row's edit for each state in two bits.

    Costs are relative to the least of them, so there are few different ones.
    """
    initial, fault = divmod(code, len(FAULTS))
    options = []
    for state in range(4):
        found = [(DELETE + costs[state], "D")]
        if fault < 2:
            extra = TRUNCATED * fault
            found.append((REROLE + extra + costs[AFTER[FOLLOWS[state]]], "R"))
            role = (INITIALS + "-")[initial]
            if role == FOLLOWS[state] or role == "s" and state == START:
                found.append((extra + costs[AFTER[role]], "K"))
        options.append(min(found))
    best = options
    for _ in range(3):  # no more than three insertions in a row can lead to a new state
        best = [min(options[s], (INSERT + best[AFTER[FOLLOWS[s]]][0], "I")) for s in range(4)]
    least = min(cost for cost, _ in best)
    edits = sum(EDITS.index(edit) << 2 * state for state, (_, edit) in enumerate(best))
    return tuple(cost - least for cost, _ in best), edits


def _choices(batches):
    """Adds to each row, met in descending order, its edit for each state, and marks the last row of a conversation."""
    conversation, costs = object(), FINISH
    for batch in batches:
        found = []
        for at, code in zip(batch["conv_id"].to_pylist(), batch["code"].to_pylist()):
            last = at != conversation
            if last:
                conversation, costs = at, FINISH
            costs, edits = step_back(costs, code)
            found.append(edits + LAST * last)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], [*batch.schema.names, "choices"])


def _edited(batches):
    """Follows the edits through the rows in ascending order."""
    state, step = START, 0
    for batch in batches:
        row, source, steps, edits, roles = [], [], [], [], []

        def add(i, edit, role, kept=True):
            nonlocal step
            row.append(i)
            source.append(i if kept else None)
            steps.append(step)
            edits.append(edit)
            roles.append(role)
            step += 1

        for i, (choices, role) in enumerate(zip(batch["choices"].to_pylist(), batch["role"].to_pylist())):
            while (edit := EDITS[choices >> 2 * state & 3]) == "I":
                add(i, "I", ROLES[FOLLOWS[state]], False)
                state = AFTER[FOLLOWS[state]]
            if edit == "R":
                role = ROLES[FOLLOWS[state]]
            add(i, edit, role)
            if edit != "D":
                state = AFTER[role[0]]
            if choices >= LAST:
                while state in (SYSTEM, USER):
                    add(i, "I", ROLES[FOLLOWS[state]], False)
                    state = AFTER[FOLLOWS[state]]
                state, step = START, 0
        source = pa.array(source, pa.int64())
        faults = pa.array([FAULTS[c % len(FAULTS)] for c in batch["code"].to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"].take(pa.array(row, pa.int64())), pa.array(steps, pa.int64()), batch["turn"].take(source),
             pa.array(edits), faults.take(source), batch["role"].take(source), pa.array(roles, pa.string()),
             batch["text"].take(source).fill_null("")],
            ["conv_id", "step", "turn", "edit", "fault", "old_role", "role", "text"])


def _code(copy: Column) -> Column:
    """What the costs of a row depend on: its role's initial and its first fault."""
    text = F.rtrim(F.col("text"), F.lit(SPACE))
    fault = (F.when(text == "", FAULTS.index("blank")).when(copy > 1, FAULTS.index("duplicate"))
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), FAULTS.index("truncated")).otherwise(0))
    initial = F.left("role", F.lit(1))
    known = F.when(initial == "", len(INITIALS)).otherwise(F.pmod(F.instr(F.lit(INITIALS), initial) - 1, F.lit(len(INITIALS) + 1)))
    return (known * len(FAULTS) + fault).cast("int")


def edited_turns(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """conv_id, step, turn, edit, fault, old_role, role, text: every row and every inserted turn with its edit.

    ``edit`` is K (kept), R (other role), D (deleted) or I (inserted, with no
    text and no old role); the repaired conversation is all but D, by
    ``step``. ``fault`` is the row's first of: blank; duplicate of an earlier
    role and text; truncated (its text ends in none of ``.!?``). Of the
    cheapest edits, those whose letters come first in ASCII order are taken.

    Rows follow their turn, NULL first, and then role and text. A NULL role or
    text counts as one space, and NULL conversations are one. Each partition
    holds whole conversations in order. An empty table gives no rows.
    """
    turns = rows.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit(" ")).alias("text")).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    coded = turns.withColumn("copy", copy).withColumn("code", _code(F.col("copy")))
    back = [F.col("turn").desc_nulls_last(), F.col("role").desc(), F.col("text").desc(), F.col("copy").desc()]
    chosen = coded.sortWithinPartitions("conv_id", *back).mapInArrow(
        _choices, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in coded.schema) + ", choices int")
    id_type = coded.schema["conv_id"].dataType.simpleString()
    return chosen.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy").mapInArrow(
        _edited, f"conv_id {id_type}, step long, turn long, edit string, fault string, old_role string, role string, text string")


class _Report:
    """Running figures of one conversation."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.faults = dict.fromkeys(FAULTS, 0)
        self.audit, self.hash, self.joint = [], hashlib.sha256(), b""
        self.turns, self.first, self.turn = 0, None, None
        self.illegal, self.initial = 0, None

    def add(self, turn, edit, fault, old_role, role, text):
        self.audit.append(edit)
        if edit != "D":
            self.hash.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"
        if edit == "I":
            return
        self.faults[fault] += 1
        if edit != "D" and fault == "truncated":
            self.faults["kept"] = self.faults.get("kept", 0) + 1
        if turn is not None and turn != self.turn:
            self.turns += 1
            self.first = turn if self.first is None else self.first
            self.turn = turn
        if self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = old_role[:1]

    def row(self) -> tuple:
        audit = "".join(self.audit)
        cost = (DELETE * audit.count("D") + INSERT * audit.count("I") + REROLE * audit.count("R")
                + TRUNCATED * self.faults.get("kept", 0))
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"],
                self.illegal, cost, audit, self.hash.hexdigest())


def repair_reports(rows: DataFrame, **columns: str) -> DataFrame:
    """One row for each conversation: what was wrong with it, the edits and a digest of the repaired turns.

    gaps counts the turn numbers missing between the least and the greatest
    one, illegal the neighbouring rows whose roles may not follow each other.
    audit holds the edits in order, repaired_sha256 hashes the lines
    ``role:text``. ``columns`` are those of ``edited_turns``.
    """
    turns = edited_turns(rows, **columns)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def table(reports, id_type):
        schema = pa.schema([("conv_id", id_type), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])
        columns = list(zip(*[r.row() for r in reports])) or [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def reported(batches):
        report = id_type = None
        for batch in batches:
            done, id_type = [], batch.schema.field(0).type
            for conversation, step, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if step == 0:
                    done += [report] if report else []
                    report = _Report(conversation)
                report.add(*turn)
            yield table(done, id_type)
        if report:
            yield table([report], id_type)

    return turns.mapInArrow(reported, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, " + ", ".join(
        f"{c} long" for c in counts) + ", audit string, repaired_sha256 string")
