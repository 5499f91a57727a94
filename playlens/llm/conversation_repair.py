"""Repair of conversations whose turns are out of order, missing, repeated or cut off.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn.
Each turn is kept, given another role, or deleted, and empty turns can be inserted anywhere; every edit has a cost.
The cheapest repair is found by interval parsing with a weighted grammar in Chomsky normal form:

- A symbol ``(p, q)`` stands for turns that lead from state ``p`` of a conversation to state ``q``.  Each has a
  cell for a span of turns: the lowest cost, and of the repairs with that cost the least audit, a letter an edit.
- A single turn's cells come from its edits, closed under insertions before and after it.
- Longer spans combine two neighbours by the rules ``(p, q) -> (p, r) (r, q)``, bottom-up by length: spans of one
  turn, then of two, of four and so on.  As there is such a rule for every state ``r``, all ways to cut a span
  derive the same repairs, so each span is cut at one place only and the work grows with the number of turns.

Equal spans have equal cells, so each Python worker remembers those of short ones.

Order and cases: turns follow their number, nulls first, then role and text.  A null role or text counts as one
blank, which is no valid role.  A turn without role can't be kept.  Repeated rows are turns of their own, so all but
the first are duplicates.  Extra columns are ignored; an empty table gives empty results.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from playlens.session import materialize

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
_BLANK = " \t\n\x0b\x0c\r"
# States of a conversation: nothing yet, after the system's turn, after a user's, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STEPS = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_ROLES = {"u": "user", "a": "assistant"}
Cells = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans taken together."""
    out: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                found = (cost + more, audit + rest)
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


def _insertions() -> Cells:
    """Cells of a span without turns: what insertions alone can reach."""
    nothing: Cells = {(p, p): (0, "") for p in range(4)}
    one = nothing | {(p, q): (INSERT, "I") for role in "ua" for p, q in _STEPS[role].items()}
    closed = one
    while (longer := combine(closed, one)) != closed:
        closed = longer
    return closed


_INSERTED = _insertions()


@functools.lru_cache(maxsize=1 << 16)
def parse(turns: str) -> Cells:
    """Cells of a short span.

    ``turns`` has a letter for each turn: the initial of its role, in upper case if the turn is truncated;
    ``-`` for a turn that must go, ``?`` and ``!`` for one (whole or truncated) whose role is none of the three.
    """
    if len(turns) > 1:
        half = 1 << (len(turns) - 1).bit_length() - 1
        return combine(parse(turns[:half]), parse(turns[half:]))
    cells: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if turns != "-":
        extra = TRUNCATED if turns.isupper() or turns == "!" else 0
        options = [(_STEPS[role], REROLE + extra, "R") for role in "ua"]
        options += [(_STEPS[turns.lower()], KEEP + extra, "K")] if turns.lower() in _STEPS else []
        for steps, cost, letter in options:
            for step in steps.items():
                cells[step] = min(cells.get(step, (cost, letter)), (cost, letter))
    return combine(combine(_INSERTED, cells), _INSERTED)


def cheapest(turns: str, short: int = 16) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation."""
    spans = [parse(turns[k : k + short]) for k in range(0, len(turns), short)] or [{(_START, _START): (0, "")}]
    while len(spans) > 1:
        spans = [combine(*spans[k : k + 2]) if k + 1 < len(spans) else spans[k] for k in range(0, len(spans), 2)]
    return min(spans[0][_START, end] for end in (_START, _ASSISTANT) if (_START, end) in spans[0])


def steps_of(turns: str, audit: str) -> list[tuple[int | None, str | None]]:
    """Turns of the repaired conversation: the place of the turn that is used, and its role if that is new."""
    out, at, state = [], 0, _START
    for edit in audit:
        if edit != "D":
            role = turns[at].lower() if edit == "K" else "a" if state == _USER else "u"
            out.append((None if edit == "I" else at, None if edit == "K" else _ROLES[role]))
            state = _STEPS[role][state]
        at += edit != "I"
    return out


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation, from 0, and its first fault, written as a table.

    ``fault`` is ``blank``, ``duplicate`` (same role and text as an earlier turn), ``truncated`` (the text doesn't end
    with ``.``, ``!`` or ``?``) or null.  Sorting spills, so a task needs no memory for a whole conversation.
    """
    held = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    place = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), F.asc("role"), F.asc("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    initial = F.substring("role", 1, 1)
    numbered = held.withColumns({"place": F.row_number().over(place) - 1, "illegal": ~F.concat(F.lag(initial).over(place), initial).isin("su", "ua", "au")})
    end = F.right(F.rtrim("text", F.lit(_BLANK)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return materialize(numbered.withColumn("fault", fault), "ordered_turns")


def _letter() -> Column:
    """A turn as ``parse`` takes it."""
    initial = F.substring("role", 1, 1)
    known, cut = initial.isin("s", "u", "a"), F.coalesce(F.col("fault") == "truncated", F.lit(False))
    return F.when(F.col("fault").isin("blank", "duplicate"), "-").when(~known, F.when(cut, "!").otherwise("?")).otherwise(F.when(cut, F.upper(initial)).otherwise(initial))


def repair_report(ordered: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults, the cost of the cheapest repair, and its edits.

    ``gaps`` counts turn numbers that are missing between the first and the last, ``illegal`` neighbours whose roles
    can't follow each other.  ``audit`` has a letter for each edit: Keep, Rerole, Delete or Insert.  ``steps`` lists
    the repaired turns, see ``steps_of``.  ``conversations`` names conversations that get a row even without turns.

    A row holds a few bytes for each turn of its conversation, never its texts.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch.column("letters").to_pylist()
            found = [cheapest(x) for x in letters]
            steps = [[{"place": at, "role": role} for at, role in steps_of(x, audit)] for x, (_, audit) in zip(letters, found)]
            columns = [pa.array([cost for cost, _ in found], pa.int64()), pa.array([audit for _, audit in found], pa.string())]
            kind = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns, pa.array(steps, kind)], names=[*batch.schema.names[:-1], "cost", "audit", "steps"])

    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    spread = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    placed = F.array_sort(F.collect_list(F.struct("place", _letter().alias("letter"))))
    grouped = ordered.groupBy("conv_id").agg(
        spread.cast("long").alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
        F.count_if("illegal").alias("illegal"), F.array_join(F.transform(placed, lambda x: x["letter"]), "").alias("letters"))
    if conversations is not None:
        grouped = conversations.select("conv_id").distinct().join(grouped, "conv_id", "left").fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal"]).fillna("", ["letters"])
    kind = ordered.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal"))
    return grouped.mapInArrow(repair, f"conv_id {kind}, {counts}, cost long, audit string, steps array<struct<place int, role string>>")


def repaired_turns(ordered: DataFrame, report: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, turn, role, text`` with turns numbered from 0; inserted turns are empty."""
    steps = report.select("conv_id", F.posexplode("steps").alias("turn", "step")).select("conv_id", "turn", "step.place", F.col("step.role").alias("new_role"))
    used = steps.where("place is not null").join(ordered.select("conv_id", "place", "role", "text"), ["conv_id", "place"])
    used = used.select("conv_id", "turn", F.coalesce("new_role", "role").alias("role"), "text")
    return used.unionByName(steps.where("place is null").select("conv_id", "turn", F.col("new_role").alias("role"), F.lit("").alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines.  Turns stream through the hash one by one."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = state = None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or conversation != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conversation, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield rows(done)
        if state is not None:
            yield rows([(current, state.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], id_type), pa.array([x for _, x in found], pa.string())], names=["conv_id", "sha256"])

    id_type = to_arrow_type(turns.schema["conv_id"].dataType)
    lines = turns.select("conv_id", "turn", F.concat("role", F.lit(":"), "text").alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return lines.select("conv_id", "line").mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The repair report with a digest of each repaired conversation, to compare runs or copies of a corpus."""
    ordered = ordered_turns(turns)
    report = materialize(repair_report(ordered, conversations), "repair_report")
    digests = conversation_digests(repaired_turns(ordered, report)).withColumnRenamed("sha256", "repaired_sha256")
    return report.drop("steps").join(digests, "conv_id", "left").fillna(hashlib.sha256(b"").hexdigest(), ["repaired_sha256"])
