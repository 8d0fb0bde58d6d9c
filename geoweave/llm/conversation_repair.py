"""Find and repair broken turn structure in conversations at the least cost.

A sound conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant. Every turn is kept, given another role
or deleted, and empty turns may be inserted anywhere. The cheapest such edits are
found by weighted interval parsing (CYK).

The grammar is in Chomsky normal form. A symbol (p, q) stands for edits that take
the output from state p to state q; it derives either the edits of one turn or
the symbols (p, r) and (r, q) of two neighbouring spans. The cell of a span holds
the least (cost, audit) of each symbol, where the audit is the string of the edits'
initials. Cells of single turns are closed under insertions before and after.
Spans are combined bottom-up by their length. As these rules can be bracketed in
any way, one split for each span finds what all splits would, and the work grows
with the number of turns, not with its cube.

Parsing takes a few bytes of each turn. Texts then pass once, in order, through
the edits that were found, so a long conversation is never held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: States of the output: nothing yet, or the role of the last turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The states that a turn leads from and to, by its role's initial.
STEPS = {
    "s": [(NOTHING, SYSTEM)],
    "u": [(NOTHING, USER), (SYSTEM, USER), (ASSISTANT, USER)],
    "a": [(USER, ASSISTANT)],
}
#: Neighbouring roles that are in order.
LEGAL = ("su", "ua", "au")
#: What a turn suffers from; its first fault counts.
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)
REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"

Cell = dict[tuple[int, int], tuple[int, str]]


def _least(found: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, entry in found:
        if symbol not in cell or entry < cell[symbol]:
            cell[symbol] = entry
    return cell


def _combined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans.

    Of the same turns, audits of equal cost have equally many letters, so the least
    whole is made of the least parts.
    """
    return _least(
        ((p, q), (cost + more, audit + rest))
        for (p, r), (cost, audit) in left.items()
        for (start, q), (more, rest) in right.items()
        if start == r
    )


def _insertions() -> Cell:
    """What insertions alone can do, without a turn."""
    one = {step: (INSERT, "I") for role in "ua" for step in STEPS[role]}
    cell: Cell = {(q, q): (0, "") for q in range(4)}
    while (more := _least([*cell.items(), *_combined(cell, one).items()])) != cell:
        cell = more
    return cell


INSERTIONS = _insertions()


@lru_cache(maxsize=256)
def _turn(initial: str, fault: int) -> Cell:
    """The cell of a single turn."""
    edits = [((q, q), (DELETE, "D")) for q in range(4)]
    if fault in (SOUND, CUT_OFF):
        extra = TRUNCATED if fault == CUT_OFF else 0
        edits += [(step, (extra, "K")) for step in STEPS.get(initial, [])]
        edits += [(step, (extra + RELABEL, "R")) for role in "ua" for step in STEPS[role]]
    return _combined(_combined(INSERTIONS, _least(edits)), INSERTIONS)


def cheapest_edits(initials: str, faults: bytes) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair; the ASCII-least audit if several cost the same.

    The edits K(eep), R(elabel), D(elete) and I(nsert) stand in the order of the
    turns. ``initials`` has one character for each turn, ``faults`` one number.
    """
    cells = [_turn(*turn) for turn in zip(initials, faults, strict=True)] or [INSERTIONS]
    while len(cells) > 1:
        pairs = [_combined(*cells[i : i + 2]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[2 * len(pairs) :]
    return min(cells[0][NOTHING, end] for end in (NOTHING, ASSISTANT) if (NOTHING, end) in cells[0])


#: Most conversations are short and share their structure with others.
SHORT_TURNS = 64
_short_edits = lru_cache(maxsize=1 << 15)(cheapest_edits)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of sorted batches again, with all rows of a key in one table."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        ends = pc.run_end_encode(batch[key]).run_ends
        last = ends[-2].as_py() if len(ends) > 1 else 0
        if last or held and not held[-1][key][-1].equals(batch[key][0]):
            yield pa.Table.from_batches([*held, batch[:last]])
            held = []
        held.append(batch[last:])
    if held:
        yield pa.Table.from_batches(held)


def _reports(rows: pa.Table) -> list[pa.Array]:
    """Columns of REPORT, after ``conv_id``, for each conversation of sorted rows."""
    ids = rows["conv_id"].combine_chunks()
    ends = pc.run_end_encode(ids).run_ends.to_numpy()
    starts = np.r_[0, ends[:-1]]
    first = np.zeros(len(ids), bool)
    first[starts] = True
    faults = rows["fault"].to_numpy().astype(np.uint8)
    initials = rows["initial"].to_pylist()
    pairs = [a + b in LEGAL for a, b in zip(["", *initials], initials, strict=False)]
    turns = rows["turn"].combine_chunks()
    known = turns.is_valid().to_numpy(zero_copy_only=False)
    turn = turns.fill_null(0).to_numpy()
    # Nulls come first, so a new turn is one that differs from the row before or follows a null.
    new = known & (first | np.r_[True, (turn[1:] != turn[:-1]) | ~known[:-1]])
    distinct = np.add.reduceat(new.astype(np.int64), starts)
    low = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), starts)
    span = np.where(distinct > 0, turn[ends - 1] - np.where(distinct > 0, low, 0) + 1, 0)
    counted = [faults == f for f in (BLANK, DUPLICATE, CUT_OFF)] + [~(np.array(pairs, bool) | first)]
    # A role may be empty; a space keeps its place.
    letters = [i or " " for i in initials]
    edits = [
        (_short_edits if b - a <= SHORT_TURNS else cheapest_edits)("".join(letters[a:b]), faults[a:b].tobytes())
        for a, b in zip(starts, ends, strict=True)
    ]
    return [
        ids.take(pa.array(starts)),
        pa.array(span - distinct),
        *(pa.array(np.add.reduceat(c.astype(np.int64), starts)) for c in counted),
        pa.array([cost for cost, _ in edits], pa.int64()),
        pa.array([audit for _, audit in edits], pa.string()),
    ]


def _prepared(conversations: DataFrame) -> DataFrame:
    """Turns with a digest that tells different ones apart and orders those of equal number."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    return conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"), digest.alias("digest"))


def _fault(repeated: Column) -> Column:
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    return F.when(blank, BLANK).when(repeated, DUPLICATE).when(~ended, CUT_OFF).otherwise(SOUND)


def diagnose(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``conversations`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are not read. Turns are taken by number, those without one first, and
    turns of one number in a fixed order. Null roles and texts count as empty.

    ``gaps``: numbers missing between the first and the last turn. ``blank``,
    ``duplicate``, ``truncated``: turns without a visible character, turns that
    say what the same role has said before, and turns that end without [.!?];
    each turn counts once, in this order. ``illegal``: neighbours whose roles may
    not follow each other. ``cost`` and ``audit``: see ``cheapest_edits``. Blank and
    duplicate turns are always deleted. Turns without ``conv_id`` form one
    conversation.
    """
    marked = _prepared(conversations).select("conv_id", "turn", "digest", F.substring("role", 1, 1).alias("initial"), _fault(F.lit(False)).alias("fault"))
    # Both the search for duplicates and the parse use this partitioning.
    same = Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))
    repeated = (F.row_number().over(same) > 1) & (F.col("fault") != BLANK)
    turns = (
        marked.repartition("conv_id")
        .withColumn("fault", F.when(repeated, DUPLICATE).otherwise(F.col("fault")))
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
        .select("conv_id", "turn", "initial", "fault")
    )
    names = ["conv_id", *(c.split()[0] for c in REPORT.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in filter(len, _whole_groups(batches, "conv_id")):
            yield pa.RecordBatch.from_arrays(_reports(rows), names)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(run, f"conv_id {kind}, {REPORT}")


def _with_edits(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """Turns in order, each conversation's behind a row with its report."""
    reports = reports.select("conv_id", F.lit(0).alias("part"), F.struct(*reports.columns[1:]).alias("report"))
    turns = _prepared(conversations).withColumn("part", F.lit(1))
    return (
        reports.unionByName(turns, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", F.asc_nulls_first("turn"), "digest")
        .select("conv_id", "report", "role", "text")
    )


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, report, None, None, None) before each conversation, then (conv_id, None, edit, role, text) for its turns."""
    audit, state = iter(""), NOTHING

    def turn(edit: str, role: str, text: str) -> tuple:
        nonlocal state
        if edit in "RI":
            role = "assistant" if state == USER else "user"
        state = {"s": SYSTEM, "u": USER}.get(role[:1], ASSISTANT)
        return edit, role, text

    conv_id = None
    for batch in batches:
        for new, report, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if report:
                yield from ((conv_id, None, *turn(edit, "", "")) for edit in audit)
                conv_id, audit, state = new, iter(report["audit"]), NOTHING
                yield conv_id, report, None, None, None
                continue
            for edit in audit:
                if edit == "I":
                    yield conv_id, None, *turn(edit, "", "")
                    continue
                if edit != "D":
                    yield conv_id, None, *turn(edit, role, text)
                break
    yield from ((conv_id, None, *turn(edit, "", "")) for edit in audit)


def repair(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """(conv_id, position, edit, role, text): the repaired turns, numbered from 1.

    ``reports`` is what ``diagnose`` returns for the same conversations. ``edit``
    tells whether a turn was kept (K), relabelled (R) or inserted (I).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position, rows = 0, []
        for conv_id, report, *turn in _edited(batches):
            position = 0 if report else position + 1
            if not report:
                rows.append((conv_id, position, *turn))
            if len(rows) == 1000:
                yield _batch(rows, columns)
                rows = []
        if rows:
            yield _batch(rows, columns)

    turns = StructType([conversations.schema["conv_id"], *StructType.fromDDL("position bigint, edit string, role string, text string")])
    columns = to_arrow_schema(turns)
    return _with_edits(conversations, reports).mapInArrow(run, turns)


def repair_digests(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """``reports`` with ``repaired_sha256``: the digest of the repaired conversation.

    The digest is over ``role:text`` of its turns, joined by line breaks, so two
    conversations that repair alike can be recognised.
    """
    digests = StructType([*reports.schema, *StructType.fromDDL("repaired_sha256 string")])
    columns = to_arrow_schema(digests)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, digest, between = [], hashlib.sha256(), b""
        for conv_id, report, _, role, text in _edited(batches):
            if report:
                if rows:
                    rows[-1] += (digest.hexdigest(),)
                if len(rows) == 10_000:
                    yield _batch(rows, columns)
                    rows = []
                rows.append((conv_id, *report.values()))
                digest, between = hashlib.sha256(), b""
            else:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        if rows:
            rows[-1] += (digest.hexdigest(),)
            yield _batch(rows, columns)

    return _with_edits(conversations, reports).mapInArrow(run, digests)


def _batch(rows: list[tuple], columns: pa.Schema) -> pa.RecordBatch:
    values = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(v, c.type) for v, c in zip(values, columns, strict=True)], schema=columns)
