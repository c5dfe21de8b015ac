"""Repair of the turn structure of conversations at the least cost.

A sound conversation has an optional system turn, then pairs of a user's and an
assistant's turn. Turns that are blank or said before have to go; others may be kept,
deleted or given the other role, and empty turns may be inserted. The cheapest edits
are found by depth-first branch and bound over one letter a turn, so texts stay out of
the search; they are read once more to write the repaired turns.

Edits: ``K`` keep, ``D`` delete, ``R`` new role, ``I`` insert.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.rows import arrow_type, key_type, tables

SPACE = " \t\n\v\f\r"
DELETE, CHANGE, INSERT, TRUNCATED = 3, 2, 2, 1
#: The role of the last turn written.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: What has to be inserted after the last turn.
CLOSING = ("", "II", "I", "")
#: A turn is one of sixteen signs: initial of its role, and four times its fault.
INITIALS = "sua"
SOUND, CUT, BLANK, REPEATED = range(4)
SIGNS = "0123456789abcdef"
#: Turns searched at once. Longer conversations hand on the best way to each role.
SEGMENT = 500
#: From any role, inserts and one deletion lead to the place of any other at no more.
SPREAD = 6


def _moves(sign: int, state: int) -> list[tuple[str, int, int, int]]:
    """(edit, cost, role then written last, turns passed) in the order of their letters."""
    initial, fault = sign % 4, sign // 4
    moves = [("D", DELETE, state, 1), ("I", INSERT, NEXT[state], 0)]
    if fault in (SOUND, CUT):
        extra = TRUNCATED if fault == CUT else 0
        if initial + 1 == NEXT[state] or (initial + 1 == SYSTEM and state == START):
            moves.append(("K", extra, initial + 1, 1))
        moves.append(("R", CHANGE + extra, NEXT[state], 1))
    return moves


SPOKEN = str.maketrans(SIGNS, (INITIALS + "?") * 4)
MOVES = {sign: [_moves(at, state) for state in range(4)] for at, sign in enumerate(SIGNS)}


def _floors(signs: str) -> list[list[int]]:
    """The least that the turns from each on can cost after each role, whatever role the
    last one leaves: a bound, since it leaves out how the conversation must end."""
    floors = [[0, 0, 0, 0]]
    for sign in reversed(signs):
        after = floors[-1]
        passed = [min(cost + after[state] for _, cost, state, turns in moves if turns) for moves in MOVES[sign]]
        once = [min(passed[s], INSERT + passed[NEXT[s]]) for s in range(4)]
        floors.append([min(passed[s], INSERT + once[NEXT[s]]) for s in range(4)])
    return floors[::-1]


def _search(roots: list[tuple[str, int, int]], signs: str, last: bool) -> list[tuple[str, int, int]]:
    """The cheapest edits from the roots (edits so far, cost, role) through the turns, to
    each role they can leave or, in the last segment, to a sound end.

    Branches are taken in the order of their letters, so of equal costs the first found is
    the least. A branch ends where its turn and role were reached as cheaply before, or
    where its cost and the bound for the rest exceed the best solution so far.
    """
    floors = _floors(signs)
    reached = [[float("inf")] * 4 for _ in range(len(signs) + 1)]
    limit = min(cost + floors[0][state] for _, cost, state in roots) + SPREAD + 1
    left, best = {}, None
    stack = [(0, state, cost, (None, audit)) for audit, cost, state in sorted(roots, reverse=True)]
    while stack:
        at, state, cost, edits = stack.pop()
        if cost >= reached[at][state] or cost + floors[at][state] >= limit:
            continue
        reached[at][state] = cost
        if at < len(signs):
            stack.extend((at + turns, after, cost + price, (edits, letter))
                         for letter, price, after, turns in reversed(MOVES[signs[at]][state]))
        elif not last:
            left[state] = cost, edits
        elif cost + INSERT * len(CLOSING[state]) < limit:
            limit = cost + INSERT * len(CLOSING[state])
            best = limit, (edits, CLOSING[state])
    ends = [(START, best)] if last else left.items()
    return [(_written(edits), cost, state) for state, (cost, edits) in ends]


def _written(edits: tuple) -> str:
    letters = []
    while edits:
        edits, letter = edits
        letters.append(letter)
    return "".join(reversed(letters))


def cheapest_edits(signs: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; the least in ASCII order of equally cheap ones."""
    roots = [("", 0, START)]
    for at in range(0, max(len(signs), 1), SEGMENT):
        roots = _search(roots, signs[at : at + SEGMENT], at + SEGMENT >= len(signs))
    return roots[0][1], roots[0][0]


_remembered = lru_cache(100_000)(cheapest_edits)


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    said = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    return turns.select(F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        said(role).alias("role"), said(text).alias("text")).withColumn("digest", F.unhex(F.md5("text")))


ORDER = ["conv_id", "turn", "role", "digest"]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One row for each run of turns of a conversation in this task's part of the order."""
    from pyspark import TaskContext
    part = TaskContext.get().partitionId()
    rows = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in range(3))))
    for key, run in groupby(rows, lambda row: row[0]):
        signs, first, last, turns = [], None, None, 0
        for _, turn, sign in run:
            signs.append(sign)
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
        yield key, part, "".join(signs), first, last, turns


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One row a conversation from its packed runs, which come in order."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, runs in groupby(rows, lambda row: row["conv_id"]):
        runs = list(runs)
        signs = "".join(run["signs"] for run in runs)
        known = [run for run in runs if run["turns"]]
        distinct = sum(run["turns"] for run in known) - sum(
            one["last_turn"] == other["first_turn"] for one, other in zip(known, known[1:]))
        gaps = known[-1]["last_turn"] - known[0]["first_turn"] + 1 - distinct if known else 0
        faults = [0] * 4
        for at, sign in enumerate(SIGNS):
            faults[at // 4] += signs.count(sign)
        initials = signs.translate(SPOKEN)
        sound = sum(pair in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
        cost, audit = (_remembered if len(signs) < 100 else cheapest_edits)(signs)
        yield key, gaps, faults[BLANK], faults[REPEATED], faults[CUT], len(signs) - 1 - sound, cost, audit


def turn_edits(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
               text: str = "text") -> DataFrame:
    """One row a conversation: faults of its turns, and the cheapest edits that repair it.

    Columns: ``conv_id``; ``gaps`` (turn numbers missing between the least and greatest);
    ``blank``, ``duplicate`` and ``truncated`` turns, each under its first fault; ``illegal``
    neighbours; ``cost`` and ``audit``, the edits' letters.

    A null role or text counts as one space, so it is an unknown role or a blank text. Turns
    without a number come first; equal numbers are put in order by role and text. Rows
    without a conversation form one of their own.

    Equal turns are counted before they move, and every task packs its part of the order
    into a letter a turn, so a conversation with very many turns meets only as a string.
    """
    key, arrow = key_type(turns, conversation), ("conv_id", arrow_type(turns, conversation))
    rows = _turns(turns, conversation, turn, role, text)
    ending = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    initial = F.coalesce(*(F.when(F.startswith("role", F.lit(letter)), at) for at, letter in enumerate(INITIALS)), F.lit(3))
    rows = rows.select(*ORDER, initial.alias("initial"),
                       F.when(ending == "", BLANK).when(ending.isin(".", "!", "?"), SOUND).otherwise(CUT).alias("fault"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").cast("int").alias("copies"))
    said = rows.where(F.col("fault") != BLANK).groupBy("conv_id", "role", "digest").agg(
        F.min(F.struct("turn")).alias("first"), F.count("*").alias("times")).where("times > 1").select(
        F.col("conv_id").alias("in_conv"), F.col("role").alias("by"), F.col("digest").alias("content"), "first")
    same = F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("role") == F.col("by")) & (F.col("digest") == F.col("content"))
    sign = lambda fault: F.substring(F.lit(SIGNS), F.col("initial") + 4 * fault + 1, F.lit(1))
    first = F.when(F.struct("turn") > F.col("first"), REPEATED).otherwise(F.col("fault"))
    again = F.when(F.col("fault") == BLANK, BLANK).otherwise(REPEATED)
    rows = rows.join(said, same, "left").select(
        *ORDER, F.concat(sign(first), F.repeat(sign(again), F.col("copies") - 1)).alias("signs"))
    numbers = lambda *names: [(name, pa.int64()) for name in names]
    runs = pa.schema([arrow, ("part", pa.int32()), ("signs", pa.string()), *numbers("first_turn", "last_turn", "turns")])
    found = pa.schema([arrow, *numbers("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), ("audit", pa.string())])
    packed = rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).select("conv_id", "turn", "signs").mapInArrow(
        lambda batches: tables(_packed(batches), runs),
        f"conv_id {key}, part int, signs string, first_turn long, last_turn long, turns long")
    return packed.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        lambda batches: tables(_judged(batches), found),
        f"conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(turns: DataFrame, edits: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The turns after the edits of ``turn_edits``: ``conv_id``, ``place`` (from 0), ``role``
    and ``text``; inserted turns have an empty text.

    A conversation's turns are written in order, one after the other, by one task, which
    holds its edits but never its texts.
    """
    written = pa.schema([("conv_id", arrow_type(turns, conversation)), ("place", pa.int64()), ("role", pa.string()),
                         ("text", pa.string())])
    rows = _turns(turns, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    plans = edits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                         F.lit(None).cast("string").alias("text"), F.lit(None).cast("binary").alias("digest"), "audit")
    ordered = rows.unionByName(plans).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), *ORDER[1:]).select("conv_id", "role", "text", "audit")

    def write(batches):
        audit, at, state, place = "", 0, START, 0
        rows = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in range(4))))
        for key, said_by, said, plan in rows:
            if plan is not None:
                audit, at, state, place = plan, 0, START, 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    state = SYSTEM if edit == "K" and said_by[:1] == "s" else NEXT[state]
                    yield key, place, said_by if edit == "K" else NAMES[state], said
                    place += 1
            while audit[at : at + 1] == "I":
                state, at = NEXT[state], at + 1
                yield key, place, NAMES[state], ""
                place += 1

    return ordered.mapInArrow(lambda batches: tables(write(batches), written, 100), f"conv_id {key_type(turns, conversation)}, place long, role string, text string")


def turn_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` of the lines ``role:text`` of each conversation,
    straight from ``repaired_turns``, whose rows come in order."""
    found = pa.schema([("conv_id", arrow_type(repaired, "conv_id")), ("repaired_sha256", pa.string())])

    def digests(batches):
        rows = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in range(4))))
        for key, lines in groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256()
            for _, place, role, text in lines:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "replace"))
            yield key, digest.hexdigest()

    return repaired.mapInArrow(lambda batches: tables(digests(batches), found),
                               f"conv_id {key_type(repaired, 'conv_id')}, repaired_sha256 string")


def repair_report(turns: DataFrame, **columns: str) -> DataFrame:
    """The row of ``turn_edits`` for every conversation, with ``repaired_sha256`` of the result
    (that of an empty text where no turn is left)."""
    edits = turn_edits(turns, **columns).checkpoint()
    digests = turn_digests(repaired_turns(turns, edits, **columns)).withColumnRenamed("conv_id", "_digested")
    return edits.join(digests, F.col("conv_id").eqNullSafe(F.col("_digested")), "left").drop("_digested").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
