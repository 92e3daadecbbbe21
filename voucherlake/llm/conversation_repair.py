"""Repair of conversations whose turns were lost, repeated, emptied or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. The cheapest edits that make one sound are found
as a lightest derivation: an item (turns read, role written last) is deduced
from earlier ones by keeping, relabelling, deleting or inserting a turn. An
agenda pops items in the order of (cost, audit), where the audit names the
edits made so far. Every deduction only adds to both, so an item is final when
it is first popped, and the search ends with the first final goal.

Conversations may be of any length: turns are sorted over all tasks, each task
derives the stretches that it holds for every role they may begin after, and
the stretches of a conversation are then joined by one more deduction.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlake.llm.storage import ship_code

# What each edit costs; a cut-off turn that is not deleted costs extra.
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
# Faults of a turn; the first that holds counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# The role written last: none, system, user or assistant, and where a turn's initial leads.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_GOALS = (START, ASSISTANT)
_PAIRS = ("su", "ua", "au")

STRETCH_TURNS = 256  # longest stretch that is derived at once

_STRETCH = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int64()), ("stretch", pa.int64()), ("first_turn", pa.int64()),
    ("last_turn", pa.int64()), ("turns", pa.int64()), ("first_initial", pa.string()), ("last_initial", pa.string()),
    ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()),
    ("ways", pa.list_(pa.struct([("after", pa.int64()), ("role", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])))])
_STRETCH_DDL = ("conv_id long, part long, stretch long, first_turn long, last_turn long, turns long, first_initial string, "
                "last_initial string, blank long, duplicate long, truncated long, illegal long, "
                "ways array<struct<after: long, role: long, cost: long, audit: string>>")
_REPORT = pa.schema([(n, pa.int64()) for n in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])
_REPORT_DDL = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_TURN = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
_TURN_DDL = "conv_id long, position long, edit string, role string, text string"


def derivations(turns: list[tuple[str, int]], after: int = START) -> Iterator[tuple[int, int, str]]:
    """Final items that have read all ``turns``, lightest first, as (role, cost, audit).

    ``turns`` are (role initial, fault) pairs and ``after`` is the role written
    before them. The audit names the edits: K kept, R relabelled, D deleted,
    I inserted.
    """
    agenda, final = [(0, "", 0, after)], set()
    while agenda:
        cost, audit, read, role = heapq.heappop(agenda)
        if (read, role) in final:
            continue
        final.add((read, role))
        written = [_NEXT[role, x] for x in "ua" if (role, x) in _NEXT]  # roles that an edit may write next
        for new in written:
            heapq.heappush(agenda, (cost + INSERT, audit + "I", read, new))
        if read == len(turns):
            yield role, cost, audit
            continue
        initial, fault = turns[read]
        heapq.heappush(agenda, (cost + DELETE, audit + "D", read + 1, role))
        if fault in (BLANK, DUPLICATE):
            continue
        kept = cost + (CUT_OFF if fault == TRUNCATED else 0)
        if (role, initial) in _NEXT:
            heapq.heappush(agenda, (kept, audit + "K", read + 1, _NEXT[role, initial]))
        for new in written:
            heapq.heappush(agenda, (kept + RELABEL, audit + "R", read + 1, new))


def lightest_repair(turns: list[tuple[str, int]]) -> tuple[int, int, str]:
    """The cheapest repair of a whole conversation: the first goal that is final."""
    return next(found for found in derivations(turns) if found[0] in _GOALS)


def _runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[int, Iterator[dict]]]:
    """Consecutive rows of the same key, one row at a time; each run must be used up before the next."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, lambda row: row[key])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summaries of the stretches in one partition of sorted turns."""
    part, out, runs = TaskContext.get().partitionId(), [], _runs(batches, "conv_id")
    run, may_go_on = next(runs, None), True  # only a partition's first conversation may have begun in another
    while run:
        conv_id, rows = run
        block, same, number = list(islice(rows, STRETCH_TURNS)), None, 0
        while block:
            rest = list(islice(rows, STRETCH_TURNS))
            if not rest:
                run = next(runs, None)
            turns = []
            for row in block:
                # Copies of a turn are neighbours, so all but the first are repeats.
                me = (row["turn"], row["initial"], row["content"])
                repeated = me == same or row["turn"] != row["first_seen"]
                same = me
                turns.append((row["initial"], BLANK if row["blank"] else DUPLICATE if repeated
                              else TRUNCATED if row["cut_off"] else SOUND))
            if number or rest or may_go_on or run is None:
                ways = [(a, *way) for a in (range(4) if number or may_go_on else (START,)) for way in derivations(turns, a)]
            else:
                ways = [(START, *lightest_repair(turns))]
            faults, numbered = [f for _, f in turns], [r["turn"] for r in block if r["turn"] is not None]
            out.append({
                "conv_id": conv_id, "part": part, "stretch": number, "first_turn": min(numbered, default=None),
                "last_turn": max(numbered, default=None), "turns": len(set(numbered)),
                "first_initial": turns[0][0], "last_initial": turns[-1][0],
                **{n: faults.count(f) for n, f in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))},
                "illegal": sum(a + b not in _PAIRS for (a, _), (b, _) in zip(turns, turns[1:])),
                "ways": [dict(zip(("after", "role", "cost", "audit"), way)) for way in ways]})
            block, number = rest, number + 1
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pylist(out, _STRETCH)
                out = []
        may_go_on = False
    yield pa.RecordBatch.from_pylist(out, _STRETCH)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the stretches of each conversation into its report."""
    out = []
    for conv_id, stretches in _runs(batches, "conv_id"):
        best = {START: (0, "")}
        sums = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "turns"), 0)
        first_turn = last_turn = initial = None
        for s in stretches:
            joined: dict[int, tuple[int, str]] = {}
            for way in s["ways"]:
                if way["after"] in best:
                    cost, audit = best[way["after"]]
                    weight = cost + way["cost"], audit + way["audit"]
                    joined[way["role"]] = min(weight, joined.get(way["role"], weight))
            best = joined
            for name in sums:
                sums[name] += s[name]
            sums["illegal"] += initial is not None and initial + s["first_initial"] not in _PAIRS
            initial = s["last_initial"]
            if s["turns"]:
                sums["turns"] -= s["first_turn"] == last_turn  # counted on both sides of the cut
                first_turn, last_turn = s["first_turn"] if first_turn is None else first_turn, s["last_turn"]
        cost, audit = min(best[role] for role in _GOALS if role in best)
        turns = sums.pop("turns")
        out.append({"conv_id": conv_id, "gaps": last_turn - first_turn + 1 - turns if turns else 0, **sums, "cost": cost, "audit": audit})
        if len(out) >= 1000:
            yield pa.RecordBatch.from_pylist(out, _REPORT)
            out = []
    yield pa.RecordBatch.from_pylist(out, _REPORT)


def _checked(turns: DataFrame) -> DataFrame:
    """The four columns of a turn without nulls in role and text, and a hash of both for ordering and comparing."""
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
                        ).withColumn("content", F.xxhash64("role", "text"))


def find_repairs(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are read in the order of ``turn``, nulls first; turns
    of one number in the order of role and content. A null role or text is
    taken as a space. Returns ``conv_id``, ``gaps`` (missing turn numbers),
    ``blank``, ``duplicate``, ``truncated`` (turns without visible text, that
    repeat an earlier one, that end without ``.``, ``!`` or ``?``), ``illegal``
    (neighbours whose roles cannot follow each other), and ``cost`` and
    ``audit`` of the repair; of equally cheap ones the first audit in ASCII
    order. A table without rows gives none.
    """
    ship_code(turns.sparkSession)
    visible = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    light = _checked(turns).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "content",
                                   (visible == "").alias("blank"), (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("cut_off"))
    # Aggregated before it is shuffled, so a message repeated very often stays small.
    least = F.min(F.coalesce("turn", F.lit(-(1 << 63)))).alias("_first")
    seen = light.groupBy("conv_id", "content").agg(least)
    numbered = light.join(seen, ["conv_id", "content"]).select(
        "conv_id", "turn", "initial", "content", "blank", "cut_off",
        F.when(F.col("_first") != -(1 << 63), F.col("_first")).alias("first_seen"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "initial", "content"]
    stretches = (numbered.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_stretches, _STRETCH_DDL))
    return (stretches.repartition("conv_id").sortWithinPartitions("conv_id", "part", "stretch").mapInArrow(_reports, _REPORT_DDL))


def _rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits of sorted conversations, each led by a row with its audit."""
    def turns() -> Iterator[tuple]:
        for conv_id, rows in _runs(batches, "conv_id"):
            role, position, rows = START, 0, iter(rows)
            for edit in next(rows)["text"]:
                row = None if edit == "I" else next(rows)
                if edit == "D":
                    continue
                if edit == "K" and role == START and row["role"].startswith("s"):
                    role, name = SYSTEM, row["role"]
                else:
                    role = ASSISTANT if role == USER else USER
                    name = row["role"] if edit == "K" else "user" if role == USER else "assistant"
                yield conv_id, position, edit, name, row["text"] if row else ""
                position += 1

    found = turns()
    while some := list(islice(found, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), _TURN)], schema=_TURN)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of every conversation after its repair, each partition in order.

    ``repairs`` comes from :func:`find_repairs` over the same ``turns``.
    Returns ``conv_id``, ``position`` (from 0), ``edit`` (its letter in the
    audit), ``role`` and ``text``; inserted turns have an empty text. All
    turns of a conversation are written by one task, which reads them in order
    and holds one of them at a time.
    """
    plan = repairs.select("conv_id", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit(0).cast("long").alias("content"))
    rows = _checked(turns).withColumn("_kind", F.lit(1))
    order = ["conv_id", "_kind", F.col("turn").asc_nulls_first(), F.substring("role", 1, 1), "content"]
    return (plan.unionByName(rows).repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "role", "text").mapInArrow(_rewritten, _TURN_DDL))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation, written as lines of ``role:text`` (``conv_id``, ``sha256``).

    ``turns`` comes from :func:`repaired_turns`, whose partitions hold whole
    conversations in order. A conversation without turns gives no row.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found = [], []
        for conv_id, rows in _runs(batches, "conv_id"):
            state = hashlib.sha256()
            for row in rows:
                state.update(f"{chr(10) if row['position'] else ''}{row['role']}:{row['text']}".encode())
            ids.append(conv_id)
            found.append(state.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())], ["conv_id", "sha256"])

    return turns.mapInArrow(digest, "conv_id long, sha256 string")
