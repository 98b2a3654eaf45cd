"""Cheapest edits that give conversations their proper structure again.

A conversation should hold an optional system turn and then user and assistant
turns by turns.  Turns can be kept, given another role, deleted or inserted, each
at a price.  All choices form a lattice of rows and states; a search from its start
and one from its end meet in the middle, and of all equally cheap ways through the
meeting points the one with the least audit text wins.

Turns are sorted and numbered across the cluster and searched in blocks of bounded
length, from every state in which a block can start to every one in which it can
end.  So a conversation with millions of turns is searched by many tasks, and only
the blocks' results are joined in order.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.lineage import cut

BLOCK_BITS = 8
DELETE, INSERT, RENAME, CUT_OFF = 2, 5, 1, 5
WORD = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"

#: States: nothing kept yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEEP = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (START, ASSISTANT)
PAIRS = {"su", "ua", "au"}


class Repair(NamedTuple):
    """``report`` has a row per conversation, ``turns`` the repaired turns."""

    report: DataFrame
    turns: DataFrame


def _row_edits(initial: str, fault: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edit, price and next state for one row."""
    yield "D", DELETE, state
    if fault not in ("b", "d"):
        more = CUT_OFF if fault == "t" else 0
        if (state, initial) in KEEP:
            yield "K", more, KEEP[state, initial]
        yield "R", RENAME + more, NEXT[state]


@lru_cache(1 << 16)
def cheapest(rows: tuple[tuple[str, str], ...], start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits of ``rows`` (role initial, fault) from state ``start`` to one of ``ends``.

    Labels are (cost, audit).  Among equal costs, a forward label is final when its
    text comes up, for texts grow at their end; a backward label when no later row is left.
    """
    last = len(rows)
    ahead, back = {(0, start): (0, "")}, {(last, end): (0, "") for end in ends}
    forward, reverse = [(0, "", 0, start)], [(0, -last, end) for end in ends]
    done_ahead, done_back = set(), set()
    best = None
    while forward and reverse and (best is None or forward[0][0] + reverse[0][0] <= best[0]):
        if forward[0][0] <= reverse[0][0]:
            cost, audit, row, state = heapq.heappop(forward)
            if (row, state) in done_ahead:
                continue
            done_ahead.add((row, state))
            steps = [("I", INSERT, row, NEXT[state])]
            if row < last:
                steps += [(edit, price, row + 1, then) for edit, price, then in _row_edits(*rows[row], state)]
            for edit, price, then_row, then in steps:
                node, label = (then_row, then), (cost + price, audit + edit)
                if node not in ahead or label < ahead[node]:
                    ahead[node] = label
                    heapq.heappush(forward, (*label, *node))
            met = [(row, state), *((r, s) for _, _, r, s in steps)]
        else:
            cost, row, state = heapq.heappop(reverse)
            row = -row
            if (row, state) in done_back:
                continue
            done_back.add((row, state))
            audit = back[row, state][1]
            steps = [("I", INSERT, row, before) for before in range(4) if NEXT[before] == state]
            if row:
                steps += [
                    (edit, price, row - 1, before)
                    for before in range(4)
                    for edit, price, then in _row_edits(*rows[row - 1], before)
                    if then == state
                ]
            for edit, price, then_row, before in steps:
                node, label = (then_row, before), (cost + price, edit + audit)
                if node not in back or label < back[node]:
                    back[node] = label
                    heapq.heappush(reverse, (label[0], -then_row, before))
            met = [(row, state), *((r, s) for _, _, r, s in steps)]
        for node in met:
            if node in ahead and node in back:
                (a, prefix), (b, suffix) = ahead[node], back[node]
                if best is None or (a + b, prefix + suffix) < best:
                    best = (a + b, prefix + suffix)
    return best


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each block and its cheapest edits between all states that it can start and end in."""
    names = ["n", "initials", "turns", "first_turn", "last_turn", "illegal", "blank", "duplicate", "truncated", "paths"]
    for batch in batches:
        found = []
        for rows, first, last in zip(batch["rows"].to_pylist(), batch["first"].to_pylist(), batch["last"].to_pylist()):
            rows.sort(key=lambda r: r["position"])
            codes = tuple((r["initial"], r["fault"]) for r in rows)
            turns = [r["turn"] for r in rows if r["turn"] is not None]
            initials = [c[0] for c in codes]
            faults = [c[1] for c in codes]
            paths = []
            for start in (START,) if first else range(4):
                for ends in (COMPLETE,) if last else ((end,) for end in range(4)):
                    if path := cheapest(codes, start, ends):
                        paths.append({"start": start, "end": ends[-1], "cost": path[0], "audit": path[1]})
            illegal = sum(a + b not in PAIRS for a, b in zip(initials, initials[1:]))
            ends = (turns[0], turns[-1]) if turns else (None, None)
            found.append((len(rows), [initials[0], initials[-1]], len(set(turns)), *ends, illegal, *map(faults.count, "bdt"), paths))
        columns = [batch["conv_id"], batch["block"], batch["last"]]
        types = [pa.int64(), pa.list_(pa.string()), *[pa.int64()] * 7, PATHS]
        columns += [pa.array(c, t) for c, t in zip(zip(*found), types)] if found else [pa.array([], t) for t in types]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "block", "last", *names])


PATHS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
BLOCKS = (
    "block long, last boolean, n long, initials array<string>, turns long, first_turn long, last_turn long, illegal long, blank long, "
    "duplicate long, truncated long, paths array<struct<start: int, end: int, cost: long, audit: string>>"
)
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each conversation's blocks, which come in order; returns a row per block with its edits, the last one with the counts."""
    ways, blocks, before = {START: (0, "", ())}, [], None
    sums = dict.fromkeys(COUNTS, 0)
    first_turn, distinct = None, 0
    for batch in batches:
        out = []
        for b in batch.to_pylist():
            now = {}
            for path in b["paths"]:
                if path["start"] in ways:
                    cost, audit, cuts = ways[path["start"]]
                    way = (cost + path["cost"], audit + path["audit"], (cuts, len(path["audit"])))
                    if path["end"] not in now or way[:2] < now[path["end"]][:2]:
                        now[path["end"]] = way
            ways = now
            blocks.append(b["block"])
            for name in ("blank", "duplicate", "truncated", "illegal"):
                sums[name] += b[name]
            if before:
                sums["illegal"] += before["initials"][1] + b["initials"][0] not in PAIRS
            distinct += b["turns"] - bool(before and b["turns"] and before["last_turn"] == b["first_turn"])
            first_turn = b["first_turn"] if first_turn is None else first_turn
            before = b if b["turns"] or not before else {**b, "last_turn": before["last_turn"]}
            if not b["last"]:
                continue
            cost, audit, cuts = min(ways.values(), key=lambda way: way[:2])
            sums["cost"] = cost
            sums["gaps"] = before["last_turn"] - first_turn + 1 - distinct if distinct else 0
            end, parts = len(audit), []
            while cuts:
                cuts, length = cuts
                parts.append(audit[end - length : end])
                end -= length
            for k, (block, part) in enumerate(zip(blocks, reversed(parts), strict=True)):
                done = k == len(blocks) - 1
                out.append((b["conv_id"], block, k == 0, part, audit if done else None, *(sums[n] if done else None for n in COUNTS)))
            ways, blocks, before = {START: (0, "", ())}, [], None
            sums = dict.fromkeys(COUNTS, 0)
            first_turn, distinct = None, 0
        types = [batch.schema.field("conv_id").type, pa.int64(), pa.bool_(), pa.string(), pa.string(), *[pa.int64()] * 6]
        columns = zip(*out) if out else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "block", "first", "edits", "audit", *COUNTS])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply a block's edits, which come before its rows; turns are numbered from 1 in each conversation."""
    state, number, edits, waiting = START, 0, iter(""), " "
    for batch in batches:
        out = []
        for conv_id, first, given, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "first", "edits", "role", "text"))):
            if given is not None:
                edits = iter(given + " ")
                state, number = (START, 0) if first else (state, number)
                # Turns inserted before the first row.
                waiting = next(edits)
            else:
                if waiting in "KR":
                    state = KEEP[state, role[:1]] if waiting == "K" else NEXT[state]
                    number += 1
                    out.append((conv_id, number, waiting, role if waiting == "K" else ROLES[state], text))
                waiting = next(edits)
            while waiting == "I":
                state = NEXT[state]
                number += 1
                out.append((conv_id, number, "I", ROLES[state], ""))
                waiting = next(edits)
        types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
        columns = zip(*out) if out else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "number", "edit", "role", "text"])


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair the conversations of ``turns`` (conv_id, integer turn, role, text) with the cheapest edits.

    A turn is faulty if it is blank, repeats role and text of an earlier turn of its
    conversation, or doesn't end with a stop, exclamation or question mark (cut off);
    its first fault counts.  Blank and repeated turns must be deleted.  Keeping a turn
    is free, another role costs 1, a deletion 2, an inserted empty turn 5, and a
    turn left cut off 5.

    ``report`` has per conversation: conv_id, audit (the edits' initials K, R, D and I in
    order), gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbouring roles that may not follow each other) and cost.  ``turns`` has
    conv_id, number, edit, role and text of the repaired turns; those of one
    conversation lie one after another in one partition.

    - Turns are taken by turn, nulls first, then by role and text.
    - Null roles and texts count as one space; rows without a conv_id are one conversation.
    - Repeated rows are repeated turns.  An empty table gives empty results; other
      columns are ignored.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    said = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
    )
    # Ranges are found from samples, so they are stored before anything relies on them.
    ordered = cut(
        said.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32)))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("position", F.monotonically_increasing_id())
    )

    def same(a: DataFrame, b: DataFrame) -> Column:
        return a["conv_id"].eqNullSafe(b["conv_id"])

    firsts = ordered.groupBy("conv_id", "role", F.md5("text")).agg(F.min("position").alias("position"))
    firsts = firsts.select("position", F.lit(True).alias("new"))
    slim = ordered.select(
        "conv_id", "position", "turn", F.left("role", F.lit(1)).alias("initial"),
        F.col("text").rlike(WORD).alias("said"), F.col("text").rlike(ENDED).alias("ended"),
    )
    fault = F.when(~F.col("said"), "b").when(F.col("new").isNull(), "d").when(~F.col("ended"), "t").otherwise("")
    blocks = (
        slim.join(firsts, "position", "left")
        .groupBy("conv_id", F.shiftright("position", BLOCK_BITS).alias("block"))
        .agg(F.collect_list(F.struct("position", "turn", "initial", fault.alias("fault"))).alias("rows"))
    )
    bounds = ordered.groupBy("conv_id").agg(
        F.shiftright(F.min("position"), BLOCK_BITS).alias("from"), F.shiftright(F.max("position"), BLOCK_BITS).alias("to")
    )
    edits = cut(
        blocks.join(bounds, same(blocks, bounds))
        .select(blocks["conv_id"], "block", "rows", (F.col("block") == F.col("from")).alias("first"), (F.col("block") == F.col("to")).alias("last"))
        .mapInArrow(_search, f"conv_id {kind}, {BLOCKS}")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
        .mapInArrow(_join, f"conv_id {kind}, block long, first boolean, edits string, audit string, " + ", ".join(f"{c} long" for c in COUNTS))
    )
    none = F.lit(None).cast("string")
    rows = ordered.select("conv_id", "position", F.lit(None).cast("boolean").alias("first"), none.alias("edits"), "role", "text")
    heads = edits.select("conv_id", F.shiftleft("block", BLOCK_BITS).alias("position"), "first", "edits", none.alias("role"), none.alias("text"))
    repaired = (
        heads.union(rows)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position", F.col("edits").isNull())
        .mapInArrow(_apply, f"conv_id {kind}, number long, edit string, role string, text string")
    )
    return Repair(edits.where("audit is not null").select("conv_id", "audit", *COUNTS), repaired)


def digest_turns(turns: DataFrame) -> DataFrame:
    """SHA-256 of the ``role:text`` lines of each conversation in the repaired ``turns``, read as a stream.

    Returns conv_id and sha256; conversations without turns have no row.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, field = None, None, None
        for batch in batches:
            field, out = batch.schema.field("conv_id").type, []
            for conv_id, number, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "number", "role", "text"))):
                if number == 1:
                    if digest:
                        out.append((now, digest.hexdigest()))
                    now, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], t) for k, t in enumerate((field, pa.string()))], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([now], field), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return turns.mapInArrow(run, f"conv_id {kind}, sha256 string")
