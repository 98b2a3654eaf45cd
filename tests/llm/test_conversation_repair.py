"""Cheapest conversation repairs against a plain recursion over all edits.

All conversations here are made up for the test.
"""

import hashlib
import random
import re
from functools import lru_cache

from skyledger.llm import conversation_repair
from skyledger.llm.conversation_repair import COMPLETE, START, cheapest, digest_turns, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, position string, block string"
SPACE = " \t\n\v\f\r"
PRICES = {"K": 0, "R": 1, "D": 2, "I": 5}


def best_edits(rows):
    """Least (cost, audit) for rows of (role initial, fault) by trying every edit after every other."""

    @lru_cache(None)
    def best(at, shape, inserted):
        options = [(0, "")] if at == len(rows) and re.fullmatch("(s?(ua)+)?", shape) else []
        then = "a" if shape[-1:] == "u" else "u"
        if inserted < 2:
            options.append(add("I", 0, best(at, short(shape + then), inserted + 1)))
        if at < len(rows):
            role, fault = rows[at]
            options.append(add("D", 0, best(at + 1, shape, 0)))
            if fault not in ("b", "d"):
                more = 5 * (fault == "t")
                options.append(add("R", more, best(at + 1, short(shape + then), 0)))
                if role == then or (role == "s" and not shape):
                    options.append(add("K", more, best(at + 1, short(shape + role), 0)))
        return min(options, default=(10**6, ""))

    def add(edit, more, rest):
        return rest[0] + PRICES[edit] + more, edit + rest[1]

    def short(shape):
        # Complete exchanges before the last need no memory.
        return re.sub("^(s?)(ua)+(?=ua?$)", r"\1", shape)

    return best(0, "", 0)


def expected(rows):
    """Report and repaired lines of one conversation, its rows given in order."""
    seen, codes = set(), []
    for _, role, text in rows:
        body = text.strip(SPACE)
        fault = "b" if not body else "d" if (role, text) in seen else "" if body[-1] in ".!?" else "t"
        seen.add((role, text))
        codes.append((role[:1], fault))
    cost, audit = best_edits(tuple(codes))
    turns = [t for t, *_ in rows if t is not None]
    lines, left = [], list(rows)
    for edit in audit:
        role, text = left.pop(0)[1:] if edit != "I" else (None, "")
        if edit != "D":
            then = "assistant" if lines and lines[-1].startswith("user:") else "user"
            lines.append(f"{role if edit == 'K' else then}:{text}")
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    faults = [f for _, f in codes]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:]))
    return audit, gaps, *map(faults.count, "bdt"), illegal, cost, lines


def conversations(seed, count, longest):
    rng = random.Random(seed)
    for conv in range(count):
        turn = 0
        for k in range(rng.randrange(1, longest)):
            turn += rng.choice([0, 1, 1, 1, 3])
            role = rng.choice(["user", "assistant"] if k else ["system", "user"])
            role = rng.choice([role, role, None, "tool", ""]) if rng.random() < 0.2 else role
            text = rng.choice([f"Line {rng.randrange(9)}.", f"Line {k}!\n", "cut off", "", " \n", None, "Ünd?"])
            yield conv if conv else None, None if rng.random() < 0.1 else turn, role, text


def check(spark, rows):
    frame = spark.createDataFrame([(*r, "p", "b") for r in rows], SCHEMA).repartition(4)
    report, turns = repair_conversations(frame)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    lines = {}
    for r in sorted(turns.collect(), key=lambda r: r.number):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.sha256 for r in digest_turns(turns).collect()}
    by_id = {}
    for conv, turn, role, text in rows:
        by_id.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    for conv, own in by_id.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        *counts, text = expected(own)
        assert got[conv] == tuple(counts), own
        assert lines.get(conv, []) == text
        assert digests.get(conv) == (hashlib.sha256("\n".join(text).encode()).hexdigest() if text else None)
    assert len(got) == len(by_id)


def test_searches_meet_at_the_cheapest_edits():
    rng = random.Random(2)
    for _ in range(3000):
        rows = tuple((rng.choice("suat "), rng.choice(["", "", "b", "d", "t"])) for _ in range(rng.randrange(1, 12)))
        assert cheapest(rows, START, COMPLETE) == best_edits(rows), rows


def test_short_conversations(spark):
    check(spark, list(conversations(1, 150, 12)))


def test_conversations_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", 2)
    check(spark, list(conversations(5, 12, 60)))


def test_no_turns(spark):
    report, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == digest_turns(turns).count() == 0
