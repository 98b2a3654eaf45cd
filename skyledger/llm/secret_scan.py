"""Secret scans: known credential forms, and strings that look random.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Beyond them, a window slides over every long unbroken
string of key characters; the Shannon entropy of its characters, kept up to date
as one character enters and one leaves, is held against the limit of the class
of characters that the string uses.  Strings on the allow-list stay.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20


class CharClass(NamedTuple):
    """Characters a string may use, and the entropy in bits a character from which a window is random."""

    pattern: re.Pattern
    limit: float


CLASSES = (
    CharClass(re.compile(r"[0-9a-fA-F]+"), 3.0),
    CharClass(re.compile(r"[A-Z0-9]+"), 3.6),
    CharClass(re.compile(r"[a-z0-9]+"), 3.6),
    CharClass(re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
#: Strings that are long and unbroken but no secrets: paths and words joined by separators, and letters or digits alone.
ALLOWED = (
    re.compile(r"[A-Za-z/_=+-]*"),
    re.compile(r"[0-9/_=+-]*"),
    re.compile(r"[/_=+-]*([A-Za-z]{1,15}|[0-9]{1,6})([/_=+-]+([A-Za-z]{1,15}|[0-9]{1,6}))*[/_=+-]*"),
)

_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def most_entropy(text: str) -> float:
    """Largest Shannon entropy, in bits a character, of any ``WINDOW`` characters in a row."""
    window = WINDOW
    counts: dict[str, int] = {}
    total = most = 0.0
    for i, new in enumerate(text):
        if i >= window:
            old = text[i - window]
            n = counts[old]
            total -= _TERM[n] - _TERM[n - 1]
            counts[old] = n - 1
        n = counts.get(new, 0)
        total += _TERM[n + 1] - _TERM[n]
        counts[new] = n + 1
        if i >= window - 1:
            most = max(most, math.log2(window) - total / window)
    return most


def find_secrets(text: str, allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in order; kind indexes ``KINDS``, end is exclusive."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = bytearray(len(text) if found else 0)
    for start, _, end in found:
        known[start:end] = b"\1" * (end - start)
    for m in CANDIDATE.finditer(text):
        if 1 in known[m.start() : m.end()] or any(a.fullmatch(m[0]) for a in allowed):
            continue
        limit = next(c.limit for c in CLASSES if c.pattern.fullmatch(m[0]))
        if most_entropy(m[0]) >= limit:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def scan_secrets(docs: DataFrame, allowed: tuple[re.Pattern, ...] = ALLOWED, mask: str = "[secret]") -> DataFrame:
    """Secrets in each row of ``docs`` (doc_id, text).

    Adds spans (array of kind, start and end in code points, by start) and
    clean_text, where each stretch of secrets gives way to ``mask``.  All other
    columns stay, save those with these two names, which are replaced.

    - Null texts have no spans and stay null; empty ones stay empty.
    - Repeated rows are scanned alike; an empty table gives an empty result.
    - Spans of different kinds may overlap; entropy spans never overlap others.
    """
    kinds = KINDS

    @F.pandas_udf("found array<struct<kind: string, start: int, end: int>>, clean string")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            rows = []
            for text in part:
                found = find_secrets(text, allowed) if text else []
                clean, done = [], 0
                for start, _, end in found:
                    if start >= done:
                        clean += [text[done:start], mask]
                    done = max(done, end)
                rows.append(
                    (
                        [{"kind": kinds[k], "start": s, "end": e} for s, k, e in found],
                        "".join(clean) + text[done:] if found else text,
                    )
                )
            yield pd.DataFrame(rows, columns=["found", "clean"])

    return (
        docs.withColumn("spans", scan(F.col("text").cast("string")))
        .withColumn("clean_text", F.col("spans.clean"))
        .withColumn("spans", F.col("spans.found"))
    )
