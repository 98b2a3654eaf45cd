"""URL allow and block lists, matched by a trie of reversed host labels and path segments.

``www.example.com/en/`` lies at com, example, www, then en.  One walk along a
URL's labels and segments meets every rule that fits it, whatever the number of
rules; the longest decides.  The trie is sent to the executors once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = ""

    @property
    def text(self) -> str:
        return self.host + self.path


class UrlTrie:
    """Rules by host and path.  A host covers its subdomains, a path all that start with it."""

    def __init__(self, rules: list[Rule]):
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(("host", label), {})
            *whole, rest = rule.path.split("/")
            for segment in whole:
                node = node.setdefault(("path", segment), {})
            # The rule's last segment may be the start of a URL's; of equal rules the first counts.
            node.setdefault("ends", {}).setdefault(rest, rule)

    def find(self, host: str, path: str) -> Rule | None:
        """The rule with the longest host, then the longest path, that fits."""
        node, best, segments = self.root, None, path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            best = self._along(node, segments) or best
        return best

    @staticmethod
    def _along(node: dict, segments: list[str]) -> Rule | None:
        best = None
        for segment in segments:
            fits = [end for end in node.get("ends", ()) if segment.startswith(end)]
            if fits:
                best = node["ends"][max(fits, key=len)]
            node = node.get(("path", segment))
            if node is None:
                break
        return best


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict for each row of ``pages`` (page_id, url).

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z folded; the path goes on to ``?`` or ``#``.

    - A null url, or one without ``://``, has an empty host and path.
    - Without a fitting rule, rule is null and the verdict is ``default``.
    - Of rules with the same host and path the first counts.
    - Repeated rows are judged alike; an empty table gives an empty result;
      other columns are ignored.
    - The rule list must fit in memory; it does not grow with the pages.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def decide(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [trie.value.find(h, p) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(
                {"rule": [r and r.text for r in found], "verdict": [r.verdict if r else default for r in found]}
            )

    after = F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (
        pages.select(
            "page_id",
            F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), upper, lower).alias("host"),
            F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1).alias("path"),
        )
        .withColumn("found", decide("host", "path"))
        .select("page_id", "host", "path", "found.rule", "found.verdict")
    )
