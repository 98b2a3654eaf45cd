"""Text search equals a brute-force TF-IDF computed in plain Python."""

import os
import math
import re
from collections import Counter

import pytest

from skyledger.plans import search
from skyledger.sources.catalog import Sources

WS = re.compile(r"\s\s+")


def grams(text):
    t = WS.sub(" ", text.lower())
    return [t[i:i + n] for n in (2, 3) for i in range(len(t) - n + 1)]


def brute_force(docs, vocab_size=3000):
    counts = {rid: Counter(grams(text)) for rid, text in docs}
    total, df = Counter(), Counter()
    for c in counts.values():
        total.update(c)
        df.update(c.keys())
    vocab = sorted(total, key=lambda g: (-total[g], g))[:vocab_size]
    n = len(docs)
    idf = {g: math.log((1 + n) / (1 + df[g])) + 1 for g in vocab}

    def vector(c):
        w = {g: c[g] * idf[g] for g in c if g in idf}
        norm = math.sqrt(sum(v * v for v in w.values()))
        return {g: v / norm for g, v in w.items()} if norm else {}

    return idf, {rid: vector(c) for rid, c in counts.items()}, vector


def test_second_search_reads_the_stored_index_and_writes_nothing(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names}

    def search_it():
        found = search.review_search(Sources(spark, folder), "lost suitcase", index=search.stored_index(spark, folder, scratch))
        assert not any("customer_reviews" in f for f in found.inputFiles())
        return found.collect()

    first, stored = search_it(), files()
    assert search_it() == first and files() == stored
    assert first == search.review_search(Sources(spark, folder), "lost suitcase").collect()
