"""Removal of passages that earlier documents already hold: seed and extend.

Winnowing picks anchors, short runs of words, so that any two equal passages of
the minimum length have an anchor in common.  Anchors that several documents
hold are seeds.  Each seed extends to both sides, over all windows of the
minimum length around it; a window that an earlier document also holds is a
match, and neighbouring matches join into maximal repeats.

Tasks settle what they can among their own rows before the shuffle, so an anchor
or window that very many documents hold sends one row per batch and not one per
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.words import Words, hash_words, mix, rolling, slices, text_bytes, whole, word_bounds

ANCHOR_WORDS = 5


def winnow(grams: np.ndarray, n: int, span: int) -> np.ndarray:
    """For each of ``n`` runs of ``span`` hashes in a row, the position of its least one, the leftmost on ties."""
    least, at = grams[:n].copy(), np.arange(n)
    for k in range(1, span):
        lower = np.flatnonzero(grams[k : k + n] < least)
        least[lower] = grams[lower + k]
        at[lower] = lower + k
    return at


def _runs(keys: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring places with one key and document begin, and their lengths."""
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    begins = np.flatnonzero(new)
    return begins, np.diff(np.r_[begins, len(at)])


def _settled(found: Words, keys: np.ndarray, ids: np.ndarray, at: np.ndarray, seeds: bool) -> pa.RecordBatch:
    """Rows (key, doc_id, start, run, known) for keys at word positions ``at``.

    Of the documents in the batch with a key, the first stands for all under
    that key.  The others are known to share it and are dealt out evenly.  A
    seed is known for the first one too.
    """
    order = np.lexsort((at, ids, keys))
    keys, ids, at = keys[order].view(np.int64), ids[order], at[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    sizes = np.diff(np.r_[starts, len(keys)])
    later = ids > np.repeat(ids[starts], sizes)
    shared = np.repeat(np.add.reduceat(later, starts) > 0, sizes) if seeds and len(keys) else later
    parts = []
    for known, chosen in ((False, ~later), (True, later)):
        k, i, a, s = keys[chosen], ids[chosen], at[chosen], shared[chosen]
        if known:
            k = np.zeros(len(a), np.int64)
            order = np.argsort(a)
            i, a, s = i[order], a[order], s[order]
        begins, lengths = _runs(k, i, a)
        place = a[begins] - found.first[found.row[a[begins]]]
        key = mix(mix(i[begins].view(np.uint64)) + place.astype(np.uint64)).view(np.int64) if known else k[begins]
        parts.append((key, i[begins], place.astype(np.int32), lengths.astype(np.int32), s[begins]))
    columns = [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "start", "run", "known"])


def _ids(batch: pa.RecordBatch, rows: np.ndarray) -> np.ndarray:
    return batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[rows]


def _seeds(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b)):
            found = hash_words(batch.column("text"))
            grams, valid = rolling(found.hashes, ANCHOR_WORDS), whole(found, words)
            chosen = np.zeros(len(grams), bool)
            chosen[winnow(grams, len(valid), words - ANCHOR_WORDS + 1)[valid]] = True
            at = np.flatnonzero(chosen)
            yield _settled(found, grams[at], _ids(batch, found.row[at]), at, True)

    return run


def _extend(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b)):
            batch = batch.filter(batch.column("seeds").is_valid())
            if not len(batch):
                continue
            found = hash_words(batch.column("text"))
            seeds = batch.column("seeds")
            rows = np.repeat(np.arange(len(batch)), seeds.value_lengths().to_numpy(zero_copy_only=False))
            begin = seeds.flatten().field("start").to_numpy() + found.first[rows]
            edges = np.zeros(len(found.hashes) + 1, np.int64)
            np.add.at(edges, begin, 1)
            np.add.at(edges, begin + seeds.flatten().field("run").to_numpy(), -1)
            # A window that another document holds has the same anchor there, so only seeds' windows count.
            valid = whole(found, words)
            anchors = winnow(rolling(found.hashes, ANCHOR_WORDS), len(valid), words - ANCHOR_WORDS + 1)
            at = np.flatnonzero(valid & (np.cumsum(edges)[anchors] > 0))
            yield _settled(found, rolling(found.hashes, words)[at], _ids(batch, found.row[at]), at, False)

    return run


def _strip(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b)):
            raw, offsets = text_bytes(batch.column("text"))
            starts, _ = word_bounds(raw, offsets)
            first = np.searchsorted(starts, offsets)
            kept, removed, spans = [], [], []
            for row, repeats in enumerate(batch.column("repeats")):
                found = raw[offsets[row] : offsets[row + 1]].tobytes().split()
                gone = np.zeros(first[row + 1] - first[row] + 1, np.int64)
                if repeats.is_valid:
                    begin = repeats.values.field("start").to_numpy()
                    np.add.at(gone, begin, 1)
                    np.add.at(gone, begin + repeats.values.field("run").to_numpy() + words - 1, -1)
                covered = np.cumsum(gone)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.r_[0, covered, 0]))
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
                removed.append(int(covered.sum()))
                kept.append(b" ".join(compress(found, ~covered) if removed[-1] else found))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(first)),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                ["doc_id", "n_words", "n_removed", "kept_text", "repeats"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, words: int = 13) -> DataFrame:
    """Take from each text all passages of at least ``words`` words that a document with a smaller doc_id holds.

    Returns doc_id, n_words, n_removed, kept_text (the words left, joined by one
    space) and repeats (word spans removed, end exclusive).  Passages are judged
    on the input: words removed from an earlier document still count there.

    - Null, empty and blank texts have no words; their kept text is empty.
    - Repeats within one document, or between repeated rows of one, stay.
    - Rows without a doc_id are kept whole.
    - An empty table gives an empty result; other columns are ignored.
    - Passages are compared by 64-bit hashes of their words.
    """
    if words < ANCHOR_WORDS:
        raise ValueError(f"passages need at least {ANCHOR_WORDS} words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = docs.where("doc_id is not null")
    same, schema = Window.partitionBy("key"), "key long, doc_id long, start int, run int, known boolean"
    seeds = (
        named.mapInArrow(_seeds(words), schema)
        .withColumn("shared", F.min("doc_id").over(same) != F.max("doc_id").over(same))
        .where("known or shared")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "run")).alias("seeds"))
    )
    repeats = (
        docs.join(seeds, "doc_id", "left")
        .mapInArrow(_extend(words), schema)
        .withColumn("least", F.min("doc_id").over(same))
        .where("known or doc_id > least")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "run")).alias("repeats"))
    )
    return docs.join(repeats, "doc_id", "left").mapInArrow(
        _strip(words),
        "doc_id long, n_words long, n_removed long, kept_text string, repeats array<struct<start: long, end: long>>",
    )
