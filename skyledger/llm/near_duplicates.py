"""Near-duplicate documents: n-gram Jaccard join over a token-group matrix.

Documents are compared as sets of word shingles.  Equal sets collapse first, so
exact copies cost one aggregation however many there are.  Each remaining set
gets min-hash band keys; sets that share a key are partitioned into groups of
similar documents with a bounded number of shingles.  The matrix of keys and
groups shows which groups can hold linked documents.  Only those are opened:
their shingles form one matrix of tokens and members, whose token counts bound
how much a member can share with all the others, and the members that the bound
leaves are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.lineage import cut
from skyledger.llm.words import hash_ngrams, hash_words, mix, slices

BANDS = 32
BAND_ROWS = 3
GROUP_SHINGLES = 1 << 16

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ordered by text and hash, and where each text's start.

    Texts with fewer than ``n`` words have their whole word sequence as one
    shingle; texts without words have none.
    """
    words = hash_words(texts, lower=True)
    grams, at = hash_ngrams(words, n)
    rows = words.row[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            more = words.counts[short] > k
            whole[more] = mix(whole[more] * np.uint64(3) + words.hashes[words.first[short[more]] + k])
        grams, rows = np.concatenate([grams, whole]), np.concatenate([rows, short])
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    grams, rows = grams[new], rows[new]
    return grams, np.searchsorted(rows, np.arange(len(texts) + 1))


def _signatures(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            grams, first = shingle_sets(batch.column("text"), n)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            keys = np.zeros((2, len(sizes)), np.uint64)
            bands = np.zeros((len(full), BANDS), np.uint64)
            if len(full):
                starts = first[full]
                for k in range(2):
                    keys[k, full] = np.add.reduceat(mix(grams + np.uint64(k + 1)), starts)
                for b in range(BANDS):
                    for a in _FACTORS[b * BAND_ROWS : (b + 1) * BAND_ROWS]:
                        bands[:, b] = mix(bands[:, b] ^ np.minimum.reduceat(grams * a, starts))
                    bands[:, b] += np.uint64(b)
            empty = pa.array(sizes == 0)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(sizes > 0)]) * BANDS, pa.int32()), pa.array(bands.ravel().view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys[0].view(np.int64), mask=empty.to_numpy(False)),
                    pa.array(keys[1].view(np.int64), mask=empty.to_numpy(False)),
                    lists,
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def _members(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            grams, first = shingle_sets(batch.column("text"), n)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(grams.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("family"), batch.column("doc_id"), lists], ["family", "doc_id", "shingles"]
            )

    return run


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same members as all pairs with Jaccard similarity of ``percent`` or more.

    A search from member to member compares each one only with those not yet
    reached, so tight groups take one comparison a member.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ends = np.cumsum(sizes)
    # What a member shares with the union of the others bounds each overlap.
    common = np.add.reduceat((counts[tokens] > 1).astype(np.int64), ends - sizes)
    left = np.flatnonzero(100 * common >= percent * sizes)
    own = [tokens[ends[i] - sizes[i] : ends[i]] for i in left]
    marked = np.zeros(len(counts), np.int64)
    rest = np.arange(len(left))
    found = []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            n = sizes[left[at]]
            near = rest[(100 * sizes[left[rest]] >= percent * n) & (percent * sizes[left[rest]] <= 100 * n)]
            if not len(near):
                continue
            marked[own[at]] = 1
            parts = [own[i] for i in near]
            lengths = sizes[left[near]]
            shared = np.add.reduceat(marked[np.concatenate(parts)], np.cumsum(lengths) - lengths)
            marked[own[at]] = 0
            hits = near[100 * shared >= percent * (n + lengths - shared)]
            found += [(int(left[at]), int(left[i])) for i in hits]
            queue += hits.tolist()
            rest = np.setdiff1d(rest, hits, assume_unique=True)
    return found


def _group(members: pa.ListScalar) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ids and shingle sets of a stored group."""
    if not members.is_valid:
        return np.zeros(0, np.int64), []
    lists = members.values.field("shingles")
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    return members.values.field("doc_id").to_numpy(), np.split(lists.flatten().to_numpy(), ends[:-1])


def _open(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left_members"), batch.column("right_members"), strict=True):
                (ids, sets), (more_ids, more_sets) = _group(left), _group(right)
                ids, sets = np.concatenate([ids, more_ids]), sets + more_sets
                if len(ids) > 1:
                    pairs = np.array(linked(sets, percent), np.int64).reshape(-1, 2)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Class of near-duplicate documents for each row of ``docs`` (integer doc_id, text).

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to.  Two documents link when their sets of ``n``-word shingles (A-Z
    folded) have a Jaccard similarity of at least ``percent`` / 100.

    - Null, empty and blank texts have no shingles and stay alone.
    - Repeated rows are copies; each is returned.
    - Rows without a doc_id are returned and take the class of their text.
    - Candidates share one of 32 keys of three min-hashes: a link at the
      threshold goes unseen with a probability of about 1e-10, a closer one
      with less.  Comparisons use 64-bit shingle hashes.
    - An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = cut(
        docs.mapInArrow(_signatures(n), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")
    )
    sets = (
        signed.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    )
    keys = sets.where("doc_id is not null").select("doc_id", "size", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("sets"), F.sum("size").alias("volume")).where("sets > 1")
    hits = cut(keys.join(shared, "key").select("doc_id", "key", "volume"))
    # A document joins the largest group that one of its keys names, cut to a bounded volume.
    member = (
        hits.groupBy("doc_id")
        .agg(F.max(F.struct("volume", "key")).alias("top"))
        .select(
            "doc_id",
            F.xxhash64(
                "top.key", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("top.volume") / GROUP_SHINGLES))
            ).alias("family"),
        )
    )
    matrix = hits.join(member, "doc_id").select("key", "family").distinct()
    pairs = (
        matrix.withColumnRenamed("family", "left_family")
        .join(matrix.withColumnRenamed("family", "right_family"), "key")
        .where("left_family <= right_family")
        .select("left_family", "right_family")
        .distinct()
    )
    groups = cut(
        docs.join(member, "doc_id")
        .dropDuplicates(["doc_id"])
        .mapInArrow(_members(n), "family long, doc_id long, shingles array<long>")
        .groupBy("family")
        .agg(F.collect_list(F.struct("doc_id", "shingles")).alias("members"))
    )
    links = (
        pairs.join(groups.select(F.col("family").alias("left_family"), F.col("members").alias("left_members")), "left_family")
        .join(
            groups.select(F.col("family").alias("right_family"), F.col("members").alias("right_members")),
            "right_family",
        )
        .select(
            "left_members",
            F.when(F.col("left_family") != F.col("right_family"), F.col("right_members")).alias("right_members"),
        )
        .mapInArrow(_open(percent), "a long, b long")
    )
    classes = sets.select("set_a", "set_b", F.col("doc_id").alias("node")).join(
        connected_components(links), "node", "left"
    )
    return signed.join(
        classes.select("set_a", "set_b", F.coalesce("component", "node").alias("component_id")), ["set_a", "set_b"], "left"
    ).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
