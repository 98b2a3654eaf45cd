"""Hard negatives for contrastive training, scored exactly with packed integers.

A hard negative has another label than its anchor, yet scores almost as high as a
true positive.  Vectors become small integers.  Several candidates are biased to
be non-negative and packed into separate fields of one wide integer, so that one
multiplication per component of the anchor serves them all; no sum leaves its
field, so unpacking gives exact inner products.

Anchors and candidates meet in cells of bounded size that Spark deals over the
cluster, first to find each anchor's positives and then the negatives whose
scores lie in the range that the positives set.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_VALUES = 1 << 23
PART_VALUES = 1 << 19
BLOCK_CANDIDATES = 8192
BLOCK_ANCHORS = 256
#: Doubles hold integers of so many bits exactly, and multiply them fastest.
DOUBLE_BITS = 53
WIDE_FIELDS = 64
NEVER, EVER = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices; they must fit 64 bits."""
    (n, size), low, lowest = candidates.shape, int(anchors.min(initial=0)), int(candidates.min(initial=0))
    a, c = anchors - low, candidates - lowest
    bits = max(1, (size * int(a.max(initial=0)) * int(c.max(initial=0))).bit_length())
    number, whole, fields = (np.float64, np.int64, DOUBLE_BITS // bits) if bits <= DOUBLE_BITS else (object, object, WIDE_FIELDS)
    packed = np.zeros((-(-n // fields), size), number)
    for k in range(fields):
        field = c[k::fields].astype(number)
        packed[: len(field)] += field * (1 << bits * k)
    wide = (a.astype(number) @ packed.T).astype(whole)
    fields_apart = np.stack([wide >> bits * k & (1 << bits) - 1 for k in range(fields)], axis=2).reshape(len(a), -1)[:, :n]
    # What the biases added: (a - low)(c - lowest), summed over the components, less ac.
    added = low * (size * lowest - candidates.astype(whole).sum(1)) - lowest * anchors.astype(whole).sum(1)[:, None]
    return (fields_apart - added).astype(np.int64)


def integers(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down, one row a vector; cut where inner products would not fit 64 bits."""
    values = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    size = len(values) // len(vectors)
    x = values.reshape(len(vectors), size)
    limit = math.isqrt((1 << 61) // max(1, size))
    return np.clip(np.floor(scale * x), -limit, limit).astype(np.int64)


def blocks(ids: np.ndarray, vectors: np.ndarray, most: int, room: int) -> Iterator[np.ndarray]:
    """Row numbers in blocks of at most ``most`` rows of similar magnitude, each ordered by id.

    A few large vectors so widen the fields of their own block only.  A block's
    length times its largest component stays within ``room``.
    """
    top = np.abs(vectors).max(1, initial=1)
    order, at = np.argsort(top, kind="stable"), 0
    while at < len(order):
        block = order[at : at + most]
        while len(block) > 1 and int(top[block[-1]]) * len(block) > room:
            block = block[: len(block) // 2]
        at += len(block)
        yield block[np.argsort(ids[block], kind="stable")]


def ranked(anchors: pa.Table, candidates: pa.Table, scale: int, allowed: Callable) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Anchor rows, candidate rows and, for each anchor, keys of its allowed candidates in ascending order.

    A key is the score times the width of the block, plus the candidate's place
    counted from the block's end: ties go to the smaller id.
    """
    a_ids, c_ids = anchors["anchor_id"].to_numpy(), candidates["vec_id"].to_numpy()
    a_labels, c_labels = anchors["label"].to_numpy(), candidates["label"].to_numpy()
    a, c = integers(anchors["vector"], scale), integers(candidates["vector"], scale)
    room = (1 << 62) // max(1, a.shape[1] * int(np.abs(a).max(initial=1)))
    for cols in blocks(c_ids, c, BLOCK_CANDIDATES, room):
        for rows in blocks(a_ids, a, BLOCK_ANCHORS, 1 << 62):
            scores = products(a[rows], c[cols])
            usable = allowed(a_labels[rows][:, None] == c_labels[cols], a_ids[rows][:, None] == c_ids[cols])
            keys = np.where(usable, scores * len(cols) + np.arange(len(cols))[::-1], NEVER)
            yield rows, cols, keys, len(cols)


def _positives(scale: int, k: int):
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if len(anchors) and len(candidates):
            a_ids, c_ids = anchors["anchor_id"].to_numpy(), candidates["vec_id"].to_numpy()
            for rows, cols, keys, n in ranked(anchors, candidates, scale, lambda alike, same: alike & ~same):
                best = np.partition(keys, -k, axis=1)[:, -k:] if n > k else keys
                row, at = np.nonzero(best != NEVER)
                key = best[row, at]
                found.append(np.stack([a_ids[rows][row], c_ids[cols][n - 1 - key % n], key // n]))
        ids, others, scores = np.concatenate(found, axis=1)
        return pa.table({"anchor_id": ids, "positive_id": others, "positive_score": scores})

    return run


def _negatives(scale: int, k: int, least: int, most: int):
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        if len(anchors) and len(candidates):
            a_ids, c_ids = anchors["anchor_id"].to_numpy(), candidates["vec_id"].to_numpy()
            positives = anchors["positives"].to_pylist()
            for rows, cols, keys, n in ranked(anchors, candidates, scale, lambda alike, same: ~alike & ~same):
                keys.sort(axis=1)
                for row, own in zip(rows, keys):
                    for positive in positives[row]:
                        score = positive["positive_score"]
                        low, high = -(-least * score // 100), most * score // 100
                        # Keys of scores from low to high, of which the last k are the best.
                        start, end = np.searchsorted(own, [min(max(x * n, NEVER + 1), EVER) for x in (low, high + 1)])
                        key = own[max(start, end - k) : end]
                        found.append(
                            np.stack(np.broadcast_arrays(a_ids[row], positive["positive_id"], score, c_ids[cols][n - 1 - key % n], key // n))
                        )
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table(dict(zip(names, np.concatenate(found, axis=1), strict=True)))

    return run


def mine_hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256
) -> DataFrame:
    """Hard negatives for the rows of ``rows`` (integer vec_id, label, embedding) for which ``anchor`` is true.

    An anchor's positives are its ``positives`` best rows of the same label.  For each,
    the ``negatives`` best rows of other labels are returned whose score lies between
    ``least`` and ``most`` percent of the positive's: anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.  Scores are inner
    products of the components times ``scale``, rounded down; ties go to the smaller id.

    - Rows take no part if their vec_id, label or embedding is null, or if a
      component is null or not finite.
    - Vectors of different lengths are never compared.
    - Rows that repeat a vec_id are candidates each, and one anchor together; a
      row is no candidate for an anchor with its own vec_id.
    - An anchor without positives or fitting negatives has no rows, and neither
      has an empty table; other columns are ignored.
    - Scores are exact unless they would exceed 64 bits.
    """
    spark = rows.sparkSession
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & vector.isNotNull() & finite)
    fields = F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector.alias("vector")
    chosen = known.where(anchor).select(*fields).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("row"))
    chosen = chosen.select("anchor_id", "row.label", "row.vector")
    known = known.select(*fields, anchor.alias("anchor"))
    total, asked, size = known.agg(F.count("*"), F.count_if("anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    slices = max(spark.sparkContext.defaultParallelism, -(-total * size // SLICE_VALUES))
    parts = max(1, -(-asked * size // PART_VALUES))

    cell = [F.size("vector").alias("width"), "slice", "part"]

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def one_of(n: int, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n).cast("long"))

    candidates = known.drop("anchor").withColumns({"slice": one_of(slices, "vec_id"), "part": all_of(parts)})

    def meet(anchors: DataFrame, find: Callable, schema: str) -> DataFrame:
        spread = anchors.withColumns({"slice": all_of(slices), "part": one_of(parts, "anchor_id")})
        return spread.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInArrow(find, schema)

    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    close = (
        meet(chosen, _positives(scale, positives), "anchor_id long, positive_id long, positive_score long")
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= positives)
        .groupBy("anchor_id")
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        meet(
            chosen.join(close, "anchor_id"),
            _negatives(scale, negatives, least, most),
            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
        )
        .withColumn("rank", F.row_number().over(hardest))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
