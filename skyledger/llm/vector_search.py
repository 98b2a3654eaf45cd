"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut in two halves and each half is quantised by its own codebook, so
two small codebooks span a fine grid of cells.  A query ranks the centroids of
each half by distance and walks the pairs in the order of their summed
distances, with a heap, until the cells that it has met hold enough vectors.
Those cells are opened whole and their vectors ranked by exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CENTROIDS = 32
SAMPLE = 16384
STEPS = 12
SHARE = 0.65
LEAST_ENTRIES = 1000
BLOCK_VECTORS = 1024
BLOCK_QUERIES = 256
BLOCK_VALUES = 1 << 19


class Codebooks(NamedTuple):
    first: np.ndarray
    second: np.ndarray


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``, up to rounding."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Centroids by k-means from evenly spread starting points; fewer if there are fewer distinct points."""
    distinct = np.unique(points, axis=0)
    found = distinct[np.random.default_rng(0).permutation(len(distinct))[:k]]
    for _ in range(STEPS):
        near = distances(points, found).argmin(1)
        counts = np.bincount(near, minlength=len(found))
        sums = np.zeros_like(found)
        np.add.at(sums, near, points)
        found = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], found)
    return found


def walk(first: np.ndarray, second: np.ndarray, counts: np.ndarray, entries: int) -> list[int]:
    """Cells in the order of summed centroid distances until they hold ``entries`` vectors."""
    i, j = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[i], second[j]
    heap, cells, met = [(a[0] + b[0], 0, 0)], [], 0
    while heap and met < entries:
        _, x, y = heapq.heappop(heap)
        cell = int(i[x]) * len(b) + int(j[y])
        if counts[cell]:
            cells.append(cell)
            met += counts[cell]
        # Each pair is pushed by one neighbour only, so none comes twice.
        if y + 1 < len(b):
            heapq.heappush(heap, (a[x] + b[y + 1], x, y + 1))
        if y == 0 and x + 1 < len(a):
            heapq.heappush(heap, (a[x + 1] + b[0], x + 1, 0))
    return cells


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


def _nearest(width: int, k: int):
    """Exact distances between the queries and vectors of each cell; the best of a batch for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for queries, vectors in zip(batch.column("queries"), batch.column("vectors"), strict=True):
                q, v = _matrix(queries.values.field("vector"), width), _matrix(vectors.values.field("vector"), width)
                q_ids, v_ids = (x.values.field("vec_id").to_numpy() for x in (queries, vectors))
                step = max(1, BLOCK_VALUES // v.size)
                slack = 1e-15 * (width + 8) * 8 * max((q * q).sum(1).max(), (v * v).sum(1).max())
                for at in range(0, len(q), step):
                    part, own = q[at : at + step], q_ids[at : at + step]
                    rough = distances(part, v)
                    rough[own[:, None] == v_ids] = np.inf
                    # Ties with the last that counts stay in, for ids decide among them later; so does what rounding may hide.
                    last = np.partition(rough, k - 1, axis=1)[:, k - 1 : k] + slack if len(v) > k else np.inf
                    row, col = np.nonzero((rough <= last) & np.isfinite(rough))
                    away = np.sqrt(((v[col] - part[row]) ** 2).sum(1))
                    found.append((own[row], v_ids[col], away))
            if found:
                own, ids, away = map(np.concatenate, zip(*found, strict=True))
                order = np.lexsort((ids, away, own))
                own, ids, away = own[order], ids[order], away[order]
                rank = np.arange(len(own)) - np.searchsorted(own, own)
                keep = rank < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[keep]), pa.array(ids[keep]), pa.array(away[keep])], ["query_id", "vec_id", "score"]
                )

    return run


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest found in ``vectors`` for each row of ``queries`` (both integer vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller vec_id.  A row with the query's own
    vec_id is no candidate.  Codebooks are fitted on at most 16,384 vectors, all
    are indexed.  A query opens cells until they hold ``share`` of all vectors,
    and 1,000 at least;
    the default suits vectors without clusters, where near and far hardly
    differ, and clustered ones need far less.

    - Vectors that are null, zero or empty, that hold null or non-finite
      components, or whose length differs from the longest in the sample, take
      no part.
    - Repeated rows of ``vectors`` are candidates each; those of ``queries``
      count once.
    - Fewer than ``k`` vectors give fewer rows; an empty table gives none.
    - Cells with very many vectors or queries are opened in blocks.
    """

    def usable(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<float>")
        finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return df.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("vector")).where(
            x.isNotNull() & finite & F.exists(x, lambda v: v != 0)
        )

    spark, schema = vectors.sparkSession, "query_id long, rank int, vec_id long, score double"
    known = usable(vectors)
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], schema)
    lengths = sample.value_lengths().to_numpy(zero_copy_only=False)
    width = int(lengths.max())
    points = _matrix(sample.filter(pa.array(lengths == width)), width)
    half = (width + 1) // 2
    books = Codebooks(centroids(points[:, :half], CENTROIDS), centroids(points[:, half:], CENTROIDS))
    cells = len(books.first) * len(books.second)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            cell = distances(x[:, :half], books.first).argmin(1) * len(books.second)
            cell += distances(x[:, half:], books.second).argmin(1)
            yield batch.append_column("cell", pa.array(cell.astype(np.int32)))

    indexed = known.where(F.size("vector") == width).mapInArrow(place, "vec_id long, vector array<float>, cell int")
    counts = np.zeros(cells, np.int64)
    for row in indexed.groupBy("cell").count().collect():  # one row a cell at most
        counts[row["cell"]] = row["count"]

    entries = max(LEAST_ENTRIES, int(share * counts.sum()))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            a, b = distances(x[:, :half], books.first), distances(x[:, half:], books.second)
            met = [walk(i, j, counts, entries) for i, j in zip(a, b, strict=True)]
            rows = np.repeat(np.arange(len(x)), [len(m) for m in met])
            found = batch.take(pa.array(rows))
            yield found.append_column("cell", pa.array(np.concatenate([*met, []]).astype(np.int32)))

    # Few queries become many rows, so they are spread over a fixed number of tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = usable(queries).where(F.size("vector") == width).repartition(tasks, "vec_id").dropDuplicates(["vec_id"])
    pair = F.struct("vec_id", "vector")
    volumes = spark.createDataFrame([(i, int(n)) for i, n in enumerate(counts) if n], "cell int, n long")
    blocks = (
        indexed.join(F.broadcast(volumes), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / BLOCK_VECTORS)).alias("block"))
        .agg(F.collect_list(pair).alias("vectors"))
    )
    probes = asked.mapInArrow(probe, "vec_id long, vector array<float>, cell int")
    many = probes.groupBy("cell").agg(F.count("*").alias("n"))
    probing = (
        probes.join(F.broadcast(many), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / BLOCK_QUERIES)).alias("part"))
        .agg(F.collect_list(pair).alias("queries"))
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    # Each query is in hundreds of cells, which no estimate of sizes knows: a broadcast would bring them all to the driver.
    return (
        blocks.join(probing.hint("merge"), "cell")
        .select("queries", "vectors")
        .mapInArrow(_nearest(width, k), "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
