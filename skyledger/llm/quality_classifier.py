"""Quality classifier: nearest-neighbour voting in a latent-semantic space.

Texts are counted as hashed pairs of neighbouring bytes, which show script,
case, punctuation and mark-up whatever the vocabulary.  Weighted by rarity and
projected on the leading singular vectors of a labelled sample, each text
becomes a short vector.  The labelled vectors go to every executor; blocks of
documents are multiplied with all of them, and the most similar vote, each with
its cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.compression_rules import repeated_words
from skyledger.llm.words import hash_words, slices, text_bytes

TERMS = 2048
#: A word in a three-word run that comes back weighs as many byte pairs.
REPEAT_BYTES = 12
DIMENSIONS = 48
STEPS = 12
NEIGHBOURS = 15
SHARPNESS = 8
SAMPLE = 4096
BLOCK = 512
SLICE_BYTES = 1 << 20

_TERM = (np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(53)).astype(np.int64)


class Model(NamedTuple):
    """Term weights, projection, and the labelled vectors with their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def count_terms(texts: pa.Array) -> np.ndarray:
    """Damped term counts of each text, one row a text, of length 1 or 0.

    Terms are hashed byte pairs and, last, words in runs that the text repeats.
    """
    raw, offsets = text_bytes(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs = _TERM[raw[:-1].astype(np.int64) * 256 + raw[1:]] + rows[:-1] * TERMS
    counts = np.bincount(pairs[rows[1:] == rows[:-1]], minlength=len(texts) * TERMS).reshape(len(texts), TERMS)
    words = hash_words(texts)
    again = REPEAT_BYTES * repeated_words(words)[:, None]
    return _unit(np.sqrt(np.hstack([counts, again]).astype(np.float32)))


def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of few rows with little text: counting takes some 50 times the room of a text, and 50 KB a row."""
    for part in slices(batch, limit=SLICE_BYTES):
        for start in range(0, len(part), BLOCK):
            yield part.slice(start, BLOCK)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def leading_axes(rows: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` leading right singular vectors of ``rows``, by subspace iteration with little memory."""
    width = min(rows.shape[1], 2 * count)
    axes = np.random.default_rng(0).standard_normal((rows.shape[1], width)).astype(np.float32)
    for _ in range(STEPS):
        axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
    _, _, turn = np.linalg.svd(rows @ axes, full_matrices=False)
    return np.ascontiguousarray(axes @ turn[:count].T)


def fit(terms: np.ndarray, labels: np.ndarray) -> Model:
    """Latent-semantic space of labelled term counts, which are weighted in place."""
    weights = (np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))) + 1).astype(np.float32)
    terms *= weights
    axes = leading_axes(terms, DIMENSIONS)
    return Model(weights, axes, _unit(terms @ axes), labels.astype(np.float32))


def vote(model: Model, terms: np.ndarray) -> np.ndarray:
    """Share of label 1 among each text's nearest labelled vectors, weighted by similarity."""
    if not len(model.labels):
        return np.full(len(terms), 0.5)
    scores = np.empty(len(terms))
    near = min(NEIGHBOURS, len(model.labels))
    for start in range(0, len(terms), BLOCK):
        part = _unit((terms[start : start + BLOCK] * model.weights) @ model.axes)
        cosines = part @ model.vectors.T
        best = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        weight = np.maximum(np.take_along_axis(cosines, best, 1), 1e-6).astype(np.float64) ** SHARPNESS
        scores[start : start + BLOCK] = (weight * model.labels[best]).sum(1) / weight.sum(1)
    scores[~terms.any(1)] = 0.0
    return np.clip(scores, 0.0, 1.0)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on the texts of ``docs`` (doc_id, text) that at most ``sample`` rows of ``labels`` (doc_id, label 0 or 1) name.

    A hash of doc_id chooses the labels, so reruns agree.  Null labels and texts
    take no part, repeated rows count once.  What reaches the driver is one term
    vector of fixed length for each chosen label, however long the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in blocks(b)):
            terms = pa.array([x.tobytes() for x in count_terms(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), terms], ["doc_id", "label", "terms"]
            )

    chosen = (
        labels.where("doc_id is not null and label is not null")
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(sample)
    )
    rows = (
        docs.where("text is not null")
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "label", "text")
        .mapInArrow(count, "doc_id long, label int, terms binary")
        .dropDuplicates(["doc_id"])
        .toArrow()
    )
    # Filled row by row: the driver should hold the sample once, not in several forms.
    order = np.argsort(rows["doc_id"].to_numpy())
    labels, terms = rows["label"].to_numpy()[order], np.empty((len(rows), TERMS + 1), np.float32)
    place = np.argsort(order)
    for at, row in enumerate(rows["terms"]):
        terms[place[at]] = np.frombuffer(row.as_buffer(), np.float32)
    del rows
    return fit(terms, labels)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Add score (0 to 1, higher for label 1) and predicted (1 from a score of 0.5) to each row of ``docs``.

    Columns with these two names are replaced.  Only text is an input.

    - Null and empty texts score 0: they hold nothing to learn from.
    - Repeated rows get equal scores.
    - A model without labelled rows scores all other texts 0.5.
    - An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            found = [vote(shared.value, count_terms(b.column("text"))) for b in blocks(pa.record_batch([part], ["text"]))]
            yield pa.array(np.concatenate(found or [np.zeros(0)]))

    return docs.withColumn("score", score(F.col("text").cast("string"))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
