"""Quality rules: text statistics and bands of zstandard compression ratios.

Natural text shrinks by a typical factor.  Text that shrinks far more repeats
itself; text that hardly shrinks is noise.  The ratio of the whole document
shows repeats over long distances, those of fixed chunks show a bad stretch in a
sound document.  Ratios grow with length, so each length has its own band.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import Words, hash_ngrams, hash_words, slices, text_bytes

SYMBOLS = b"#*$%&|<>"
CHUNK_BYTES = 4096
#: Bytes in chunks outside their band from which a text is rejected; only a short last chunk has fewer.
BAD_BYTES = 1024
LEVEL = 3


class Band(NamedTuple):
    """Ratios of raw to compressed bytes allowed up to a length."""

    below_bytes: float
    low: float
    high: float


BANDS = (
    Band(256, 0.0, 4.0),
    Band(1024, 1.1, 4.0),
    Band(4096, 1.4, 5.0),
    Band(16384, 1.4, 5.5),
    Band(float("inf"), 1.5, 6.0),
)


def in_band(size: int, ratio: float, bands: tuple[Band, ...] = BANDS) -> bool:
    band = next(b for b in bands if size < b.below_bytes)
    return band.low <= ratio <= band.high


def repeated_words(words: Words, n: int = 3) -> np.ndarray:
    """For each text, the words inside ``n``-word windows that the text holds twice or more."""
    grams, at = hash_ngrams(words, n)
    rows = words.row[at]
    order = np.lexsort((grams, rows))
    same = (grams[order][1:] == grams[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    twice = at[order[np.r_[same, False] | np.r_[False, same]]] if len(at) else at
    covered = np.zeros(len(words.hashes), bool)
    for k in range(n):
        covered[twice + k] = True
    return np.bincount(words.row[covered], minlength=len(words.first) - 1)


def _measure(bands: tuple[Band, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=LEVEL).compress
        for batch in (part for b in batches for part in slices(b)):
            words = hash_words(batch.column("text"))
            raw, offsets = text_bytes(batch.column("text"))
            rows = []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                text = raw[a:b].tobytes()
                lines = [x for x in text.split(b"\n") if x.strip(b" \t\n\x0b\x0c\r")]
                ratio = len(text) / len(squeeze(text)) if text else 1.0
                chunks = [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
                # The last chunk is judged by its own length, like any short text.
                ratios = [len(c) / len(squeeze(c)) for c in chunks] if len(chunks) > 1 else [ratio]
                bad = sum(len(c) for c, r in zip(chunks, ratios, strict=False) if not in_band(len(c), r, bands))
                rows.append(
                    (
                        len(text.decode()) - sum(map(text.count, b" \t\n\x0b\x0c\r")),
                        sum(map(text.count, SYMBOLS)),
                        len(lines) - len(set(lines)),
                        ratio,
                        min(ratios),
                        max(ratios),
                        in_band(len(text), ratio, bands) and bad < BAD_BYTES,
                    )
                )
            columns = list(zip(*rows, strict=True)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(words.counts, pa.int64()),
                    *(pa.array(c, pa.int64()) for c in columns[:3]),
                    pa.array(repeated_words(words), pa.int64()),
                    *(pa.array(c, pa.float64()) for c in columns[3:6]),
                    pa.array(columns[6], pa.bool_()),
                ],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
                + ["ratio", "least_chunk_ratio", "most_chunk_ratio", "in_band"],
            )

    return run


def compression_rules(docs: DataFrame, bands: tuple[Band, ...] = BANDS) -> DataFrame:
    """Statistics, compression ratios and verdict for each row of ``docs`` (integer doc_id, text).

    ``base_failed`` marks texts with under 50 words, or with more than half of
    their words in repeated three-word windows.  ``kept`` also asks that the
    whole text's ratio lies in its band, and so do those of its 4096-byte chunks,
    save a last one of under 1024 bytes.

    - Null, empty and blank texts have no words and fail.
    - Repeated rows are judged alike; other columns are ignored.
    - An empty table gives an empty result.
    """
    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "ratio double, least_chunk_ratio double, most_chunk_ratio double, in_band boolean"
    )
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.mapInArrow(_measure(bands), schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("in_band"))
        .drop("in_band")
    )
