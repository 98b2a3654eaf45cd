"""Packing of tokenised documents into training windows by minimum bin slack.

Documents are cut only where they exceed a window.  What remains is packed by
dynamic programming over subset sums: a bitset holds all fill levels that the
remaining lengths can reach, the level closest to a full window wins, and
walking back gives how many pieces of each length make it up.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import filterfalse, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.words import slices, text_bytes

SHARD_DOCS = 2000
CACHE_WORDS = 300_000
#: Text whose words are looked up together: the more, the fewer times each.
TEXT_BYTES = 1 << 22
#: Words in Python take about ten times the room of their text.
SLICE_BYTES = 1 << 20
JOINED_WORDS = 200
SPELLED_WORDS = 1 << 16
WORD_END = "</w>"
#: Marks that start a token of their own after letters; an apostrophe may belong to a short form.
MARKS = b"""!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"""
#: 0 for bytes of white space, 2 for marks, 1 for all others.
_KIND = bytes(0 if i in b"\t\n\v\f\r " else 2 if i in MARKS else 1 for i in range(256))


def fill(counts: np.ndarray, room: int) -> list[tuple[int, int]]:
    """(length, times) of pieces, from ``counts`` by length, whose sum comes closest to ``room``."""
    levels, steps, limit = 1, [], (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        left, times = min(int(counts[length]), room // length), 1
        # Powers of two make up every multiple with few steps.
        while left > 0 and not levels >> room & 1:
            times = min(times, left)
            steps.append((length, times, levels))
            levels |= levels << (length * times) & limit
            left -= times
            times *= 2
        if levels >> room & 1:
            break
    level, used = levels.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> level & 1:
            used[length] = used.get(length, 0) + times
            level -= length * times
    return list(used.items())


def pack_lengths(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset in it of each piece; pieces have 1 to ``window`` tokens."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=window + 1)
    following = np.cumsum(counts) - counts
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled, longest = 0, window
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return number, offset
        # The longest piece left opens a window, for it is the hardest to place.
        counts[longest] -= 1
        chosen = [(longest, 1), *fill(counts, window - longest)]
        at = 0
        for k, (length, times) in enumerate(chosen):
            counts[length] -= times if k else 0
            for _ in range(times):
                piece = order[following[length]]
                following[length] += 1
                number[piece], offset[piece] = filled, at
                at += length
        filled += 1


def stays_letters(word: str) -> bool:
    """Whether a word has letters only, also once the tokenizer has folded its case and composed its marks."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word.lower()).isalpha())


class WordTokens:
    """Token ids of single words, as little-endian 32-bit bytes.

    For tokenizers that fold case, drop white space and never look across it, a
    text's ids are those of its words in turn, and most words repeat.  Two
    generations of words are kept, so frequent ones stay when rare ones go.
    """

    def __init__(self, path: str):
        # Tasks already run side by side.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        # A set looks its own words up in a plain dict; of any other mapping it would read every word.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def learn(self, words: Iterable[bytes]) -> None:
        if len(self.known) > CACHE_WORDS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        missing = set(filterfalse(known.__contains__, words))
        plain, letters, others = [], [], []
        for w in missing:
            if w in older:
                known[w] = older[w]
            elif w.isalpha():
                plain.append(w)
            else:
                (letters if stays_letters(w.decode()) else others).append(w)
        known.update(zip(plain, self.encode_plain(plain), strict=True))
        known.update(zip(letters, self.encode_letters(letters), strict=True))
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        known.update((w, np.asarray(e.ids, "<u4").tobytes()) for w, e in zip(others, encoded, strict=True))

    def encode_plain(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of words of ASCII letters only, which reach the tokenizer's model as they are once folded."""
        split = self.tokenizer.model.tokenize
        for word in words:
            yield array("I", [token.id for token in split(word.decode().lower())]).tobytes()

    def encode_letters(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of words of letters only, many in one call: each has one token that ends a word, its last."""
        texts = [b" ".join(words[i : i + JOINED_WORDS]).decode() for i in range(0, len(words), JOINED_WORDS)]
        for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.asarray(encoded.ids, "<u4")
            data, start = ids.tobytes(), 0
            for end in (4 * np.flatnonzero(self.ends[ids]) + 4).tolist():
                yield data[start:end]
                start = end

    def encode(self, words: list[bytes]) -> bytes:
        return b"".join(map(self.known.__getitem__, words))

    def has_special(self, text: str | None) -> bool:
        """Whether a text holds a special token, which may stand inside a word and only counts as written."""
        return bool(text) and any(s in text for s in self.special)

    def encode_whole(self, text: str) -> bytes:
        """Ids of a text in which special tokens keep their own ids."""
        self.tokenizer.encode_special_tokens = False
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.tokenizer.encode_special_tokens = True
        return np.asarray(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    """One memory of words for all tasks of a worker process."""
    return WordTokens(path)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point of up to three bytes is a letter that stays one."""
    return np.fromiter((not 0xD800 <= i < 0xE000 and stays_letters(chr(i)) for i in range(1 << 16)), bool, 1 << 16)


def after_letters(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the positions ``at`` in UTF-8 bytes follow a letter."""
    third, second, last = (raw[at - k].astype(np.int64) for k in (3, 2, 1))
    long = np.where(third >> 4 == 0xE, (third & 15) << 12 | (second & 63) << 6 | last & 63, 0)
    code = np.where(last < 0x80, last, np.where(second >> 5 == 6, (second & 31) << 6 | last & 63, long))
    return _letters()[code]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts end to end, and how many of them precede the end of each text.

    Marks after letters are words of their own, for most words repeat without
    them.  A-Z is folded, unless a text has combining marks, which may join
    capitals in other ways.
    """
    written, offsets = text_bytes(texts)
    raw = np.frombuffer(bytearray(written).lower(), np.uint8)
    for i in np.unique(np.searchsorted(offsets, np.flatnonzero(written & 0xFE == 0xCC), "right") - 1):
        raw[offsets[i] : offsets[i + 1]] = written[offsets[i] : offsets[i + 1]]
    kind = np.frombuffer(raw.tobytes().translate(_KIND), np.uint8)
    solid = kind > 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    begins[edges] = solid[edges]
    marks = np.flatnonzero(kind == 2)
    begins[marks[after_letters(raw, marks)]] = True
    # Without the white space between them, words follow each other as Arrow stores them.
    bounds = np.append(np.flatnonzero(begins[solid]), np.count_nonzero(solid))
    words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(raw[solid])])
    return words, np.searchsorted(np.flatnonzero(begins), offsets[1:])


def spell(words: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> Iterator[bytes]:
    """Ids of ``words`` in turn; word ``w`` has ``sizes[w]`` of the ``ids``, which follow each other."""
    first = np.cumsum(sizes) - sizes
    for start in range(0, len(words), SPELLED_WORDS):
        part = words[start : start + SPELLED_WORDS]
        count = sizes[part]
        ends = np.cumsum(count)
        yield ids[np.repeat(first[part] - ends + count, count) + np.arange(ends[-1])].tobytes()


def encode_texts(known: WordTokens, texts: pa.Array, end: bytes) -> list[bytes]:
    """Ids of each text and ``end``; each different word of all texts is looked up once."""
    words, ends = split_words(texts)
    words = words.dictionary_encode()
    found = []
    for part in slices(pa.record_batch([words.dictionary], ["word"]), "word", SLICE_BYTES):
        different = part.column("word").to_numpy(zero_copy_only=False).tolist()
        known.learn(different)
        found += [known.encode((w,)) for w in different]
    # The end of a text counts as one more word.
    found.append(end)
    order = np.insert(words.indices.to_numpy(), ends, len(found) - 1)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    bounds = 4 * np.cumsum(sizes[order])[ends + np.arange(len(ends))]
    data = b"".join(spell(order, sizes, np.frombuffer(b"".join(found), "<u4")))
    return [data[start:stop] for start, stop in pairwise([0, *bounds.tolist()])]


def _pieces(path: str, end_id: int, window: int):
    end = np.asarray([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_tokens(path)
        # Earlier tasks of this worker process may have left memory that Arrow holds but does not use.
        pa.default_memory_pool().release_unused()
        for batch in (part for b in batches for part in slices(b, limit=TEXT_BYTES)):
            texts = batch.column("text")
            whole = {i: known.encode_whole(t) for i, t in enumerate(t.as_py() for t in texts) if known.has_special(t)}
            if whole:
                texts = pa.array([None if i in whole else t for i, t in enumerate(texts.to_pylist())], pa.string())
            rows = []
            for i, (doc_id, ids) in enumerate(zip(batch.column("doc_id").to_pylist(), encode_texts(known, texts, end), strict=True)):
                ids = whole[i] + end if i in whole else ids
                total = len(ids) // 4
                rows += [(doc_id, at, ids[4 * at : 4 * (at + window)], total) for at in range(0, total, window)]
            ids, starts, parts, totals = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(parts, pa.binary()), pa.array(totals, pa.int64())],
                ["doc_id", "start", "ids", "doc_tokens"],
            )

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = 4096) -> DataFrame:
    """Pack all rows of ``docs`` (integer doc_id, text) into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a word-level tokenizer file, one that folds case,
    drops white space and splits marks from letters.  Each document ends with ``end_id``.  Returns one row a piece:
    doc_id, start (tokens of the document before it), ids (little-endian 32-bit
    token ids), length, doc_tokens, sequence_id and offset within the sequence.

    - Null, empty and blank texts have only the end token.
    - Repeated rows are packed each on its own.
    - An empty table gives an empty result; other columns are ignored.
    - Shards of about 2,000 documents are packed side by side.  Only the last
      windows of a shard can have much slack.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shards = max(1, round(docs.count() / SHARD_DOCS))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["unnamed", "doc_id", "start"], kind="stable", ignore_index=True)
        lengths = part["ids"].map(len).to_numpy(np.int64) // 4
        number, offset = pack_lengths(lengths, window)
        return part.assign(length=lengths, sequence_id=(part["shard"].to_numpy(np.int64) << 32) + number, offset=offset).drop(
            columns="shard"
        )

    return (
        docs.mapInArrow(_pieces(tokenizer, end_id, window), "doc_id long, start long, ids binary, doc_tokens long")
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "start", F.crc32("ids")), F.lit(shards)))
        # pandas would turn a column with nulls into doubles, which cannot hold large ids.
        .withColumns({"unnamed": F.col("doc_id").isNull(), "doc_id": F.coalesce("doc_id", F.lit(0))})
        .groupBy("shard")
        .applyInPandas(
            pack,
            "doc_id long, start long, ids binary, doc_tokens long, unnamed boolean, length long, sequence_id long, offset long",
        )
        .withColumn("doc_id", F.when(~F.col("unnamed"), F.col("doc_id")))
        .drop("unnamed")
    )
