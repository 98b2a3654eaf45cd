"""SentencePiece encoding with a table of last tokens, and decoding.

The merges that make a text's tokens never cross the bounds between them, so a
prefix of the tokens is the encoding of a prefix of the text, and each prefix has
one last token.  An automaton finds every piece of the vocabulary that ends at a
position; the one that stays apart from the last token before it is stored.  The
ids are then read off backwards.  The work grows with the length of a text, where
merging pair by pair needs a queue of all its pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.words import slices

SPACE = "▁"
LETTERS = "A-Za-zÀ-ɏ"
MEMORY_WORDS = 250_000
MEMORY_LENGTH = 64
MEMORY_PAIRS = 1 << 19


class PieceTable:
    """Encoder for one merge-type model that keeps texts as they are but for spaces, which become ``SPACE``."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        if self.model.normalize("ﬁ  A") != f"{SPACE}ﬁ{SPACE * 2}A":
            raise ValueError(f"{path} changes texts before it encodes them")
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused)
        plain = [i for i in range(self.model.get_piece_size()) if not any(kind(i) for kind in special)]
        self.ids = {self.model.id_to_piece(i): i for i in plain}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        self.merges = {piece: merges for piece in self.ids if (merges := self.merge(piece)) is not None}
        self.automaton = ahocorasick.Automaton()
        for piece in self.merges:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # Texts can be cut where no piece goes on, and most of their parts repeat.
        on = re.compile(f"(?s)[^{SPACE}]{SPACE}|[{LETTERS}][^{LETTERS}]|\n.|.\n")
        if any(map(on.search, self.ids)):
            self.parts = re.compile("(?s).+")
        else:
            other = f"[^{SPACE}\n{LETTERS}]"
            self.parts = re.compile(f"{SPACE}+{other}*[{LETTERS}]*|{other}+[{LETTERS}]*|[{LETTERS}]+|\n")
        self.apart = lru_cache(MEMORY_PAIRS)(self._apart)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Score, first and last symbol of each merge that builds ``piece`` from its characters; None if they don't."""
        symbols, merges = list(piece), []
        while len(symbols) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])]
            best = max(scores)
            if best == -np.inf:
                return None
            at = scores.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            merges.append((best, symbols[0], symbols[-1]))
        return merges

    def _apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay two: no merge across their bound comes before their own."""
        before, after = iter(self.merges.get(left, ())), iter(self.merges.get(right, ()))
        end, start = left[-1], right[0]
        none = (-np.inf, "", "")
        a, b = next(before, none), next(after, none)
        while True:
            across = self.scores.get(end + start, -np.inf)
            # Of equal scores, the leftmost pair merges first.
            if across > a[0] and across >= b[0]:
                return False
            if a is none and b is none:
                return True
            if a[0] >= b[0]:
                end, a = a[2], next(before, none)
            else:
                start, b = b[1], next(after, none)

    def encode_part(self, part: str) -> bytes:
        """Ids of a part of a text, its spaces replaced, as little-endian 32-bit bytes."""
        last: list[str | None] = [None] * len(part)
        apart = self.apart
        for end, piece in self.automaton.iter(part):
            if last[end] is None:
                before = end - len(piece)
                # Where no piece fits, a character outside the vocabulary stands for itself.
                if before < 0 or apart(last[before] or part[before], piece):
                    last[end] = piece
        ids, at = [], len(part)
        while at:
            piece = last[at - 1] or part[at - 1]
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes[b] for b in reversed(piece.encode())]
            at -= len(piece)
        return np.asarray(ids[::-1], "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit bytes."""
        parts = self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else []
        known = self.known
        new = set(parts).difference(known)
        for part in new:
            known[part] = self.older.get(part) or self.encode_part(part)
        ids = b"".join(map(known.__getitem__, parts))
        for part in new:
            if len(part) > MEMORY_LENGTH:
                del known[part]
        if len(known) > MEMORY_WORDS:
            self.older, self.known = known, {}
        return ids


@lru_cache(maxsize=1)
def _table(path: str) -> PieceTable:
    """One table for all tasks of a worker process."""
    return PieceTable(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode the texts of ``docs`` (integer doc_id, text) with the merge-type SentencePiece file ``model``, and decode them again.

    Returns doc_id, ids (without begin or end ids) and decoded, the text that the
    ids stand for.  The ids are those of the library's own encoder.

    - Null and empty texts have no ids and decode to an empty text.
    - Characters outside the vocabulary become the ids of their bytes.
    - Repeated rows are encoded each; rows without a doc_id are returned.
    - An empty table gives an empty result; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in (part for whole in batches for part in slices(whole)):
            found = [table.encode(text or "") for text in batch.column("text").to_pylist()]
            ids = np.frombuffer(b"".join(found), "<i4")
            ends = np.cumsum([0, *(len(x) // 4 for x in found)])
            texts = [table.model.decode(ids[a:b].tolist()) if a < b else "" for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(texts, pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, ids array<int>, decoded string")
