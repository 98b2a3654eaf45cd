"""Small invented corpora for tests, with the odd rows that real ones hold."""

import random
import re

from pyspark.sql import types as T

DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.IntegerType()),
        # Columns whose names the operators use for themselves.
        T.StructField("key", T.StringType()),
        T.StructField("size", T.StringType()),
    ]
)
ODD = [None, "", " \n\t ", "one", "Two words", "x" * 70_000, "a " * 3000, "é ü   z", "one", "a b c d e f g h i j k l m n"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "k", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3, "doc_id")


def prose(rng: random.Random, n: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def varied(seed: int = 1, families: int = 12, copies: int = 9) -> list[str]:
    """Texts with exact copies, edited copies of many degrees and shared passages, plus odd rows."""
    rng = random.Random(seed)
    passage = prose(rng, 30)
    texts = []
    for _ in range(families):
        base = prose(rng, rng.randrange(20, 300))
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.choice([0, 1, 2, 4, 8])):
                text[rng.randrange(len(text))] = f"edit{rng.randrange(50)}"
            if rng.random() < 0.3:
                at = rng.randrange(len(text))
                text[at:at] = passage[rng.randrange(5) : rng.randrange(15, 31)]
            texts.append(rng.choice([" ", "\n", " \t"]).join(text))
    rng.shuffle(texts)
    return texts + ODD + texts[:3]
