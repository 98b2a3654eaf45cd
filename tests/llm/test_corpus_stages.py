"""Stages of the corpus pipeline on documents without a doc_id of their own."""

import os
import random
import time
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm import packing, quality_classifier, source_mixing
from tests.llm.builders import DOCS, prose

BIG = (1 << 60) + 1


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    return [" ".join(prose(rng, 60)) for _ in range(6)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", len(t or ""), "k", "s") for i, t in rows], DOCS).repartition(3)


def pairs(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_near_duplicates_of_missing_and_repeated_ids(spark, texts):
    a, b, c, d, e, f = texts
    rows = [(None, a), (None, b), (None, b), (4, c), (4, d), (4, d), (3, f), (9, f + " more"), (None, f), (5, e), (2, e), (None, ""), (8, None), (7, "")]
    kept = pairs(corpus_pipeline.drop_near_duplicates(spark, frame(spark, rows), ""))
    assert kept == Counter([(None, a), (None, b), (4, c), (4, d), (3, f), (2, e), (None, ""), (8, None), (7, "")])


def test_mix_of_missing_and_repeated_ids(spark, texts):
    rows = [(None, texts[0]), (None, texts[1]), (4, texts[2]), (4, texts[3]), (5, texts[4]), (5, texts[4])]
    docs = frame(spark, rows)
    mixed = pairs(corpus_pipeline.mix_sources(spark, docs, ""))
    assert sum(mixed.values()) == sum(r.copies for r in source_mixing.mix_sources(docs).collect()) == 9
    assert set(mixed) == set(rows) and all(n <= 2 * rows.count(row) for row, n in mixed.items())


def test_different_rows_with_one_key_all_stay(spark, texts, monkeypatch):
    docs = frame(spark, [*enumerate(texts), (0, texts[0])])
    monkeypatch.setattr(corpus_pipeline, "row_key", lambda docs: (F.col("doc_id") % 2).alias("row_key"))
    assert pairs(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == Counter(enumerate(texts))


def test_packing_keeps_missing_and_large_ids(spark, texts):
    rows = [(None, texts[0]), (BIG, texts[1])]
    assert {r.doc_id for r in corpus_pipeline.pack(spark, frame(spark, rows), "").collect()} == {None, BIG}


def test_other_columns_stay_as_they_are(spark, texts):
    names = ["copies", "copy", "row_key", "spans", "clean_text", "score", "predicted", "row", "label"]
    docs = frame(spark, list(enumerate(texts))).drop("n_chars").withColumns({n: F.concat(F.lit(f"{n} "), "doc_id") for n in names})
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(texts))], "doc_id long, quality int")
    model = corpus_pipeline.jobs.quality_model(docs, labels)
    scored = corpus_pipeline.quality_classifier.score_quality(docs.select("text", corpus_pipeline.whole_rows(docs)), model)
    stages = [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mask_secrets, corpus_pipeline.mix_sources]
    for result in [scored.select("row.*"), *(stage(spark, docs, "") for stage in stages)]:
        assert result.columns == docs.columns
        rows = result.collect()
        assert rows and all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names)


def test_packing_splits_little_text_at_once(monkeypatch):
    class Known:
        """Stands for the tokenizer and notes how much text it is given."""

        learned = []

        def has_special(self, text):
            return False

        def learn(self, words):
            self.learned.append(sum(map(len, words)))

        def encode(self, words):
            return b""

    monkeypatch.setattr(packing, "_word_tokens", lambda path: Known())
    texts = [" ".join(f"{i}w{j}" for j in range(60_000)) for i in range(5)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(5)), "text": texts})
    assert sum(b.num_rows for b in packing._pieces("", 2, 4096)(iter([batch]))) == 5
    assert max(Known.learned) <= 1 << 20 < sum(Known.learned)


def test_packing_reads_only_the_words_at_hand():
    known = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = time.process_time()
    known.learn({b"w%d" % i for i in range(100_000)})
    filled = time.process_time()
    for _ in range(300):
        known.learn({b"w1", b"w2"})
    assert time.process_time() - filled < (filled - start) / 4


def test_packing_looks_up_each_different_word_once(monkeypatch):
    known = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    looked_up, encode = [], known.encode
    monkeypatch.setattr(known, "encode", lambda words: looked_up.extend(words) or encode(words))
    monkeypatch.setattr(packing, "_word_tokens", lambda path: known)
    texts = ["One, two. É! " * 1000, "one (TWO) É " * 1000]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": texts})
    rows = [r for b in packing._pieces("", 2, 1 << 20)(iter([batch])) for r in b.to_pylist()]
    for row, text in zip(rows, texts, strict=True):
        ids = known.tokenizer.encode(text, add_special_tokens=False).ids
        assert memoryview(row["ids"]).cast("I").tolist() == [*ids, 2]
    assert len(looked_up) == len(set(looked_up)) < 10


def test_classifier_counts_little_at_once():
    batch = pa.RecordBatch.from_pydict({"text": ["short text"] * 8000 + ["a longer text " * 20_000] * 12})
    tracemalloc.start()
    rows = sum(len(quality_classifier.count_terms(part.column("text"))) for part in quality_classifier.blocks(batch))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 8012 and peak < 100 << 20
