"""Corpus jobs over the tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    compression_rules,
    near_duplicates,
    packing,
    piece_tokens,
    quality_classifier,
    repeated_passages,
    secret_scan,
    source_mixing,
    url_rules,
    vector_search,
    warc,
)
from skyledger.session import checkpoint_dir

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
URL_RULES = [
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file, by default the word-level one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes, with sources weighted 5, 2, 1 in turn."""
    return source_mixing.mix_sources(table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the length and compression rules keep it."""
    return compression_rules.compression_rules(table(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of 13 words or more of earlier documents, and a digest of the rest."""
    found = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"), 13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of each document: five-word shingles, similarity of 0.8 or more."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), 5, 80)


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the known forms, a digest of their places, and all spans."""
    found = secret_scan.scan_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    known = secret_scan.KINDS[:3]
    return found.select(
        "doc_id",
        *(F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in known),
        F.sha2(_span_text(_of_kinds(*known)), 256).alias("base_sha256"),
        _span_text(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector id."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.search_vectors(vectors, vectors.where("vec_id % 100 = 0"), 10)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 4,096 tokens, with a checksum of its ids."""
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer_path())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records that the archives hold."""
    path = f"{checkpoint_dir(spark)}/warc-{spark.sql('select uuid()').first()[0]}"
    warc.write_warc(table(spark, folder, "pages"), path)
    return warc.read_warc(spark, path, payload=False).drop("payload", "url")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's url."""
    return url_rules.judge_urls(table(spark, folder, "pages"), URL_RULES)


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels no model may see."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.Model:
    """Quality classifier fitted on labelled documents outside the held-out third."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.train(docs, known)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labels outside the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_classifier.score_quality(docs, quality_model(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number of SentencePiece tokens of each document, with digests of the ids and of the text that they decode to."""
    coded = piece_tokens.encode_pieces(table(spark, folder, "documents"), tokenizer_path(PIECES))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
