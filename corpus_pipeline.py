"""Pipeline from raw documents to packed training sequences.

Low-quality documents go, one document of each group of near duplicates stays,
secrets are masked, sources are mixed to their target weights, and what is left
is packed into sequences.  Each stage is written as Parquet and read again, so a
failed run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import jobs, near_duplicates, packing, quality_classifier, secret_scan, source_mixing
from skyledger.session import checkpoint_dir


def whole_rows(docs: DataFrame) -> Column:
    """All columns of a row as one, so that none can clash with those that a stage adds."""
    return F.struct(*docs.columns).alias("row")


def row_key(docs: DataFrame) -> Column:
    """Key of a row's whole content, for a doc_id may be missing or stand for several texts."""
    return F.xxhash64(*docs.columns).alias("row_key")


def second_key(docs: DataFrame) -> Column:
    """Tells apart the few rows of a very large table that share a row_key by chance."""
    return F.xxhash64(F.lit("second"), *docs.columns).alias("second_key")


def once(keyed: DataFrame) -> DataFrame:
    """One of each group of equal rows."""
    return keyed.select("row_key", "second_key", "row").dropDuplicates(["row_key", "second_key"])


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = jobs.quality_model(docs, jobs.table(spark, sf_dir, "labels"))
    return quality_classifier.score_quality(docs.select("text", whole_rows(docs)), model).where("predicted = 1").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate class, and all without words.

    Rows without a doc_id come last in their class.  Different texts under one
    doc_id are documents of their own; equal rows are one.  Different rows that
    share a row_key all stay.
    """
    keyed = docs.select(row_key(docs), second_key(docs), "doc_id", "text", whole_rows(docs))
    classes = near_duplicates.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    members = classes.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    keys = keyed.groupBy("row_key").agg(
        F.min("doc_id").alias("doc_id"), (F.min("second_key") != F.max("second_key")).alias("shared")
    )
    kept = (
        keys.join(members, "row_key").groupBy("component_id", F.when(F.col("shared"), F.col("row_key")))
        .agg(first.alias("first")).select("first.row_key")
    )
    return once(keyed).join(kept, "row_key", "left_semi").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask, and bring n_chars, where there is one, up to date."""
    clean = secret_scan.scan_secrets(docs.select("doc_id", "text", whole_rows(docs)))
    now = {"text": F.col("clean_text"), "n_chars": F.length("clean_text")}
    return clean.select(*(now.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights.

    Rows need no doc_id, and may share one.
    """
    keyed = docs.select(row_key(docs), second_key(docs), "text", "source", whole_rows(docs))
    mixed = source_mixing.mix_sources(keyed.select(F.col("row_key").alias("doc_id"), "text", "source"))
    # Equal rows have one key, and their copies add up.
    copies = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("row_key")).agg(F.sum("copies").cast("int").alias("copies"))
    taken = once(keyed).join(copies, "row_key")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenised documents into sequences of 4,096 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
