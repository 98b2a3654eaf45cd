"""Review text search: character n-gram TF-IDF index and cosine ranking, as Spark jobs.

Texts are lower-cased and every run of two or more white-space characters
becomes one space.  Terms are all substrings of 2 and of 3 consecutive
characters.  The vocabulary is the 3000 terms with the largest total count
(ties by term).  Weights are raw count × idf, idf = ln((1+N)/(1+df)) + 1,
and each document vector is scaled to unit length, so a dot product with an
equally built query vector is the cosine similarity.

Distribution: texts are hash-partitioned by review id once; the n-gram
explosion, per-document counts and per-document norms then run without
another shuffle.  Only partial-aggregated per-term statistics cross the
network, the vocabulary is a bounded top-k, and the broadcast sides (the
vocabulary and the query vector) hold at most 3000 rows.

A stored index keeps the term counts of its texts in segments.  When reviews
arrive or change, only their texts are split, into a segment of their own; the
weights, which depend on the whole corpus, follow from all segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.plans.tools import reviews_for_index
from skyledger.session import checkpoint_dir
from skyledger.sources.catalog import Sources, source_files, source_version, version_of
from skyledger.warehouse import Part, build_parts, commit_build, latest_build, new_build_id, read_built, read_parts, write_parts

VOCABULARY_SIZE = 3000
SCORE_DECIMALS = 12
#: With more segments than this, their live rows are merged into one.
MAX_SEGMENTS = 8
GRAM_SIZES = (2, 3)
# White-space characters (Unicode-aware, as str.isspace) whose runs of two or more collapse to one space.
WHITESPACE_RUN = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]{2,}"


def normalize(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), WHITESPACE_RUN, " ")


def char_grams(text_col: str) -> Column:
    """Array of every 2- and 3-character substring of ``text_col`` (by code point).

    A zero-width look-ahead match at every position captures the n
    characters that follow, which a single ``regexp_extract_all`` collects.
    Texts with characters outside the Basic Multilingual Plane take the
    slower code-point-indexed ``substring`` path, so a surrogate pair is
    never split.
    """
    regex = F.concat(
        *[F.expr(f"regexp_extract_all({text_col}, '(?s)(?=(.{{{n}}}))', 1)") for n in GRAM_SIZES]
    )
    by_position = F.concat(*[
        F.when(
            F.length(text_col) >= n,
            F.expr(f"transform(sequence(1, length({text_col}) - {n} + 1), i -> substring({text_col}, i, {n}))"),
        ).otherwise(F.array().cast("array<string>"))
        for n in GRAM_SIZES
    ])
    return F.when(F.col(text_col).rlike(r"[\x{10000}-\x{10FFFF}]"), by_position).otherwise(regex)


def _term_counts(docs: DataFrame, *key: str) -> DataFrame:
    """(key, gram, tf) for documents already partitioned by ``key``."""
    grams = docs.select(*key, F.explode(char_grams("norm_text")).alias("gram"))
    return grams.groupBy(*key, "gram").agg(F.count(F.lit(1)).alias("tf"))


def _documents(src: Sources) -> DataFrame:
    """Indexable review rows, one per review id, with the number of identical copies.

    A review repeats only once per disruption row of its flight, so the
    copies of one review are few.  The texts are hash-partitioned by review
    id with an explicit partition count (they are small on disk but expand
    about sixfold into n-grams, so size-based coalescing would put them in
    too few tasks); the copy count, the de-duplication and the n-gram
    counting all reuse that partitioning.
    """
    r = reviews_for_index(src)
    parts = int(src.spark.conf.get("spark.sql.shuffle.partitions"))
    r = r.repartition(parts, "review_id")
    copies = F.count(F.lit(1)).over(Window.partitionBy("review_id"))
    docs = r.withColumn("copies", copies).dropDuplicates(["review_id"])
    return docs.withColumn("norm_text", normalize(F.col("review_text")))


class ReviewIndex:
    """TF-IDF index over review texts: vocabulary with idf, and unit document vectors."""

    def __init__(self, documents: DataFrame, vocabulary: DataFrame, vectors: DataFrame):
        self.documents = documents
        self.vocabulary = vocabulary
        self.vectors = vectors


def build_index(src: Sources, vocabulary_size: int = VOCABULARY_SIZE) -> ReviewIndex:
    def build(s: Sources) -> ReviewIndex:
        checkpoint_dir(s.spark)
        docs = _documents(s)
        counts = _term_counts(docs.select("review_id", "norm_text"), "review_id")
        # The per-document term counts feed both the corpus statistics and the
        # vectors: a checkpoint keeps them, so the texts are read and split once.
        tf = counts.join(docs.select("review_id", "copies"), "review_id").checkpoint()
        vocab = _vocabulary(docs, tf, vocabulary_size)
        return ReviewIndex(docs, vocab, _vectors(tf, vocab))

    return src.model("review_index", build)


def _vocabulary(docs: DataFrame, tf: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The most frequent terms with their idf, from the documents' term counts (review_id, gram, tf, copies)."""
    stats = tf.groupBy("gram").agg(
        F.sum(F.col("tf") * F.col("copies")).alias("total"),
        F.sum("copies").alias("df"),
    )
    n_docs = docs.agg(F.sum("copies").alias("n_docs"))
    return (
        stats.orderBy(F.col("total").desc(), F.col("gram").asc()).limit(size)
        .crossJoin(F.broadcast(n_docs))
        .withColumn("idf", F.log((1 + F.col("n_docs")) / (1 + F.col("df"))) + 1)
        .select("gram", "df", "total", "idf")
    )


def _vectors(tf: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Unit vectors of the documents (review_id, gram, weight)."""
    w = tf.join(F.broadcast(vocabulary.select("gram", "idf")), "gram").withColumn(
        "w", F.col("tf") * F.col("idf")
    )
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("review_id")))
    return w.select("review_id", "gram", (F.col("w") / norm).alias("weight"))


def review_search_index(src: Sources) -> DataFrame:
    """One row per (review, vocabulary gram) with a non-zero unit-vector weight."""
    return build_index(src).vectors


def _segments(spark: SparkSession, docs: DataFrame, folder: str, root: str, build_id: str) -> list[Part]:
    """Segments that together hold the term counts of all ``docs``: those stored before, and one of the texts they lack.

    A segment has one row for each text (review_id, text_key, terms).  Rows of
    texts that changed or went stay until segments are merged.
    """
    last = latest_build(spark, root, folder=folder, name="segments")
    kept = build_parts(spark, root, last)["segments"] if last else []
    if kept:
        docs = docs.join(read_parts(spark, root, kept), ["review_id", "text_key"], "left_anti")
    terms = _term_counts(docs.select("review_id", "text_key", "norm_text"), "review_id", "text_key")
    rows = terms.groupBy("review_id", "text_key").agg(F.collect_list(F.struct("gram", "tf")).alias("terms"))
    return kept + [part for part in write_parts(rows, root, build_id, "segments") if part.row_count or not kept]


def store_index(spark: SparkSession, source_dir: str, root: str) -> ReviewIndex:
    """Bring the stored index up to date with the present reviews, for later searches.

    Vectors are stored in the order of their grams, so a search can skip the
    parts of the table outside its own grams.
    """
    files, folder, build_id = source_files(spark, source_dir), source_dir.rstrip("/"), new_build_id()
    parts: list[Part] = []

    def store(name: str, table: DataFrame) -> DataFrame:
        written = write_parts(table, root, build_id, name)
        parts.extend(written)
        return read_parts(spark, root, written)

    texts = _documents(Sources.from_files(spark, files)).withColumn("text_key", F.xxhash64("norm_text"))
    docs = store("documents", texts.select("review_id", "route_id", "sentiment_bucket", "copies", "text_key"))
    segments = _segments(spark, texts, folder, root, build_id)
    live = read_parts(spark, root, segments).join(docs.select("review_id", "text_key", "copies"), ["review_id", "text_key"])
    if len(segments) > MAX_SEGMENTS:
        segments = write_parts(live.drop("copies"), root, new_build_id(), "segments")
    tf = live.select("review_id", "copies", F.inline("terms"))
    vocabulary = store("vocabulary", _vocabulary(docs, tf))
    store("vectors", _vectors(tf, vocabulary).repartitionByRange("gram").sortWithinPartitions("gram"))
    commit_build(spark, root, build_id, parts + segments, version_of(files), folder)
    return _read_index(spark, root, build_id)


def _read_index(spark: SparkSession, root: str, build_id: str) -> ReviewIndex:
    return ReviewIndex(*(read_built(spark, root, name, build_id) for name in ["documents", "vocabulary", "vectors"]))


def stored_index(spark: SparkSession, source_dir: str, root: str) -> ReviewIndex:
    """The stored index over the present reviews; it is built first where there is none."""
    build_id = latest_build(spark, root, source_version(spark, source_dir))
    return _read_index(spark, root, build_id) if build_id else store_index(spark, source_dir, root)


def query_vector(src: Sources, index: ReviewIndex, query: str) -> DataFrame:
    """(gram, q_weight) of a query text, weighted with the corpus idf and scaled to unit length."""
    q = src.spark.createDataFrame([("q", query)], "review_id string, text string").select(
        "review_id", normalize(F.col("text")).alias("norm_text")
    )
    tf = _term_counts(q, "review_id")
    w = tf.join(F.broadcast(index.vocabulary.select("gram", "idf")), "gram").withColumn(
        "w", F.col("tf") * F.col("idf")
    )
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("review_id")))
    return w.select("gram", (F.col("w") / norm).alias("q_weight"))


def review_search(
    src: Sources,
    query: str,
    route_id: str | None = None,
    sentiment_bucket: str | None = None,
    top_k: int = 8,
    index: ReviewIndex | None = None,
) -> DataFrame:
    """Top ``top_k`` reviews by cosine similarity to ``query``; filters apply after scoring.

    Searches ``index``, or one built from ``src`` where none is given.
    """
    schema = "rank int, review_id string, route_id string, sentiment_bucket string, similarity_score double"
    text = (query or "").strip()
    if not text or top_k <= 0:
        return src.spark.createDataFrame([], schema)
    index = index or build_index(src)
    qv = query_vector(src, index, text)
    scores = (
        index.vectors.join(F.broadcast(qv), "gram")
        .groupBy("review_id").agg(F.sum(F.col("weight") * F.col("q_weight")).alias("score"))
    )
    docs = index.documents.select("review_id", "route_id", "sentiment_bucket", "copies")
    # Scores are rounded to 12 decimals: summation order varies between
    # partitions, and equal documents must tie exactly so that the review id
    # decides between them.
    ranked = docs.join(scores, "review_id", "left").withColumn(
        "similarity_score", F.round(F.coalesce(F.col("score"), F.lit(0.0)), SCORE_DECIMALS)
    )
    if route_id is not None and route_id.strip():
        ranked = ranked.filter(F.col("route_id") == route_id.strip())
    if sentiment_bucket is not None and sentiment_bucket.strip():
        ranked = ranked.filter(F.col("sentiment_bucket") == sentiment_bucket.strip())
    ranked = ranked.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    top = ranked.orderBy(F.col("similarity_score").desc(), F.col("review_id").asc()).limit(top_k)
    w = Window.orderBy(F.col("similarity_score").desc(), F.col("review_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "review_id", "route_id", "sentiment_bucket", "similarity_score",
    )
