"""Topic tags for reviews that arrive without any, learned from the tagged ones.

A term, one word or two in a row, speaks for a tag as strongly as the tag is
frequent among the tagged reviews that hold the term.  A review gets each tag
for which one of its terms speaks clearly.  Terms are hashed to a fixed number
of slots, so the table of terms stays small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.plans.facts import TOPIC_TAGS
from skyledger.sources.catalog import Sources

TERM_SLOTS = 1 << 17
#: Reviews without the tag that every term starts with, so that rare terms prove little.
DOUBT = 0.5
CLEAR = 0.6


def text_terms(text: Column) -> Column:
    """Slots of the distinct words and neighbouring pairs of a text; letter case and white space make no difference."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"(?U)(\w+)"), F.lit(1))
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.transform(F.concat(words, pairs), lambda t: F.pmod(F.xxhash64(t), F.lit(TERM_SLOTS)).cast("int")))


def review_topic_tags(src: Sources) -> DataFrame:
    """Predicted topics of each untagged review, and of a held-out fifth of the tagged ones to test against.

    Reviews without text take no part.  Tagged reviews whose id ends in 0 or 5
    are held out; the others are learned from.
    """
    known = F.array(*map(F.lit, TOPIC_TAGS))
    reviews = src.customer_reviews.where(F.col("review_text").rlike(r"(?U)\S")).select(
        "review_id",
        F.coalesce(F.array_intersect(F.split("topics", ";"), known), F.array().cast("array<string>")).alias("tags"),
        text_terms(F.col("review_text")).alias("terms"),
    )
    held_out = F.col("review_id").rlike("[05]$")
    part = F.when(F.size("tags") == 0, "untagged").when(held_out, "held_out").otherwise("learned")
    reviews = reviews.withColumn("part", part)
    evidence = (
        reviews.where("part = 'learned'")
        .select("tags", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*[
            (F.sum(F.array_contains("tags", t).cast("int")) / (F.count(F.lit(1)) + DOUBT)).alias(t) for t in TOPIC_TAGS
        ])
    )
    # A review's terms lie in one task, so the shuffle carries one row a review.
    strongest = (
        reviews.where("part != 'learned'")
        .select("review_id", "part", F.explode_outer("terms").alias("term"))
        .join(F.broadcast(evidence), "term", "left")
        .groupBy("review_id", "part")
        .agg(*[F.max(t).alias(t) for t in TOPIC_TAGS])
    )
    chosen = F.array(*[F.when(F.col(t) >= CLEAR, F.lit(t)) for t in sorted(TOPIC_TAGS)])
    return strongest.select("review_id", "part", F.array_compact(chosen).alias("predicted_topics"))
