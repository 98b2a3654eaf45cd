"""Keyed "latest version wins" upsert into a partitioned Parquet table.

The stored table is partitioned by a hash bucket of the key, so a batch
rewrites only the buckets it touches and a key never moves.  One merge:

1. find the buckets of the batch's keys;
2. take the stored rows of those buckets plus the batch and keep, per key,
   the row with the greatest version;
3. write that result to a staging folder named after the batch;
4. replace exactly those partitions of the table from the staged copy
   (dynamic partition overwrite).

Latest-wins is idempotent and order-free, so merging batches in any
grouping or order, or re-merging a batch, gives the same table.  A merge
interrupted during step 4 is redone from the staged copy of step 3 (step 3
is skipped when that copy is complete, which a marker written after it records), so no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from skyledger.operators.latest import latest_per_key

DEFAULT_BUCKETS = 64


def hash_bucket(key: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``; any other trouble with reading it is raised."""
    try:
        spark.read.schema("x int").parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table with ``schema`` (empty when nothing was merged yet)."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def upsert_latest(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    staging: str,
    batch_id: str,
    key: str,
    version: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge ``batch`` into ``table``, which holds its columns and ``bucket``.

    ``batch_id`` names the batch within ``staging``: merging again under the same
    name finishes the earlier merge.  Every merge into a table needs the same
    number of ``buckets``; choose it so that one bucket suits one task.  Returns
    the new content of the touched buckets.
    """
    batch = batch.withColumn("bucket", hash_bucket(F.col(key), buckets))
    schema = batch.schema
    staged_path = f"{staging}/{batch_id}"
    done_marker = f"{staged_path}.done"
    if not table_exists(spark, done_marker):
        stored = read_table(spark, table, schema)
        touched = batch.select("bucket").distinct()
        current = stored.join(F.broadcast(touched), "bucket", "left_semi")
        merged = latest_per_key(current.unionByName(batch), key, version)
        merged.write.mode("overwrite").parquet(staged_path)
        spark.range(1).write.mode("overwrite").parquet(done_marker)
    staged = spark.read.schema(schema).parquet(staged_path)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table)
    )
    return staged

