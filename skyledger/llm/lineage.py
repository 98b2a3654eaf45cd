"""Results that jobs read more than once, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.session import checkpoint_dir


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and return it without its history.

    A lost executor costs only a new read; Spark removes the files once
    nothing refers to them, if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is on.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
