"""Staging: typed copies of the raw sources, exact repeats removed.

Each source is read with its declared schema (a file with other columns or
types fails the job), exact repeated rows are dropped (NULLs compare equal), and
the result becomes the current version of the staged table.  Values are kept as delivered:
no trimming, case folding, key deduplication or enum repair.  The staged
customers table leaves the personal columns out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.catalog import Sources, check_schemas, source_files
from skyledger.sources.schemas import CUSTOMER_PERSONAL_COLUMNS, SOURCE_SCHEMAS
from skyledger.warehouse import commit_build, new_build_id, publish_names, warehouse_root, write_parts


def staged(df: DataFrame, name: str) -> DataFrame:
    """Exact repeats removed; personal columns dropped for customers."""
    out = df.distinct()
    if name == "customers":
        out = out.drop(*CUSTOMER_PERSONAL_COLUMNS)
    return out


def staging_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stage all twelve sources as tables stg_<source>; one row per source with rows read and rows written."""
    files = source_files(spark, source_dir)
    check_schemas(spark, files)
    src, root, build_id = Sources.from_files(spark, files), warehouse_root(spark, root), new_build_id()
    parts = {name: write_parts(staged(src.table(name), name), root, build_id, f"stg_{name}") for name in SOURCE_SCHEMAS}
    commit_build(spark, root, build_id, [p for written in parts.values() for p in written])
    publish_names(spark, root, [f"stg_{name}" for name in SOURCE_SCHEMAS])
    stats = [(name, src.table(name).count(), sum(p.row_count for p in written)) for name, written in parts.items()]
    return spark.createDataFrame(stats, "source_table string, rows_read bigint, rows_written bigint")


def normalize_dates(df: DataFrame) -> DataFrame:
    """Rewrite every column whose name contains 'date' (any case) as ISO yyyy-MM-dd text.

    Date values are formatted.  Text is trimmed and read as yyyy-MM-dd,
    dd/MM/yyyy or yyyy-MM-dd HH:mm:ss (time dropped); NULL, empty or
    unreadable text gives NULL.  Other columns and the column order are kept.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if "date" not in field.name.lower():
            out.append(c)
            continue
        if field.dataType.simpleString() in ("date", "timestamp", "timestamp_ntz"):
            out.append(F.date_format(c, "yyyy-MM-dd").alias(field.name))
            continue
        t = F.trim(c.cast("string"), F.lit(" \t\n\r\x0b\x0c"))
        parsed = F.coalesce(
            F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd")),
            F.when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(t, "dd/MM/yyyy")),
            F.when(
                t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))),
            ),
        )
        out.append(F.date_format(parsed, "yyyy-MM-dd").alias(field.name))
    return df.select(*out)
