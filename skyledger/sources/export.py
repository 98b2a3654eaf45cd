"""Header CSV export that reads back to exactly the same rows.

Quotes are doubled (RFC 4180) rather than backslash-escaped, values are
quoted where they hold a delimiter, quote or line break, NULL is written as
an unquoted empty field and the empty string as "" so the two stay distinct, and the reader accepts line breaks inside
quoted values.  Dates are written as yyyy-MM-dd and timestamps keep their
microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On read, a quoted empty field becomes this marker (an unquoted empty field is NULL)
# and is turned back into the empty string.
EMPTY_MARKER = "\u0000<empty>\u0000"
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": EMPTY_MARKER}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of header CSV files (replacing an earlier export)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back with the source's schema."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    cols = [
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)
