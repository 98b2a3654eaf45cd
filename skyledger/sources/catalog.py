"""Typed access to the raw sources of one data folder.

``Sources`` hands out lazy DataFrames read with the declared schemas.  The
same object is passed through a whole job, so a table referenced by several
models is one logical scan that Spark can reuse (ReuseExchange) instead of a
fresh read per reference.
"""

from __future__ import annotations

import hashlib
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.export import read_csv_export
from skyledger.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source's stored columns or types differ from its declared schema."""


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def feed_path(source_dir: str, name: str) -> str:
    """Pattern of a source's table, a file or a folder of part files, and of ``<name>-<part>.parquet`` files that arrive later."""
    return f"{source_dir.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"


def read_declared(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet source with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)


def read_csv_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a header CSV feed of source ``name`` with its declared schema.

    Malformed rows fail the read (FAILFAST) instead of turning into NULLs;
    quoted fields may span lines and quotes are escaped by doubling.  A quoted
    empty field is an empty text, an unquoted one is NULL.
    """
    return read_csv_export(spark, path, SOURCE_SCHEMAS[name])


class SourceFile(NamedTuple):
    """A file behind a source, as it was when it was listed."""

    source: str
    path: str
    length: int
    modified: str


def source_files(spark: SparkSession, source_dir: str) -> list[SourceFile]:
    """The files behind all sources, in the order of their paths; their content is not read."""
    names = "|".join(SOURCE_SCHEMAS)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [feed_path(source_dir, name) for name in SOURCE_SCHEMAS]
    )
    source = F.regexp_extract("path", rf"/({names})(-[^/]*)?\.parquet(/.*)?$", 1)
    return sorted(SourceFile(*r) for r in files.select(source, "path", "length", F.col("modificationTime").cast("string")).collect())


def version_of(files: list[SourceFile]) -> str:
    """Digest that changes when a file is added, removed or written anew."""
    return hashlib.sha256(repr(sorted(map(tuple, files))).encode()).hexdigest()


def source_version(spark: SparkSession, source_dir: str) -> str:
    return version_of(source_files(spark, source_dir))


def check_schemas(spark: SparkSession, files: list[SourceFile], at_once: int = 32) -> None:
    """Raise ``SchemaMismatch`` for the first file whose own columns or types differ from the declared ones.

    Every file's footer is read, each by a small task and many at a time, so one
    differing file among thousands is found and named; nothing is coerced.
    """

    def differing(file: SourceFile) -> str | None:
        stored = [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(file.path).schema.fields]
        declared = [(f.name, f.dataType.simpleString()) for f in SOURCE_SCHEMAS[file.source].fields]
        return None if stored == declared else f"{file.path}: stored {stored} differs from declared {declared}"

    with ThreadPool(at_once) as pool:
        for problem in pool.imap(differing, files):
            if problem:
                raise SchemaMismatch(problem)


class Sources:
    """The twelve raw sources of one folder, plus a per-job model cache.

    ``memo`` keeps built models (a DataFrame per name) for the lifetime of the
    object so that one job that needs, say, ``fct_flights`` in three places
    plans it once.
    """

    def __init__(self, spark: SparkSession, source_dir: str, overrides: dict | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._tables: dict[str, DataFrame] = dict(overrides or {})
        self.memo: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_declared(
                self.spark, source_path(self.source_dir, name), name
            )
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def model(self, name: str, build) -> DataFrame:
        """Return the cached model ``name``, building it with ``build(self)`` once."""
        if name not in self.memo:
            self.memo[name] = build(self)
        return self.memo[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Sources":
        """Sources backed by given DataFrames (tests, streaming batches, refreshes)."""
        return cls(spark, "", overrides=frames)

    @classmethod
    def from_files(cls, spark: SparkSession, files: list[SourceFile]) -> "Sources":
        """Sources read from listed files alone; those without a file are empty."""
        paths = {name: [f.path for f in files if f.source == name] for name in SOURCE_SCHEMAS}
        return cls.from_frames(spark, {
            name: spark.read.schema(schema).parquet(*paths[name]) if paths[name] else spark.createDataFrame([], schema)
            for name, schema in SOURCE_SCHEMAS.items()
        })

    @classmethod
    def from_csv_dir(cls, spark: SparkSession, csv_dir: str) -> "Sources":
        """Sources read from header CSV files or folders ``<csv_dir>/<name>.csv``."""
        frames = {
            name: read_csv_source(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name) for name in SOURCE_SCHEMAS
        }
        return cls.from_frames(spark, frames)
