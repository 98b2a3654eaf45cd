"""The one warehouse that jobs build, refresh and read.

Tables live under a warehouse root: the ``root`` argument, else the
session's ``spark.skyledger.warehouse.dir``, else ``<spark.sql.warehouse.dir>/skyledger``.

* ``tables/<name>/build=<id>/part=<label>``: the rows that one build wrote.  Files are
  only ever added, so readers of an earlier version are never disturbed.
* ``commits/<id>``: a small table, written last, that lists the parts which make up each
  table of that commit.  A commit may take over parts of earlier builds.  A table's
  current version is the newest commit that names it.
* In the catalog every table is a view of the same name, and one function tells all views
  which parts are current.  Replacing it is one step,
  so all names switch together; queries planned before go on reading what they began with.

Nothing here deletes: ``superseded_parts`` lists what a storage rule may remove once no reader
needs it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.merge import table_exists

WHOLE = "all"
#: Counts that builds keep for their own use; readers are not shown them.
KEPT_COUNTS = {"missing_keys", "check_failures", "cohort_values", "cohort_bands"}
COMMIT_COLUMNS = (
    "table_name string, build string, part string, row_count bigint, commit_id string, sources string, folder string"
)


class Part(NamedTuple):
    """A piece of a table: the build that wrote it, its label within that build and its number of rows."""

    table_name: str
    build: str
    part: str
    row_count: int


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    if root:
        return root.rstrip("/")
    own = spark.conf.get("spark.skyledger.warehouse.dir", None)
    if own:
        return own.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return f"{base.rstrip('/')}/skyledger"


def new_build_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_parts(
    df: DataFrame, root: str, build_id: str, name: str, part: Column | None = None, gather: bool = True
) -> list[Part]:
    """Store ``df`` as parts of table ``name``: one, or one for each label that ``part`` gives its rows.

    Labels spread over as many files as their rows need; a table without rows is one empty part.
    Without ``gather`` each task writes the rows that it has, which saves a shuffle of the whole
    table and leaves a file for each task and label.
    """
    spark, folder = df.sparkSession, f"{root}/tables/{name}/build={build_id}"
    if part is not None:
        rows = df.withColumn("part", part)
        (rows.hint("rebalance", "part") if gather else rows).write.partitionBy("part").parquet(folder)
        if table_exists(spark, f"{folder}/part=*"):
            stored = spark.read.parquet(folder).groupBy("part").count().collect()
            return [Part(name, build_id, r["part"], r["count"]) for r in sorted(stored)]
        df = df.limit(0)
    df.write.parquet(f"{folder}/part={WHOLE}")
    return [Part(name, build_id, WHOLE, spark.read.parquet(f"{folder}/part={WHOLE}").count())]


def read_parts(spark: SparkSession, root: str, parts: Iterable[Part]) -> DataFrame:
    """The rows of some parts of one table."""
    return spark.read.parquet(*(f"{root}/tables/{p.table_name}/build={p.build}/part={p.part}" for p in parts))


def commit_build(
    spark: SparkSession, root: str, build_id: str, parts: list[Part], sources: str = "", folder: str = ""
) -> None:
    """Show tables made of ``parts`` to readers, all at once, with the version and folder of the sources behind them."""
    rows = [(*p, build_id, sources, folder) for p in parts]
    spark.createDataFrame(rows, COMMIT_COLUMNS).coalesce(1).write.parquet(f"{root}/commits/{build_id}")


def commits(spark: SparkSession, root: str) -> DataFrame:
    """All parts of all commits."""
    path = f"{root}/commits/*"
    return spark.read.schema(COMMIT_COLUMNS).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], COMMIT_COLUMNS)


def latest_build(
    spark: SparkSession, root: str, sources: str | None = None, folder: str | None = None, name: str | None = None
) -> str | None:
    """Id of the newest commit, of all or of one version or folder of sources or with one table; None without one."""
    rows = commits(spark, root)
    for column, value in {"sources": sources, "folder": folder, "table_name": name}.items():
        if value is not None:
            rows = rows.where(F.col(column) == value)
    return rows.agg(F.max("commit_id")).first()[0]


def build_parts(spark: SparkSession, root: str, build_id: str | None) -> dict[str, list[Part]]:
    """Tables of a commit with their parts, in the order of names and labels."""
    if build_id is None:
        raise FileNotFoundError(f"no such table or build is committed under {root}")
    tables: dict[str, list[Part]] = {}
    listed = spark.read.schema(COMMIT_COLUMNS).parquet(f"{root}/commits/{build_id}")
    for r in sorted(listed.select(*Part._fields).collect()):
        tables.setdefault(r["table_name"], []).append(Part(*r))
    return tables


def read_built(spark: SparkSession, root: str, name: str, build_id: str | None = None) -> DataFrame:
    """Table ``name`` of a commit (default: its current version)."""
    build_id = build_id or latest_build(spark, root, name=name)
    return read_parts(spark, root, build_parts(spark, root, build_id)[name])


def list_tables(spark: SparkSession, root: str, build_id: str | None = None) -> DataFrame:
    """Tables of a commit (default: the newest) with their columns and types, in table and column order; no kept counts."""
    tables = build_parts(spark, root, build_id or latest_build(spark, root))
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString())
        for name, parts in tables.items() if name not in KEPT_COUNTS
        for i, f in enumerate(read_parts(spark, root, parts[:1]).schema.fields)
    ]
    out = spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")
    return out.orderBy("table_name", "ordinal")


def write_table(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Store ``df`` as the new version of table ``name``, readable by that name, and return it.

    Reading the written files back also cuts the lineage: later steps start
    from the table, not from a recomputation of its plan.
    """
    root, build_id = warehouse_root(spark, root), new_build_id()
    parts = write_parts(df, root, build_id, name)
    commit_build(spark, root, build_id, parts)
    publish_names(spark, root, [name])
    return read_parts(spark, root, parts)


def current_parts(spark: SparkSession, root: str) -> dict[str, list[Part]]:
    """Every table's current version."""
    newest = F.max("commit_id").over(Window.partitionBy("table_name"))
    now = commits(spark, root).withColumn("newest", newest).where("commit_id = newest")
    tables: dict[str, list[Part]] = {}
    for r in sorted(now.select(*Part._fields).collect()):
        tables.setdefault(r["table_name"], []).append(Part(*r))
    return tables


def publish_names(spark: SparkSession, root: str | None = None, names: Iterable[str] | None = None) -> None:
    """Make every table's current version readable by its bare name in the session's database.

    Views of new names are made first (of ``names``, by default all); then all names switch in one
    step.  A catalog kept by a metastore remembers them; another one needs this call once in each
    application.
    """
    root = warehouse_root(spark, root)
    tables = current_parts(spark, root)
    arms = " ".join(
        f"when '{name}' then array({', '.join(repr(f'{p.build}/{p.part}') for p in parts)})" for name, parts in tables.items()
    )
    # Each warehouse has its own function, so that views of another one stay as they are.
    current = f"warehouse_parts_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    switch = f"create or replace function {current}(name string) returns array<string> return case name {arms} end"
    if not spark.catalog.functionExists(current):
        spark.sql(switch)
    for name in tables if names is None else names:
        columns = ", ".join(f"`{c}`" for c in read_parts(spark, root, tables[name][:1]).columns)
        text = (
            f"select {columns} from parquet.`{root}/tables/{name}` "
            f"where array_contains({current}('{name}'), concat(build, '/', part))"
        )
        if not spark.catalog.tableExists(name) or _view_text(spark, name) != text:
            spark.sql(f"create or replace view `{name}` as {text}")
    spark.sql(switch)


def _view_text(spark: SparkSession, name: str) -> str | None:
    described = spark.sql(f"describe extended `{name}`").where("col_name = 'View Text'").first()
    return described["data_type"] if described else None


def superseded_parts(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """Folders of parts that none of the newest ``keep`` versions of their table holds.

    Readers may still be at work on them; remove them by a storage rule with a
    delay longer than any query.
    """
    version = F.dense_rank().over(Window.partitionBy("table_name").orderBy(F.desc("commit_id")))
    last = commits(spark, root).withColumn("version", version).groupBy("table_name", "build", "part").agg(F.min("version").alias("version"))
    return last.where(F.col("version") > keep).select(
        "table_name", F.format_string(f"{root}/tables/%s/build=%s/part=%s", "table_name", "build", "part").alias("path")
    )
