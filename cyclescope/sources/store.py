"""Writing keyed Parquet tables: full refresh, create-if-absent, append and upsert.

Tables are Parquet folders addressed by path, so they live on whatever shared
file system the cluster uses. Plain Parquet has no primary key, no UPDATE and
no MERGE, so the key rule is a check that runs on the new files before they take
the table's place, and upserts rewrite the partitions that a batch touches.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cyclescope.operators.quality import key_violations
from cyclescope.sources.tables import checkpoint_dir, warehouse_dir


# Version of the stored table layout; bumped when a job's stored columns or
# partitioning change, so default folders never mix layouts.
STORE_LAYOUT = "v2"


class KeyViolationError(ValueError):
    """Raised when rows about to be written break the table's primary key."""


def default_target(spark: SparkSession, name: str, source: str) -> str:
    """Where a job writes table ``name`` built from input folder ``source`` when the
    caller names no folder. Each input folder gets its own tables, so stateful
    jobs (upserts, incremental appends) never mix rows of different inputs."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_dir(spark)}/cyclescope/{STORE_LAYOUT}/{tag}/{name}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local, HDFS, object store), and the path."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def input_fingerprint(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> tuple:
    """Paths, sizes and modification times of the files of some input tables."""
    out = []
    for name in tables:
        fs, hpath = _file_system(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            out.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
    return tuple(sorted(out))


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder, cutting its lineage.

    Later actions (key check, write, read-back count) reuse the staged files
    instead of recomputing the plan, and survive the loss of any executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def assert_key(df: DataFrame, key: Sequence[str], table: str = "table") -> None:
    """Fail when any key is null or repeated."""
    bad = key_violations(df, key).limit(5).collect()
    if bad:
        raise KeyViolationError(f"{table}: key {list(key)} violated, e.g. {bad}")


def _take_place(spark: SparkSession, new: str, path: str) -> None:
    """Put the folder ``new`` where the table ``path`` is. The table that was there stays
    beside it, under its name and ``_before_`` with a token, until someone clears it."""
    fs, target = _file_system(spark, path)
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if fs.exists(target) and not fs.rename(target, file(f"{path}_before_{uuid.uuid4().hex[:12]}")):
        raise OSError(f"{path} can't be set aside; the new rows are in {new}")
    if not fs.rename(file(new), target):
        raise OSError(f"{new} can't take the place of {path}")


def replace_table(
    df: DataFrame,
    path: str,
    key: Sequence[str] | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Full refresh: write the rows once, check their key, then let them take the table's place.

    The table stays as it was until its successor is complete and its key is
    right, so a job that stops midway loses nothing. ``df`` may read the table itself.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    new = f"{path}_new_{uuid.uuid4().hex[:12]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(new)
    if key:
        # Only the key columns are read back.
        assert_key(spark.read.schema(df.schema).parquet(new).select(*key), key, path)
    _take_place(spark, new, path)
    return spark.read.schema(df.schema).parquet(path)


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Replace the quarantine table of a job with this run's rejected rows."""
    rejects.write.mode("overwrite").parquet(path)


def write_quarantine_parts(rejects: DataFrame, path: str, part: str) -> None:
    """Replace the quarantine of the parts (files, days) that ``rejects`` holds, and keep all others."""
    rejects.write.mode("overwrite").partitionBy(part).option("partitionOverwriteMode", "dynamic").parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create an empty typed table only if absent; existing rows are kept."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a table whose columns have the same names and types, in any order.

    For keyed tables, or rows that must appear with others, see ``versions.TableSet``.
    """
    columns = lambda schema: {f.name: f.dataType.simpleString() for f in schema.fields}
    stored = df.sparkSession.read.parquet(path).schema
    if columns(df.schema) != columns(stored):
        raise ValueError(f"{path}: {columns(df.schema)} can't be added to {columns(stored)}")
    df.select(*stored.names).write.mode("append").parquet(path)


PARTITION = "part_year"


def touched(rows: DataFrame, partition: str) -> list:
    # The distinct partition values of one batch: a handful of years, never rows.
    return [r[0] for r in rows.select(partition).distinct().collect()]


def write_partitions(rows: DataFrame, path: str, partition: str | None) -> None:
    """Replace the partitions that ``rows`` has, or without ``partition`` the whole table.

    ``rows`` may read the table: Spark puts new files beside the old ones and
    exchanges them when all are written.
    """
    if partition:
        rows.write.mode("overwrite").partitionBy(partition).option(
            "partitionOverwriteMode", "dynamic").parquet(path)
    else:
        replace_table(rows, path)


def _stored(spark: SparkSession, path: str, rows: DataFrame, partition: str | None) -> DataFrame:
    stored = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    if partition:
        stored = stored.where(F.col(partition).isin(touched(rows, partition)))
    return stored


def upsert_latest(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    partition: str | None = None,
) -> DataFrame:
    """Merge ``incoming`` into the table at ``path``: per key the row with the greatest
    ``order`` tuple wins, whether stored or incoming.

    Rerunning with the same rows changes nothing. With ``partition`` (a column
    derived from the key, such as the year of a date) only the partitions the
    batch touches are read and rewritten, so a batch costs its own size rather
    than the table's.
    """
    columns = incoming.columns
    both = (
        _stored(spark, path, incoming, partition).unionByName(incoming)
        if path_exists(spark, path) else incoming
    )
    value_cols = [c for c in columns if c not in key]
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in value_cols])
    merged = both.groupBy(*key).agg(F.max(packed).alias("_w")).select(
        *key, *[F.col(f"_w.{c}").alias(c) for c in value_cols]
    ).select(*columns)
    write_partitions(merged, path, partition)
    return spark.read.schema(merged.schema).parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def replace_keys(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    key: Sequence[str],
    partition: str | None = None,
) -> DataFrame:
    """Upsert where incoming rows simply replace stored rows of the same key.

    ``partition`` limits the rewrite to the partitions the rows touch, as in
    ``upsert_latest``; the key must determine the partition value.
    """
    if path_exists(spark, path):
        kept = _stored(spark, path, rows, partition).join(
            rows.select(*key).distinct(), list(key), "left_anti")
        merged = kept.unionByName(rows)
    else:
        merged = rows
    write_partitions(merged, path, partition)
    return spark.read.schema(rows.schema).parquet(path)


def insert_new_keys(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    key: Sequence[str],
    schema: StructType,
    partition: str | None = None,
) -> None:
    """Append rows whose key is not stored yet; stored rows are never replaced.

    Rerunning with the same rows adds nothing, so a retried batch is harmless.
    With ``partition`` only the touched partitions' keys are read for the check.
    """
    names = [f.name for f in schema.fields]
    if not path_exists(spark, path):
        empty = spark.createDataFrame([], schema)
        writer = empty.write.mode("errorifexists")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    if partition:
        stored = stored.where(F.col(partition).isin(touched(rows, partition)))
    fresh = rows.join(stored.select(*key), list(key), "left_anti")
    writer = fresh.select(*names).write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def table_materialize(df: DataFrame, path: str, schema: StructType,
                      key: Sequence[str] | None = None) -> DataFrame:
    """Create a typed table and fill it by position from a query's columns.

    Column i of ``df`` goes to field i of ``schema`` (names may differ), cast to
    the declared type; the key is checked before the table is written.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns for {len(schema.fields)} fields")
    typed = df.select(*[F.col(c).cast(f.dataType).alias(f.name)
                        for c, f in zip(df.columns, schema.fields)])
    return replace_table(typed, path, key)


def table_drop_columns(spark: SparkSession, path: str, cols: Sequence[str], target: str) -> DataFrame:
    """Rewrite a stored table without some columns, into ``target``."""
    return replace_table(spark.read.parquet(path).drop(*cols), target)


def table_delete_where(spark: SparkSession, path: str, cond, target: str) -> DataFrame:
    """Rewrite a stored table without the rows where ``cond`` is true; null keeps a row."""
    return replace_table(spark.read.parquet(path).where(~F.coalesce(cond, F.lit(False))), target)


def table_update(spark: SparkSession, path: str, assignments: dict, target: str) -> DataFrame:
    """Rewrite a stored table with columns reassigned, each from its own old value."""
    return replace_table(spark.read.parquet(path).withColumns(assignments), target)
