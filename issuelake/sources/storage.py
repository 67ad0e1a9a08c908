"""Parquet storage for the warehouse: day-partitioned snapshots and replaced tables.

Writes go through a staging folder. NOT NULL columns are checked while the rows
are written, days and keys right after, and only then are the files put in
place, so a failed check leaves the published table as it was. Days and tables
that are new are published by moving the staged files, so each row is written
once. Where rows are stored already, Spark overwrites exactly the days being
loaded, and rerunning a day is idempotent. Publishing is not atomic, so one
writer per table is assumed; rerunning after a stop restores a consistent state.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuelake.operators.checks import missing_values, validate

SUCCESS_MARKER = "_SUCCESS"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself, such as a staging folder."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def find_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the folders that match a pattern with wildcards."""
    fs, hpath = _fs_and_path(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(hpath) or [] if s.isDirectory())


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let each task list many folders while a reader is made; by default Spark starts a task per folder."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to a path that does not exist yet."""
    fs, from_path = _fs_and_path(spark, source)
    _, to_path = _fs_and_path(spark, target)
    fs.mkdirs(to_path.getParent())
    if not fs.rename(from_path, to_path):
        raise OSError(f"could not move {source} to {target}")


def day_literal(day: dt.date | str) -> str:
    return str(day)


def read_partitioned(
    spark: SparkSession, root: str, schema: T.StructType, days: Sequence[dt.date | str] | None = None
) -> DataFrame:
    """Read a day-partitioned table; ``days`` prunes partitions before any file is opened."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    part = schema.fields[-1].name
    if days is not None:
        df = df.where(F.col(part).isin(*[F.lit(day_literal(d)).cast("date") for d in days]))
    return df


def read_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read an unpartitioned table; empty when it has never been written."""
    if not path_exists(spark, f"{root}/{SUCCESS_MARKER}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def store_bucketed(df: DataFrame, table: str, folder: str, keys: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Store ``df`` as the catalog table ``table``, in one file per bucket, sorted by ``keys``; return it.

    Tables with equally many buckets over keys of the same types join and
    group by these keys without a shuffle. There are as many buckets as the
    session has shuffle partitions, unless ``buckets`` says otherwise. Each call
    writes a new folder under ``folder`` and then points the table to it, so
    queries that still read the former files can finish.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
    writer.option("path", f"{folder}/{table}-{uuid.uuid4().hex[:12]}").mode("overwrite").saveAsTable(table)
    return spark.table(table)


def rebalanced(df: DataFrame, partition: str) -> DataFrame:
    """Group rows by the output partition before a partitioned write.

    The rebalance hint lets adaptive execution coalesce small days into few
    files and split a large day across many tasks, so each day gets files of
    the advisory size instead of one small file per task and day.
    """
    return df.hint("rebalance", partition)


@dataclass(frozen=True)
class Staged:
    """Rows in a staging folder, with what was counted while they were written."""

    path: str
    rows: DataFrame
    missing: dict[str, int]


class StagedWrite:
    """Rows written to a staging folder, checked, then published.

    Use :meth:`stage` for each table of a load, :meth:`check` on every staged
    table, and the ``publish`` methods only when all checks passed. A staged
    table can be published once, as its files may be moved.
    """

    def __init__(self, spark: SparkSession, staging_root: str):
        self.spark = spark
        self.staging_root = staging_root.rstrip("/")
        self._folders: list[str] = []

    def stage(
        self, df: DataFrame, schema: T.StructType, partition: str | None = None, rebalance: bool = False
    ) -> Staged:
        """Write ``df`` to a new staging folder, counting NULLs in the columns that ``schema`` declares NOT NULL.

        ``rebalance`` groups rows by ``partition`` first; worth its shuffle
        when many days are written at once.
        """
        path = f"{self.staging_root}/{uuid.uuid4().hex}"
        self._folders.append(path)
        if partition and rebalance:
            df = rebalanced(df, partition)
        counted = Observation()
        required = [f.name for f in schema.fields if not f.nullable]
        writer = df.observe(counted, F.count(F.lit(1)).alias("rows"), *missing_values(required)).write
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(path)
        missing = {c: counted.get.get(f"null_{c}") or 0 for c in required}
        return Staged(path, self.spark.read.schema(schema).option("basePath", path).parquet(path), missing)

    def check(
        self,
        staged: Staged,
        table: str,
        key: Sequence[str] = (),
        day_column: str | None = None,
        days: Sequence[dt.date | str] | None = None,
    ) -> None:
        """Raise if required values are missing, days other than ``days`` were written, or ``key`` is not unique.

        Only the key needs to be read again; days are known from the folders.
        """
        written = None
        if day_column is not None and days is not None:
            prefix = f"{day_column}="
            written = [name.removeprefix(prefix) for name in list_subfolders(self.spark, staged.path) if name.startswith(prefix)]
        validate(staged.rows, table, staged.missing, key, written, days)

    def publish_days(self, staged: Staged, root: str, partition: str, days: Sequence[dt.date | str]) -> None:
        """Replace exactly the partitions of ``days`` under ``root`` with the staged rows.

        A day with no staged rows is emptied, so rerunning a day that lost
        all its rows does not leave the old rows behind.
        """
        new = {name for name in list_subfolders(self.spark, staged.path) if name.startswith(f"{partition}=")}
        stored = set(list_subfolders(self.spark, root))
        again = sorted(name.removeprefix(f"{partition}=") for name in new & stored)
        if again:
            (
                staged.rows.where(F.col(partition).isin(*[F.lit(day).cast("date") for day in again]))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(partition)
                .parquet(root)
            )
        for name in sorted(new - stored):
            move_folder(self.spark, f"{staged.path}/{name}", f"{root}/{name}")
        emptied = {f"{partition}={day_literal(day)}" for day in days} & stored - new
        for name in sorted(emptied):
            staged.rows.limit(0).drop(partition).write.mode("overwrite").parquet(f"{root}/{name}")

    def publish_table(self, staged: Staged, root: str) -> None:
        """Replace every row of an unpartitioned table with the staged rows."""
        if path_exists(self.spark, root):
            staged.rows.write.mode("overwrite").parquet(root)
        else:
            move_folder(self.spark, staged.path, root)

    def cleanup(self) -> None:
        """Remove this write's own staging folders."""
        for path in self._folders:
            remove_own_folder(self.spark, path)
        self._folders.clear()
