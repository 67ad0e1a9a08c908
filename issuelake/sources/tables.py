"""Reading the bronze export tables.

Each table is Parquet; selecting columns downstream prunes the scan, nested
fields included, and filters on ``export_day`` are pushed into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PR_EXPORTS = "pr_exports"
ISSUE_EXPORTS = "issue_exports"
EXPORT_FILES = "export_files"
EXPORT_ARCHIVES = "export_archives"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one export table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pr_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pull-request records, one row per record in a day's export."""
    return read_table(spark, tables_dir, PR_EXPORTS)


def issue_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw issue records, one row per record in a day's export."""
    return read_table(spark, tables_dir, ISSUE_EXPORTS)


def export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed JSON export files: path, entity, export_day, content."""
    return read_table(spark, tables_dir, EXPORT_FILES)


def export_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zipped exports: archive_name, entity, export_day, content (bytes)."""
    return read_table(spark, tables_dir, EXPORT_ARCHIVES)
