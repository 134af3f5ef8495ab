"""Parquet tables stored one per file or folder under a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The tables the jobs read, each stored as ``<root>/<name>.parquet``.
TABLES = (
    "drive_days", "topic_log", "group_offsets", "book_lines", "lexicon", "experiments",
    "results", "kv_changes", "enrolments", "group_forms", "account_files", "assets",
)

#: Further tables, which the catalog reports leave out.
OTHER_TABLES = ("offset_commits", "measurements", "sentence_messages", "dataset_schemas")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def table_glob(root: str, pattern: str) -> str:
    """A path pattern matching table files or folders named by ``pattern`` under ``root``.

    Used by stream readers: the braces make it a glob, so a table stored as one
    file and a table stored as a folder of part files are both listed, and
    files that appear later are picked up as new input.
    """
    return f"{root.rstrip('/')}/{{{pattern}}}"
