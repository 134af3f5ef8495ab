"""External tables in the session catalog: schema on read over a folder of files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _options(options: Mapping[str, str]) -> str:
    if not options:
        return ""
    body = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
    return f"OPTIONS ({body})"


def register_table(spark: SparkSession, database: str, name: str, fmt: str, location: str,
                   schema: str | None = None, options: Mapping[str, str] | None = None) -> DataFrame:
    """Create the database and an external table over ``location`` when absent.

    Returns the database's table list. Dropping such a table later leaves its
    files in place.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    columns = f"({schema})" if schema else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} {columns} USING {fmt} "
              f"{_options(dict(options or {}))} LOCATION '{location}'")
    return spark.sql(f"SHOW TABLES IN {database}")


def drive_csv_table(spark: SparkSession, location: str, database: str = "drive_stats",
                    name: str = "daily") -> DataFrame:
    """Daily drive CSV files with a header, first four columns bound by position as text.

    A quoted field may hold line ends, so each file is read by one task.
    """
    register_table(spark, database, name, "csv", location,
                   "date STRING, serial_number STRING, model STRING, capacity_bytes STRING",
                   {"header": "true", "recursiveFileLookup": "true", "multiLine": "true"})
    return spark.table(f"{database}.{name}")


def text_table(spark: SparkSession, location: str, database: str = "corpus",
               name: str = "lines", partition: str = "file") -> DataFrame:
    """A folder of text files laid out as ``<partition>=<value>/`` subfolders, as a table of
    LF-terminated lines with their file path and folder value.

    The folder value is a partition column, so a filter on it lists and reads
    only the matching folder.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} (value STRING, {partition} STRING) "
              f"USING text OPTIONS ('lineSep' '\\n') PARTITIONED BY ({partition}) "
              f"LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {database}.{name} RECOVER PARTITIONS")
    return spark.table(f"{database}.{name}").selectExpr(
        "value AS line", "_metadata.file_path AS path", partition)
