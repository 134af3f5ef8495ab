"""File readers: text, whole files, delimited records, JSON, CSV, Avro and Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.formats import avro_format


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (LF-terminated, so CR characters stay in the line), with its file."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path")))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its path and whole text."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))


def read_records(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Text cut at a custom delimiter, which is dropped."""
    return spark.read.option("lineSep", sep).text(path)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON lines under a declared schema; junk gives nulls rather than an error."""
    return spark.read.schema(schema).json(path)


def read_csv_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """CSV with a header line, binding the leading ``columns`` by position as strings.

    Further columns are ignored; empty fields read as null.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
            .csv(path))


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """An Avro file or a partitioned Avro tree; the schema comes from the files."""
    return spark.read.format(avro_format(spark)).load(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
