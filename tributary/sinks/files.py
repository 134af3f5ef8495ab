"""Batch file writers. Every writer replaces earlier output at its path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tributary.sources.formats import avro_format


def write_text(df: DataFrame, path: str, line: Column | str = "value") -> None:
    """One line per row from a single string column."""
    df.select(line).write.mode("overwrite").option("lineSep", "\n").text(path)


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines."""
    df.write.mode("overwrite").json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-separated values without a header; fields are quoted where needed."""
    df.write.mode("overwrite").option("header", False).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_avro(df: DataFrame, path: str, schema: str | None = None) -> None:
    """Avro with the schema Spark derives, or an explicit Avro schema (JSON text)."""
    writer = df.write.mode("overwrite").format(avro_format(df.sparkSession))
    if schema is not None:
        writer = writer.option("avroSchema", schema)
    writer.save(path)


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str], fmt: str = "parquet",
                      max_records_per_file: int | None = None) -> None:
    """Lay rows out in ``key=value`` folders.

    Rows are first rebalanced on the keys, so each folder gets few large files
    rather than one file from every task; adaptive execution splits a folder
    that holds a hot key over several tasks and merges small ones.
    """
    writer = df.hint("rebalance", *keys).write.mode("overwrite").partitionBy(*keys).format(fmt)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.save(path)
