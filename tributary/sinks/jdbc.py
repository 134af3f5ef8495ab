"""Appending to relational database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000) -> None:
    """Insert the rows, creating the table from the DataFrame schema when it is absent."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties or {})))


def append_new_keys(df: DataFrame, url: str, table: str, key: str,
                    properties: dict[str, str] | None = None) -> None:
    """Re-runnable load: insert only rows whose ``key`` the table does not hold yet."""
    spark = df.sparkSession
    props = dict(properties or {})
    try:
        existing = spark.read.jdbc(url, f"(SELECT {key} FROM {table}) k", properties=props)
        df = df.join(existing, key, "left_anti")
    except Exception as err:  # the table does not exist yet
        if "exist" not in str(err).lower() and "not found" not in str(err).lower():
            raise
    append_table(df, url, table, props)
