"""Publishing rows as topic messages through Spark's Kafka sink."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def as_messages(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """``key`` and ``value`` columns as UTF-8 text, the shape the Kafka sink expects."""
    cols = [value.cast("string").alias("value")]
    if key is not None:
        cols.insert(0, key.cast("string").alias("key"))
    return df.select(*cols)


def publish(df: DataFrame, servers: str, topic: str, value: Column,
            key: Column | None = None) -> None:
    """Write a batch DataFrame to a topic (at-least-once, like any Kafka producer)."""
    (as_messages(df, value, key).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_stream(df: DataFrame, servers: str, topic: str, value: Column, checkpoint: str,
                   key: Column | None = None) -> DataStreamWriter:
    """Append each micro-batch of a stream to a topic."""
    return (as_messages(df, value, key).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).outputMode("append"))
