"""Message logs in the usual topic layout, read as a batch or as a stream.

A topic row has ``key`` and ``value`` bytes plus ``topic``, ``partition``,
``offset`` and broker ``timestamp`` -- the columns Spark's Kafka source
produces. The transforms only need those columns, so the same code runs on a
live Kafka subscription (:func:`kafka_stream`) or on a landed copy of the log
read from files (:func:`topic_stream`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from tributary.sources.tables import table_glob

TOPIC_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])


#: Offsets of a topic partition that file sinks write together.
OFFSETS_PER_FILE = 1_000_000


def grouped_for_files(rows: DataFrame, *folders: str) -> DataFrame:
    """Topic rows put together by their folder and run of offsets, as a file sink needs them.

    They make files by the amount of data, not by the number of tasks. Where
    many or large runs meet in one task, Spark deals their rows out to more
    tasks, so what a task reads and sorts does not grow with the topic.
    """
    block = F.floor(F.col("offset") / F.lit(OFFSETS_PER_FILE))
    return rows.withColumn("_block", block).hint("rebalance", *folders, "_block").drop("_block")


def topic_batch(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """The landed log as a batch DataFrame, optionally one topic only."""
    df = spark.read.parquet(path)
    return df if topic is None else df.where(F.col("topic") == topic)


def topic_stream(spark: SparkSession, folder: str, file_name: str = "topic_log.parquet",
                 topic: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed log as a stream: each new Parquet file matching ``file_name`` in ``folder``
    (a file, or a folder of part files) is new input."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(table_glob(folder, file_name))
    return df if topic is None else df.where(F.col("topic") == topic)


def kafka_stream(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic; each consumer group is one checkpoint folder."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def kafka_batch(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Read a Kafka topic once, from the earliest to the latest offset."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load())
