"""Topic log bookkeeping: partition sizes, end offsets and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.ordering import running_before


def log_end_offsets(log: DataFrame) -> DataFrame:
    """Rows, first offset, end offset (last + 1) and time range of every topic partition."""
    return (log.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("first_offset"),
                 (F.max("offset") + 1).alias("end_offset"),
                 F.min("timestamp").alias("first_time"),
                 F.max("timestamp").alias("last_time")))


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Records each consumer group still has to read, per topic.

    Per partition of the topic: end offset minus the group's next offset, at
    least 0; a partition the group never committed counts in full. The log
    is reduced to one row per partition first, so the joins are tiny.
    """
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    groups = commits.select("consumer_group", "topic").distinct()
    per_partition = (groups.join(ends, "topic", "left")
                     .join(commits, ["consumer_group", "topic", "partition"], "left"))
    behind = F.greatest(F.col("end_offset") - F.coalesce(F.col("next_offset"), F.lit(0)), F.lit(0))
    return (per_partition.groupBy("consumer_group", "topic")
            .agg(F.coalesce(F.sum(behind), F.lit(0)).cast("long").alias("lag")))


def lag_history(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Consumer lag per group and topic at each time the group commits.

    At each commit, every partition of the topic adds its end offset at that
    time minus the group's latest committed position, at least 0. Both are
    looked up by minute, so a busy partition is spread over many tasks.
    """
    moments = commits.select("consumer_group", "topic", F.col("committed_at").alias("time")).distinct()
    partitions = log.select("topic", "partition").distinct()
    asked = moments.join(partitions, "topic", "left").withColumn("asks", F.lit(True))
    minute, order = F.floor(F.unix_seconds("time") / 60), ["time", "asks"]

    offsets = log.select("topic", "partition", F.col("timestamp").alias("time"), (F.col("offset") + 1).alias("end"), F.lit(False).alias("asks"))
    times = asked.where("partition IS NOT NULL").select("topic", "partition", "time", F.lit(None).cast("long").alias("end"), "asks").distinct()
    ends = (running_before(offsets.union(times), ["topic", "partition"], minute, order, F.col("end"), "max", "end_offset")
            .where("asks").select("topic", "partition", "time", "end_offset"))

    keys = ["consumer_group", "topic", "partition"]
    known = commits.select(*keys, F.col("committed_at").alias("time"), F.struct("committed_at", "next_offset").alias("commit"), F.lit(False).alias("asks"))
    questions = asked.select(*keys, "time", F.lit(None).cast(known.schema["commit"].dataType).alias("commit"), "asks")
    positions = running_before(known.union(questions), keys, minute, order, F.col("commit"), "max", "latest").where("asks")

    behind = F.greatest(F.coalesce("end_offset", F.lit(0)) - F.coalesce("latest.next_offset", F.lit(0)), F.lit(0))
    return (positions.join(ends, ["topic", "partition", "time"], "left")
            .groupBy("consumer_group", "topic", F.col("time").alias("committed_at"))
            .agg(F.sum(F.when(F.col("partition").isNotNull(), behind).otherwise(0)).cast("long").alias("lag")))


def redelivery_report(log: DataFrame) -> DataFrame:
    """Per topic partition: messages with a value, distinct (key, value) messages, and
    redeliveries -- copies of an earlier message at a later offset.

    Grouping on key and value spreads a hot key over its many distinct values,
    and a map-side partial count keeps copies from being shuffled one by one.
    Only a digest of each value is shuffled.
    """
    copies = (log.where(F.col("value").isNotNull())
              .groupBy("topic", "partition", "key", F.sha2("value", 256).alias("_value"))
              .agg(F.count(F.lit(1)).alias("_copies")))
    return (copies.groupBy("topic", "partition")
            .agg(F.sum("_copies").alias("records"),
                 F.count(F.lit(1)).alias("distinct_messages"),
                 F.sum(F.col("_copies") - 1).alias("redelivered")))
