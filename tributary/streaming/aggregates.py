"""Running aggregates over streams: windowed means, all-time means, latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tributary.operators import keyvalue, telemetry


def windowed_means(decoded: DataFrame, size: str = "10 seconds",
                   watermark: str | None = None) -> DataFrame:
    """Mean reading per sensor in tumbling event-time windows ``[start, start + size)``.

    Without a watermark a late record still updates its window and state grows
    with the windows; with one, windows older than the watermark are dropped
    together with records arriving after it.
    """
    rows = (decoded.where(F.col("is_object") & F.col("created_at").isNotNull())
            .withColumn("event_time", telemetry.event_time()))
    if watermark:
        rows = rows.withWatermark("event_time", watermark)
    return (rows.groupBy(F.window("event_time", size).alias("w"), "sensor_id")
            .agg(F.avg("modality").alias("mean_modality"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "sensor_id", "mean_modality"))


def running_means(decoded: DataFrame) -> DataFrame:
    """All-time mean per sensor over the records seen so far."""
    return telemetry.sensor_averages(decoded.where(F.col("is_object")))


def replace_result(root: str):
    """``foreachBatch`` function storing the whole result table of each batch.

    Batches take turns between two folders, so the last result stays until the
    next one is complete, and no more than two are kept.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{root}/slot={batch_id % 2}")
    return write


def latest_result(spark, root: str) -> DataFrame:
    """The result table written by the newest batch."""
    rows = spark.read.parquet(root)
    return rows.where(F.col("batch") == rows.agg(F.max("batch")).first()[0]).drop("batch", "slot")


def complete_table(result: DataFrame, root: str, checkpoint: str) -> DataStreamWriter:
    """Refresh the whole result table every micro-batch (complete mode)."""
    return (result.writeStream.outputMode("complete").foreachBatch(replace_result(root))
            .option("checkpointLocation", checkpoint))


def store_changes(root: str):
    """``foreachBatch`` function storing the rows each batch changes under its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch={batch_id:012d}")
    return write


def update_table(result: DataFrame, root: str, checkpoint: str) -> DataStreamWriter:
    """Store the rows each micro-batch changes (update mode) under the batch id."""
    return (result.writeStream.outputMode("update").foreachBatch(store_changes(root))
            .option("checkpointLocation", checkpoint))


def latest_updates(spark, root: str, keys: list[str]) -> DataFrame:
    """Per key, the row from the newest batch that emitted it."""
    updates = spark.read.parquet(root)
    values = [c for c in updates.columns if c not in keys and c != "batch"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def keyed_state(changes: DataFrame, root: str, checkpoint: str) -> DataStreamWriter:
    """Latest value per key as changes stream in, in any order of arrival.

    The streaming aggregate keeps one state row per key. Each batch stores only
    the keys that it changes; :func:`current_values` reads all of them.
    """
    return update_table(keyvalue.latest_by_key(changes), root, checkpoint)


def current_values(spark, checkpoint: str) -> DataFrame:
    """The current value of every key, read from the state that the stream keeps in its own checkpoint."""
    state = spark.read.format("statestore").load(checkpoint)
    latest = F.col("value")[state.schema["value"].dataType.names[0]]
    return state.select("key.key", latest["v"].alias("value"), latest["s"].alias("seq"))
