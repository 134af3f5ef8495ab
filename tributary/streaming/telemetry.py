"""Streaming telemetry: topic archive, Avro lake, typed stream, documents and routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tributary.functions import envelope as env
from tributary.operators import archive, telemetry
from tributary.sources.formats import avro_format
from tributary.sources.topics import grouped_for_files

LAKE_KEYS = ["sensor_id", "temporal_aspect", "year", "month", "day"]
LAKE_SCHEMA = ("partition int, offset bigint, payload string, correlation_id string, created_at double, "
               "schema_version int, sensor string, aspect string, message_key string, value string, kind string, "
               "sensor_id string, temporal_aspect string, year string, month string, day string")
#: The lake's columns without those that only the quarantine needs.
READING_SCHEMA = LAKE_SCHEMA.replace("value string, kind string, ", "")
DOCUMENT_SCHEMA = ("_id string, offset bigint, payload string, correlation_id string, created_at double, "
                   "schema_version int, partition int")


def topic_archive(stream: DataFrame, root: str, checkpoint: str,
                  max_records_per_file: int | None = None) -> DataStreamWriter:
    """Land every message as a JSON line per topic partition, dead letters beside them."""
    grouped = grouped_for_files(stream, "partition")
    writer = (archive.archive_lines(grouped).writeStream.format("text")
              .partitionBy("kind", "partition").option("lineSep", "\n")
              .option("path", root).option("checkpointLocation", checkpoint))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    return writer


def lake_rows(decoded: DataFrame) -> DataFrame:
    """Records with their lake folders: sensor, aspect and UTC date of ``created_at``.

    Records that lack one of these are of kind 'quarantine' and keep their raw
    value. Folder names can't tell empty text from null, so the exact sensor and
    aspect are stored in the files too.
    """
    day = env.utc_date(F.col("created_at"))
    placed = F.col("sensor_id").isNotNull() & F.col("temporal_aspect").isNotNull() & day.isNotNull()
    folders = {"sensor_id": F.col("sensor_id"), "temporal_aspect": F.col("temporal_aspect"),
               "year": F.lpad(F.year(day).cast("string"), 4, "0"), "month": F.lpad(F.month(day).cast("string"), 2, "0"),
               "day": F.lpad(F.dayofmonth(day).cast("string"), 2, "0")}
    return decoded.select(
        "partition", "offset", F.when(placed, F.col("payload")).alias("payload"), "correlation_id", "created_at",
        "schema_version", F.col("sensor_id").alias("sensor"), F.col("temporal_aspect").alias("aspect"), "message_key",
        F.when(~placed, F.col("value_text")).alias("value"),
        F.when(placed, F.lit("reading")).otherwise(F.lit("quarantine")).alias("kind"),
        *(F.when(placed, key).alias(name) for name, key in folders.items()))


def lake_archive(stream: DataFrame, lake: str, checkpoint: str) -> DataStreamWriter:
    """Avro lake laid out by sensor, aspect, year, month and day, with the quarantine beside it.

    Both come from one pass over the topic and share one commit log.
    """
    rows = grouped_for_files(lake_rows(telemetry.decode_sensor_records(stream)), "kind", *LAKE_KEYS)
    return (rows.writeStream.format(avro_format(stream.sparkSession)).partitionBy("kind", *LAKE_KEYS)
            .option("path", lake).option("checkpointLocation", checkpoint))


def read_lake(spark: SparkSession, lake: str, folders: Column | None = None) -> DataFrame:
    """The lake's readings with their keys as text ('03' stays '03').

    ``folders`` is a condition on the folder keys; only folders that meet it
    are read. An empty key has a null folder.
    """
    rows = _lake_kind(spark, lake, "reading")
    return (rows if folders is None else rows.where(folders)).select(
        "partition", "offset", "payload", "correlation_id", "created_at", "schema_version",
        F.col("sensor").alias("sensor_id"), F.col("aspect").alias("temporal_aspect"), "year", "month", "day")


def read_lake_quarantine(spark: SparkSession, lake: str) -> DataFrame:
    """Records the lake couldn't place, with their raw value."""
    return _lake_kind(spark, lake, "quarantine").select("partition", "offset", "message_key", "value")


def _lake_kind(spark: SparkSession, lake: str, kind: str) -> DataFrame:
    return spark.read.schema(LAKE_SCHEMA).format(avro_format(spark)).load(lake).where(F.col("kind") == kind)


def typed_stream(stream: DataFrame, name: str = "sensor_readings") -> DataFrame:
    """Decoded, flattened readings registered as a named view that SQL can list and query."""
    typed = telemetry.flatten_readings(telemetry.decode_sensor_records(stream))
    typed.createOrReplaceTempView(name)
    return typed


def document_rows(decoded: DataFrame) -> DataFrame:
    """Documents with a stable id derived from the record's topic, partition and offset."""
    doc_id = F.sha2(F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"),
                                F.col("offset").cast("string")), 256)
    return decoded.where(F.col("is_object")).select(
        doc_id.alias("_id"), "partition", "offset", "payload", "correlation_id", "created_at",
        "schema_version")


def document_columns(decoded: DataFrame) -> DataFrame:
    """What documents and dead letters need of decoded records: raw texts only where there is no document."""
    dead = ~F.col("is_object")
    return decoded.select("is_object", "topic", "partition", "offset", "payload", "correlation_id", "created_at", "schema_version",
                          F.when(dead, F.col("message_key")).alias("message_key"), F.when(dead, F.col("value_text")).alias("value"))


def upsert_documents(collection: str, dead_letters: str):
    """``foreachBatch`` function: add documents whose ``_id`` the collection lacks yet.

    A replayed batch finds its ids present and adds nothing, so reruns and
    restarts leave one document per record. Only the batch's own offset range
    of each topic partition is read back from the collection, which is laid
    out by partition, so the check does not grow with the collection.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Kept for three passes, each of which reads a task's share of the batch whole.
        decoded = document_columns(telemetry.decode_sensor_records(batch)).persist()
        docs = document_rows(decoded)
        # One row per topic partition in the batch: bounded by the topic's partition count.
        ranges = (decoded.groupBy("partition")
                  .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect())
        if ranges:
            window = None
            for r in ranges:
                cond = ((F.col("partition") == F.lit(r["partition"]))
                        & F.col("offset").between(F.lit(r["lo"]), F.lit(r["hi"])))
                window = cond if window is None else window | cond
            try:
                existing = spark.read.schema(DOCUMENT_SCHEMA).parquet(collection).where(window).select("_id")
                docs = docs.join(existing, "_id", "left_anti")
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err):
                    raise
        grouped_for_files(docs, "partition").write.mode("append").partitionBy("partition").parquet(collection)
        (decoded.where(~F.col("is_object"))
         .select("partition", "offset", "message_key", "value")
         .write.mode("overwrite").parquet(f"{dead_letters}/batch={batch_id}"))
        decoded.unpersist()
    return write


def documents_sink(stream: DataFrame, collection: str, dead_letters: str,
                   checkpoint: str) -> DataStreamWriter:
    return (stream.writeStream.foreachBatch(upsert_documents(collection, dead_letters))
            .option("checkpointLocation", checkpoint))


def route_rows(decoded: DataFrame) -> DataFrame:
    """Records of sensors 1 to 6 tagged with their route ``SENSOR_ID_<n>``; others are not routed."""
    return (decoded.where(F.col("sensor_id").isin(env.SENSOR_IDS))
            .select(F.concat(F.lit("SENSOR_ID_"), F.col("sensor_id")).alias("route"),
                    "partition", "offset", "message_key", F.col("value_text").alias("value")))


def route_stream(stream: DataFrame, root: str, checkpoint: str) -> DataStreamWriter:
    """One pass over the input; each route is its own folder (or topic, for a Kafka sink)."""
    rows = route_rows(telemetry.decode_sensor_records(stream))
    return (grouped_for_files(rows, "route").writeStream.format("json").partitionBy("route")
            .option("path", root).option("checkpointLocation", checkpoint))


def kafka_routes(stream: DataFrame, servers: str, checkpoint: str) -> DataStreamWriter:
    """The same routing into Kafka: the ``topic`` column picks each record's topic."""
    rows = route_rows(telemetry.decode_sensor_records(stream))
    return (rows.select(F.col("route").alias("topic"), F.col("message_key").alias("key"), "value")
            .writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint))
