"""Sensor telemetry jobs over the topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import session
from tributary.functions import envelope as env
from tributary.operators import archive, telemetry
from tributary.sources.tables import table_path
from tributary.sources.topics import topic_batch


def sensor_log(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the sensor topic."""
    return topic_batch(spark, table_path(folder, "topic_log"), env.SENSOR_TOPIC)


def decoded_records(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor messages with envelope and payload decoded."""
    return telemetry.decode_sensor_records(sensor_log(spark, folder))


def land_archive(spark: SparkSession, folder: str, target: str) -> None:
    """Land the sensor topic as JSON lines (records and dead letters) in one pass.

    Rows are rebalanced on the folder keys first, so each topic partition's
    folder gets a few large files; adaptive execution splits a hot partition.
    """
    lines = archive.archive_lines(sensor_log(spark, folder)).hint("rebalance", "kind", "partition")
    lines.write.mode("overwrite").partitionBy("kind", "partition").option("lineSep", "\n").text(target)


def archived_readings(spark: SparkSession, root: str) -> DataFrame:
    """Decoded readings from a landed archive read with its declared schema."""
    landed = archive.read_archive(spark, root).withColumnRenamed("value", "_env")
    return telemetry.decode_envelope_fields(landed, "_env")


def sensor_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: land the sensor topic as JSON files, read them back, average per sensor."""
    session.prepare(spark)
    target = session.run_folder(spark, "sensor_archive")
    land_archive(spark, folder, target)
    return telemetry.sensor_averages(archived_readings(spark, target))


def sensor_averages_direct(spark: SparkSession, folder: str) -> DataFrame:
    """The same averages decoded straight from the log, without landing files."""
    records = decoded_records(spark, folder).where(F.col("is_object"))
    return telemetry.sensor_averages(records)


def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per record; records with violations are also written to a quarantine.

    One decoding pass writes every record's violations, partitioned by
    whether it is quarantined (raw message kept only for those); the result
    and the quarantine (``quarantined=true``) are both read from that table.
    """
    session.prepare(spark)
    validated = telemetry.validate_readings(decoded_records(spark, folder))
    bad = F.size("violations") > 0
    target = session.run_folder(spark, "validated")
    (validated.select("partition", "offset", "violations", bad.alias("quarantined"),
                      F.when(bad, F.col("message_key")).alias("message_key"),
                      F.when(bad, F.col("value_text")).alias("value"))
     .write.mode("overwrite").partitionBy("quarantined").parquet(target))
    return spark.read.schema("partition int, offset bigint, violations array<string>").parquet(target).select("partition", "offset", "violations")


def violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per validation outcome, to watch the quality of the telemetry feed."""
    return telemetry.violation_counts(telemetry.validate_readings(decoded_records(spark, folder)))


def sensor_aspect_means(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, minimum and maximum of valid readings per sensor and temporal aspect,
    comparing real-time readings with edge predictions."""
    return telemetry.aspect_means(decoded_records(spark, folder))


def sensor_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count and mean of valid readings per sensor and aspect (UTC days, as in the lake)."""
    session.prepare(spark)
    return telemetry.daily_means(decoded_records(spark, folder))


def late_record_counts(spark: SparkSession, folder: str, delay_seconds: float = 60.0) -> DataFrame:
    """Per sensor: records, records that reached the log more than ``delay_seconds`` after
    they were created, and the largest delay."""
    return telemetry.late_record_counts(decoded_records(spark, folder), delay_seconds)


def filter_sensor_field(spark: SparkSession, folder: str, sensor: str = "6") -> DataFrame:
    """Records whose payload names ``sensor``, comparing the JSON field as text."""
    return (telemetry.filter_sensor(decoded_records(spark, folder), sensor)
            .select("partition", "offset", "sensor_id"))


def filter_payload_regex(spark: SparkSession, folder: str, sensor: str = "6") -> DataFrame:
    """Records whose raw payload text starts like ``sensor``'s, as a regular-expression
    query over stored documents would select them."""
    return telemetry.filter_payload_prefix(sensor_log(spark, folder), sensor).select("partition", "offset")


def encode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings encoded back into keyed envelope messages."""
    return telemetry.encode_envelopes(decoded_records(spark, folder))


def sensor_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Longest silence between consecutive readings of each sensor, with its first and last
    reading time; duplicates count as readings with no gap."""
    session.prepare(spark)
    session.checkpoint_root(spark)
    return telemetry.reading_gaps(decoded_records(spark, folder))


def sensor_unit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor and unit, with means as given and converted to MW."""
    return telemetry.unit_report(decoded_records(spark, folder))


def prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """How far each sensor's edge predictions are from the real reading that follows them."""
    return telemetry.prediction_errors(decoded_records(spark, folder))


def clean_sensor_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a clean copy of the sensor topic, with the messages it can't hold beside it, and read it back."""
    session.prepare(spark)
    target = session.run_folder(spark, "clean_topic")
    telemetry.clean_messages(sensor_log(spark, folder)).write.mode("overwrite").partitionBy("kind").parquet(target)
    topic = spark.read.schema("partition int, offset bigint, key binary, value binary, kind string").parquet(target)
    return (telemetry.decode_sensor_records(topic.where("kind = 'published'"))
            .select("partition", "offset", "correlation_id", "created_at", "schema_version",
                    "sensor_id", "modality", "unit", "temporal_aspect"))
