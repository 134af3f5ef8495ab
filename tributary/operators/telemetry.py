"""Sensor telemetry: decode, validate, filter, encode and average readings.

Every operator takes a DataFrame with the topic columns (``key``, ``value``,
``partition``, ``offset``, ``timestamp``) or the decoded columns that
:func:`decode_sensor_records` adds, and works unchanged on a stream.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions import envelope as env
from tributary.operators.ordering import max_gaps, running_before
from tributary.session import checkpoint_root

DECODED_COLUMNS = ("partition", "offset", "message_key", "correlation_id", "created_at",
                   "schema_version", "sensor_id", "modality", "unit", "temporal_aspect")

#: Text that holds a decimal number.
_NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def decode_sensor_records(log: DataFrame) -> DataFrame:
    """Decode each message value: envelope, then the payload inside it.

    Adds ``message_key``, ``value_text``, ``is_object`` (the value is a JSON
    object), ``payload`` (payload JSON text), the envelope fields and the
    reading fields. Undecodable values keep their row with null fields.
    """
    text = F.col("value").cast("string")
    decoded = log.select("*", F.col("key").cast("string").alias("message_key"),
                         text.alias("value_text"), env.decode_envelope(text).alias("_env"))
    decoded = decoded.withColumn("_env", env.envelope_fields(F.col("_env")))
    return decode_envelope_fields(decoded, "_env")


def decode_envelope_fields(df: DataFrame, envelope: str) -> DataFrame:
    """Expand an envelope struct column and decode the payload text inside it.

    ``is_object`` tells whether there is an envelope, ``payload_is_object``
    whether its payload is a JSON object; others give null fields. Each JSON
    parse sits in its own projection, and the decoded fields come out of a
    one-row ``inline`` generator. Filters on decoded fields then stay above
    the generator instead of being pushed below it, where the optimizer would
    paste a copy of every parse into each predicate.
    """
    payload = F.col(f"{envelope}.payload")
    parsed = df.withColumn("_reading", env.decode_payload(payload))
    fields = F.struct(
        F.col(envelope).isNotNull().alias("is_object"),
        F.col("_reading").isNotNull().alias("payload_is_object"),
        payload.alias("payload"),
        F.col(f"{envelope}.correlation_id").alias("correlation_id"),
        F.col(f"{envelope}.created_at").alias("created_at"),
        F.col(f"{envelope}.schema_version").alias("schema_version"),
        *(field.alias(name) for name, field in env.reading_fields(F.col("_reading")).items()),
    )
    keep = [c for c in df.columns if c != envelope]
    return parsed.select(*keep, F.inline(F.array(fields)))


def sensor_records(log: DataFrame) -> DataFrame:
    """Rows of the sensor topic only, decoded."""
    return decode_sensor_records(log.where(F.col("topic") == env.SENSOR_TOPIC))


def flatten_readings(decoded: DataFrame) -> DataFrame:
    """The typed, flattened view of decoded records."""
    return decoded.select(*DECODED_COLUMNS)


def valid_readings(decoded: DataFrame) -> DataFrame:
    """Records that pass every validation rule."""
    return decoded.where(env.is_valid_reading(F.col("sensor_id"), F.col("modality"),
                                              F.col("unit"), F.col("temporal_aspect")))


def sensor_averages(readings: DataFrame) -> DataFrame:
    """Mean reading per sensor; a null sensor id is its own group.

    One shuffle on ``sensor_id`` after a map-side partial average, so the six
    hot keys cost six partial rows per input partition.
    """
    return readings.groupBy("sensor_id").agg(F.avg("modality").alias("avg_modality"))


def validate_readings(decoded: DataFrame) -> DataFrame:
    """Each record with the list of rules it breaks, empty when valid.

    A record is unparseable when its value or its payload is not a JSON object.
    """
    violations = env.violation_codes(
        F.col("payload_is_object"),
        F.col("sensor_id"), F.col("modality"), F.col("unit"), F.col("temporal_aspect"))
    return decoded.withColumn("violations", violations)


def violation_counts(validated: DataFrame) -> DataFrame:
    """Records per violation code, with 'none' for records that break no rule."""
    codes = F.when(F.size("violations") == 0, F.array(F.lit("none"))).otherwise(F.col("violations"))
    return (validated.select(F.explode(codes).alias("violation"))
            .groupBy("violation").agg(F.count(F.lit(1)).alias("records")))


def aspect_means(decoded: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum valid reading per sensor and aspect."""
    return (valid_readings(decoded)
            .groupBy("sensor_id", "temporal_aspect")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("modality").alias("avg_modality"),
                 F.min("modality").alias("min_modality"),
                 F.max("modality").alias("max_modality")))


def event_time(created_at: str = "created_at"):
    """Epoch seconds (a column name) as a timestamp, keeping microseconds; null beyond the range of times."""
    seconds = F.when(F.abs(F.col(created_at)) < env.MAX_SECONDS, F.col(created_at))
    return F.timestamp_micros((seconds * 1_000_000).cast("long"))


def daily_means(decoded: DataFrame) -> DataFrame:
    """Count and mean of valid readings per UTC day, sensor and aspect."""
    return (valid_readings(decoded).where(F.col("created_at").isNotNull())
            .withColumn("day", env.utc_date(F.col("created_at")))
            .groupBy("day", "sensor_id", "temporal_aspect")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("modality").alias("avg_modality")))


def late_record_counts(decoded: DataFrame, delay_seconds: float = 60.0) -> DataFrame:
    """Per sensor: records, records that reached the log more than ``delay_seconds`` late,
    and the largest delay."""
    broker_seconds = F.unix_micros(F.col("timestamp")) / F.lit(1_000_000.0)
    delays = (decoded.where(F.col("created_at").isNotNull())
              .withColumn("delay", broker_seconds - F.col("created_at")))
    return (delays.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("delay") > F.lit(float(delay_seconds))).alias("late"),
                 F.max("delay").alias("max_delay_seconds")))


def filter_sensor(decoded: DataFrame, sensor: str = "6") -> DataFrame:
    """Records whose payload names ``sensor``, compared as text (6 and "6" match '6')."""
    return decoded.where(F.col("sensor_id") == F.lit(sensor))


def filter_payload_prefix(log: DataFrame, sensor: str = "6") -> DataFrame:
    """Records whose payload string starts like ``{"sensor_id": <sensor>``.

    This reproduces a regular-expression query on raw payload text: a prefix
    test, so sensor 6 also matches 60 and 61, while a quoted id, a nested
    payload object or another key order never match.
    """
    pattern = r'^\{"sensor_id": *' + re.escape(sensor)
    text = F.col("value").cast("string")
    payload = F.get_json_object(text, "$.payload")
    payload_type = F.expr("schema_of_variant(try_variant_get(try_parse_json(CAST(value AS STRING)), "
                          "'$.payload', 'variant'))")
    payload_is_string = payload_type == F.lit("STRING")
    return log.where(payload.rlike(pattern) & payload_is_string)


def encode_envelopes(decoded: DataFrame) -> DataFrame:
    """Valid records encoded back into keyed envelope messages (the inverse of decoding)."""
    rows = valid_readings(decoded).where(F.col("created_at").isNotNull()
                                         & F.col("correlation_id").isNotNull())
    payload = env.encode_payload(F.col("sensor_id"), F.col("modality"), F.col("unit"),
                                 F.col("temporal_aspect"))
    return rows.select(
        "partition", "offset",
        F.col("sensor_id").alias("key"),
        env.encode_envelope(payload, F.col("correlation_id"), F.col("created_at")).alias("value"))


def reconcile_counts(records: DataFrame, documents: DataFrame) -> DataFrame:
    """One row: rows on each side and whether they agree (repeated rows count each time)."""
    tagged = (records.select(F.lit(True).alias("_is_log"))
              .unionByName(documents.select(F.lit(False).alias("_is_log"))))
    return (tagged.agg(F.count_if("_is_log").alias("log_records"),
                       F.count_if(~F.col("_is_log")).alias("documents"))
            .withColumn("matched", F.col("log_records") == F.col("documents")))


def reading_gaps(decoded: DataFrame) -> DataFrame:
    """Per sensor: readings with a creation time, first and last creation time, and the
    longest silence between consecutive readings in seconds, to spot sensors that stopped."""
    gaps = max_gaps(decoded.where(F.col("is_object")), "sensor_id", "created_at")
    return gaps.select("sensor_id", "readings",
                       event_time("first_value").alias("first_created"),
                       event_time("last_value").alias("last_created"),
                       F.col("max_gap").alias("max_gap_seconds"))


def prediction_errors(decoded: DataFrame) -> DataFrame:
    """Per sensor, how far its edge predictions are from the real reading that follows them.

    A prediction's reading is the sensor's first real-time one from its own
    creation time on. Readings are searched by minute, so a busy sensor is
    spread over many tasks; the decoded readings are stored once for that.
    """
    checkpoint_root(decoded.sparkSession)
    real = F.col("temporal_aspect") == "real_time"
    rows = (valid_readings(decoded).where((F.col("unit") == "MW") & F.col("created_at").isNotNull())
            .select("sensor_id", "created_at", "modality", (~real).alias("predicts"),
                    F.when(real, F.struct("created_at", "partition", "offset", "modality")).alias("reading")).checkpoint())
    # Times far off share the first or last minute.
    limit = F.lit(env.MAX_SECONDS)
    minute = -F.floor(F.greatest(-limit, F.least(limit, F.col("created_at"))) / 60)
    matched = running_before(rows, ["sensor_id"], minute, [F.col("created_at").desc(), "predicts"],
                             F.col("reading"), "min", "next").where("predicts")
    error = F.col("modality") - F.col("next.modality")
    return (matched.groupBy("sensor_id")
            .agg(F.count("*").alias("predictions"), F.count("next").alias("matched"),
                 F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_absolute_error")))


def first_deliveries(log: DataFrame) -> DataFrame:
    """Messages without their redeliveries: of equal keys and values in a partition, the smallest offset stays."""
    return log.groupBy("partition", "key", "value").agg(F.min("offset").alias("offset"))


def clean_messages(log: DataFrame) -> DataFrame:
    """The sensor topic cleaned: one message per delivery, as published or set aside.

    ``kind`` is 'published' for readings of a known sensor, unit and aspect
    within limits. Their ``value`` is a new envelope with the reading in MW,
    keyed by sensor; a missing id or time is filled in. All others are
    'quarantine' and keep their key and value.
    """
    text = F.col("value").cast("string")
    envelope = env.read_object(text, "payload variant, correlation_id variant, created_at variant, schema_version int")
    rows = (first_deliveries(log).withColumn("_env", envelope).withColumn("_fields", env.envelope_fields(F.col("_env")))
            .withColumn("_payload", env.decode_payload(F.col("_fields.payload"))))
    rows = rows.withColumn("_reading", F.struct(*(field.alias(name) for name, field in env.reading_fields(F.col("_payload")).items())))
    sensor, unit, aspect = (F.col(f"_reading.{name}") for name in ("sensor_id", "unit", "temporal_aspect"))
    reading = env.in_megawatts(F.col("_reading.modality"), unit)
    good = F.coalesce(env.is_valid_reading(sensor, reading, unit, aspect), F.lit(False))
    given_time = env.name_of(F.col("_env.created_at"))
    given_time = F.when(given_time.rlike(_NUMBER), given_time).try_cast("double")
    message = env.encode_envelope(env.encode_payload(sensor, reading, F.lit("MW"), aspect), F.col("_fields.correlation_id"), given_time)
    return rows.select("partition", "offset", F.when(good, F.lit("published")).otherwise(F.lit("quarantine")).alias("kind"),
                       F.when(good, F.encode(sensor, "UTF-8")).otherwise(F.col("key")).alias("key"),
                       F.when(good, F.encode(message, "UTF-8")).otherwise(F.col("value")).alias("value"))


def unit_report(decoded: DataFrame) -> DataFrame:
    """Per sensor and unit: readings, mean reading as given and mean converted to MW.

    Shows how much readings in other units would shift a sensor's mean if they
    were taken as MW; a unit that is not a known power unit converts to null.
    """
    rows = decoded.where(F.col("is_object") & F.col("sensor_id").isNotNull()
                         & F.col("unit").isNotNull())
    return (rows.groupBy("sensor_id", "unit")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("modality").alias("avg_modality"),
                 F.avg(env.in_megawatts(F.col("modality"), F.col("unit"))).alias("avg_megawatts")))
