"""Decoding and encoding of sensor envelopes.

A sensor message value is a JSON envelope::

    {"payload": "<JSON text>", "correlation_id": uuid, "created_at": epoch seconds,
     "schema_version": 1}

whose payload is a JSON object -- usually held as a JSON string, sometimes
nested directly. The payload carries ``sensor_id``, ``modality`` (the reading,
in MW), ``unit`` and ``temporal_aspect``.

Decoding rules: ``sensor_id`` is read as text, so ``1`` and ``"1"`` both give
``'1'``; ``modality`` and ``created_at`` are taken only from JSON numbers, the
other text fields only from JSON strings; a wrong type or a missing field gives
null and leaves the other fields intact. Only strict JSON counts: text with
single quotes, or with something after the object, is no JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields that are text may hold any JSON value; as variants they keep their type.
ENVELOPE_SCHEMA = "payload variant, correlation_id variant, created_at double, schema_version int"
PAYLOAD_SCHEMA = "sensor_id variant, modality double, unit variant, temporal_aspect variant"
# Text such as "NaN" is no number, and single quotes don't make a string.
STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

SENSOR_TOPIC = "sensor_ingestion"

# Times from here on, in the year 10000 and later, are taken for errors.
MAX_SECONDS = 253402300800.0

# The validation limits of a reading.
SENSOR_IDS = ["1", "2", "3", "4", "5", "6"]
ASPECTS = ["real_time", "edge_prediction"]
MODALITY_MIN = -600.0
MODALITY_MAX = 600.0


def is_one_value(text: Column) -> Column:
    """True when nothing follows the first JSON value in ``text``; JSON functions ignore what does."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def read_object(text: Column, schema: str) -> Column:
    """The JSON object in ``text``, read with ``schema``; null unless ``text`` is one strict JSON object.

    The text is parsed once, as the first element of an array with a mark
    behind it: text after the object moves the mark or breaks the array.
    """
    marked = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":true}]')), f"array<struct<{schema}, _end: boolean>>", STRICT_JSON)
    whole = lambda a: F.when((F.size(a) == 2) & F.get(a, F.lit(1))["_end"], F.get(a, F.lit(0)))
    return F.get(F.transform(F.array(marked), whole), F.lit(0))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object; false for arrays, scalars, junk, and objects with text after them."""
    return read_object(text, "_any: boolean").isNotNull()


def string_of(value: Column) -> Column:
    """The text of a variant that is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def name_of(value: Column) -> Column:
    """The text of a variant that is a JSON string or number, else null."""
    is_name = F.schema_of_variant(value).rlike("^(STRING|BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_name, F.try_variant_get(value, "$", "string"))


def envelope_fields(envelope: Column) -> Column:
    """An envelope read with its schema as plain fields, the payload as JSON text; null without an envelope."""
    payload = envelope["payload"]
    nested = F.when(F.schema_of_variant(payload).startswith("OBJECT"), F.to_json(payload))
    return F.when(envelope.isNotNull(), F.struct(
        F.coalesce(string_of(payload), nested).alias("payload"), string_of(envelope["correlation_id"]).alias("correlation_id"),
        envelope["created_at"].alias("created_at"), envelope["schema_version"].alias("schema_version")))


def decode_envelope(text: Column) -> Column:
    """Struct of the envelope as read with :data:`ENVELOPE_SCHEMA`; null when ``text`` is not a JSON object."""
    return read_object(text, ENVELOPE_SCHEMA)


def decode_payload(payload_text: Column) -> Column:
    """Struct of the payload as read with :data:`PAYLOAD_SCHEMA`; null when it is not a JSON object."""
    return read_object(payload_text, PAYLOAD_SCHEMA)


def reading_fields(reading: Column) -> dict[str, Column]:
    """The plain fields of a payload read with its schema."""
    return {"sensor_id": name_of(reading["sensor_id"]), "modality": reading["modality"],
            "unit": string_of(reading["unit"]), "temporal_aspect": string_of(reading["temporal_aspect"])}


def is_valid_reading(sensor_id: Column, modality: Column, unit: Column, aspect: Column) -> Column:
    """A known sensor, a reading within limits, a unit and a known aspect."""
    return (sensor_id.isin(SENSOR_IDS) & modality.between(MODALITY_MIN, MODALITY_MAX)
            & unit.isNotNull() & aspect.isin(ASPECTS))


def violation_codes(parsed: Column, sensor_id: Column, modality: Column, unit: Column,
                    aspect: Column) -> Column:
    """Rule violations in a fixed order; an unparseable record gets only 'unparseable'."""
    checks = F.array_compact(F.array(
        F.when(sensor_id.isNull() | ~sensor_id.isin(SENSOR_IDS), F.lit("sensor_id")),
        F.when(modality.isNull() | ~modality.between(MODALITY_MIN, MODALITY_MAX), F.lit("modality")),
        F.when(unit.isNull(), F.lit("unit")),
        F.when(aspect.isNull() | ~aspect.isin(ASPECTS), F.lit("temporal_aspect")),
    ))
    return F.when(parsed, checks).otherwise(F.array(F.lit("unparseable")))


def encode_payload(sensor_id: Column, modality: Column, unit: Column, aspect: Column) -> Column:
    """Payload JSON text with the four reading fields."""
    return F.to_json(F.struct(sensor_id.alias("sensor_id"), modality.alias("modality"),
                              unit.alias("unit"), aspect.alias("temporal_aspect")))


def encode_envelope(payload_text: Column, correlation_id: Column | None = None, created_at: Column | None = None,
                    schema_version: Column | None = None) -> Column:
    """Envelope JSON text around an already encoded payload string.

    Where the id or the time is missing or null, a new id and the current time take its place.
    """
    version = F.lit(1) if schema_version is None else schema_version
    now = F.unix_micros(F.current_timestamp()) / F.lit(1_000_000.0)
    correlation_id = F.uuid() if correlation_id is None else F.coalesce(correlation_id, F.uuid())
    created_at = now if created_at is None else F.coalesce(created_at, now)
    return F.to_json(F.struct(payload_text.alias("payload"), correlation_id.alias("correlation_id"),
                              created_at.alias("created_at"), version.alias("schema_version")))


def utc_date(epoch_seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds, whatever the session time zone; null beyond the range of dates."""
    days = F.floor(F.when(F.abs(epoch_seconds) < MAX_SECONDS, epoch_seconds) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_text(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp rendered as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")), pattern)


# Power units a reading may carry: what to multiply and then divide by for megawatts.
UNIT_TO_MW = {"W": (1.0, 1e6), "kW": (1.0, 1e3), "MW": (1.0, 1.0), "GW": (1e3, 1.0)}


def in_megawatts(modality: Column, unit: Column) -> Column:
    """The reading converted to MW for a known power unit (exact text), else null."""
    converted = F.lit(None).cast("double")
    for name, (times, over) in UNIT_TO_MW.items():
        converted = F.when(unit == F.lit(name), modality * F.lit(times) / F.lit(over)).otherwise(converted)
    return converted
