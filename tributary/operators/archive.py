"""Landing topic records as JSON lines, the way a file sink connector does.

Each landed line is ``{"offset": n, "message_key": k, "value": <the envelope>}``
with the envelope embedded as a JSON object, under a ``partition=<p>``
folder. Values that are not JSON objects go to a dead-letter kind with their
raw text. Both kinds share one text sink partitioned by ``kind`` and
``partition``, so one pass over the topic serves both and the sink's commit
log makes the landing exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import envelope as env

RECORD = "record"
DEAD_LETTER = "dead_letter"


def archive_lines(log: DataFrame) -> DataFrame:
    """``kind``, ``partition`` and the JSON ``value`` line to land for each message."""
    text = F.col("value").cast("string")
    head = F.to_json(F.struct(F.col("offset"), F.col("key").cast("string").alias("message_key")))
    # Raw newlines in JSON can only sit between tokens, so joining lines keeps the value equal.
    one_line = F.regexp_replace(text, r"[\r\n]+", " ")
    record = F.concat(F.regexp_replace(head, r"\}\z", ""),
                      F.lit(',"value":'), one_line, F.lit("}"))
    dead = F.to_json(F.struct(F.col("offset"), F.col("key").cast("string").alias("message_key"),
                              text.alias("raw_value")))
    is_record = env.is_json_object(text)
    return log.select(
        F.when(is_record, F.lit(RECORD)).otherwise(F.lit(DEAD_LETTER)).alias("kind"),
        "partition",
        F.when(is_record, record).otherwise(dead).alias("value"))


def read_archive(spark: SparkSession, root: str, value_as_text: bool = False) -> DataFrame:
    """Landed records with a declared schema: envelope struct, or the value as JSON text."""
    value_type = "string" if value_as_text else f"struct<{env.ENVELOPE_SCHEMA}>"
    df = (spark.read.schema(f"offset long, message_key string, value {value_type}, kind string, partition int")
          .options(**env.STRICT_JSON).json(root)
          .where(F.col("kind") == RECORD))
    value = F.col("value") if value_as_text else env.envelope_fields(F.col("value"))
    return df.select("partition", "offset", "message_key", value.alias("value"))


def read_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Landed messages whose value was not a JSON object."""
    df = (spark.read.schema("offset long, message_key string, raw_value string, kind string, partition int")
          .json(root)
          .where(F.col("kind") == DEAD_LETTER))
    return df.select("partition", "offset", "message_key",
                     "raw_value")
