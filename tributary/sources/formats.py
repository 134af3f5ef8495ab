"""File formats whose short name depends on the installed Spark build."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Spark's bundled Avro file format class, used when the short name "avro" is not registered.
_AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"
_cache: dict[int, str] = {}


def avro_format(spark: SparkSession) -> str:
    """``"avro"`` when that short name is registered, else the Avro file format class name.

    Reading a path that does not exist fails with "path not found" when the
    format is known and with "data source not found" when it is not; nothing
    is read or written.
    """
    key = id(spark.sparkContext)
    if key not in _cache:
        try:
            spark.read.format("avro").load(f"/nonexistent-{uuid.uuid4().hex}")
            _cache[key] = "avro"
        except Exception as err:
            text = str(err)
            missing = "DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source" in text
            _cache[key] = _AVRO_CLASS if missing else "avro"
    return _cache[key]
