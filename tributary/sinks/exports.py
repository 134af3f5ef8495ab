"""Writing one result in several formats, reading it back and measuring its size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.sinks import files as sinks
from tributary.sources.formats import avro_format

COUNT_SCHEMA = "word string, count long"
# Avro record schema for word counts: a nullable string and a long.
COUNT_AVRO_SCHEMA = ('{"type": "record", "name": "word_count", "fields": ['
                     '{"name": "word", "type": ["string", "null"]}, '
                     '{"name": "count", "type": "long"}]}')

# CSV settings that keep every token intact: quoted empty strings read back as
# empty (nulls are written as a space, which no token holds), kept edge white
# space, and LF as the only record separator so CR stays inside a field.
_CSV_OPTIONS = {"header": "false", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "lineSep": "\n", "escape": '"',
                "quoteAll": "true", "emptyValue": "", "nullValue": " "}


def write_formats(counts: DataFrame, root: str, formats=("json", "csv", "parquet", "avro")) -> None:
    """Write the counts in each format; they are computed once, for Parquet, and copied from there."""
    sinks.write_parquet(counts.select("word", "count"), f"{root}/parquet")
    counts = counts.sparkSession.read.parquet(f"{root}/parquet")
    for fmt in formats:
        path = f"{root}/{fmt}"
        if fmt == "json":
            sinks.write_json(counts, path)
        elif fmt == "csv":
            counts.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
        elif fmt == "avro":
            sinks.write_avro(counts, path, COUNT_AVRO_SCHEMA)


def read_format(spark, root: str, fmt: str) -> DataFrame:
    path = f"{root}/{fmt}"
    if fmt == "json":
        return spark.read.schema(COUNT_SCHEMA).json(path)
    if fmt == "csv":
        return spark.read.schema(COUNT_SCHEMA).options(**_CSV_OPTIONS).csv(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.format(avro_format(spark)).load(path)


def export_and_read_back(counts: DataFrame, root: str) -> DataFrame:
    """``format, word, count`` as read back from each written format."""
    formats = ("json", "csv", "parquet", "avro")
    write_formats(counts, root, formats)
    spark = counts.sparkSession
    parts = [read_format(spark, root, f).select(F.lit(f).alias("format"), "word",
                                                F.col("count").cast("long"))
             for f in formats]
    return reduce(DataFrame.unionByName, parts)


def footprint(counts: DataFrame, root: str) -> DataFrame:
    """``format, files, bytes`` of the data files each format takes."""
    formats = ("json", "csv", "parquet")
    write_formats(counts, root, formats)
    spark = counts.sparkSession
    sizes = [spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
             .load(f"{root}/{f}").select(F.lit(f).alias("format"), "length")
             for f in formats]
    return (reduce(DataFrame.unionByName, sizes)
            .groupBy("format").agg(F.count(F.lit(1)).alias("files"),
                                   F.sum("length").alias("bytes")))
