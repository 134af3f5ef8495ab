"""Readers, writers and catalog tables over small files written by the test."""

from __future__ import annotations

import contextlib
import io
import os
from collections import Counter

from pyspark.sql import functions as F

from tributary.sinks import files as sinks
from tributary.sources import catalog
from tributary.sources import files as readers


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_text_readers(spark, tmp_path):
    root = str(tmp_path / "texts")
    _write(f"{root}/a.txt", "the cat  sat. \n\nThe good dog.\r\n")
    _write(f"{root}/b.txt", "good good\tbad the\n")
    lines = readers.read_lines(spark, root).collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(os.path.basename(r.path), []).append(r.line)
    assert sorted(by_file["a.txt"]) == sorted(["the cat  sat. ", "", "The good dog.\r"])
    assert by_file["b.txt"] == ["good good\tbad the"]
    files = {os.path.basename(r.path): r.text for r in readers.read_files(spark, root).collect()}
    assert files["b.txt"] == "good good\tbad the\n"
    pieces = [r.value for r in readers.read_records(spark, f"{root}/a.txt", ".").collect()]
    assert pieces == ["the cat  sat", " \n\nThe good dog", "\r\n"]


def test_file_round_trips(spark, tmp_path):
    df = spark.createDataFrame([("a,b", 1), ('"q"', 2), ("", 3), ("café", 4)],
                               "word string, count long")
    for fmt, write, read in [
        ("json", sinks.write_json, lambda p: readers.read_json(spark, p, "word string, count long")),
        ("parquet", sinks.write_parquet, lambda p: readers.read_parquet(spark, p)),
        ("avro", sinks.write_avro, lambda p: readers.read_avro(spark, p)),
    ]:
        path = str(tmp_path / fmt)
        write(df, path)
        assert sorted(map(tuple, read(path).collect())) == sorted(map(tuple, df.collect())), fmt


def test_partitioned_layout_reads_back(spark, tmp_path):
    df = spark.createDataFrame([("1", "09", 5), ("1", "10", 6), ("2", "09", 7)],
                               "sensor string, month string, v int")
    path = str(tmp_path / "lake")
    sinks.write_partitioned(df, path, ["sensor", "month"])
    back = spark.read.schema("v int, sensor string, month string").parquet(path)
    assert sorted(map(tuple, back.select("sensor", "month", "v").collect())) == \
        [("1", "09", 5), ("1", "10", 6), ("2", "09", 7)]
    pruned = back.where(F.col("month") == "09")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        pruned.explain("formatted")
    assert "PartitionFilters: [isnotnull(month" in plan.getvalue()


def test_csv_binds_leading_columns(spark, tmp_path):
    root = str(tmp_path / "csv")
    _write(f"{root}/day.csv", "date,serial_number,model,capacity_bytes,failure\n"
                              "2023-06-30,s1,ALPHA,14000519643136,0\n"
                              "2023-06-30,s5,GAMMA ,n/a,1\n"
                              "2023-06-30,s6,,,0\n")
    rows = readers.read_csv_columns(spark, root, ["date", "serial_number", "model",
                                                  "capacity_bytes"]).collect()
    assert [tuple(r) for r in rows] == [("2023-06-30", "s1", "ALPHA", "14000519643136"),
                                       ("2023-06-30", "s5", "GAMMA ", "n/a"),
                                       ("2023-06-30", "s6", None, None)]


def test_register_external_table(spark, tmp_path):
    root = str(tmp_path / "ext")
    _write(f"{root}/x.txt", "one\ntwo\n")
    listed = catalog.register_table(spark, "scratch_db", "texts", "text", root)
    assert "texts" in [r.tableName for r in listed.collect()]
    assert sorted(r.value for r in spark.table("scratch_db.texts").collect()) == ["one", "two"]


def test_topic_message_shape(spark):
    from tributary.sinks.topics import as_messages
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    out = as_messages(df, F.col("v"), F.col("k"))
    assert out.columns == ["key", "value"] and tuple(out.first()) == ("1", "a")


def test_reconcile_counts(spark):
    from tributary.operators.telemetry import reconcile_counts
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(9,), (9,), (9,)], "y int")
    row = reconcile_counts(a, b).first()
    assert (row.log_records, row.documents, row.matched) == (3, 3, True)
    row = reconcile_counts(a, b.limit(1)).first()
    assert (row.log_records, row.documents, row.matched) == (3, 1, False)


def test_gigabytes_round_down_exactly(spark):
    from tributary.functions.units import capacity_gigabytes
    given = [9007199999999999999, -1, -10 ** 9, 0, -2 ** 63, None]
    got = spark.createDataFrame([(b,) for b in given], "b bigint").select(capacity_gigabytes(F.col("b")).alias("gb")).collect()
    assert [r.gb for r in got] == [None if b is None else b // 10 ** 9 for b in given]


def test_key_ranges_cover_every_key_once(spark):
    from tributary.sources.jdbc import key_ranges
    df = spark.range(1000).withColumnRenamed("id", "k")
    split = key_ranges(df, "k", 4)
    parts = split.withColumn("p", F.spark_partition_id()).groupBy("p").agg(
        F.min("k").alias("lo"), F.max("k").alias("hi"), F.count(F.lit(1)).alias("n")).orderBy("p").collect()
    assert sum(r.n for r in parts) == 1000
    assert all(a.hi < b.lo for a, b in zip(parts, parts[1:]))


def test_key_ranges_are_even_when_keys_are_bunched(spark):
    from tributary.sources.jdbc import even_bounds, key_ranges, range_conditions
    # Nearly all keys lie at one end; a few have none, and three come far from the others.
    keys = [*range(2000), -10 ** 12, 10 ** 15, 10 ** 15 + 1, None, None]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    every = Counter(keys)
    for splits in (1, 4, 7):
        parts = [[row.k for row in df.where(condition).collect()] for condition in range_conditions("k", even_bounds(df, "k", splits))]
        assert len(parts) == splits
        assert sum((Counter(part) for part in parts), Counter()) == every
        assert max(len(part) for part in parts) <= 2 * len(keys) / splits
        assert Counter(row.k for row in key_ranges(df, "k", splits).collect()) == every
    assert key_ranges(df.where("k IS NULL"), "k", 4).count() == 2
    assert key_ranges(df.where("k = 0"), "k", 4).count() == 1
