"""Streams that keep state: redeliveries, texts rebuilt from pieces, and measurements joined with experiments.

Tables are replayed as several files, with a restart after each, and compared
with the whole table. Other rows are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from oracle import assert_same_rows, duckdb_rows, normalized
from tributary.plans import streams, streams_sql
from tributary.streaming import deliveries, experiments, texts
from tributary.streaming.runner import batches_before, run_available

START = datetime(2024, 3, 4, tzinfo=timezone.utc)
JOBS = {"live_experiment_results": streams_sql.LIVE_EXPERIMENT_RESULTS, "texts_from_stream": streams_sql.TEXTS_FROM_STREAM}


@pytest.mark.parametrize("name", JOBS)
def test_whole_tables_match_reference_sql(spark, folder, name):
    assert_same_rows(getattr(streams, name)(spark, folder), folder, JOBS[name])


ARRIVAL = {"topic_log": "timestamp", "sentence_messages": "received_at", "measurements": "measured_at", "experiments": "created_date"}


def parts(folder, name, n):
    """A table's rows in ``n`` parts, in the order of their arrival."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet")).sort_by(ARRIVAL[name])
    size = -(-len(table) // n)
    return [table.slice(at, size) for at in range(0, len(table), size)]


def put(table, folder, n):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, f"{folder}/part-{n}.parquet")


def check_deliveries(rows, folder):
    """Every first delivery is there, and a redelivery only more than a day after the first."""
    got, want = (set(normalized(tuple(r) for r in found)) for found in (rows, duckdb_rows(folder, streams_sql.FIRST_DELIVERIES)))
    assert len(got) == len(rows) and want <= got
    first = {(partition, key, value): time for partition, _, key, value, time in want}
    assert all(time - first[partition, key, value] > timedelta(days=1) for partition, _, key, value, time in got - want)


def test_whole_topic_without_redeliveries(spark, folder):
    check_deliveries(streams.sensor_stream_deduplicated(spark, folder).collect(), folder)


def test_redeliveries_are_dropped_across_batches_and_restarts(spark, folder, tmp_path):
    log = f"{tmp_path}/topic_log.parquet"
    for n, part in enumerate(parts(folder, "topic_log", 4)):
        put(part.filter(pc.equal(part["topic"], "sensor_ingestion")), log, n)
        stream = spark.readStream.schema(spark.read.parquet(log).schema).parquet(log)
        run_available(deliveries.first_deliveries(stream, groups=8).writeStream.format("parquet")
                      .option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/ck"))
    check_deliveries(spark.read.parquet(f"{tmp_path}/out").select("partition", "offset", "key", "value", "timestamp").collect(), folder)


def test_old_deliveries_are_forgotten_by_their_partitions_own_time(spark, tmp_path):
    schema = "partition int, offset long, key binary, value binary, timestamp timestamp"
    hours = lambda n: START + timedelta(hours=n)
    batches = [[(0, 0, None, b"a", hours(0)), (0, 1, None, b"a", hours(1)), (1, 0, None, b"a", hours(90))],
               [(0, 2, None, b"a", hours(24)), (0, 3, None, b"b", hours(60)), (1, 1, b"", b"a", hours(91))],
               [(0, 4, None, b"a", hours(61)), (0, 5, None, None, hours(61)), (0, 6, None, None, hours(62))]]
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        run_available(deliveries.first_deliveries(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), groups=1).writeStream.format("parquet")
                      .option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/ck"))
    got = {(r.partition, r.offset) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert got == {(0, 0), (1, 0), (0, 3), (1, 1), (0, 4), (0, 5)}
    state = spark.read.format("statestore").load(f"{tmp_path}/ck").selectExpr("sum(length(value.groupState.digests)) / 16").first()[0]
    assert state == 3 + 2  # In each partition, what the last 24 hours brought.


def test_texts_are_rebuilt_over_batches_and_restarts(spark, folder, tmp_path):
    inbox, out, ck = (f"{tmp_path}/{name}" for name in ("in", "out", "ck"))
    for n, part in enumerate(parts(folder, "sentence_messages", 4)):
        put(part, inbox, n)
        with texts.keyed_state_store(spark):
            run_available(texts.publish_texts(texts.rebuilt_texts(spark.readStream.schema(spark.read.parquet(inbox).schema).parquet(inbox)), out, ck))
    published = batches_before(spark, out, texts.TEXT_SCHEMA)
    want = duckdb_rows(folder, streams_sql.TEXTS_FROM_STREAM)
    got = published.unionByName(texts.waiting_texts(spark, ck, out)).collect()
    assert normalized(tuple(r) for r in got) == normalized(want)
    # Only texts of the last hours are still in the state.
    newest = pq.read_table(os.path.join(folder, "sentence_messages.parquet"))["received_at"].to_pylist()
    state = spark.read.format("statestore").option("stateVarName", "progress").load(ck).selectExpr("value.first").collect()
    assert 0 < len(state) < len(want) / 2
    assert min(r.first for r in state) >= (max(newest) - timedelta(hours=6, minutes=11)).timestamp() * 1e6


def test_results_wait_for_late_experiments(spark, folder, tmp_path):
    want = normalized(duckdb_rows(folder, streams_sql.LIVE_EXPERIMENT_RESULTS))
    for ahead in ("measurements", "experiments"):
        root = f"{tmp_path}/{ahead}"
        behind = "experiments" if ahead == "measurements" else "measurements"
        early, late = parts(folder, ahead, 3), parts(folder, behind, 3)
        for n in range(4):
            put(early[n] if n < 3 else early[0].slice(0, 0), f"{root}/{ahead}", n)
            put(late[n - 1] if n else late[0].slice(0, 0), f"{root}/{behind}", n)
            stream = lambda name: spark.readStream.schema(spark.read.parquet(f"{root}/{name}").schema).parquet(f"{root}/{name}")
            run_available(experiments.live_results(stream("measurements"), stream("experiments")).writeStream.format("parquet")
                          .option("path", f"{root}/out").option("checkpointLocation", f"{root}/ck"))
        published = spark.read.schema(experiments.RESULT_SCHEMA).parquet(f"{root}/out")
        unmatched = published.where("created_date IS NULL").count()
        rest = experiments.unmatched(spark.read.parquet(f"{root}/measurements"), published)
        assert normalized(tuple(r) for r in published.unionByName(rest).collect()) == want
        assert unmatched > 0  # Reported while the stream was running, since their limit had passed.
