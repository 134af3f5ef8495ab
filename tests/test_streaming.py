"""Streams fed in several micro-batches, with late records and restarts.

Every message below is made up for the test; the input folder gets one new
Parquet file per micro-batch and the stream is restarted on its checkpoint
after each file.
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tributary.operators import archive, telemetry
from tributary.plans import streams
from tributary.sources.topics import topic_stream
from tributary.streaming import aggregates
from tributary.streaming import telemetry as stream_telemetry
from tributary.streaming.runner import run_available

T0 = 1704067200.0  # 2024-01-01 00:00:00 UTC


def envelope(sensor, modality, seconds, cid="c", payload_as_text=True):
    payload = {"sensor_id": sensor, "modality": modality, "unit": "MW", "temporal_aspect": "real_time"}
    body = json.dumps(payload) if payload_as_text else payload
    return json.dumps({"payload": body, "correlation_id": cid, "created_at": T0 + seconds,
                       "schema_version": 1})


def write_batch(folder, n, messages):
    """Append one file of topic messages: (partition, offset, key, value text or None)."""
    now = datetime.now(timezone.utc)
    table = pa.table({
        "key": pa.array([None if k is None else k.encode() for _, _, k, _ in messages], pa.binary()),
        "value": pa.array([None if v is None else v.encode() for _, _, _, v in messages], pa.binary()),
        "topic": pa.array(["sensor_ingestion"] * len(messages)),
        "partition": pa.array([p for p, _, _, _ in messages], pa.int32()),
        "offset": pa.array([o for _, o, _, _ in messages], pa.int64()),
        "timestamp": pa.array([now] * len(messages), pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, os.path.join(folder, f"topic_log-{n}.parquet"))


FIRST = [(0, 0, "1", envelope(1, 100, 0.25, "r1")), (0, 1, "1", envelope(1, 600, 10.0, "r2")),
         (1, 0, "6", envelope(6, -600, 5.0, "r3")), (1, 1, "6", '{"payload": "{\\"senso'),
         (1, 2, None, None)]
SECOND = [(0, 2, "1", envelope(1, 200, 9.999, "r4")),
          (1, 3, "5", envelope("5", 7, 3.0, "r5", payload_as_text=False))]


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-test-")


def _stream(spark, folder):
    return topic_stream(spark, folder, "topic_log-*.parquet", "sensor_ingestion")


def test_windowed_means_count_late_records_across_restarts(spark, work):
    inbox, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    os.makedirs(inbox)

    def run():
        run_available(aggregates.complete_table(
            aggregates.windowed_means(telemetry.decode_sensor_records(_stream(spark, inbox))),
            out, ck))
    write_batch(inbox, 1, FIRST)
    run()
    write_batch(inbox, 2, SECOND)
    run()
    run()
    got = {(r.window_start.timestamp() - T0, r.sensor_id): r.mean_modality
           for r in aggregates.latest_result(spark, out).collect()}
    assert got == {(0.0, "1"): 150.0, (10.0, "1"): 600.0, (0.0, "6"): -600.0, (0.0, "5"): 7.0}


def test_running_means_equal_batch_means(spark, work):
    inbox, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    os.makedirs(inbox)
    for n, batch in enumerate([FIRST, SECOND], start=1):
        write_batch(inbox, n, batch)
        run_available(aggregates.complete_table(
            aggregates.running_means(telemetry.decode_sensor_records(_stream(spark, inbox))), out, ck))
    got = {r.sensor_id: r.avg_modality for r in aggregates.latest_result(spark, out).collect()}
    assert got == {"1": 300.0, "6": -600.0, "5": 7.0}


def test_topic_archive_lands_each_record_once(spark, work):
    inbox = f"{work}/in"
    os.makedirs(inbox)
    for n, batch in enumerate([FIRST, SECOND], start=1):
        write_batch(inbox, n, batch)
        for _ in range(2):
            run_available(stream_telemetry.topic_archive(_stream(spark, inbox), f"{work}/archive",
                                                         f"{work}/ck"))
    landed = archive.read_archive(spark, f"{work}/archive", value_as_text=True).collect()
    assert sorted((r.partition, r.offset) for r in landed) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 3)]
    for r in landed:
        source = {(p, o): v for p, o, _, v in FIRST + SECOND}[(r.partition, r.offset)]
        assert json.loads(r.value) == json.loads(source)
    dead = archive.read_dead_letters(spark, f"{work}/archive").collect()
    assert sorted((r.partition, r.offset) for r in dead) == [(1, 1), (1, 2)]


def test_lake_quarantines_unplaceable_records(spark, work):
    inbox = f"{work}/in"
    os.makedirs(inbox)
    for n, batch in enumerate([FIRST, SECOND], start=1):
        write_batch(inbox, n, batch)
        run_available(stream_telemetry.lake_archive(_stream(spark, inbox), f"{work}/lake", f"{work}/ck"))
    lake = stream_telemetry.read_lake(spark, f"{work}/lake").collect()
    assert sorted((r.partition, r.offset, r.sensor_id, r.year, r.month, r.day) for r in lake) == [
        (0, 0, "1", "2024", "01", "01"), (0, 1, "1", "2024", "01", "01"),
        (0, 2, "1", "2024", "01", "01"), (1, 0, "6", "2024", "01", "01"),
        (1, 3, "5", "2024", "01", "01")]
    quarantined = stream_telemetry.read_lake_quarantine(spark, f"{work}/lake").collect()
    assert sorted((r.partition, r.offset) for r in quarantined) == [(1, 1), (1, 2)]


def test_lake_keeps_empty_keys_and_groups_files(spark, work):
    inbox = f"{work}/in"
    os.makedirs(inbox)
    payload = json.dumps({"sensor_id": 1, "modality": 5, "unit": "MW", "temporal_aspect": ""})
    far = json.dumps({"payload": payload, "created_at": 1e300})
    near = json.dumps({"payload": payload, "created_at": T0})
    write_batch(inbox, 1, [(0, n, "1", near) for n in range(40)] + [(0, 40, "1", far)])
    stream = _stream(spark, inbox).repartition(8)
    run_available(stream_telemetry.lake_archive(stream, f"{work}/lake", f"{work}/ck"))
    lake = stream_telemetry.read_lake(spark, f"{work}/lake")
    assert {(r.sensor_id, r.temporal_aspect) for r in lake.collect()} == {("1", "")} and lake.count() == 40
    assert len(lake.inputFiles()) == 2  # one for the readings, one for the quarantine
    assert [r.offset for r in stream_telemetry.read_lake_quarantine(spark, f"{work}/lake").collect()] == [40]


def test_jobs_over_a_topic_without_sensor_records(spark, work):
    from tributary.plans import streams
    from tributary.plans import telemetry as plans
    now = datetime.now(timezone.utc)
    pq.write_table(pa.table({"key": pa.array([b"k"]), "value": pa.array([b"{}"]), "topic": ["other"],
                             "partition": pa.array([0], pa.int32()), "offset": pa.array([0], pa.int64()),
                             "timestamp": pa.array([now], pa.timestamp("us", "UTC"))}), f"{work}/topic_log.parquet")
    for job in (plans.sensor_averages, plans.validate_readings, streams.sensor_topic_archive, streams.sensor_documents_sink,
                streams.sensor_stream_routing, streams.text_event_landing, streams.sensor_lake_archive):
        assert job(spark, work).collect() == [], job.__name__
    row = streams.sink_count_reconciliation(spark, work).first()
    assert (row.log_records, row.documents, row.matched) == (0, 0, True)


def test_document_sink_rerun_adds_nothing(spark, work):
    inbox = f"{work}/in"
    os.makedirs(inbox)
    write_batch(inbox, 1, FIRST)
    write_batch(inbox, 2, SECOND)
    for ck in ("ck1", "ck2"):  # a second checkpoint replays every batch
        run_available(stream_telemetry.documents_sink(_stream(spark, inbox), f"{work}/docs",
                                                      f"{work}/dead", f"{work}/{ck}"))
    docs = spark.read.parquet(f"{work}/docs").collect()
    assert len(docs) == 5 and len({d._id for d in docs}) == 5


def test_document_sink_keeps_less_of_a_batch_than_its_messages(spark, work, monkeypatch):
    kept, frame = [], type(spark.range(0))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(self) or persist(self, *level))
    write_batch(work, 1, FIRST)
    stream_telemetry.upsert_documents(f"{work}/docs", f"{work}/dead")(spark.read.parquet(f"{work}/topic_log-1.parquet"), 0)
    texts = [name for name, kind in kept[0].dtypes if kind in ("string", "binary")]
    size = sum(len(r[name] or "") for r in kept[0].collect() for name in texts)
    assert len(kept) == 1 and 0 < size < sum(len(value or "") for _, _, _, value in FIRST)
    dead = spark.read.parquet(f"{work}/dead/batch=0").select("partition", "offset", "message_key", "value")
    assert sorted(tuple(r) for r in dead.collect()) == [m for m in FIRST if m[:2] in ((1, 1), (1, 2))]


def test_keyed_state_takes_largest_sequence(spark, work):
    inbox = f"{work}/in"
    os.makedirs(inbox)
    batches = [[("a", "new", 5), ("b", "x", 1)], [("a", "old", 3), ("A", "other", 1), ("b", "y", 2)]]
    for n, rows in enumerate(batches, start=1):
        pq.write_table(pa.table({"key": [r[0] for r in rows], "value": [r[1] for r in rows],
                                 "seq": pa.array([r[2] for r in rows], pa.int64())}),
                       f"{inbox}/kv-{n}.parquet")
        stream = spark.readStream.schema("key string, value string, seq bigint").parquet(inbox)
        run_available(aggregates.keyed_state(stream, f"{work}/table", f"{work}/ck"))
        run_available(aggregates.keyed_state(stream, f"{work}/table", f"{work}/ck"))  # A restart finds nothing new.
    got = sorted(tuple(r) for r in aggregates.current_values(spark, f"{work}/ck").collect())
    assert got == [("A", "other", 1), ("a", "new", 5), ("b", "y", 2)]
    stored = {(r.batch, r.key) for r in spark.read.parquet(f"{work}/table").collect()}
    assert stored == {(0, "a"), (0, "b"), (1, "a"), (1, "A"), (1, "b")}


def test_watermark_drops_records_later_than_the_delay(spark, work):
    inbox, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    os.makedirs(inbox)
    batches = [[(0, 0, "1", envelope(1, 100, 0.0)), (0, 1, "1", envelope(1, 50, 7200.0))],
               [(0, 2, "1", envelope(1, 300, 5.0)), (0, 3, "1", envelope(1, 70, 7205.0))]]
    for n, batch in enumerate(batches, start=1):
        write_batch(inbox, n, batch)
        means = aggregates.windowed_means(telemetry.decode_sensor_records(_stream(spark, inbox)),
                                          "10 seconds", "1 hour")
        run_available(aggregates.update_table(means, out, ck))
    got = {(r.window_start.timestamp() - T0, r.sensor_id): r.mean_modality
           for r in aggregates.latest_updates(spark, out, ["window_start", "window_end", "sensor_id"])
           .collect()}
    # The record 5 s after the start arrives when the watermark is already 3600 s: it is dropped.
    assert got == {(0.0, "1"): 100.0, (7200.0, "1"): 60.0}


def test_preview_returns_empty_for_a_topic_without_sensor_records(spark, work):
    import time as clock
    from tributary.plans import streams
    now = datetime.now(timezone.utc)
    pq.write_table(pa.table({
        "key": pa.array([None], pa.binary()), "value": pa.array([b"[]"], pa.binary()),
        "topic": pa.array(["text_events"]), "partition": pa.array([0], pa.int32()),
        "offset": pa.array([0], pa.int64()), "timestamp": pa.array([now], pa.timestamp("us", tz="UTC")),
    }), os.path.join(work, "topic_log.parquet"))
    start = clock.monotonic()
    assert streams.preview_first_batch(spark, work).count() == 0
    assert clock.monotonic() - start < 45


def test_stream_reads_a_table_stored_as_a_folder(spark, work):
    table = os.path.join(work, "topic_log.parquet")
    os.makedirs(table)
    write_batch(table, 1, FIRST)
    write_batch(table, 2, SECOND)
    out, ck = f"{work}/out", f"{work}/ck"
    run_available(aggregates.complete_table(
        aggregates.running_means(telemetry.decode_sensor_records(
            topic_stream(spark, work, topic="sensor_ingestion"))), out, ck))
    got = {r.sensor_id: r.avg_modality for r in aggregates.latest_result(spark, out).collect()}
    assert got == {"1": 300.0, "6": -600.0, "5": 7.0}


@pytest.fixture()
def small_tasks(spark):
    """Tasks that read a few kilobytes each, so that small input stands for a large topic."""
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(name, "16k")
    yield
    spark.conf.unset(name)


def long_run(work):
    """One run of offsets of one sensor, in four files."""
    for n in range(4):
        write_batch(work, n, [(0, o, "1", envelope(1, o, o, f"id-{o * 7919 % 10007}")) for o in range(n * 1000, n * 1000 + 1000)])


def test_documents_of_a_long_run_are_written_by_several_tasks(spark, work, small_tasks):
    long_run(work)
    run_available(stream_telemetry.documents_sink(topic_stream(spark, work, "topic_log-*.parquet"), f"{work}/docs", f"{work}/dead", f"{work}/cp"))
    docs = spark.read.parquet(f"{work}/docs")
    assert docs.count() == docs.select("_id").distinct().count() == 4000
    assert len(docs.inputFiles()) > 1


def test_a_busy_route_is_written_by_several_tasks(spark, work, small_tasks):
    long_run(work)
    run_available(stream_telemetry.route_stream(topic_stream(spark, work, "topic_log-*.parquet"), f"{work}/routes", f"{work}/cp"))
    routed = spark.read.json(f"{work}/routes")
    assert routed.count() == routed.select("offset").distinct().count() == 4000
    assert len(routed.inputFiles()) > 1


def test_counts_match_when_several_tasks_write_the_documents(spark, work, small_tasks, monkeypatch):
    os.mkdir(f"{work}/topic_log.parquet")
    long_run(f"{work}/topic_log.parquet")
    monkeypatch.setattr(streams.session, "run_folder", lambda *_: f"{work}/run")
    assert [tuple(r) for r in streams.sink_count_reconciliation(spark, work).collect()] == [(4000, 4000, True)]
    assert len(spark.read.parquet(f"{work}/run/collection").inputFiles()) > 1
