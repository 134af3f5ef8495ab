"""Telemetry and text pipelines checked against plain-Python versions over whole tables."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone

import pytest

from brute import decode, effective_lexicon, file_texts, violations
from conftest import table_rows
from tributary.plans import streams, telemetry


@pytest.fixture(scope="module")
def sensor_log(folder):
    return [r for r in table_rows(folder, "topic_log") if r["topic"] == "sensor_ingestion"]


def test_validate_readings(spark, folder, sensor_log):
    got = {(r.partition, r.offset): list(r.violations)
           for r in telemetry.validate_readings(spark, folder).collect()}
    assert got == {(r["partition"], r["offset"]): violations(decode(r["value"])) for r in sensor_log}


def test_sensor_stream_decode(spark, folder, sensor_log):
    cols = ["correlation_id", "created_at", "schema_version", "sensor_id", "modality", "unit",
            "temporal_aspect"]
    got = {(r.partition, r.offset): tuple(r[c] for c in cols)
           for r in streams.sensor_stream_decode(spark, folder).collect()}
    want = {}
    for r in sensor_log:
        d = decode(r["value"])
        want[(r["partition"], r["offset"])] = tuple(d[c] for c in cols)
    assert got == want


def test_topic_archive_and_documents(spark, folder, sensor_log):
    objects = {(r["partition"], r["offset"]): r for r in sensor_log if decode(r["value"])["is_object"]}
    landed = streams.sensor_topic_archive(spark, folder).collect()
    assert sorted((r.partition, r.offset) for r in landed) == sorted(objects)
    for r in landed:
        src = objects[(r.partition, r.offset)]
        assert json.loads(r.value) == json.loads(src["value"].decode("utf-8"))
        assert r.message_key == (None if src["key"] is None else src["key"].decode("utf-8"))
    docs = streams.sensor_documents_sink(spark, folder).collect()
    assert sorted((d.partition, d.offset) for d in docs) == sorted(objects)
    assert len({d._id for d in docs}) == len(docs)
    for d in docs:
        want = decode(objects[(d.partition, d.offset)]["value"])
        assert json.loads(d.payload) == json.loads(want["payload"]) if want["payload"] else d.payload is None


def test_lake_archive_rows(spark, folder, sensor_log):
    got = {(r.partition, r.offset): (r.sensor_id, r.temporal_aspect, r.year + r.month + r.day)
           for r in streams.sensor_lake_archive(spark, folder).collect()}
    want = {}
    for r in sensor_log:
        d = decode(r["value"])
        if d["sensor_id"] is not None and d["temporal_aspect"] is not None and d["created_at"] is not None:
            day = datetime.fromtimestamp(int(d["created_at"] * 1_000_000) / 1e6, timezone.utc)
            want[(r["partition"], r["offset"])] = (d["sensor_id"], d["temporal_aspect"],
                                                   day.strftime("%Y%m%d"))
    assert got == want


def test_text_event_landing(spark, folder):
    want = {}
    for r in table_rows(folder, "topic_log"):
        if r["topic"] != "text_events" or r["value"] is None:
            continue
        try:
            events = json.loads(r["value"].decode("utf-8"))
        except ValueError:
            continue
        if not isinstance(events, list):
            continue
        for i, e in enumerate(events, start=1):
            headers = {k: v if isinstance(v, str) else json.dumps(v) for k, v in e["headers"].items()}
            want[(r["partition"], r["offset"], i)] = (headers, e["body"])
    got = {(r.partition, r.offset, r.event_no): (dict(r.headers), r.body)
           for r in streams.text_event_landing(spark, folder).collect()}
    assert got == want


def _sentences(folder):
    out = {}
    for source, text in file_texts(table_rows(folder, "book_lines")).items():
        for i, piece in enumerate(text.split("."), start=1):
            out[(source, i)] = piece
    return out


def test_streaming_word_counts(spark, folder):
    counts = Counter(t for s in _sentences(folder).values() for t in s.split(" "))
    got = {r.word: (r["count"], r.message) for r in streams.streaming_word_counts(spark, folder).collect()}
    assert {w: c for w, (c, _) in got.items()} == dict(counts)
    for w, (c, message) in got.items():
        assert json.loads(message) == [w, str(c)]


def test_sentence_sentiment_stream(spark, folder):
    lex = effective_lexicon(table_rows(folder, "lexicon"))
    got = {(r.source, r.piece_no): (r.sentiment, r.message)
           for r in streams.sentence_sentiment_stream(spark, folder).collect()}
    sentences = _sentences(folder)
    assert set(got) == set(sentences)
    for key, sentence in sentences.items():
        score = sum(lex.get(t, 0) for t in sentence.split(" "))
        assert got[key][0] == score
        assert json.loads(got[key][1]) == {"value": sentence, "sentiment": score}
        assert got[key][1].startswith('{"value":')


def test_lake_averages_equal_archive_averages_of_placed_records(spark, folder, sensor_log):
    sums = {}
    for r in sensor_log:
        d = decode(r["value"])
        if d["sensor_id"] is None or d["temporal_aspect"] is None or d["created_at"] is None:
            continue
        total, n = sums.get(d["sensor_id"], (0.0, 0))
        if d["modality"] is not None:
            sums[d["sensor_id"]] = (total + d["modality"], n + 1)
        else:
            sums.setdefault(d["sensor_id"], (total, n))
    want = {k: (round(t / n, 6) if n else None) for k, (t, n) in sums.items()}
    got = {r.sensor_id: (None if r.avg_modality is None else round(r.avg_modality, 6))
           for r in streams.sensor_lake_averages(spark, folder).collect()}
    assert got == want


def test_catalog_diff_keeps_state_between_runs(spark, tmp_path):
    from tributary.plans import reports
    runs = [["a", "b"], ["b", "c", "c"], ["b", "c"]]
    got = [{r.dataset: r.status for r in
            reports.diff_with_state(spark.createDataFrame([(d,) for d in run], "dataset string"), str(tmp_path / "state")).collect()}
           for run in runs]
    assert got == [{"a": "added", "b": "added"}, {"a": "removed", "b": "kept", "c": "added"}, {"b": "kept", "c": "kept"}]


def test_preview_shows_the_first_non_empty_batch(spark, folder):
    first = streams.preview_first_batch(spark, folder)
    full = streams.sensor_windowed_means(spark, folder)
    assert first.columns == full.columns
    # The landed log is one file, so the first non-empty batch already holds every window.
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, full.collect()))


def test_preview_rows_are_table_rows(spark, folder):
    from tributary.plans import reports
    table = Counter(tuple(r.values()) for r in table_rows(folder, "drive_days"))
    for n in (0, 5, 20):
        got = Counter(tuple(r) for r in reports.preview_rows(spark, folder, n).collect())
        assert sum(got.values()) == min(n, sum(table.values()))
        assert all(table[row] >= k for row, k in got.items())


def test_published_sentences_equal_the_split(spark, folder):
    got = {(r.source, r.piece_no): r.sentence for r in streams.sentence_split(spark, folder).collect()}
    assert got == _sentences(folder)


def test_watermarked_means_keep_every_record_of_a_single_batch(spark, folder):
    # The landed log arrives as one micro-batch, so no record is behind the watermark.
    plain = sorted(map(tuple, streams.sensor_windowed_means(spark, folder).collect()))
    marked = streams.sensor_windowed_means_watermarked(spark, folder)
    assert sorted(map(tuple, marked.select("window_start", "window_end", "sensor_id",
                                           "mean_modality").collect())) == plain
