"""Column functions and the distributed numbering on small inputs built here, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brute import tokens as py_tokens
from tributary.functions.text import MODES, tokens
from tributary.functions.units import capacity_bytes, capacity_gigabytes
from tributary.operators.ordering import dense_positions, prefix_offsets

ODD_LINES = [
    "", " ", "  ", "a", " a", "a ", "a  b", "a\tb", "a\u00a0b", "a\u2007b", "a\u202fb", "a\u0085b",
    "a\u3000b", "a\u2028b", "a\r", "a\x1cb", "tab\t", "nbsp\u00a0", "caf\u00e9 The the.",
    "x\u1680y", "\t lead", "trail \t\r", "many   spaces  here ", "\u2000\u2001\u200a",
    'comma,quote"', "a\u2003b", "end\u2003", "end\u3000", "x\u205f", "x\x1f", "x\x0b\x0c",
]


@pytest.mark.parametrize("mode", MODES)
def test_tokens_match_plain_python(spark, mode):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(ODD_LINES)], "i int, line string")
    got = {r.i: list(r.t) for r in df.select("i", tokens(F.col("line"), mode).alias("t")).collect()}
    assert got == {i: py_tokens(s, mode) for i, s in enumerate(ODD_LINES)}




def test_capacity_units(spark):
    rows = [("14000519643136",), ("500107862016",), ("-1",), ("n/a",), (None,), ("+5",), (" 1",),
            ("99999999999999999999",)]
    df = spark.createDataFrame(rows, "c string")
    got = [tuple(r) for r in df.select(capacity_bytes(F.col("c")).alias("b"))
           .select("b", capacity_gigabytes(F.col("b"))).collect()]
    assert got == [(14000519643136, 14000), (500107862016, 500), (-1, -1), (None, None),
                   (None, None), (None, None), (None, None), (None, None)]


def test_positions_are_gapless_under_a_hot_key(spark):
    # One source holds most rows, so its rows span several ranges.
    rows = [("hot", n) for n in range(3000)] + [(f"s{k:02d}", n) for k in range(20) for n in range(15)]
    df = spark.createDataFrame(rows, "source string, line_no int").repartition(7)
    numbered = dense_positions(df, [F.col("source"), F.col("line_no")], partitions=5).collect()
    order = sorted(rows, key=lambda r: (r[0].encode(), r[1]))
    assert sorted((r.rank, r.source, r.line_no) for r in numbered) == \
        [(i, s, n) for i, (s, n) in enumerate(order, start=1)]


def test_weighted_offsets(spark):
    df = spark.createDataFrame([(k, k % 3) for k in range(200)], "k int, w int")
    got = {r.k: r.offset for r in prefix_offsets(df, [F.col("k")], weight=F.col("w"), partitions=4)
           .collect()}
    running, want = 0, {}
    for k in range(200):
        want[k] = running
        running += k % 3
    assert got == want


def test_chunked_assembly_keeps_order(spark, monkeypatch):
    from tributary.operators import text as ops
    monkeypatch.setattr(ops, "CHUNK_ROWS", 2)
    lines = ([("a", n, f"w{n} " + ("end." if n % 7 == 0 else "more")) for n in range(1, 30)]
             + [("b", n, f"no stop {n}") for n in range(1, 12)] + [("c", 1, "")])
    df = spark.createDataFrame(lines, "source string, line_no int, line string")
    texts = {}
    for s, _, line in sorted(lines, key=lambda r: (r[0], r[1])):
        texts[s] = texts.get(s, "") + line + "\n"
    files = {r.source: (r.line_count, r.text) for r in ops.assemble_files(df).collect()}
    assert files == {s: (t.count("\n"), t) for s, t in texts.items()}
    pieces = ops.sentence_pieces(df)
    got = {}
    for r in pieces.collect():
        got.setdefault(r.source, {})[r.piece_no] = r.sentence
    assert {s: [p[i] for i in sorted(p)] for s, p in got.items()} == \
        {s: t.split(".") for s, t in texts.items()}
    rebuilt = {r.source: r.text for r in ops.reassemble(pieces).collect()}
    assert rebuilt == texts


def test_max_gaps_bridge_range_boundaries(spark):
    from tributary.operators.ordering import max_gaps
    hot = [("hot", float(v)) for v in [0, 1, 1, 3, 10, 11, 30, 31, 32, 60] * 20]
    rows = hot + [("solo", 5.0), ("pair", 2.0), ("pair", 9.5), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    got = {r.g: (r.readings, r.first_value, r.last_value, r.max_gap)
           for r in max_gaps(df, "g", "v", partitions=6).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        if not vals:
            continue
        gaps = [b - a for a, b in zip(vals, vals[1:])]
        want[g] = (len(vals), vals[0], vals[-1], max(gaps) if gaps else None)
    assert got == want


def test_utc_date_ignores_session_time_zone(spark):
    from tributary.functions.envelope import utc_date
    df = spark.createDataFrame([(1709596799.9,), (1709596800.0,), (-0.5,)], "s double")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [str(r.d) for r in df.select(utc_date(F.col("s")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2024-03-04", "2024-03-05", "1969-12-31"]


def test_utc_text_ignores_session_time_zone(spark):
    from datetime import datetime, timezone
    from tributary.functions.envelope import utc_text
    df = spark.createDataFrame([(datetime(2024, 1, 8, 23, 30, 5, tzinfo=timezone.utc),)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(utc_text(F.col("t")).alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == "2024-01-08 23:30:05"


def test_decoding_takes_only_json_numbers_and_whole_objects(spark):
    from tributary.functions import envelope
    from tributary.operators.telemetry import event_time
    # Made-up messages: a number given as text, text after an object, and a time beyond all calendars.
    rows = spark.createDataFrame([('{"created_at": "NaN"}', 1e300), ('{"created_at": 5} junk', 1.7e18), ('{"created_at": 5}', 86400.0)],
                                 "value string, created_at double")
    got = rows.select(envelope.decode_envelope(rows.value)["created_at"].alias("number"), envelope.is_json_object(rows.value).alias("whole"),
                      envelope.utc_date(rows.created_at).cast("string").alias("day"), event_time().isNull().alias("no_time")).collect()
    assert got[0].number is None and [r.whole for r in got] == [True, False, True]
    assert [(r.day, r.no_time) for r in got] == [(None, True), (None, True), ("1970-01-02", False)]


#: Made-up envelopes that are no strict JSON, or hold other types than text.
_READING = '{"sensor_id": 1, "modality": 5, "unit": "MW", "temporal_aspect": "real_time"}'
ODD_ENVELOPES = [
    "{'payload': {'sensor_id': 1}}", f'{{"payload": {_READING}}}', f'{{"payload": {_READING}}} more', f'{{"payload": {_READING}}}]',
    f'{{"payload": {_READING}}}, {{}}', '{"payload": "{\'sensor_id\': 1}"}', '{"payload": 7, "correlation_id": 12}',
    '{"payload": [1], "correlation_id": ["a"], "schema_version": 1.5}', '{"payload": {"sensor_id": "2", "unit": 7, "temporal_aspect": ["x"], "modality": "3"}}',
    '{"payload": {"sensor_id": true, "unit": ["MW"], "modality": true}, "correlation_id": true, "created_at": true}', "[]", "[{}]", "5", "null", "", " {} ", None,
    '{"payload": "{}", "payload": "{\\"unit\\": \\"kW\\"}", "created_at": -1e30, "schema_version": 99999999999}']


def test_decoding_matches_a_strict_parser(spark):
    from brute import decode, violations
    from tributary.operators import telemetry
    rows = spark.createDataFrame(list(enumerate(ODD_ENVELOPES)), "offset long, value string").selectExpr(
        "offset", "0 AS partition", "CAST(NULL AS BINARY) AS key", "CAST(value AS BINARY) AS value")
    checked = telemetry.validate_readings(telemetry.decode_sensor_records(rows))
    for row in checked.collect():
        text = ODD_ENVELOPES[row.offset]
        want = decode(None if text is None else text.encode())
        for name in ("is_object", "payload_is_object", "correlation_id", "created_at", "sensor_id", "modality", "unit", "temporal_aspect"):
            assert row[name] == want[name], (text, name)
        assert row.violations == violations(want), text


def test_view_events_need_text_names(spark):
    from tributary.operators.metadata import view_events
    rows = spark.createDataFrame([('{"entityUrn": "a", "actorUrn": 5, "timestamp": 7}',), ('{"entityUrn": 12}',), ("{'entityUrn': 'b'}",)], "value string")
    assert [tuple(r) for r in view_events(rows.selectExpr("value", "'usage_events' AS topic")).collect()] == [(None, "a", None, None, 7)]


def test_line_ends_and_odd_tokens_stay_in_their_fields(spark, tmp_path):
    from tributary.functions.units import capacity_bytes
    from tributary.sinks.exports import export_and_read_back
    from tributary.sources.catalog import drive_csv_table
    rows = spark.createDataFrame([("d", "s", "two\nlines", "5000000000\n")], "date string, serial_number string, model string, capacity_bytes string")
    rows.write.options(header=True, ignoreTrailingWhiteSpace=False).csv(f"{tmp_path}/daily")
    table = drive_csv_table(spark, f"{tmp_path}/daily", "line_ends", "daily_" + tmp_path.name.replace("-", "_"))
    assert table.collect() == rows.collect()
    assert rows.select(capacity_bytes(rows.capacity_bytes)).first()[0] is None
    words = ["\0", "", "null", '"', "a\rb", "\\", ","]
    counts = spark.createDataFrame([(word, 1) for word in words], "word string, count long")
    back = export_and_read_back(counts, f"{tmp_path}/exports").groupBy("format").agg({"word": "collect_list"}).collect()
    assert len(back) == 4 and all(sorted(words) == sorted(found) for _, found in back)


def test_times_far_off_do_not_stop_a_job(spark, tmp_path):
    import json
    from tributary.plans import telemetry
    payload = json.loads(_READING)
    made = [(json.dumps({"payload": payload | {"temporal_aspect": aspect}, "created_at": at, "correlation_id": "c"}), n)
            for n, (at, aspect) in enumerate([(5.0, "edge_prediction"), (9.0, "real_time"), (-1e30, "real_time"), (1e30, "real_time"), (1e300, "edge_prediction")])]
    (spark.createDataFrame(made, "value string, offset long")
     .selectExpr("CAST('1' AS BINARY) AS key", "CAST(value AS BINARY) AS value", "'sensor_ingestion' AS topic", "0 AS partition", "offset",
                 "TIMESTAMP '2024-03-04' AS timestamp").write.parquet(f"{tmp_path}/topic_log.parquet"))
    assert [tuple(r) for r in telemetry.prediction_errors(spark, str(tmp_path)).collect()] == [("1", 2, 1, 0.0, 0.0)]
    for job in (telemetry.sensor_averages, telemetry.sensor_daily_means, telemetry.late_record_counts, telemetry.sensor_gap_report,
                telemetry.clean_sensor_topic, telemetry.validate_readings, telemetry.encode_envelopes):
        assert job(spark, str(tmp_path)).count() > 0
