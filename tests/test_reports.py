"""Telemetry and report jobs checked against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from conftest import table_rows
from oracle import assert_same_rows
from tributary.plans import reports, reports_sql, telemetry, telemetry_sql

CASES = [
    (telemetry.sensor_averages, telemetry_sql.SENSOR_AVERAGES),
    (telemetry.sensor_averages_direct, telemetry_sql.SENSOR_AVERAGES),
    (telemetry.violation_counts, telemetry_sql.VIOLATION_COUNTS),
    (telemetry.sensor_aspect_means, telemetry_sql.SENSOR_ASPECT_MEANS),
    (telemetry.sensor_daily_means, telemetry_sql.SENSOR_DAILY_MEANS),
    (telemetry.late_record_counts, telemetry_sql.LATE_RECORD_COUNTS),
    (telemetry.filter_sensor_field, telemetry_sql.FILTER_SENSOR_FIELD),
    (telemetry.sensor_gap_report, telemetry_sql.SENSOR_GAP_REPORT),
    (telemetry.sensor_unit_report, telemetry_sql.SENSOR_UNIT_REPORT),
    (reports.model_failure_rates, reports_sql.MODEL_FAILURE_RATES),
    (reports.drive_daily_failures, reports_sql.DRIVE_DAILY_FAILURES),
    (reports.log_end_offsets, telemetry_sql.LOG_END_OFFSETS),
    (reports.consumer_lag, telemetry_sql.CONSUMER_LAG),
    (reports.redelivery_report, telemetry_sql.REDELIVERY_REPORT),
    (reports.fleet_capacity, reports_sql.FLEET_CAPACITY),
    (reports.model_totals, reports_sql.MODEL_TOTALS),
    (reports.experiment_analysis, reports_sql.EXPERIMENT_ANALYSIS),
    (reports.experiment_result_spread, reports_sql.EXPERIMENT_RESULT_SPREAD),
    (reports.latest_by_key, reports_sql.LATEST_BY_KEY),
    (reports.key_lookup, reports_sql.KEY_LOOKUP),
    (reports.group_members, reports_sql.GROUP_MEMBERS),
    (reports.enrolled_members, reports_sql.ENROLLED_MEMBERS),
    (reports.enrolled_without_account, reports_sql.ENROLLED_WITHOUT_ACCOUNT),
    (reports.accounts_without_group, reports_sql.ACCOUNTS_WITHOUT_GROUP),
    (reports.group_mail_assignment, reports_sql.GROUP_MAIL_ASSIGNMENT),
    (reports.diff_snapshots, reports_sql.DIFF_SNAPSHOTS),
    (reports.lineage_upstreams, reports_sql.LINEAGE_UPSTREAMS),
    (reports.column_upstreams, reports_sql.COLUMN_UPSTREAMS),
    (reports.usage_by_domain, reports_sql.USAGE_BY_DOMAIN),
    (reports.dataset_view_counts, reports_sql.DATASET_VIEW_COUNTS),
    (reports.lag_history, telemetry_sql.LAG_HISTORY),
    (telemetry.prediction_errors, telemetry_sql.PREDICTION_ERRORS),
    (reports.failure_signals, reports_sql.FAILURE_SIGNALS),
    (reports.key_history, reports_sql.KEY_HISTORY),
    (reports.tag_exposure, reports_sql.TAG_EXPOSURE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)


def test_fleet_leaders(spark, folder):
    rows = {r.measure: (r.model, r.value) for r in reports.fleet_leaders(spark, folder).collect()}
    totals = {r.model: (r["count"], r.total_capacity_terabytes)
              for r in reports.model_totals(spark, folder).collect() if r.model is not None}
    most = max(totals.items(), key=lambda kv: (kv[1][0], [-ord(c) for c in kv[0]]))
    assert rows["most_drives"] == (most[0], float(most[1][0]))
    best_tb = max(v[1] for v in totals.values() if v[1] is not None)
    leader = min(m for m, v in totals.items() if v[1] == best_tb)
    assert rows["most_capacity"][0] == leader


def test_validate_readings_one_row_per_record(spark, folder):
    rows = telemetry.validate_readings(spark, folder).collect()
    log = [r for r in table_rows(folder, "topic_log") if r["topic"] == "sensor_ingestion"]
    assert len(rows) == len(log)
    for r in rows:
        assert r.violations == ["unparseable"] or "unparseable" not in r.violations


def test_filter_payload_regex_is_a_text_prefix(spark, folder):
    import json
    import re
    got = {(r.partition, r.offset) for r in telemetry.filter_payload_regex(spark, folder).collect()}
    want = set()
    for r in table_rows(folder, "topic_log"):
        if r["topic"] != "sensor_ingestion" or not r["value"]:
            continue
        try:
            value = json.loads(r["value"].decode("utf-8"))
        except ValueError:
            continue
        if isinstance(value, dict) and isinstance(value.get("payload"), str) \
                and re.match(r'\{"sensor_id": *6', value["payload"]):
            want.add((r["partition"], r["offset"]))
    assert got == want


def test_encode_envelopes_round_trip(spark, folder):
    from tributary.operators import telemetry as ops
    encoded = telemetry.encode_envelopes(spark, folder)
    decoded = ops.decode_sensor_records(
        encoded.selectExpr("partition", "offset", "CAST(key AS BINARY) AS key",
                           "CAST(value AS BINARY) AS value"))
    original = telemetry.decoded_records(spark, folder)
    cols = ["partition", "offset", "correlation_id", "created_at", "sensor_id", "modality", "unit",
            "temporal_aspect"]
    assert sorted(map(tuple, decoded.select(cols).collect())) == \
        sorted(map(tuple, original.join(encoded.select("partition", "offset"), ["partition", "offset"])
                   .select(cols).collect()))


def test_table_import_every_id_once(spark, folder):
    rows = reports.table_import(spark, folder, splits=3).collect()
    assert sorted((r.id, r.created_date) for r in rows) == sorted(
        (r["id"], r["created_date"].strftime("%Y-%m-%d %H:%M:%S")) for r in table_rows(folder, "experiments"))


def test_results_table_load_is_rerunnable(spark, folder):
    rows = reports.results_table_load(spark, folder).collect()
    key = lambda r: r["id"]
    assert sorted((r.asDict() for r in rows), key=key) == sorted(table_rows(folder, "results"), key=key)


def test_profile_tables(spark, folder):
    got = {r.dataset: (r.row_count, r.column_count) for r in reports.profile_tables(spark, folder).collect()}
    assert {"topic_log", "drive_days", "results"} <= got.keys()
    for name, (rows, cols) in got.items():
        table = table_rows(folder, name)
        assert rows == len(table)
        assert cols == (len(table[0]) if table else cols)


def test_clean_topic_matches_reference_sql(spark, folder):
    rows = telemetry.clean_sensor_topic(spark, folder)
    assert_same_rows(rows.drop("correlation_id", "created_at"), folder, telemetry_sql.CLEAN_SENSOR_TOPIC)
    stored = rows.select("correlation_id", "created_at").collect()
    assert all(r.correlation_id is not None and r.created_at is not None for r in stored)
