"""Merging a lake's small files: same rows before and after, also when a run stops halfway."""

from __future__ import annotations

from collections import Counter

import pytest

from tributary import session
from tributary.plans import streams
from tributary.sinks import lake as lakes

SCHEMA = "id long, note string, place string, day string"
RUNS = [[(k, f"run {run}", "a" if k % 3 else "", "03") for k in range(40)] + [(7, None, "b", "04")] * 2 for run in range(3)]


def held(lake):
    return Counter(tuple(row) for row in lake.read().select("id", "note", "place", "day").collect())


@pytest.fixture
def lake(spark, tmp_path):
    session.checkpoint_root(spark)
    made = lakes.Lake(spark, str(tmp_path / "lake"), SCHEMA, ["place", "day"])
    for rows in RUNS:
        made.add(spark.createDataFrame(rows, SCHEMA))
    return made


def test_merged_files_hold_the_same_rows(spark, lake):
    want = Counter(row for rows in RUNS for row in rows)
    assert held(lake) == want
    assert lake.merge_small_files() and held(lake) == want
    assert {(row.place, row.day): (row.files, row.records) for row in lake.folders().collect()} == {("", "03"): (1, 42), ("a", "03"): (1, 78), ("b", "04"): (1, 6)}
    assert not lake.merge_small_files()
    lake.add(spark.createDataFrame([(1, "late", "a", "03")], SCHEMA))
    lake.add(spark.createDataFrame([], SCHEMA))
    assert lake.merge_small_files() and held(lake) == want + Counter([(1, "late", "a", "03")])


def test_a_stop_before_publishing_changes_nothing(lake, monkeypatch):
    before = held(lake)

    def stop(self, folders):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(lakes.Lake, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            lake.merge_small_files()
    assert held(lake) == before
    assert lake.merge_small_files() and held(lake) == before


def test_a_stop_while_publishing_changes_nothing(lake, tmp_path):
    before = held(lake)
    (tmp_path / "lake/published/version=3/_temporary/0").mkdir(parents=True)
    assert held(lake) == before
    assert lake.merge_small_files() and held(lake) == before


def test_large_folders_get_several_files(spark, lake, monkeypatch):
    size = max(row.bytes for row in lake.folders().groupBy("place").agg({"bytes": "sum"}).withColumnRenamed("sum(bytes)", "bytes").collect())
    monkeypatch.setattr(lakes, "TARGET", size // 3)
    before = held(lake)
    # Spark would join parts as small as these into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert lake.merge_small_files() and held(lake) == before
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert 1 < max(row.files for row in lake.folders().collect()) <= 4


def test_compacted_sensor_lake_has_the_landed_records(spark, folder):
    landed = Counter((r.sensor_id, r.temporal_aspect, r.year, r.month, r.day) for r in streams.sensor_lake_archive(spark, folder).collect())
    merged = streams.lake_compaction(spark, folder).collect()
    assert {tuple(row)[:5]: row.records for row in merged} == landed
    assert len(merged) == len(landed) and {row.files for row in merged} == {1}
