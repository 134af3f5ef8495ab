"""Changed rows between snapshots against a full comparison."""

from __future__ import annotations

import glob
from collections import Counter

import pytest

from oracle import assert_same_rows
from tributary.operators import snapshots
from tributary.plans import reports, reports_sql

SCHEMA = "id long, part string, tags array<string>, value double"
BEFORE = [(k, "a", ["x", None], k / 2) for k in range(300)] + [(None, "a", None, 1.0), (1000, None, [], None), (1000, None, [], None), (1001, "", None, 0.0)]
AFTER = ([(k, "a", ["x", None], k / 2) for k in range(5, 300) if k != 77]
         + [(77, "a", [None, "x"], 38.5), (None, "a", None, 2.0), (1000, None, [], None), (1001, "", None, 0.0), (1002, "b", None, None)])


def full_comparison(before, after):
    sides = []
    for rows in (before, after):
        held = {}
        for row in rows:
            held.setdefault(row[:2], Counter())[repr(row)] += 1
        sides.append(held)
    then, now = sides
    return {(*key, "added" if key not in then else "removed" if key not in now else "changed")
            for key in then.keys() | now.keys() if then.get(key) != now.get(key)}


@pytest.mark.parametrize("levels", [1, 2])
def test_row_changes_match_a_full_comparison(spark, tmp_path, levels):
    for name, rows in (("before", BEFORE), ("after", AFTER), ("none", [])):
        snapshots.store_digests(spark.createDataFrame(rows, SCHEMA), ["id", "part"], f"{tmp_path}/{name}", levels)
    for old, new, want in (("before", "after", full_comparison(BEFORE, AFTER)), ("none", "after", full_comparison([], AFTER)),
                           ("before", "none", full_comparison(BEFORE, [])), ("after", "after", set()), ("none", "none", set())):
        found = snapshots.row_changes(spark, f"{tmp_path}/{old}", f"{tmp_path}/{new}", "id long, part string", levels).collect()
        assert len(found) == len(want) and {tuple(row) for row in found} == want


def test_ranges_with_equal_digests_are_not_read(spark, tmp_path):
    rows = [(k, "a", None, 0.0) for k in range(1000)]
    for name, value in (("before", 0.0), ("after", 1.0)):
        snapshots.store_digests(spark.createDataFrame([*rows[:-1], (999, "a", None, value)], SCHEMA), ["id"], f"{tmp_path}/{name}", 2)
    (changed,) = snapshots.differing_ranges(spark, f"{tmp_path}/before", f"{tmp_path}/after", 2)
    # Reading any other range would fail.
    for path in glob.glob(f"{tmp_path}/*/keys/key_range=*/*.parquet"):
        if f"key_range={changed}/" not in path:
            with open(path, "wb") as file:
                file.write(b"unreadable")
    found = snapshots.row_changes(spark, f"{tmp_path}/before", f"{tmp_path}/after", "id long", 2)
    assert [tuple(row) for row in found.collect()] == [(999, "changed")]


def test_levels_follow_the_size():
    assert [snapshots.levels_for(rows) for rows in (0, 10 ** 7, 10 ** 8, 10 ** 10, 10 ** 13)] == [1, 1, 2, 4, 4]


def test_catalog_entries_match_a_full_comparison(spark, folder):
    assert_same_rows(reports.snapshot_row_changes(spark, folder), folder, reports_sql.SNAPSHOT_ROW_CHANGES)
