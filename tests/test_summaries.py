"""Reports that add up from summaries, catalog changes and lineage. Small rows are made up for the tests."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import table_rows
from oracle import assert_same_rows, duckdb_rows
from tributary.operators import metadata, profiles, wordtrends
from tributary.plans import reports, reports_sql
from tributary.sources.tables import read_table

JOBS = {"drive_survival": reports_sql.DRIVE_SURVIVAL, "change_impact": reports_sql.CHANGE_IMPACT,
        "catalog_changes": reports_sql.CATALOG_CHANGES, "schema_changes": reports_sql.SCHEMA_CHANGES}


@pytest.mark.parametrize("name", JOBS)
def test_reports_match_reference_sql(spark, folder, name):
    assert_same_rows(getattr(reports, name)(spark, folder), folder, JOBS[name])


def check_profile(row, values):
    known = [v for v in values if v is not None]
    assert (row.row_count, row.null_count) == (len(values), len(values) - len(known))
    if known and isinstance(known[0], list):
        assert row.distinct_count is None
    else:
        distinct = len(set(known))
        assert abs(row.distinct_count - distinct) <= (0 if distinct <= 100 else 0.05 * distinct), row
    numbers = sorted(v for v in known if isinstance(v, (int, float)) and not isinstance(v, bool) and not math.isnan(v))
    for share, quartile in ((0.25, row.lower_quartile), (0.5, row.median), (0.75, row.upper_quartile)):
        if not numbers:
            assert quartile is None
        else:
            assert sum(v <= quartile for v in numbers) >= (share - 0.02) * len(numbers)
            assert sum(v >= quartile for v in numbers) >= (0.98 - share) * len(numbers)


def test_column_profiles_stay_within_their_errors(spark, folder):
    got = reports.column_profiles(spark, folder, ("drive_days", "results", "assets", "lexicon", "kv_changes")).collect()
    for name in {row.dataset for row in got}:
        rows = table_rows(folder, name)
        found = {row.column: row for row in got if row.dataset == name}
        assert set(found) == set(rows[0])
        for column, row in found.items():
            check_profile(row, [r[column] for r in rows])


def test_profiles_of_parts_add_up_without_the_old_rows(spark, tmp_path):
    values = [None, "", "", "é", *map(str, range(60))], [math.nan, 0.0, -5.0, None, *map(float, range(60))]
    rows = spark.createDataFrame(list(zip(*values)), "`a b` string, n double").repartition(2)
    for n in range(3):
        profiles.add_loads({"t": rows.where(F.pmod(F.xxhash64("a b"), F.lit(3)) == n), "empty": rows.where("false")}, str(tmp_path))
    found = {(r.dataset, r.column): r for r in profiles.column_profiles(spark.read.schema(profiles.SUMMARY_SCHEMA).parquet(str(tmp_path))).collect()}
    check_profile(found["t", "a b"], values[0])
    check_profile(found["t", "n"], [v for v in values[1] if v is None or not math.isnan(v)] + [math.nan])
    check_profile(found["empty", "n"], [])


def test_words_left_out_of_summaries_bound_the_error(spark):
    texts = [("2024-03-05", "a " * 50 + "b " * 49 + "c"), ("2024-03-06", "c " * 60 + "b"), ("2024-03-08", "d")]
    days = spark.createDataFrame(texts, "day string, text string").withColumn("day", F.to_date("day"))
    summaries = wordtrends.daily_words(days, least_share=0.02)
    assert summaries.count() == 4
    assert [tuple(r) for r in wordtrends.top_words_of(summaries, "2024-03-05", "2024-03-07", 2).collect()] == [(1, "c", 60), (2, "a", 50)]


def test_long_chains_and_cycles_take_few_rounds(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame
    rounds, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *args: rounds.append(1) or checkpoint(self, *args))
    chain = spark.range(499).select(F.col("id").alias("node"), (F.col("id") + 1).alias("up"))
    reached = metadata.transitive_upstreams(chain, ["node"], ["up"], None)
    assert reached.where("depth = up - node").count() == reached.count() == 500 * 499 // 2
    assert len(rounds) <= 10
    ring = spark.range(7).select(F.col("id").alias("node"), ((F.col("id") + 1) % 7).alias("up"))
    for limit in (None, 3, 5):
        found = {(r.node, r.up): r.depth for r in metadata.transitive_upstreams(ring, ["node"], ["up"], limit).collect()}
        assert found == {(a, (a + d) % 7): d for a in range(7) for d in range(1, (limit or 6) + 1)}


def test_impact_of_changes_with_cycles_gaps_and_repeats(spark, monkeypatch):
    rows = [(1, "old", ["x"], None), (2, "a", ["x", None, "x"], ["c", "c", None]), (2, "b", None, ["a", "gone", "b"]), (2, "c", ["y"], ["b"]),
            (2, "d", ["x"], ["a"]), (2, "d", ["x"], ["a"]), (2, "e", [], []), (2, None, ["z"], ["a"])]
    assets = spark.createDataFrame(rows, "snapshot bigint, dataset string, owners array<string>, upstreams array<string>")
    views = spark.createDataFrame([("d", "v"), ("d", "v"), ("a", "v"), ("a", "x"), ("gone", "w"), ("e", None), (None, "w")], "entityUrn string, actorUrn string")
    linked, search = [], metadata.transitive_upstreams
    monkeypatch.setattr(metadata, "transitive_upstreams", lambda edges, *args: linked.extend(edges.dtypes) or search(edges, *args))
    assert sorted(map(tuple, metadata.change_impact(assets, views).collect())) == [("a", 3, 2, 2), ("b", 3, 2, 2), ("c", 3, 2, 2), ("d", 0, 1, 1), ("e", 0, 0, 0)]
    # Names in the many pairs of datasets would make up most of what is shuffled.
    assert {kind for _, kind in linked} == {"bigint"}
