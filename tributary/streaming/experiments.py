"""Joining measurements with their experiments while both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = "id bigint, experiment_id bigint, created_date timestamp, measured_at timestamp, value double, valid boolean"


def live_results(measurements: DataFrame, experiments: DataFrame, limit: str = "24 hours", delay: str = "1 hour") -> DataFrame:
    """Each measurement with the creation time of its experiment, in whichever order the two streams bring them.

    Times may lie at most ``limit`` apart. A match is published at once. A
    measurement without one is published with a null time when its limit has
    passed on both streams; both sides are forgotten then. Each stream is at
    most ``delay`` out of order, and the slower one sets the time.
    """
    runs = (experiments.select(F.col("id").alias("_run"), "created_date").withWatermark("created_date", delay))
    measured = measurements.select("id", "experiment_id", "measured_at", "value", "valid").withWatermark("measured_at", delay)
    near = F.expr(f"experiment_id = _run AND created_date >= measured_at - INTERVAL {limit} AND created_date <= measured_at + INTERVAL {limit}")
    return measured.join(runs, near, "left_outer").select("id", "experiment_id", "created_date", "measured_at", "value", "valid")


def unmatched(measurements: DataFrame, published: DataFrame) -> DataFrame:
    """Measurements that still wait when both streams have ended: they have no experiment, as matches are published at once."""
    return (measurements.join(published.select("id"), "id", "left_anti")
            .select("id", "experiment_id", F.lit(None).cast("timestamp").alias("created_date"), "measured_at", "value", "valid"))
