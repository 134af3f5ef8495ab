"""Relational reports: experiment results joined with their experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def experiment_analysis(results: DataFrame, experiments: DataFrame) -> DataFrame:
    """Mean result value per experiment and validity flag, with the experiment's creation time.

    Results are pre-aggregated per (experiment, flag) before the inner join,
    so the join sees one row per group instead of every result, and orphans
    and experiments without results drop out in the join.
    """
    means = results.groupBy("experiment_id", "valid").agg(F.avg("value").alias("avg_value"))
    runs = experiments.select(F.col("id").alias("experiment_id"), "created_date")
    return (means.join(runs, "experiment_id", "inner")
            .select("experiment_id", "created_date", "valid", "avg_value"))


def experiment_spread(results: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per experiment and validity flag: results, minimum, maximum, mean and sample standard
    deviation of the values, for experiments that exist (orphaned results drop out)."""
    stats = (results.groupBy("experiment_id", "valid")
             .agg(F.count(F.lit(1)).alias("results"), F.min("value").alias("min_value"),
                  F.max("value").alias("max_value"), F.avg("value").alias("avg_value"),
                  F.stddev_samp("value").alias("stddev_value")))
    runs = experiments.select(F.col("id").alias("experiment_id"))
    return stats.join(runs, "experiment_id", "left_semi")
