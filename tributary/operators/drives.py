"""Drive-fleet capacity reports over daily drive statistics (all columns text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.units import capacity_bytes, capacity_gigabytes


def fleet_capacity(drives: DataFrame, day: str = "2023-06-30") -> DataFrame:
    """Drives and total terabytes per model and raw capacity text on one day.

    The filter on ``date`` reaches the Parquet scan. Groups keep the raw text,
    so malformed capacities form their own groups with null sizes.
    """
    groups = (drives.where(F.col("date") == F.lit(day))
              .groupBy("model", "capacity_bytes").agg(F.count(F.lit(1)).alias("count")))
    gb = capacity_gigabytes(capacity_bytes(F.col("capacity_bytes")))
    return (groups.withColumn("capacity_gigabytes", gb)
            .withColumn("total_capacity_terabytes",
                        (F.col("capacity_gigabytes") * F.col("count")).cast("double") / F.lit(1000.0))
            .select("model", "capacity_bytes", "capacity_gigabytes", "total_capacity_terabytes",
                    "count"))


def sorted_report(report: DataFrame) -> DataFrame:
    """The capacity report with the most drives first."""
    return report.orderBy(F.col("count").desc(), F.col("model"), F.col("capacity_bytes"))


def model_totals(drives: DataFrame, day: str = "2023-06-30") -> DataFrame:
    """Drives and total terabytes per model (re-aggregating the per-capacity report)."""
    return (fleet_capacity(drives, day).groupBy("model")
            .agg(F.sum("count").alias("count"),
                 F.sum("total_capacity_terabytes").alias("total_capacity_terabytes")))


def fleet_leaders(drives: DataFrame, day: str = "2023-06-30") -> DataFrame:
    """The model with most drives and the model with most capacity; ties to the smaller name."""
    totals = model_totals(drives, day).where(F.col("model").isNotNull())
    most_drives = totals.agg(F.min_by(F.struct(F.col("model"), F.col("count").cast("double")
                                               .alias("value")),
                                      F.struct((-F.col("count")).alias("k"), F.col("model")))
                             .alias("best"))
    most_capacity = (totals.where(F.col("total_capacity_terabytes").isNotNull())
                     .agg(F.min_by(F.struct(F.col("model"), F.col("total_capacity_terabytes")
                                            .alias("value")),
                                   F.struct((-F.col("total_capacity_terabytes")).alias("k"),
                                            F.col("model"))).alias("best")))
    return (most_drives.select(F.lit("most_drives").alias("measure"), "best.model", "best.value")
            .unionByName(most_capacity.select(F.lit("most_capacity").alias("measure"),
                                              "best.model", "best.value"))
            .where(F.col("model").isNotNull()))


def model_failure_rates(drives: DataFrame) -> DataFrame:
    """Per model over all days: distinct drive-days, drives, failures and annualised failure rate.

    A drive-day is one (date, serial number); rows repeated because a daily
    file was loaded twice count once. The rate is failures per drive-year.
    """
    days = (drives.groupBy("date", "serial_number")
            .agg(F.first("model", ignorenulls=True).alias("model"),
                 F.max(F.col("failure") == F.lit("1")).alias("failed")))
    return (days.groupBy("model")
            .agg(F.count(F.lit(1)).alias("drive_days"),
                 F.count_distinct("serial_number").alias("drives"),
                 F.count_if("failed").alias("failures"))
            .withColumn("annualized_failure_rate",
                        F.col("failures") * F.lit(365.0) / F.col("drive_days")))


SMART_COLUMNS = ("smart_5_raw", "smart_9_raw", "smart_194_raw", "smart_197_raw")


def failure_signals(drives: DataFrame) -> DataFrame:
    """The last SMART values of failed drives beside those of other drives.

    One row per attribute and outcome: the drives whose last report has a
    value, its mean, and the share of values above zero. Text that is no
    64-bit integer counts as no value.
    """
    whole = lambda name: F.when(F.col(name).rlike(r"\A-?[0-9]+\z"), F.col(name)).try_cast("long").alias(name)
    last = (drives.groupBy("serial_number")
            .agg(F.coalesce(F.max(F.col("failure") == "1"), F.lit(False)).alias("failed"),
                 F.max(F.struct("date", *map(whole, SMART_COLUMNS))).alias("last")))
    values = F.array(*(F.struct(F.lit(name).alias("attribute"), F.col(f"last.{name}").alias("value")) for name in SMART_COLUMNS))
    return (last.select("failed", F.inline(values)).groupBy("attribute", "failed")
            .agg(F.count("value").alias("drives"), F.avg("value").alias("mean_value"),
                 F.avg((F.col("value") > 0).cast("double")).alias("above_zero")))


def daily_failures(drives: DataFrame) -> DataFrame:
    """Per day and data center: drives reporting and drives failing, each drive-day once.

    Rows repeated because a daily file was loaded twice collapse on
    (date, serial number) before counting; a null data center is its own group.
    """
    days = (drives.groupBy("date", "serial_number")
            .agg(F.first("datacenter", ignorenulls=True).alias("datacenter"),
                 F.max(F.col("failure") == F.lit("1")).alias("failed")))
    return (days.groupBy("date", "datacenter")
            .agg(F.count(F.lit(1)).alias("drives"),
                 F.count_if("failed").alias("failures"))
            .withColumn("failure_rate", F.col("failures") / F.col("drives")))


def survival(days: DataFrame) -> DataFrame:
    """The share of each model's drives expected to survive each day of power-on age.

    At each age, drives seen then are at risk, whatever happened before; so
    drives that were old when first seen, or left without failing, count rightly.
    """
    hours = F.when(F.col("smart_9_raw").rlike(r"\A[0-9]+\z"), F.col("smart_9_raw").try_cast("bigint"))
    seen = (days.withColumn("_hours", hours).where(F.col("_hours").isNotNull())
            .select("model", "serial_number", F.expr("_hours div 24").alias("age_days"), (F.col("failure") == "1").alias("failed")))
    drives = seen.groupBy("model", "age_days", "serial_number").agg(F.coalesce(F.bool_or("failed"), F.lit(False)).alias("failed"))
    ages = drives.groupBy("model", "age_days").agg(F.count("*").alias("at_risk"), F.count_if("failed").alias("failures"))
    until = Window.partitionBy("model").orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    share = 1 - F.col("failures") / F.col("at_risk")
    return ages.withColumn("survival", F.product(share).over(until))
