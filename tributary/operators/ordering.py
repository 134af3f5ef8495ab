"""Global order positions without a single-partition window.

A window ordered over the whole table runs in one task. Instead the rows are
range-partitioned on the ordering columns, running sums are taken inside each
range, and each range adds the total of the ranges before it. That per-range
table has one row per shuffle partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import checkpoint_root


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefix_offsets(df: DataFrame, order: Sequence[str | Column], weight: Column | None = None,
                   out: str = "offset", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (default 1) over all rows before this one in ``order``.

    ``order`` must be a total order (unique keys) for the result to be unique.
    The range-partitioned rows are checkpointed so that range bounds and
    partition ids stay fixed even when a lost executor forces recomputation.
    """
    n = _partitions(df, partitions)
    checkpoint_root(df.sparkSession)
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    ranged = (df.withColumn("_w", w)
              .repartitionByRange(n, *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    earlier = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn("_inside", F.coalesce(F.sum("_w").over(earlier), F.lit(0).cast("long")))
    totals = ranged.groupBy("_range").agg(F.sum("_w").alias("_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0).cast("long"))
                          .alias("_base"))
    return (inside.join(F.broadcast(bases), "_range")
            .withColumn(out, F.col("_base") + F.col("_inside"))
            .drop("_w", "_range", "_inside", "_base"))


#: How to sum up a block of rows, and how to add the blocks before it.
_RUNNING = {
    "sum": (F.sum, lambda inside, before: F.coalesce(inside, F.lit(0)) + F.coalesce(before, F.lit(0))),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def running_before(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str | Column],
                   value: Column, how: str = "sum", out: str = "before") -> DataFrame:
    """Add ``out``: the sum, max or min of ``value`` over the earlier rows with the same ``keys``.

    ``block`` is a number that never falls along ``order``. Rows are aggregated
    inside their block and take the rest from a table with one row per block,
    so a key that holds much of the table is spread over many tasks. Without an
    earlier value the result is null, or 0 for sums.
    """
    aggregate, add = _RUNNING[how]
    rows = df.withColumn("_block", block).withColumn("_value", value)
    blocks = rows.groupBy(*keys, "_block").agg(aggregate("_value").alias("_all"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, "_block", aggregate("_all").over(earlier).alias("_blocks_before"))
    inside = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", aggregate("_value").over(inside)).join(blocks, [*keys, "_block"], "left")
            .withColumn(out, add(F.col("_inside"), F.col("_blocks_before")))
            .drop("_block", "_value", "_inside", "_blocks_before"))


def dense_positions(df: DataFrame, order: Sequence[str | Column], out: str = "rank",
                    partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3 ... in ``order`` (a total order), distributed."""
    numbered = prefix_offsets(df, order, out="_before", partitions=partitions)
    return numbered.withColumn(out, (F.col("_before") + 1).cast("int")).drop("_before")


def top_rows(df: DataFrame, k: int, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so only ``k`` rows reach the final window.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def max_gaps(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """Per ``group``: rows, smallest and largest ``value`` and the largest gap between
    consecutive values (null for a single value).

    A window per group would put a group holding a third of all rows in one
    task. Instead rows are range-partitioned on (group, value), gaps are taken
    inside each range, and the gap across each range boundary comes from a
    table with one row per (range, group) present in it.
    """
    n = _partitions(df, partitions)
    checkpoint_root(df.sparkSession)
    ranged = (df.select(group, value).where(F.col(value).isNotNull())
              .repartitionByRange(n, F.col(group), F.col(value))
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    inside = Window.partitionBy("_range", group).orderBy(value)
    gaps = (ranged.withColumn("_gap", F.col(value) - F.lag(value).over(inside))
            .groupBy("_range", group)
            .agg(F.count(F.lit(1)).alias("_rows"), F.min(value).alias("_first"),
                 F.max(value).alias("_last"), F.max("_gap").alias("_inside_gap")))
    before = Window.partitionBy(group).orderBy("_range")
    bridged = gaps.withColumn("_bridge", F.col("_first") - F.lag("_last").over(before))
    return (bridged.groupBy(group)
            .agg(F.sum("_rows").alias("readings"), F.min("_first").alias("first_value"),
                 F.max("_last").alias("last_value"),
                 F.greatest(F.max("_inside_gap"), F.max("_bridge")).alias("max_gap")))
