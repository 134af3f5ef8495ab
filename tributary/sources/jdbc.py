"""Relational database tables read over JDBC in parallel key ranges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table_ranges(spark: SparkSession, url: str, table: str, column: str, splits: int,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` as up to ``splits`` parallel queries over ranges of the integer ``column`` with about equally many rows.

    The column is read once by even steps from its least to its greatest value,
    which gives the bounds of the ranges. Rows without a key come with the first.
    """
    props = dict(properties or {})
    ends = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=props).first()
    if ends is None or ends[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    low, high = int(ends[0]), int(ends[1])
    steps = range_conditions(column, sorted({low + (high - low + 1) * k // splits for k in range(1, splits)} - {low}))
    keys = spark.read.jdbc(url, f"(SELECT {column} FROM {table}) k", predicates=steps, properties=props)
    return spark.read.jdbc(url, table, predicates=range_conditions(column, even_bounds(keys, keys.columns[0], splits)), properties=props)


def key_ranges(df: DataFrame, column: str, splits: int) -> DataFrame:
    """The same split for a table already readable by Spark: one filtered read per range of an integer key.

    Each filter reaches the scan, and nothing is shuffled.
    """
    return reduce(DataFrame.union, [df.where(condition) for condition in range_conditions(f"`{column}`", even_bounds(df, column, splits))])


def even_bounds(df: DataFrame, column: str, splits: int) -> list[int]:
    """Keys at which to cut a table into ``splits`` ranges, from approximate quantiles of the key.

    A range holds at most a fiftieth of its share too much, unless a single key has more rows.
    """
    shares = [k / splits for k in range(1, splits)]
    cuts = df.agg(F.percentile_approx(column, shares, 100 * splits)).first()[0] if shares else None
    return sorted({int(cut) + 1 for cut in cuts or []})


def range_conditions(column: str, bounds: Sequence[int]) -> list[str]:
    """SQL conditions that each row meets one of: the ranges between ``bounds``. Null keys belong to the first."""
    if not bounds:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    return [f"{column} < {bounds[0]} OR {column} IS NULL", *between, f"{column} >= {bounds[-1]}"]
