"""Key-value state from a log of SET changes: last write (largest sequence) wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.ordering import running_before


def latest_by_key(changes: DataFrame, key: str = "key", value: str = "value",
                  order: str = "seq") -> DataFrame:
    """One row per key with the value and sequence number of its latest change.

    ``max_by`` keeps a partial aggregate per key on the map side, so a hot key
    costs one partial row per input partition rather than a shuffle of all its
    changes.
    """
    latest = changes.groupBy(key).agg(F.max_by(F.struct(F.col(value).alias("v"), F.col(order).alias("s")),
                                               F.col(order)).alias("_latest"))
    return latest.select(key, F.col("_latest.v").alias(value), F.col("_latest.s").alias(order))


def key_lookup(spark: SparkSession, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current value of each listed key; ``found`` is false for keys never set.

    The change log is filtered to the listed keys at the scan before the
    latest value is taken, so a lookup never aggregates the whole log.
    """
    wanted_keys = list(dict.fromkeys(keys))
    wanted = spark.createDataFrame([(k,) for k in wanted_keys], "key string")
    current = latest_by_key(changes.where(F.col("key").isin(wanted_keys)))
    return (wanted.join(current.select("key", "value", F.lit(True).alias("found")), "key", "left")
            .select("key", "value", F.coalesce(F.col("found"), F.lit(False)).alias("found")))


def key_history(changes: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Every value each key has held: from the change that set it to the next different one.

    A change that sets the value a key already holds starts nothing new, and so
    neither does a change delivered twice. Changes are compared in blocks of
    ``block`` sequence numbers, so a busy key is spread over many tasks.
    """
    rows = changes.select("key", "value", "seq")
    held = running_before(rows, ["key"], F.expr(f"seq div {block}"), ["seq"], F.struct("seq", "value"), "max", "held")
    starts = held.where(F.col("held").isNull() | ~F.col("held.value").eqNullSafe(F.col("value"))).drop("held")
    return (running_before(starts, ["key"], -F.expr(f"seq div {block}"), [F.col("seq").desc()], F.col("seq"), "min", "to_seq")
            .select("key", "value", F.col("seq").alias("from_seq"), "to_seq"))
