"""Rows that changed between two snapshots of a table, found by digests of key ranges.

A digest table keeps one row for each key of a snapshot, in one folder for each
range of key hashes, and a tree of digests over the ranges. Two snapshots are
compared from the top of their trees, so only the folders of ranges that differ
are read. Two contents with the same 64-bit digest are taken as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sinks.files import write_partitioned

#: Each node of the tree has 16 parts, told apart by so many bits of the key's hash.
_BITS = 4
#: At most 65,536 ranges, which also bounds the list of differing ones that the driver holds.
MOST_LEVELS = 4


def levels_for(rows: int, rows_per_range: int = 1_000_000) -> int:
    """Levels of the tree with which a range holds about ``rows_per_range`` rows, or more beyond the most levels."""
    return next((n for n in range(1, MOST_LEVELS) if rows_per_range << n * _BITS >= rows), MOST_LEVELS)


def store_digests(rows: DataFrame, key: Sequence[str], folder: str, levels: int) -> None:
    """Keep the digests of a snapshot in the new ``folder``. Snapshots to be compared need the same ``levels``.

    A key may be null, and may have several rows: their number and contents
    count, not their order. A new column without values changes no digest.
    """
    spark = rows.sparkSession
    content = F.xxhash64(F.to_json(F.struct(*rows.columns)))
    # Sums of half hashes don't overflow, and unlike exclusive-or they tell two equal rows from none.
    per_key = (rows.select(F.struct(*key).alias("key"), content.alias("content")).groupBy("key")
               .agg(F.count("*").alias("rows"), F.sum(F.col("content").bitwiseAND(0xFFFFFFFF)).alias("low"),
                    F.sum(F.shiftrightunsigned("content", 32)).alias("high")))
    name = F.to_json("key")
    write_partitioned(per_key.select("key", F.xxhash64(name, "rows", "low", "high").alias("digest"),
                                     F.shiftrightunsigned(F.xxhash64(name), 64 - _BITS * levels).alias("key_range")), f"{folder}/keys", ["key_range"])
    ranges = (spark.read.schema("digest long, key_range long").parquet(f"{folder}/keys")
              .groupBy("key_range").agg(F.count("*").alias("keys"), F.bit_xor("digest").alias("digest")))
    nodes = F.array(*(F.struct(F.lit(level).alias("level"), F.shiftright("key_range", _BITS * (levels - level)).alias("node")) for level in range(levels + 1)))
    tree = (ranges.select(F.explode(nodes).alias("at"), "keys", "digest").groupBy("at.level", "at.node")
            .agg(F.sum("keys").alias("keys"), F.bit_xor("digest").alias("digest")))
    tree.coalesce(1).sortWithinPartitions("level", "node").write.parquet(f"{folder}/tree")


def differing_ranges(spark: SparkSession, before: str, after: str, levels: int) -> list[int]:
    """The key ranges in which two snapshots differ, found from the top of their trees."""
    both = [spark.read.parquet(f"{folder}/tree") for folder in (before, after)]
    nodes = [0]
    for level in range(levels + 1):
        here = [tree.where((F.col("level") == level) & F.col("node").isin(nodes)).select("node", "keys", "digest") for tree in both]
        # A node that both trees have with equal digests comes twice, any other row once.
        differ = here[0].unionAll(here[1]).groupBy("node", "keys", "digest").count().where("count = 1").select("node").distinct()
        found = [row.node for row in differ.collect()]
        if not found or level == levels:
            return sorted(found)
        nodes = [node << _BITS | part for node in found for part in range(1 << _BITS)]
    return []


def row_changes(spark: SparkSession, before: str, after: str, key_schema: str, levels: int) -> DataFrame:
    """Keys whose rows were added, removed or changed between two snapshots, with ``change``.

    ``key_schema`` gives the key's columns with their types, like ``id long``.
    """
    ranges = differing_ranges(spark, before, after, levels)
    schema = f"key struct<{key_schema}>, digest long, key_range long"
    then, now = (spark.read.schema(schema).parquet(f"{folder}/keys").where(F.col("key_range").isin(ranges)) for folder in (before, after))
    nothing = F.lit(None).cast("long")
    sides = then.select("key", F.col("digest").alias("then"), nothing.alias("now")).unionAll(now.select("key", nothing, "digest"))
    change = F.when(F.col("then").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return (sides.groupBy("key").agg(F.max("then").alias("then"), F.max("now").alias("now"))
            .where(~F.col("then").eqNullSafe(F.col("now"))).select("key.*", change.alias("change")))
