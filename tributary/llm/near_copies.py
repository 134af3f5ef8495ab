"""Group near copies by the bit distance of SimHash fingerprints.

A text's fingerprint is the majority vote of its shingles' hashes, bit by bit.
Distinct fingerprints are compared exactly: numpy compares whole tiles of them
with exclusive-or and bit counts, and tile pairs whose population counts
differ by more than the radius are skipped, since each unit of difference
takes a differing bit.

So that the number of tiles compared doesn't grow with the square of the
corpus, tiles only hold fingerprints that agree in one of ``radius + 1`` bit
ranges. Fingerprints within the radius always agree in at least one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.words import slices
from tributary.session import checkpoint_root

#: Fingerprints in a tile at most.
TILE = 4096
_HASHES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z lower-cased; zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for first in range(0, n, _HASHES_AT_ONCE):
        run = words[first:min(n, first + _HASHES_AT_ONCE) + shingle - 1]
        grams = map(b" ".join, zip(*(run[k:] for k in range(min(shingle, len(words))))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(gram, 42) for gram in grams), np.uint64)
        votes += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle: int = 4, radius: int = 4) -> DataFrame:
    """The group of near copies of each document.

    Returns ``id_column``, ``fingerprint`` (16 hexadecimal digits),
    ``component_id`` (the smallest id reached over links of ``radius`` bits or
    fewer) and ``group_key``, which also tells groups without any id apart.
    One row per input row. Null and empty texts have fingerprint zero and link
    like any other; null ids never become a ``component_id`` unless a group has
    no other.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch["text"]):
                values = np.array([fingerprint(t, shingle) for t in part.to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(part)), pa.array(values.view(np.int64))], names=["id", "fp"])

    id_type = rows.schema["id"].dataType.simpleString()
    prints = rows.mapInArrow(fingerprints, f"id {id_type}, fp long").checkpoint()
    groups = connected_components(links(prints.select("fp").distinct(), radius))
    labelled = (prints.groupBy("fp").agg(F.min("id").alias("first_id"))
                .join(groups.withColumnRenamed("node", "fp"), "fp", "left")
                .withColumn("group_key", F.coalesce("component", "fp")).drop("component"))
    first = labelled.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    return (prints.join(labelled.join(first, "group_key").select("fp", "group_key", "component_id"), "fp")
            .select(F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                    "component_id", "group_key"))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle: int = 4, radius: int = 4) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest id stays, with all its columns.

    Where that id is repeated or null, one of its rows in the group stays.
    """
    groups = near_copy_groups(docs, id_column, text_column, shingle, radius)
    kept = (groups.where(F.col(id_column).eqNullSafe(F.col("component_id")))
            .groupBy("group_key").agg(F.min("component_id").alias("id"), F.min("fingerprint").alias("fingerprint")))
    repeated = docs.groupBy(F.col(id_column).alias("id")).count().where("id IS NULL OR count > 1").select("id")
    if repeated.isEmpty():
        return docs.join(kept.select(F.col("id").alias(id_column)), id_column, "left_semi").select(docs.columns)
    return _one_row_each(docs, kept, id_column, text_column, shingle)


def _one_row_each(docs: DataFrame, kept: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """One row per kept (id, fingerprint), for tables whose ids are null or repeated."""
    digits = F.udf(lambda text: f"{fingerprint(text, shingle):016x}")
    marked = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), digits(F.col(text_column).cast("string")).alias("fingerprint"))
    same = marked["id"].eqNullSafe(kept["id"]) & (marked["fingerprint"] == kept["fingerprint"])
    return (marked.join(kept, same).groupBy("group_key").agg(F.first("row").alias("row")).select("row.*"))


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect the distinct fingerprints ``fp`` within ``radius`` bits.

    Each pair of tiles yields a spanning forest of its links instead of all of
    them, so a large group of near copies gives edges in proportion to its size.
    """
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    ranges = F.array(*(F.struct(F.lit(k).alias("range"), F.expr(f"shiftrightunsigned(fp, {low}) & {(1 << high - low) - 1}L").alias("bits"))
                       for k, (low, high) in enumerate(zip(cuts, cuts[1:]))))
    keyed = (prints.select("fp", F.bit_count("fp").alias("ones"), F.explode(ranges).alias("key"))
             .select("key.range", "key.bits", "ones", "fp"))
    order = ["range", "bits", "ones", "fp"]
    tiles = (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_tiles, "range int, bits long, low int, high int, first long, tile binary").checkpoint())
    alone = tiles.select(F.col("tile").alias("x"), F.lit(None).cast("binary").alias("y")).where(F.length("tile") > 8)
    x, y = tiles.alias("x"), tiles.alias("y")
    other = x.join(y, F.expr(f"""x.range = y.range AND x.bits = y.bits
        AND (x.low, x.first) < (y.low, y.first) AND y.low - x.high <= {radius}"""))
    pairs = alone.union(other.select("x.tile", "y.tile")).repartition(spark_tasks(prints))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [forest(np.frombuffer(x, np.uint64), None if y is None else np.frombuffer(y, np.uint64), radius).view(np.int64)
                     for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist())]
            if found:
                edges = np.concatenate(found)
                yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def spark_tasks(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted fingerprints with equal bits into tiles."""
    names = ["range", "bits", "low", "high", "first", "tile"]
    for batch in batches:
        if not len(batch):
            continue
        kind, bits, ones, fp = (batch[k].to_numpy() for k in range(4))
        new = np.flatnonzero((np.diff(kind) != 0) | (np.diff(bits) != 0)) + 1
        edges = np.concatenate([[0], new, [len(fp)]])
        cuts = np.concatenate([np.arange(a, b, TILE) for a, b in zip(edges, edges[1:])])
        last = np.append(cuts[1:], len(fp)) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(kind[cuts]), pa.array(bits[cuts]), pa.array(ones[cuts]), pa.array(ones[last]), pa.array(fp[cuts]),
             pa.array([fp[a:b + 1].tobytes() for a, b in zip(cuts, last)], pa.binary())], names=names)


def forest(x: np.ndarray, y: np.ndarray | None, radius: int) -> np.ndarray:
    """Edges that connect whatever links within ``radius`` bits connect, in one tile or between two."""
    y = x if y is None else y
    near = np.concatenate([np.bitwise_count(x[k:k + 256, None] ^ y[None, :]) <= radius for k in range(0, len(x), 256)])
    edges = []
    free_rows, free_columns = near.any(axis=1), near.any(axis=0)
    for row in np.flatnonzero(free_rows):
        if not free_rows[row]:
            continue
        free_rows[row], rows = False, np.array([row])
        while len(rows):
            columns = np.flatnonzero(near[rows].any(axis=0) & free_columns)
            free_columns[columns] = False
            edges.append(np.stack([np.full(len(columns), x[row]), y[columns]], axis=1))
            rows = np.flatnonzero(near[:, columns].any(axis=1) & free_rows) if len(columns) else columns
            free_rows[rows] = False
            edges.append(np.stack([np.full(len(rows), x[row]), x[rows]], axis=1))
    out = np.concatenate(edges) if edges else np.empty((0, 2), np.uint64)
    return out[out[:, 0] != out[:, 1]]
