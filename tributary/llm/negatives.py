"""Mine hard negatives: rows of other labels that are close to an anchor, but clearly less so than its positives.

Scores are inner products of whole-number vectors. Most rows needn't be scored.
Each row is stored with a one-bit code, the signs of its rotated vector, and
its alignment, the cosine between code and vector. Of the row's direction only
the share along the code is known; the rest is orthogonal to it, so by Cauchy
and Schwarz it can't add more to a score than its length times what the anchor
has outside the code. Counting bits against the anchor's rotated vector, cut to
levels of a few bits, thus bounds each score from both sides. Only rows whose
bounds reach what is searched for are scored.

Rows and anchors are dealt into tiles of bounded size by their id, and each task
compares one tile of anchors with one of rows. Every tile gives only its best,
and the best of all tiles are ranked last, so neither a frequent label nor a
popular anchor is one task's work.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a tile of each side, on average.
TILE = 4096
#: Bits of the anchors' levels.
LEVEL_BITS = 5
#: Scores stay exact as long as no scaled component is larger.
LARGEST = 1 << 20
_FOUND = ("anchor_id", "positive_id", "positive_score", "found_id", "score")


def mine(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, k: int = 10,
         low: tuple[int, int] = (30, 100), high: tuple[int, int] = (90, 100), tile: int = TILE) -> DataFrame:
    """The ``k`` best negatives for each anchor and each of its ``positives`` best rows of the same label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; components become
    ``floor(scale * x)``. A negative has another label and a score from
    ``low[0]/low[1]`` to ``high[0]/high[1]`` of the positive's. Higher scores come
    first, ties by id. Gives ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a vector take no part, nor do those with a
    component that is null, not finite or beyond :data:`LARGEST` after scaling. Of
    rows with the same id one counts, that of the smallest label and vector.
    Shorter vectors are as if filled up with zeros.
    """
    rows = _usable(vectors, scale)
    size = rows.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"), F.max(F.size("vector")).alias("length")).first()
    parts, tiles = (max(1, ceil(n / tile)) for n in (size.anchors, size.rows))
    length = max(1, size.length or 0)
    place = lambda n, name: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    row_tiles = _with_codes(rows, length).select("*", place(tiles, "tile")).select("*", every(parts, "part"))
    anchors = rows.where(is_anchor)
    compare = lambda anchors, best: _compare(row_tiles, anchors, place(parts, "part"), every(tiles, "tile"), length, best)
    top = lambda found, n, *keys: (found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("score").desc(), "found_id")))
                                   .where(F.col("rank") <= n))

    goals = (top(compare(anchors, _closest_of_label(positives)), positives, "anchor_id")
             .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("goals")))
    found = compare(anchors.join(goals, "vec_id"), _closest_within(k, low, high))
    return top(found, k, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows that take part, with their components as whole numbers."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale <= LARGEST))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.cast("array<int>").alias("vector")))


def rotation(length: int) -> np.ndarray:
    """A fixed random rotation of vectors with ``length`` components."""
    q, r = np.linalg.qr(np.random.default_rng(length).standard_normal((length, length)))
    return q * np.sign(np.diag(r))


def codes(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated vectors, packed in 64-bit words, and the cosine of each with its vector."""
    turned = vectors @ turn
    signs = np.pad(turned > 0, ((0, 0), (0, -len(turn) % 64)))
    norms = np.sqrt((turned * turned).sum(1))
    aligned = np.abs(turned).sum(1) / np.maximum(norms, 1e-300) / np.sqrt(len(turn))
    return np.packbits(signs, axis=1).view(np.uint64), np.where(norms > 0, np.minimum(aligned, 1), 1)


def bounds(anchor: np.ndarray, turn: np.ndarray, bits: np.ndarray, aligned: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest score that each coded row can have with ``anchor``."""
    turned = anchor @ turn
    least, step = turned.min(), max(np.ptp(turned), 1e-9) / ((1 << LEVEL_BITS) - 1)
    levels = np.rint((turned - least) / step).astype(np.int64)
    cut = least + step * levels
    # The sum of the levels under set bits, one plane of bits at a time.
    under = np.zeros(len(bits))
    for plane in range(LEVEL_BITS):
        mask = np.packbits(np.pad(levels >> plane & 1 == 1, (0, -len(turn) % 64))).view(np.uint64)
        under += (1 << plane) * np.bitwise_count(bits & mask).sum(1, dtype=np.int64)
    set_bits = np.bitwise_count(bits).sum(1, dtype=np.int64)
    along = (2 * (least * set_bits + step * under) - cut.sum()) / np.sqrt(len(turn))
    outside = np.sqrt(np.maximum(cut @ cut - along * along, 0) * np.maximum(1 - aligned * aligned, 0))
    width = norms * (outside + np.linalg.norm(turned - cut)) * (1 + 1e-6) + 1e-3
    return norms * aligned * along - width, norms * aligned * along + width


def _with_codes(rows: DataFrame, length: int) -> DataFrame:
    """Add the code and alignment of each vector."""
    def code(batches):
        turn = rotation(length)
        for batch in batches:
            bits, aligned = codes(_matrix(batch["vector"], length), turn)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in bits], pa.binary()), pa.array(aligned)],
                                             names=["vec_id", "label", "vector", "code", "aligned"])

    return rows.mapInArrow(code, "vec_id long, label long, vector array<int>, code binary, aligned double")


def _matrix(lists: pa.Array, length: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up with zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), length))
    out[np.arange(length) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _compare(row_tiles: DataFrame, anchors: DataFrame, part: Column, tile: Column, length: int, best) -> DataFrame:
    """What ``best(anchor, rows)`` finds for each anchor in each tile of rows."""
    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(anchors):
            tile, turn = Tile(rows, length), rotation(length)
            for anchor in _one_per_id(anchors).to_pylist():
                vector = np.zeros(length)
                vector[:len(anchor["vector"])] = anchor["vector"]
                found += best(anchor, vector, tile, bounds(vector, turn, tile.bits, tile.aligned, tile.norms))
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(_FOUND, list(zip(*found)) or [[]] * len(_FOUND))})

    return (row_tiles.groupBy("tile", "part").cogroup(anchors.select("*", part).select("*", tile).groupBy("tile", "part"))
            .applyInArrow(compare, ", ".join(f"{name} long" for name in _FOUND)))


class Tile:
    """Rows to compare with anchors: ids, labels, vectors and codes as arrays."""

    def __init__(self, rows: pa.Table, length: int):
        rows = _one_per_id(rows)
        self.ids, self.labels, self.aligned = (rows[name].to_numpy() for name in ("vec_id", "label", "aligned"))
        self.vectors = _matrix(rows["vector"], length)
        self.norms = np.sqrt((self.vectors ** 2).sum(1))
        self.bits = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(rows), -1)

    def scored(self, mask: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the masked rows, best first. Products this small are exact as floats."""
        at = np.flatnonzero(mask)
        scores = (self.vectors[at] @ vector).astype(np.int64)
        order = np.lexsort((self.ids[at], -scores))
        return self.ids[at][order], scores[order]


def _closest_of_label(k: int):
    """The ``k`` best other rows with the anchor's label."""
    def best(anchor: dict, vector: np.ndarray, tile: Tile, reach: tuple) -> list[tuple]:
        least, largest = reach
        same = (tile.labels == anchor["label"]) & (tile.ids != anchor["vec_id"])
        if same.sum() > k:  # What can't reach the k-th largest sure score is not among the best.
            same &= largest >= np.partition(least[same], -k)[-k]
        ids, scores = tile.scored(same, vector)
        return [(anchor["vec_id"], None, None, int(i), int(score)) for i, score in zip(ids[:k], scores[:k])]
    return best


def _closest_within(k: int, low: tuple[int, int], high: tuple[int, int]):
    """For each of the anchor's positives, the ``k`` best rows of other labels within its range of scores."""
    def best(anchor: dict, vector: np.ndarray, tile: Tile, reach: tuple) -> list[tuple]:
        least, largest = reach
        goals = anchor["goals"]
        near = np.zeros(len(tile.ids), bool)
        for goal in goals:
            near |= (low[1] * largest >= low[0] * goal["score"]) & (high[1] * least <= high[0] * goal["score"])
        ids, scores = tile.scored(near & (tile.labels != anchor["label"]), vector)
        found = []
        for goal in goals:
            inside = np.flatnonzero((low[0] * goal["score"] <= low[1] * scores) & (high[1] * scores <= high[0] * goal["score"]))[:k]
            found += [(anchor["vec_id"], goal["id"], goal["score"], int(ids[i]), int(scores[i])) for i in inside]
        return found
    return best


def _one_per_id(rows: pa.Table) -> pa.Table:
    """Of rows with the same id, that of the smallest label and vector."""
    if len(rows["vec_id"].unique()) == len(rows):
        return rows
    order = sorted(range(len(rows)), key=lambda i: tuple(rows[name][i].as_py() for name in ("vec_id", "label", "vector")))
    ids = rows["vec_id"].to_pylist()
    return rows.take([i for n, i in enumerate(order) if not n or ids[order[n - 1]] != ids[i]])
