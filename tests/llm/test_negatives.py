"""Hard negatives against plain sorting of all scores."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from conftest import table_rows
from tributary.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def brute(rows, every, scale=256, positives=5, k=10):
    """(anchor, positive, rank, negative, scores) of rows (id, label, vector) with distinct ids."""
    ready = {i: (label, [math.floor(scale * float(x)) for x in vector]) for i, label, vector in rows
             if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    out = set()
    for anchor in (i for i in ready if i % every == 0):
        label, mine = ready[anchor]
        scored = sorted((-sum(a * b for a, b in zip(mine, vector)), i, other) for i, (other, vector) in ready.items() if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:positives]:
            fit = [(s, i) for s, i, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fit[:k], 1)}
    return out


def test_matches_sorted_scores(spark, folder):
    rows = [(r["vec_id"], r["label"], r["embedding"]) for r in table_rows(folder, "embeddings")]
    vectors = spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
    want = brute(rows, 20)
    for tile in (4096, 40):
        got = negatives.mine(vectors, F.col("vec_id") % 20 == 0, tile=tile).collect()
        assert len(got) == len(want) > 500 and {tuple(row) for row in got} == want


def test_ties_odd_rows_and_repeated_ids(spark):
    v = [1.0, 0.5, 0.0]
    rows = [(0, 1, v), (10, 1, v), (3, 1, v), (2, 1, [2.0]), (4, 2, [0.6, 0.1, 0.0]), (1, 2, [0.6, 0.1, 0.0]), (5, 2, [0.0, 0.0, 0.0]),
            (6, None, v), (7, 2, None), (8, 2, [0.5, None]), (9, 2, [0.5, math.nan]), (11, 2, [math.inf]), (12, 2, []), (13, 3, [0.5])]
    made = lambda rows: spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    mine = lambda rows: [tuple(row) for row in negatives.mine(made(rows), F.col("vec_id") % 10 == 0).collect()]
    want = brute(rows, 10)
    assert want and set(mine(rows)) == want and len(mine(rows)) == len(want)
    again = mine(rows + rows[:5] + [(4, 3, v)])
    assert set(again) == want and len(again) == len(want)
    assert mine([]) == mine(rows[:1]) == []


def test_scores_lie_within_their_bounds():
    draw = np.random.default_rng(5)
    for length in (1, 3, 64, 100):
        turn = negatives.rotation(length)
        rows = np.rint(draw.standard_normal((300, length)) * 50)
        rows[0] = 0
        bits, aligned = negatives.codes(rows, turn)
        for anchor in (*np.rint(draw.standard_normal((20, length)) * 300), rows[0], rows[1]):
            least, largest = negatives.bounds(anchor, turn, bits, aligned, np.linalg.norm(rows, axis=1))
            assert (least <= rows @ anchor).all() and (rows @ anchor <= largest).all()
