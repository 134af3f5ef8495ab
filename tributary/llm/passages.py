"""Remove word passages that occur more than once in a corpus.

A window is a run of ``window`` consecutive words of one text. Every word that
lies in a window whose word sequence also starts anywhere else is removed,
from all occurrences.

Three passes over the texts do this without grouping every window:

1. Each partition sketches its windows in a count-min sketch, and the sketches
   are merged. A window is counted under its anchor, the smallest hash among
   its short word runs. Equal windows have equal anchors at different places,
   so a cell never counts less than a window occurs.
2. Windows whose estimate is one are unique and need no further work. The
   others are grouped exactly, by a 96-bit hash; those that turn out to occur
   once were overestimated and are kept per text as exceptions.
3. Every text drops the words of its windows that are estimated repeated and
   aren't exceptions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.words import Words, mix, sequence_hashes, slices, words_of

#: Words in a run that can anchor a window.
ANCHOR_WORDS = 8
_BLOCK_BITS = 21


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = 35, sketch_bits: int = 28) -> DataFrame:
    """Each document with its words outside repeated windows.

    Returns ``id_column``, ``n_words``, ``n_removed`` and ``kept_text`` (kept
    words joined by one space), one row per input row. Null and empty texts
    have no words; texts shorter than a window keep all of theirs. Repeated
    rows count as separate texts, so they lose every window they share.

    ``sketch_bits`` sets the sketch's size: 2^28 cells take 32 MB once merged
    and keep overestimates rare up to some hundred million anchors (about 10 GB
    of text). Larger corpora stay right with it but group more windows; add a
    bit for each doubling, as far as the executors' memory allows.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"window must be at least {ANCHOR_WORDS} words")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    repeated = spark.sparkContext.broadcast(_merged_sketch(texts, window, sketch_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            for first, part in slices(batch["text"]):
                words = words_of(part)
                at, low, high = _suspected(words, window, repeated.value, sketch_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(low.view(np.int64)), pa.array((high >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                     pa.array(keys[first + words.text[at]])], names=["low", "high", "text_key"])

    exceptions = (texts.select("text", "text_key")
                  .mapInArrow(suspects, "low long, high int, text_key long")
                  .groupBy("low", "high").agg(F.count("*").alias("n"), F.max("text_key").alias("text_key"))
                  .where("n = 1").groupBy("text_key").agg(F.collect_list("low").alias("unique_windows")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch["text"]):
                words = words_of(part)
                at, low, _ = _suspected(words, window, repeated.value, sketch_bits)
                unique = _exceptions(batch["unique_windows"].slice(first, len(part)))
                at = at[~_contains(unique, mix(low ^ words.text[at].astype(np.uint64)))]
                covered = _covered(at, window, len(words.start))
                count = np.bincount(words.text, minlength=len(part))
                removed = np.bincount(words.text[covered], minlength=len(part))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, len(part)), pa.array(count), pa.array(removed), _joined(words, ~covered)],
                    names=["id", "n_words", "n_removed", "kept_text"])

    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.join(exceptions, "text_key", "left").select("id", "text", "unique_windows")
            .mapInArrow(remove, f"id {id_type}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_column))


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of the windows within one text, each window's anchor, and the hashes anchors are chosen from."""
    runs = sequence_hashes(words.hash, ANCHOR_WORDS, 1)
    n = max(0, len(words.start) - window + 1)
    inside = words.text[:n] == words.text[len(words.start) - n:]
    anchors = _sliding(np.minimum, runs, window - ANCHOR_WORDS + 1)[:n]
    return inside, anchors, runs


def _sliding(pick, values: np.ndarray, n: int) -> np.ndarray:
    """``pick`` over each run of ``n`` consecutive values."""
    size = 1
    while 2 * size <= n:
        values = pick(values[:-size], values[size:]) if len(values) > size else values[:0]
        size *= 2
    rest = n - size
    return pick(values[:-rest], values[rest:]) if rest and len(values) > rest else values[:0] if rest else values


def _cells(anchors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two sketch cells that count an anchor."""
    return anchors >> np.uint64(64 - bits), mix(anchors) >> np.uint64(64 - bits)


def _merged_sketch(texts: DataFrame, window: int, bits: int) -> np.ndarray:
    """One bit per cell of the merged sketch: whether its count is two or more."""
    block_bits = min(bits, _BLOCK_BITS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch["text"], 16 << 20):
                cells, counts = np.unique(np.concatenate(_cells(_anchors(words_of(part), window), bits)), return_counts=True)
                ends = np.searchsorted(cells >> np.uint64(block_bits), np.arange((1 << bits - block_bits) + 1, dtype=np.uint64))
                rows = [(k, cells[a:b], counts[a:b]) for k, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _, _ in rows], pa.int32()),
                     pa.array([(c & np.uint64((1 << block_bits) - 1)).astype(np.uint32).tobytes() for _, c, _ in rows], pa.binary()),
                     pa.array([np.packbits(n > 1).tobytes() for _, _, n in rows], pa.binary())],
                    names=["block", "cells", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] not in blocks:
                    blocks[row["block"]] = np.zeros(1 << block_bits, bool), np.zeros(1 << block_bits, bool)
                once, twice = blocks[row["block"]]
                cells = np.frombuffer(row["cells"], np.uint32)
                more = np.unpackbits(np.frombuffer(row["twice"], np.uint8), count=len(cells)).astype(bool)
                twice[cells[more | once[cells]]] = True
                once[cells] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(blocks), pa.int32()), pa.array([np.packbits(t, bitorder="little").tobytes() for _, t in blocks.values()], pa.binary())],
            names=["block", "bits"])

    blocks = 1 << bits - block_bits
    merged = np.zeros(1 << max(0, bits - 3), np.uint8)
    size = len(merged) // blocks
    parts = (texts.select("text").mapInArrow(sketch, "block int, cells binary, twice binary")
             .repartition(min(blocks, 64), "block").mapInArrow(merge, "block int, bits binary"))
    for row in parts.collect():
        merged[row.block * size:(row.block + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return merged


def _anchors(words: Words, window: int) -> np.ndarray:
    """The anchor of every window, once for each place that anchors windows."""
    inside, anchors, runs = _windows(words, window)
    span = window - ANCHOR_WORDS + 1
    around = np.zeros(len(anchors) + 2 * (span - 1), np.uint64)
    around[span - 1:span - 1 + len(anchors)] = np.where(inside, anchors, 0)
    highest = _sliding(np.maximum, around, span) if len(anchors) else runs[:0]
    return runs[:len(highest)][highest == runs[:len(highest)]]


def _suspected(words: Words, window: int, sketch: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words and hashes of the windows that the sketch estimates to occur more than once."""
    inside, anchors, _ = _windows(words, window)
    at = np.flatnonzero(inside)
    for row in range(2):
        cells = _cells(anchors[at], bits)[row]
        at = at[(sketch[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1) > 0]
    return at, sequence_hashes(words.hash, window, 2)[at], sequence_hashes(words.hash, window, 3)[at]


def _exceptions(lists: pa.Array) -> np.ndarray:
    """The unique windows of a slice of texts, hashed together with the text's position, sorted."""
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return np.sort(mix(values ^ np.repeat(np.arange(len(lists)), counts).astype(np.uint64)))


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _covered(starts: np.ndarray, window: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return np.cumsum(change[:n]) > 0


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    kept = np.flatnonzero(keep)
    text = words.text[kept]
    more = np.zeros(len(kept), np.int64)
    more[:-1] = text[:-1] == text[1:]
    start, stop = words.start[kept], words.end[kept] + more
    data = np.append(words.data, np.uint8(0x20))
    data[words.end[kept][more > 0]] = 0x20
    change = np.zeros(len(data) + 1, np.int8)
    change[start] += 1
    change[stop] -= 1
    out = data[np.cumsum(change[:-1], dtype=np.int8) > 0]
    offsets = np.zeros(words.n_texts + 1, np.int64)
    np.cumsum(np.bincount(text, stop - start, minlength=words.n_texts).astype(np.int64), out=offsets[1:])
    return pa.LargeStringArray.from_buffers(words.n_texts, pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())
