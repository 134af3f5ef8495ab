"""Find documents that contain benchmark items, copied or paraphrased.

1. Terms are weighted by how rare they are in the corpus (TF-IDF). A randomised
   singular value decomposition of the benchmark's items, computed in
   partitions, gives each term a place in a latent space.
2. Every run of words in every document is placed there too, and so are the
   items: whole, and those longer than a run also cut into overlapping runs.
   Items with a direction that is close are candidates.
3. A candidate counts if its words appear in the document in order: the longest
   common subsequence covers half of the item and of its rarer words, and also
   half of the item's end, its answer, or else nearly the whole item. An item
   thus counts with many of its words replaced, its answer's too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.words import Words, mix, slices, words_of

#: Terms are hashed to this many bits.
TERM_BITS = 18
#: Dimensions of the latent space, and further random directions to find them with.
DIMENSIONS = 96
_DIRECTIONS = 256
#: Words in half a passage; passages overlap by one half.
HALF = 16
#: Words between the starts of an item's passages. A copy's passages start within half of this from one of them.
STEP = 8
#: Part of the weight of an item, or of one of its passages, that a document's passage must hold.
CONTAINED = 0.35
#: Share of an item's words that counts even without its end.
NEARLY_ALL = 0.8
#: Share of the words at an item's end that has to be there, in order, for its answer to count as given.
ANSWERED = 0.5
#: Items, and bytes of their texts, looked for in one pass over the documents, which bounds what is broadcast.
ITEMS_AT_ONCE = 4000
BYTES_AT_ONCE = 4 << 20
#: Directions compared with a slice's passages at a time, which bounds the table of their products.
_COMPARED_AT_ONCE = 4096
_SLICE = 1 << 20

#: Bytes that make up words: letters, digits, and all beyond ASCII; the others separate them.
LETTERS = np.array([b if chr(b).isalnum() or b >= 128 else 32 for b in range(256)], np.uint8)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", similarity: float = 0.5, share: float = 0.5) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item.

    Returns ``id_column``, ``item_column``, ``share`` (of the item's words found
    in order) and ``has_answer``. Null and empty texts contain nothing, and null
    or empty items are never found. Repeated documents are reported each,
    repeated items once for each of their rows.
    """
    parts = [docs.select(F.col(id_column), F.explode(search(F.col(text_column).cast("string"))).alias("hit"))
             .select(id_column, F.col("hit.item").cast(benchmark.schema[item_column].dataType).alias(item_column), "hit.share", "hit.has_answer")
             for search in searches(docs, benchmark, text_column, item_column, similarity, share)]
    if not parts:
        nothing = benchmark.select(item_column, F.lit(0.0).alias("share"), F.lit(False).alias("has_answer")).where("false")
        return docs.select(id_column).where("false").join(nothing, F.lit(False), "left").select(id_column, item_column, "share", "has_answer")
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                      similarity: float = 0.5, share: float = 0.5) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    for search in searches(docs, benchmark, text_column, item_column, similarity, share):
        docs = docs.where(F.size(search(F.col(text_column).cast("string"))) == 0)
    return docs


def searches(docs: DataFrame, benchmark: DataFrame, text_column: str, item_column: str,
             similarity: float, share: float) -> list[Callable[[Column], Column]]:
    """Functions of a text column that give the items found, one for each block of the benchmark."""
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    rarity = term_rarity(docs.select(F.col(text_column).cast("string").alias("text")))
    terms, places = latent_terms(items, rarity)
    size = items.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(-(-size.items // ITEMS_AT_ONCE), -(-size.bytes // BYTES_AT_ONCE))
    out = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        if rows and len(terms):
            known = docs.sparkSession.sparkContext.broadcast(([(row.item, row.text) for row in rows], rarity, terms, places))
            out.append(_searching(known, similarity, share))
    return out


def _searching(known: Broadcast, similarity: float, share: float) -> Callable[[Column], Column]:
    @F.pandas_udf("array<struct<item: string, share: double, has_answer: boolean>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder(*known.value, similarity, share)
        for texts in batches:
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            for first, part in slices(pa.array(texts, pa.large_string(), from_pandas=True), _SLICE):
                for text, item, covered, answer in finder.find(part):
                    found[first + text].append({"item": item, "share": covered, "has_answer": answer})
            yield pd.Series(found)

    return search


def term_rarity(texts: DataFrame) -> np.ndarray:
    """The inverse document frequency of each hashed term, from all texts."""
    size = 1 << TERM_BITS - 4

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts_seen = np.zeros(1 << TERM_BITS, np.int64), 0
        for batch in batches:
            for _, part in slices(batch["text"]):
                words = folded_words(part)
                pairs = _distinct(words.text.astype(np.uint64) << np.uint64(TERM_BITS) | words.hash >> np.uint64(64 - TERM_BITS))
                total += np.bincount((pairs & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64), minlength=len(total))
                texts_seen += len(part)
        yield _blocks(range(17), [*np.split(total, 16), np.array([texts_seen])])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["block"]] = sums.get(row["block"], 0) + np.frombuffer(row["counts"], np.int64)
        yield _blocks(sums, sums.values())

    counts, n = np.zeros(1 << TERM_BITS, np.int64), 0
    kind = "block int, counts binary"
    for row in texts.mapInArrow(count, kind).repartition(17, "block").mapInArrow(add, kind).collect():
        values = np.frombuffer(row.counts, np.int64)
        if row.block == 16:
            n = int(values[0])
        else:
            counts[row.block * size:(row.block + 1) * size] = values
    return np.log((n + 1) / (counts + 1) + 1e-3).clip(0.01).astype(np.float32)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, unordered: all but the few that share a cell of a hash table are told apart without sorting."""
    cells = (mix(values) >> np.uint64(42)).astype(np.int32)
    table = np.empty(1 << 22, np.int32)
    table[cells] = np.arange(len(values), dtype=np.int32)
    last = table[cells]
    return np.concatenate([values[last == np.arange(len(values))], np.unique(values[values[last] != values])])


def _blocks(keys, arrays) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(keys), pa.int32()), pa.array([a.tobytes() for a in arrays], pa.binary())],
                                      names=["block", "counts"])


def latent_terms(items: DataFrame, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The benchmark's terms and their places in the latent space, one row each.

    With A the weights of terms in passages and S random signs, Y = AS spans the
    main directions of A. Its Gram matrix gives the basis Q, and B = Q'A is
    small enough to decompose. Partitions add up both products.
    """
    spark = items.sparkSession
    weights = spark.sparkContext.broadcast(rarity)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for _, part in slices(batch["text"], _SLICE):
                words = folded_words(part)
                terms = (words.hash >> np.uint64(64 - TERM_BITS)).astype(np.int64)
                x = weights.value[terms]
                norm = np.sqrt(np.bincount(words.text, x * x, minlength=len(part)))
                yield words.text, terms, x / norm[words.text]

    def directions(text: np.ndarray, terms: np.ndarray, x: np.ndarray) -> np.ndarray:
        bits = np.stack([mix(terms.astype(np.uint64) + np.uint64(k << 32)) for k in range(_DIRECTIONS // 64)], axis=1)
        signs = np.unpackbits(np.ascontiguousarray(bits).view(np.uint8), axis=1).astype(np.float32) * 2 - 1
        y = np.zeros((int(text.max(initial=-1)) + 1, _DIRECTIONS))
        np.add.at(y, text, signs * x[:, None])
        return y

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_DIRECTIONS, _DIRECTIONS))
        for found in passages(batches):
            y = directions(*found)
            total += y.T @ y
        yield _blocks([0], [total])

    kind = "block int, counts binary"
    total = sum((np.frombuffer(row.counts).reshape(_DIRECTIONS, -1) for row in items.mapInArrow(gram, kind).toLocalIterator()),
                np.zeros((_DIRECTIONS, _DIRECTIONS)))
    values, vectors = np.linalg.eigh(total)
    solid = values > 1e-9 * max(values.max(), 1e-300)
    basis = vectors[:, solid] / np.sqrt(values[solid])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, terms, x in passages(batches):
            q = directions(text, terms, x) @ basis
            own, place = np.unique(terms, return_inverse=True)
            b = np.zeros((len(own), basis.shape[1]))
            np.add.at(b, place, q[text] * x[:, None])
            yield _blocks(own, b)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["block"]] = sums.get(row["block"], 0) + np.frombuffer(row["counts"])
        yield _blocks(sums, [row.astype(np.float32) for row in sums.values()])

    if not solid.any():
        return np.empty(0, np.int64), np.empty((0, 1), np.float32)
    rows = sorted((row.block, row.counts) for row in items.mapInArrow(project, kind).repartition("block").mapInArrow(add, kind).collect())
    b = np.stack([np.frombuffer(row, np.float32) for _, row in rows])
    sizes, turned = np.linalg.eigh(b.T @ b)
    main = turned[:, np.argsort(-sizes)[:DIMENSIONS]]
    lengths = np.sqrt(np.sort(sizes)[::-1][:DIMENSIONS].clip(1e-12))
    return np.array([term for term, _ in rows]), (b @ main / lengths).astype(np.float32)


def folded_words(texts: pa.Array) -> Words:
    """Words as they are compared: in lower case, without punctuation."""
    return words_of(pc.utf8_lower(texts), LETTERS)


class Finder:
    """Looks for a block of benchmark items in slices of texts."""

    def __init__(self, items: list[tuple[str, str]], rarity: np.ndarray, terms: np.ndarray, places: np.ndarray,
                 similarity: float, share: float):
        self.similarity, self.share = similarity, share
        self.row = np.full(1 << TERM_BITS, -1, np.int32)
        self.row[terms] = np.arange(len(terms))
        #: The last row, zero, is for terms that the benchmark doesn't have.
        self.places = np.append(places * rarity[terms][:, None], np.zeros((1, places.shape[1]), np.float32), axis=0)
        words = folded_words(next(slices(pa.array([text for _, text in items], pa.string()), 1 << 40))[1])
        owner, passage, word = item_passages(words)
        rows = self.row[words.hash >> np.uint64(64 - TERM_BITS)]
        directions = np.zeros((len(owner), self.places.shape[1]), np.float32)
        for first in range(0, len(word), 1 << 16):
            part = slice(first, first + (1 << 16))
            np.add.at(directions, passage[part], self.places[rows[word[part]]])
        lengths = np.linalg.norm(directions, axis=1)
        placed = lengths > 0
        #: The item that each direction belongs to.
        self.owner, self.lengths = owner[placed], lengths[placed]
        self.directions = directions[placed] / self.lengths[:, None]
        bounds = np.searchsorted(words.text, np.arange(len(items) + 1))
        own = [words.hash[bounds[k]:bounds[k + 1]].tolist() for k in range(len(items))]
        weights = rarity[words.hash >> np.uint64(64 - TERM_BITS)]
        self.items = [(name, Item(hashes, weights[bounds[k]:bounds[k + 1]])) for k, ((name, _), hashes) in enumerate(zip(items, own))]
        #: Passages of a text that start within so many words are compared with an item at once.
        self.reach = np.maximum(np.diff(bounds) // 4 // HALF, 1) * HALF

    def find(self, texts: pa.Array) -> Iterator[tuple[int, str, float, bool]]:
        """The (text, item, share, has_answer) found in a slice of texts."""
        words = folded_words(texts)
        if not len(words.start):
            return
        first = np.searchsorted(words.text, np.arange(len(texts) + 1))
        at = np.arange(len(words.text)) - first[words.text]
        new = np.flatnonzero(at % HALF == 0)
        rows = np.full((len(new) + 1, HALF), -1, np.int32)
        rows[np.cumsum(at % HALF == 0) - 1, at % HALF] = self.row[words.hash >> np.uint64(64 - TERM_BITS)]
        places = self.places[rows[:, 0]]
        for k in range(1, HALF):
            places += self.places[rows[:, k]]
        text = words.text[new]
        joined = np.append(text[:-1] == text[1:], False)
        places = places[:-1] + places[1:] * joined[:, None]
        norms = np.linalg.norm(places, axis=1)
        hits = [np.empty((2, 0), np.int64)]
        for start in range(0, len(self.directions), _COMPARED_AT_ONCE):
            part = slice(start, start + _COMPARED_AT_ONCE)
            along = places @ self.directions[part].T
            near = (along > (self.similarity * np.maximum(norms, 1e-9))[:, None]) & (along > CONTAINED * self.lengths[part])
            passage, direction = np.nonzero(near)
            hits.append(np.stack([passage, self.owner[part][direction]]))
        passage, item = np.concatenate(hits, axis=1)
        best: dict[tuple[int, int], tuple[float, bool]] = {}
        for t, item, begin, end in self._regions(text[passage], item, new[passage], first):
            own = self.items[item][1]
            if best.get((t, item), (0.0, False))[0] == 1:
                continue
            region = words.hash[max(first[t], begin - own.whole.size):min(first[t + 1], end + 2 * HALF + own.whole.size)].tolist()
            found = own.compare(region, min(self.share, NEARLY_ALL))
            best[t, item] = max(found, best.get((t, item), (0.0, False)))
        for (t, item), (covered, answer) in best.items():
            if covered >= self.share and answer or covered >= NEARLY_ALL:
                yield t, self.items[item][0], covered, answer

    def _regions(self, text: np.ndarray, item: np.ndarray, start: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Close passages of a text that point to the same item, joined: (text, item, first start, last start)."""
        if not len(text):
            return
        near = (start - first[text]) // self.reach[item]
        order = np.lexsort((start, near, item, text))
        text, item, start, near = text[order], item[order], start[order], near[order]
        opens = np.ones(len(order), bool)
        opens[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(near) != 0)
        begins = np.flatnonzero(opens)
        ends = np.append(begins[1:], len(order)) - 1
        yield from zip(text[begins].tolist(), item[begins].tolist(), start[begins].tolist(), start[ends].tolist())


def item_passages(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item as a whole, and overlapping passages of those that are longer than one.

    Returns the item of each passage, and for each word of each passage the
    passage and the word's place in ``words``.
    """
    first = np.searchsorted(words.text, np.arange(words.n_texts + 1))
    size = np.diff(first)
    spare = np.maximum(size - 2 * HALF, 0)
    count = np.where(spare > 0, -(-spare // STEP) + 1, 0)
    cut = np.repeat(np.arange(words.n_texts), count)
    nth = np.arange(len(cut)) - np.repeat(np.cumsum(count) - count, count)
    begin = np.append(first[:-1], first[cut] + np.minimum(nth * STEP, spare[cut]))
    length = np.append(size, np.full(len(cut), 2 * HALF))
    passage = np.repeat(np.arange(len(begin)), length)
    word = np.arange(len(passage)) - np.repeat(np.cumsum(length) - length - begin, length)
    return np.append(np.arange(words.n_texts), cut), passage, word


class Sequence:
    """Words whose longest common subsequence with others is asked for."""

    def __init__(self, words: list[int]):
        self.size = len(words)
        #: Where each word occurs, as bits.
        self.places: dict[int, int] = {}
        for k, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << k

    def share_in(self, words: list[int], least: float = 0.0) -> float:
        """The share of these words that ``words`` has in the same order. Shares below ``least`` may be given as 0."""
        shared = self.places.keys() & words
        if sum(self.places[word].bit_count() for word in shared) < least * self.size:
            return 0.0
        full = (1 << self.size) - 1
        open_places = full
        for word in words:
            if word in shared:
                matched = open_places & self.places[word]
                open_places = (open_places + matched | open_places & ~matched) & full
        return (self.size - open_places.bit_count()) / self.size


class Item:
    """A benchmark item: all its words, the rarer half of them, and its end, which holds the answer."""

    def __init__(self, words: list[int], rarity: np.ndarray):
        self.whole = Sequence(words)
        usual = np.median(rarity) if len(words) else 0
        self.rare = Sequence([word for word, weight in zip(words, rarity) if weight >= usual])
        self.answer = Sequence(words[-max(3, len(words) // 5):])

    def compare(self, words: list[int], least: float = 0.0) -> tuple[float, bool]:
        """The share of the item's words that ``words`` has in order, and whether its answer is there.

        An item of which less than ``least`` is there, or less of its rarer words, may be given as 0.
        """
        share = self.whole.share_in(words, least)
        if share < least or self.rare.share_in(words, least) < least:
            return 0.0, False
        return share, self.answer.share_in(words) >= ANSWERED
