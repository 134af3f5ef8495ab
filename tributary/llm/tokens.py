"""Count the tokens of texts with a SentencePiece model, without returning the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.words import slices

_SPACE = "▁"
#: Pieces of text whose counts a worker remembers.
REMEMBERED = 1_000_000


def token_counts(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each whole text: ``id_column``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    Counts equal the library's for the whole text, without begin or end tokens.
    ``model_file`` must lie at the same path on every worker. Null and empty
    texts have no tokens; repeated rows are counted each.

    Texts are taken in batches of about equal bytes and cut at single spaces
    between other characters, where no token can reach across. Each batch
    encodes only the distinct pieces that the worker doesn't remember.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model_file)
        for batch in batches:
            for first, part in slices(batch["text"]):
                texts = part.to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, len(part)), pa.array(np.diff(_offsets(part))), pa.array(counter.count(texts), pa.int64())],
                    names=["id", "n_bytes", "n_tokens"])

    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_column).withColumn("over_limit", F.col("n_tokens") > limit))


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]


class PieceCounter:
    """Token counts of texts as the sums of the counts of their pieces."""

    def __init__(self, model_file: str):
        if not os.path.exists(model_file):
            raise FileNotFoundError(model_file)
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        vocabulary = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        #: Cutting is safe if no token has a space after another character, and
        #: if a piece gets back, as its prefix, the space that the cut removes.
        self.can_cut = (not any(_SPACE in piece.lstrip(_SPACE) for piece in vocabulary)
                        and self.model.encode("a  a a", out_type=str) == [f"{_SPACE}a", _SPACE, f"{_SPACE}a", f"{_SPACE}a"])
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        cut = [self.pieces(text) for text in texts]
        new = list({piece for pieces in cut for piece in pieces if piece not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list({piece for pieces in cut for piece in pieces})
        self.known.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        return [sum(map(self.known.__getitem__, pieces)) for pieces in cut]

    def pieces(self, text: str) -> list[str]:
        """The text cut at single spaces that have other characters on both sides."""
        if not self.can_cut:
            return [text]
        parts = text.split(" ")
        if "" not in parts and _SPACE not in text:
            return parts
        out = parts[:1]
        for part in parts[1:]:
            if not part or not out[-1] or out[-1][-1] in f" {_SPACE}" or part[0] == _SPACE:
                out[-1] += " " + part
            else:
                out.append(part)
        return out
