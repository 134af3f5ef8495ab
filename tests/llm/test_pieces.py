"""Encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tributary.llm import pieces

#: Made up: parts that meet in odd ways, among them strings that look like special tokens.
PARTS = ["a", "b", "th", "ing", " ", "  ", "▁", "é", "é", "न", "ि", "😀", "\n", "\x00", "<s>", "</s>", "<0x0A>", "Ａ", "的", "中",
         "1", "23", "...", "=", "----", "　", "‍", "�"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    draw = random.Random(1)
    made = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 40))) for _ in range(3000)]
    return [*made, *(c * n for c in " a=" for n in range(70)), "中" * 3000, "ab" * 5000, " " * 3000]


def test_columns_match_the_library(spark, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [None, *odd_texts()]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    encoded = rows.withColumn("ids", pieces.encode(F.col("text"), model_file, end=True))
    encoded = encoded.withColumn("plain", pieces.encode(F.col("text"), model_file)).withColumn("back", pieces.decode(F.col("ids"), model_file))
    got = {row.id: row for row in encoded.collect()}
    for n, text in enumerate(texts):
        want = library.encode(text or "", add_eos=True)
        assert (got[n].ids, got[n].plain, got[n].back) == (want, want[:-1], library.decode(want)), text
    assert encoded.where("false").collect() == []


def test_any_ids_decode_as_in_the_library(model_file):
    decoder, draw = pieces.Decoder(model_file), random.Random(2)
    lists = [[draw.choice([0, 1, 2, 130, 200, 201, 230, 259, 260, 300, 3000, 29871, 29900]) for _ in range(draw.randint(0, 8))] for _ in range(5000)]
    assert decoder.decode_all(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [decoder.model.decode(ids) for ids in lists]
    assert decoder.decode_all(pa.array([None, [None, 300]], pa.list_(pa.int32()))).to_pylist() == ["", decoder.model.decode([300])]


def test_steps_back_when_the_longest_piece_does_not_fit(model_file):
    encoder = pieces.Encoder(model_file)
    tried, shorter = [], encoder.shorter
    encoder.shorter = lambda piece: tried.append(piece) or shorter(piece)
    for text in odd_texts()[:500]:
        assert "".join(encoder.split(text)) == text
    assert tried
