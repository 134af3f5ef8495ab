"""Tell the language of texts by compression.

For each language, a sample of labelled texts becomes a zstandard raw-content
dictionary. A text is compressed with every dictionary; the language whose
dictionary makes it smallest wins, and narrow wins are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bounds of the labelled sample that dictionaries are made from.
SAMPLE_TEXTS = 96
SAMPLE_BYTES = 110_000
#: Bytes, and so characters at most, that one text gives to the sample.
EXCERPT_BYTES = SAMPLE_BYTES // 10
#: Texts are compressed in pieces, so that the dictionary counts throughout a long text.
PIECE_CHARS = 4096
#: Short matches, down to three bytes, carry most of what tells languages apart in short texts.
MATCHING = dict(min_match=3, strategy=zstandard.STRATEGY_GREEDY, window_log=18, hash_log=17, chain_log=17, search_log=4)
#: Marks, such as the vowel signs of many scripts, belong to words too, but make no text without a letter.
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")


def learn_dictionaries(labelled: DataFrame, text_column: str = "text", label_column: str = "lang") -> dict[str, bytes]:
    """A dictionary of sample text per language.

    Takes up to ``SAMPLE_TEXTS`` texts per language, picked by hash, of those
    with letters; longer ones give ``EXCERPT_BYTES`` from their first letter on.
    Texts whose excerpts have the same words count once, so that copies don't
    crowd out others. The sample is all that reaches the driver. Rows without a
    label or text are left out.
    """
    excerpt = F.regexp_extract(F.col(text_column).cast("string"), rf"(?s)\p{{L}}.{{0,{EXCERPT_BYTES - 1}}}", 0)
    same = F.xxhash64(F.trim(F.lower(F.regexp_replace("text", r"[^\p{L}]+", " "))))
    rows = (labelled.select(excerpt.alias("text"), F.col(label_column).cast("string").alias("lang"))
            .where("lang IS NOT NULL AND text <> ''").withColumn("key", same))
    order = Window.partitionBy("lang").orderBy("key")
    picked = rows.select("lang", "key").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_TEXTS)
    sample = rows.join(F.broadcast(picked), ["lang", "key"]).groupBy("lang", "n").agg(F.min("text").alias("text"))
    parts: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda row: (row.lang, row.n)):
        parts.setdefault(row.lang, []).append(letters(row.text).encode()[:EXCERPT_BYTES].decode(errors="ignore"))
    joined = {lang: " ".join(dict.fromkeys(texts)).encode()[:SAMPLE_BYTES] for lang, texts in parts.items()}
    return {lang: data for lang, data in joined.items() if data.strip()}


def letters(text: str) -> str:
    """The text's words in lower case, without digits and punctuation."""
    return _NOT_LETTERS.sub(" ", text).strip().lower() if _LETTER.search(text) else ""


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text_column: str = "text", margin: float = 0.01,
             result: str = "language") -> DataFrame:
    """Add a struct column ``result`` with ``label``, ``score`` and ``accepted``; other columns stay.

    ``label`` is a learned language, or ``und`` for texts that are null or have
    no letter. ``score`` is between 0 and 1: 0.5 for a tie between the best two
    languages, near 1 for a clear win, 0 for ``und``. ``accepted`` is false for
    ``und`` and where the best language saves less than ``margin`` of the
    second's size. Ties go to the label that sorts first. A column that is
    named like the result is replaced.
    """
    names = sorted(dictionaries)

    @F.pandas_udf("label string, score double, accepted boolean")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(dictionaries)
        for texts in batches:
            yield pd.DataFrame([classifier.classify(text, margin) for text in texts], columns=["label", "score", "accepted"])

    return docs.withColumn(result, label(F.col(text_column).cast("string")))


class Classifier:
    """Compressors primed with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.names = sorted(dictionaries)
        self.compressors = []
        settings = zstandard.ZstdCompressionParameters(**MATCHING, write_content_size=0, write_dict_id=0)
        for name in self.names:
            data = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=data, compression_params=settings))

    def classify(self, text: str | None, margin: float) -> tuple[str, float, bool]:
        plain = letters(text or "")
        if not plain or not self.names:
            return "und", 0.0, False
        pieces = [plain[k:k + PIECE_CHARS].encode("utf-8", "replace") for k in range(0, len(plain), PIECE_CHARS)]
        sizes = np.array([sum(len(c.compress(piece)) for piece in pieces) for c in self.compressors])
        best = int(sizes.argmin())
        second = int(np.delete(sizes, best).min()) if len(sizes) > 1 else int(sizes[best]) + len(plain)
        gain = second - int(sizes[best])
        return self.names[best], float(1 / (1 + np.exp(-gain / 4))), gain >= margin * second and gain > 0
