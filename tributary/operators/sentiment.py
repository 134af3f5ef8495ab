"""Lexicon sentiment: positive tokens count +1, negative tokens -1.

Matching is exact -- case, punctuation and accents matter. A lexicon word
listed more than once counts once, and a word listed with both polarities is
positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import tokens
from tributary.operators.text import explode_tokens


def effective_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per word with its effective polarity (+1 wins over -1)."""
    return lexicon.groupBy("word").agg(F.max("polarity").cast("int").alias("polarity"))


def lexicon_hits(lines: DataFrame, lexicon: DataFrame, mode: str = "whitespace",
                 text: str = "line") -> DataFrame:
    """Occurrences and score contribution of every lexicon word, 0 when absent.

    Tokens are semi-joined with the lexicon before the count, so only lexicon
    words are shuffled.
    """
    lex = effective_lexicon(lexicon)
    hits = (explode_tokens(lines, mode, text).join(lex, "word", "left_semi")
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))
    return (lex.join(hits, "word", "left")
            .select("word", "polarity",
                    F.coalesce(F.col("occurrences"), F.lit(0)).cast("long").alias("occurrences"))
            .withColumn("contribution", (F.col("polarity") * F.col("occurrences")).cast("long")))


def corpus_sentiment(lines: DataFrame, lexicon: DataFrame, mode: str = "whitespace",
                     text: str = "line") -> DataFrame:
    """One row: the polarity summed over every token of the corpus."""
    hits = lexicon_hits(lines, lexicon, mode, text)
    return hits.agg(F.coalesce(F.sum("contribution"), F.lit(0)).cast("long").alias("sentiment"))


def score_texts(df: DataFrame, keys: Sequence[str], lexicon: DataFrame, text: str,
                mode: str = "space") -> DataFrame:
    """``keys`` plus ``sentiment`` for each row of ``df``: positive minus negative tokens.

    ``keys`` must tell the rows apart. Scores are summed per row before the
    shuffle, so each row costs one small record however long its text.
    """
    words = df.select(*keys, F.explode_outer(tokens(F.col(text), mode)).alias("word"))
    return (words.join(effective_lexicon(lexicon), "word", "left").groupBy(*keys)
            .agg(F.coalesce(F.sum("polarity"), F.lit(0)).cast("int").alias("sentiment")))


def sentiment_message(sentence: str = "sentence", score: str = "sentiment") -> F.Column:
    """Compact JSON ``{"value": sentence, "sentiment": n}``."""
    return F.to_json(F.struct(F.col(sentence).alias("value"), F.col(score).alias("sentiment")))


