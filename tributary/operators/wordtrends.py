"""Frequent words of any period, from one small summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import words
from tributary.operators.ordering import top_rows


def daily_words(texts: DataFrame, least_share: float = 1e-4) -> DataFrame:
    """The words that make up at least ``least_share`` of a day's words, with their ``count``.

    ``texts`` has ``day`` and ``text``. A day keeps at most 1 / ``least_share``
    words. A word that is left out on some days lacks less than that share of
    their words, so no count over any period is further off. Summaries of parts
    of a day may stand side by side; the bound holds for them together.
    """
    counts = texts.select("day", F.explode(words(F.col("text"))).alias("word")).groupBy("day", "word").agg(F.count("*").alias("count"))
    totals = counts.groupBy("day").agg(F.sum("count").alias("all"))
    return counts.join(totals, "day").where(F.col("count") >= F.col("all") * least_share).select("day", "word", "count")


def top_words_of(summaries: DataFrame, first: str, last: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words from the day ``first`` to the day ``last``, by their summaries alone."""
    period = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    counts = period.groupBy("word").agg(F.sum("count").alias("count"))
    return top_rows(counts, k, [F.col("count").desc(), F.col("word")]).select("rank", "word", "count")
