"""Text analytics jobs over the ``book_lines`` and ``lexicon`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import session
from tributary.operators import phrases, sentiment
from tributary.operators import text as ops
from tributary.sinks import files as sinks
from tributary.sources import files as readers
from tributary.sources.tables import read_table

DEFAULT_WIDE_WORDS = ("the", "The", "and", "good", "worthless", "café")


def book_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: one row per line with its source file and line number."""
    return read_table(spark, folder, "book_lines")


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """The sentiment word list: word and polarity."""
    return read_table(spark, folder, "lexicon")


def word_count_job(spark: SparkSession, folder: str, mode: str = "space") -> DataFrame:
    """Count every token, write all counts as JSON lines, report the top ten.

    The ranked counts are written once and read back, so the report and the
    returned table come from the same stored result.
    """
    session.prepare(spark)
    ranked = ops.ranked_counts(ops.word_counts(book_lines(spark, folder), mode))
    target = session.run_folder(spark, "word_counts")
    sinks.write_json(ranked.select("word", "count", "rank"), target)
    stored = readers.read_json(spark, target, "word string, count long, rank int")
    ops.top_ten_report(stored).show(truncate=False)
    return stored


def top_words(spark: SparkSession, folder: str, mode: str = "space", k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens under ``mode``."""
    return ops.top_words(ops.word_counts(book_lines(spark, folder), mode), k)


def frequent_words(spark: SparkSession, folder: str, threshold: int = 400) -> DataFrame:
    """Tokens above ``threshold`` in ascending frequency, also written as text lines."""
    session.prepare(spark)
    rows = ops.frequent_words(ops.word_counts(book_lines(spark, folder), "whitespace"), threshold)
    target = session.run_folder(spark, "frequent_words")
    sinks.write_text(rows, target, F.concat_ws("\t", "word", F.col("count").cast("string")))
    return rows


def total_words(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals per mode, counted without listing the tokens."""
    return ops.total_words(book_lines(spark, folder))


def top_pairs_document(spark: SparkSession, folder: str) -> DataFrame:
    """The top ten tokens as one JSON document, also written as one text file."""
    session.prepare(spark)
    doc = ops.pairs_document(ops.word_counts(book_lines(spark, folder), "whitespace"), 10)
    target = session.run_folder(spark, "top_pairs")
    sinks.write_text(doc, target, "document")
    return spark.read.option("lineSep", "\n").text(target).select(F.col("value").alias("document"))


def counts_wide(spark: SparkSession, folder: str,
                words: Sequence[str] = DEFAULT_WIDE_WORDS) -> DataFrame:
    """Counts of a fixed word list as one row, written as Parquet."""
    session.prepare(spark)
    row = ops.counts_wide(book_lines(spark, folder), list(words), "whitespace")
    target = session.run_folder(spark, "counts_wide")
    sinks.write_parquet(row, target)
    return spark.read.parquet(target)


def assemble_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's whole text rebuilt from its lines, one row per file."""
    return ops.assemble_files(book_lines(spark, folder)).select("source", "line_count", "text")


def sentence_split(spark: SparkSession, folder: str) -> DataFrame:
    """Full-stop-delimited sentences of each file, numbered in text order."""
    return ops.sentence_pieces(book_lines(spark, folder)).select("source", "piece_no", "sentence")


def reassemble_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Texts rebuilt from sentence pieces, which arrive in any order."""
    session.prepare(spark)
    pieces = ops.sentence_pieces(book_lines(spark, folder))
    return ops.reassemble(pieces).select("source", "text")


def corpus_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """One lexicon score for the whole corpus."""
    return sentiment.corpus_sentiment(book_lines(spark, folder), lexicon(spark, folder))


def lexicon_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How often each lexicon word occurs and what it adds to the corpus score."""
    return sentiment.lexicon_hits(book_lines(spark, folder), lexicon(spark, folder))


def line_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon score of every line."""
    return sentiment.score_texts(book_lines(spark, folder), ["source", "line_no"],
                                 lexicon(spark, folder), "line", "space")


def word_table(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered words appended to a catalog table created when absent."""
    session.prepare(spark)
    rows = ops.word_table(book_lines(spark, folder), "whitespace")
    location = session.run_folder(spark, "word_table")
    name = "word_table_" + location.rsplit("/", 1)[-1][:12]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (id BIGINT, word STRING) USING parquet "
              f"LOCATION '{location}'")
    rows.write.insertInto(name)
    return spark.table(name)


def word_count_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the counts as JSON, CSV, Parquet and Avro, and read each back."""
    from tributary.sinks.exports import export_and_read_back
    session.prepare(spark)
    counts = ops.word_counts(book_lines(spark, folder), "space")
    return export_and_read_back(counts, session.run_folder(spark, "exports"))


def format_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes the word counts take as JSON, CSV and Parquet."""
    from tributary.sinks.exports import footprint
    session.prepare(spark)
    counts = ops.word_counts(book_lines(spark, folder), "space")
    return footprint(counts, session.run_folder(spark, "footprint"))


def phrase_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment of each text file with the lexicon's phrases, also after 'no' and 'not'."""
    phrase_list = phrases.with_negations(read_table(spark, folder, "lexicon"))
    return phrases.phrase_sentiment(read_table(spark, folder, "book_lines"), phrase_list)
