"""Text analytics over lines: token counts, ranks, totals, sentences and reassembly.

Inputs are DataFrames of lines, normally ``source`` (the file), ``line_no``
(1-based) and ``line``. Token modes are those of
:mod:`tributary.functions.text`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.text import MODES, json_pair, token_count, tokens, words
from tributary.operators.ordering import dense_positions, running_before, top_rows

#: Lines or pieces concatenated per task before whole texts are joined, so a
#: very large file is assembled by many tasks in parallel.
CHUNK_ROWS = 4096



def line_chunk(order: str) -> F.Column:
    return F.floor(F.col(order) / CHUNK_ROWS)


def by_count(descending: bool = True) -> tuple[F.Column, F.Column]:
    """Order by count, then by token in code-point order (Spark compares UTF-8 bytes)."""
    count = F.col("count").desc() if descending else F.col("count").asc()
    return count, F.col("word").asc()


def explode_tokens(lines: DataFrame, mode: str, text: str = "line") -> DataFrame:
    """One row per token occurrence."""
    return lines.select(F.explode(tokens(F.col(text), mode)).alias("word"))


def word_counts(lines: DataFrame, mode: str = "space", text: str = "line") -> DataFrame:
    """Occurrences of each distinct token, counted with a map-side partial aggregate."""
    return (explode_tokens(lines, mode, text)
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def ranked_counts(counts: DataFrame, descending: bool = True) -> DataFrame:
    """Every count with its rank by count (then token, in code-point order), from 1."""
    return dense_positions(counts, by_count(descending), out="rank")


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens, ties broken by token."""
    return top_rows(counts, k, by_count()).select("rank", "word", "count")


def frequent_words(counts: DataFrame, threshold: int = 400) -> DataFrame:
    """Tokens occurring more than ``threshold`` times, ranked by ascending frequency."""
    frequent = counts.where(F.col("count") > F.lit(threshold))
    return ranked_counts(frequent, descending=False).select("word", "count", "rank")


def total_words(lines: DataFrame, text: str = "line") -> DataFrame:
    """Token totals for every mode, in one scan and without exploding tokens."""
    sums = lines.agg(*[F.sum(token_count(F.col(text), m)).alias(m) for m in MODES])
    return _modes_to_rows(sums, [])


def words_per_file(lines: DataFrame, source: str = "source", text: str = "line") -> DataFrame:
    """Token totals per file for every mode."""
    sums = lines.groupBy(source).agg(*[F.sum(token_count(F.col(text), m)).alias(m) for m in MODES])
    return _modes_to_rows(sums, [source])


def _modes_to_rows(wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    long = wide.unpivot(list(keys), list(MODES), "mode", "word_count")
    return long.select(*keys, "mode", F.coalesce(F.col("word_count"), F.lit(0)).cast("long")
                       .alias("word_count"))


def counts_wide(lines: DataFrame, words: Sequence[str], mode: str = "whitespace",
                text: str = "line") -> DataFrame:
    """One row: columns ``w1``..``wN`` hold the counts of ``words`` in order, 0 when absent.

    Tokens are filtered to the list before counting, so only matching tokens
    reach the shuffle; equal-looking words such as ``the`` and ``The`` get
    their own columns.
    """
    hits = (explode_tokens(lines, mode, text).where(F.col("word").isin(list(words)))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return hits.agg(*[
        F.coalesce(F.sum(F.when(F.col("word") == F.lit(w), F.col("count"))), F.lit(0)).cast("long")
        .alias(f"w{i}") for i, w in enumerate(words, start=1)])


def pairs_document(counts: DataFrame, k: int = 10) -> DataFrame:
    """One row: compact JSON ``[[token, count], ...]`` of the top ``k`` in rank order."""
    top = top_words(counts, k)
    pairs = F.sort_array(F.collect_list(F.struct("rank", json_pair(F.col("word"), F.col("count"))
                                                 .alias("pair"))))
    return top.agg(F.concat(F.lit("["), F.array_join(F.transform(pairs, lambda p: p["pair"]), ","),
                            F.lit("]")).alias("document"))


def _ordered_concat(parts: str, sep: str = "") -> F.Column:
    """Concatenate ``struct(position, text)`` values in position order."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(parts)), lambda p: p["text"]), sep)


def assemble_files(lines: DataFrame, source: str = "source", order: str = "line_no",
                   text: str = "line") -> DataFrame:
    """Each file's whole text: its lines in order, each followed by LF.

    Lines are first joined in chunks of :data:`CHUNK_ROWS` consecutive lines,
    spread over many tasks, and only the chunk texts of a file are joined last.
    """
    chunks = (lines
              .withColumn("_chunk", line_chunk(order))
              .groupBy(source, "_chunk")
              .agg(F.count(F.lit(1)).alias("_lines"),
                   _ordered_concat(F.struct(F.col(order), F.concat(F.col(text), F.lit("\n"))
                                            .alias("text"))).alias("_text")))
    return (chunks.groupBy(source)
            .agg(F.sum("_lines").alias("line_count"),
                 _ordered_concat(F.struct(F.col("_chunk"), F.col("_text").alias("text")))
                 .alias("text")))


def sentence_pieces(lines: DataFrame, source: str = "source", order: str = "line_no",
                    text: str = "line") -> DataFrame:
    """Cut each file's text (lines joined with LF endings) at every full stop.

    A piece keeps all its white space and newlines. Each line is cut on its
    own; a piece's number is one plus the count of full stops before it in the
    file, so the pieces of a file can be rebuilt in parallel.
    """
    seg = F.concat(F.col(text), F.lit("\n"))
    stops = (F.size(F.split(seg, r"\.", -1)) - 1).cast("long")
    counted = running_before(lines.withColumn("_seg", seg), [source], line_chunk(order), [order], stops)
    parts = counted.select(source, order, "before",
                           F.posexplode(F.split(F.col("_seg"), r"\.", -1)).alias("_pos", "_part"))
    parts = (parts.withColumn("piece_no", (F.col("before") + F.col("_pos") + 1).cast("int"))
             .withColumn("_chunk", line_chunk(order)))
    # A piece spanning many lines is joined in chunks of lines first, spread over tasks.
    chunks = (parts.groupBy(source, "piece_no", "_chunk")
              .agg(_ordered_concat(F.struct(F.col(order), F.col("_part").alias("text")))
                   .alias("_text")))
    return (chunks.groupBy(source, "piece_no")
            .agg(_ordered_concat(F.struct(F.col("_chunk"), F.col("_text").alias("text")))
                 .alias("sentence")))


def reassemble(pieces: DataFrame, source: str = "source", order: str = "piece_no",
               text: str = "sentence", sep: str = ".") -> DataFrame:
    """Each source's text from its numbered pieces, joined with ``sep`` in order."""
    chunks = (pieces.withColumn("_chunk", F.floor((F.col(order) - 1) / CHUNK_ROWS))
              .groupBy(source, "_chunk")
              .agg(_ordered_concat(F.struct(F.col(order), F.col(text).alias("text")), sep)
                   .alias("_text")))
    return chunks.groupBy(source).agg(
        _ordered_concat(F.struct(F.col("_chunk"), F.col("_text").alias("text")), sep).alias("text"))


def word_table(lines: DataFrame, mode: str = "whitespace", source: str = "source",
               order: str = "line_no", text: str = "line") -> DataFrame:
    """Number every token 1, 2, 3 ... in reading order: source, line, position.

    Lines (not tokens) are ordered: each line gets the number of tokens before
    it in its file, and each file the number in the files before it. Only these
    counts are summed up across tasks, one row per block of lines and per file.
    """
    size = F.size(tokens(F.col(text), mode)).cast("long")
    files = lines.groupBy(source).agg(F.sum(size).alias("_size"))
    earlier = Window.orderBy(source).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(source, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_files_before"))
    placed = running_before(lines, [source], line_chunk(order), [order], size, out="_before").join(files, source)
    return (placed.select((F.col("_files_before") + F.col("_before")).alias("_first"),
                          F.posexplode(tokens(F.col(text), mode)).alias("_pos", "word"))
            .select((F.col("_first") + F.col("_pos") + 1).cast("long").alias("id"), "word"))


def distinctive_words(texts: DataFrame, k: int = 10, source: str = "source", text: str = "text") -> DataFrame:
    """The ``k`` words that set each file apart: frequent in it, and found in few others.

    A word scores its count in the file times the logarithm of all files over
    those that have it. Ties go to the word that sorts first.
    """
    counts = (texts.select(source, F.explode(words(F.col(text))).alias("word"))
              .groupBy(source, "word").agg(F.count("*").alias("count")))
    spread = counts.groupBy("word").agg(F.count("*").alias("_with_word"))
    files = texts.agg(F.count_distinct(source).alias("_files"))
    score = F.round(F.col("count") * F.ln(F.col("_files") / F.col("_with_word")), 6)
    scored = counts.join(spread, "word").join(F.broadcast(files)).withColumn("score", score)
    best = Window.partitionBy(source).orderBy(F.col("score").desc(), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(source, "rank", "word", "count", "score"))


def phrase_counts(sentences: DataFrame, text: str = "value") -> DataFrame:
    """How often each pair of words stands side by side in a sentence (one per row)."""
    split = sentences.select(words(F.col(text)).alias("w")).where(F.size("w") > 1)
    pairs = F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first_word"),
                         F.slice("w", F.lit(2), F.size("w") - 1).alias("second_word"))
    return split.select(F.inline(pairs)).groupBy("first_word", "second_word").agg(F.count("*").alias("count"))


def top_ten_report(ranked: DataFrame) -> DataFrame:
    """The ten highest-ranked rows of a ranked count table."""
    return ranked.where(F.col("rank") <= 10).orderBy("rank")


