"""Corpus reports over the tables of a folder, each as a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import decontamination, language, lines, mixing, near_copies, negatives, passages, personal_data, pieces, tokens
from tributary.sources.tables import read_table


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words, removed words and a digest of what is left after repeated 35-word passages are cut from each document."""
    kept = passages.remove_repeated_passages(read_table(spark, root, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_lengths(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.token_counts(read_table(spark, root, "documents"), model, limit=4096)


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in each document, by kind and place."""
    return personal_data.span_digests(personal_data.find_personal_data(read_table(spark, root, "documents")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it is there."""
    return decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without lines that repeat earlier ones, with the lines it had and has."""
    docs = read_table(spark, root, "documents").select("doc_id", F.struct("text").alias("was"), "text")
    count = lambda text: F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).cast("long")
    kept = lines.remove_repeated_lines(docs)
    return kept.select("doc_id", count(F.col("was.text")).alias("n_lines"), F.length("was.text").cast("long").alias("n_chars"),
                       F.length("text").cast("long").alias("n_kept_chars"), "text")


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies: 4-word shingles, up to 4 differing bits."""
    return near_copies.near_copy_groups(read_table(spark, root, "documents"), shingle=4, radius=4).drop("group_key")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = read_table(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    dictionaries = language.learn_dictionaries(docs.where("NOT held_out"))
    return (language.identify(docs.select("doc_id", "held_out", "text"), dictionaries)
            .select("doc_id", "held_out", F.col("language.label").alias("lang_pred"), "language.score", "language.accepted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources, weighted 5, 2, 1 in turn, takes from each document."""
    return mixing.mix_counts(read_table(spark, root, "documents"), weights=(5, 2, 1), share=1.5, repeats=2)


def encoded_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of each document with an end id, and the text that they give back, as digests."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = read_table(spark, root, "documents").select("doc_id", pieces.encode(F.col("text"), model, end=True).alias("ids"))
    return (encoded.withColumn("decoded", pieces.decode(F.col("ids"), model))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector and its five closest of the same label, the ten closest others that are clearly less close."""
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"), "embedding")
    return negatives.mine(vectors, F.col("vec_id") % 100 == 0, scale=256, positives=5, k=10, low=(30, 100), high=(90, 100))
