"""From raw documents to a mixed training corpus, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. All
but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import decontamination, language, lines, mixing, near_copies
from tributary.session import run_folder
from tributary.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose language is clear; those without letters or between two languages go."""
    result = "_" * max(map(len, docs.columns)) + "language"  # Longer than any column that it could replace.
    identified = language.identify(docs, language.learn_dictionaries(docs), result=result)
    return identified.where(F.col(result)["accepted"]).select(docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that repeat those of earlier documents."""
    return lines.remove_repeated_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs, shingle=4, radius=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in the shards of a mix of sources, weighted 5, 2, 1 in turn."""
    return mixing.mix(docs, weights=(5, 2, 1), share=1.5, repeats=2)


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, each to the written result of the one before."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
