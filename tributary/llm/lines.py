"""Remove lines that repeat earlier ones, judged by windows of three consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines in a window.
WINDOW = 3


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without lines that lie in a later occurrence of a three-line window.

    All columns stay; ``text_column`` keeps the remaining lines. The occurrence
    that stays is the one in the document with the smallest id (an integer;
    null counts as the largest), and there the first. Windows of blank lines
    are left alone, as are texts of fewer than three lines and null texts.
    Windows are judged on the input. Rows that share an id share their result
    where they hold a window at the same line, so repeated rows stay alike.

    Windows are grouped by a 128-bit hash, after a partial count on each
    partition, so a window found in a third of all rows is no hot group.
    """
    text = F.col(text_column).cast("string")
    keyed = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(2 ** 63 - 1)).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    lines = keyed.select("id", "text_key", F.split("text", "\n").alias("lines")).where(F.size("lines") >= WINDOW)
    shifted = [F.slice("lines", F.lit(k + 1), F.size("lines") - (WINDOW - 1)).alias(f"line{k}") for k in range(WINDOW)]
    names = [f"window.line{k}" for k in range(WINDOW)]
    place = F.col("id").cast("decimal(19,0)") * F.lit(10 ** 10).cast("decimal(11,0)") + F.col("line")
    windows = (lines.select("id", "text_key", F.posexplode(F.arrays_zip(*shifted)).alias("line", "window"))
               .where(F.length(F.btrim(F.concat(*names), F.lit(" \t\r"))) > 0)
               .select("text_key", "id", "line", F.xxhash64(*names).alias("low"), F.xxhash64(F.lit(1), *names).alias("high")))
    repeated = (windows.groupBy("low", "high").agg(F.count("*").alias("n"), F.min(place).alias("kept"))
                .where("n > 1").select("low", "high", "kept"))
    later = (windows.join(repeated, ["low", "high"]).where(place != F.col("kept"))
             .groupBy("id", "text_key").agg(F.collect_set("line").alias("starts"))
             .select(F.col("id").alias("later_id"), "text_key", "starts"))
    here = F.coalesce(F.col(f"docs.`{id_column}`").cast("long"), F.lit(2 ** 63 - 1))
    whole = F.col(f"docs.`{text_column}`").cast("string")
    joined = docs.alias("docs").join(later.alias("later"), (here == F.col("later.later_id")) & (F.xxhash64(whole) == F.col("later.text_key")), "left")
    kept = F.when(F.col("later.starts").isNull(), whole).otherwise(_without(F.split(whole, "\n"), F.col("later.starts")))
    return joined.select(*(kept.alias(c) if c == text_column else F.col(f"docs.`{c}`") for c in docs.columns))


def _without(lines: Column, starts: Column) -> Column:
    """The text of ``lines`` without the lines that windows from ``starts`` cover."""
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda k: F.sequence(k, k + (WINDOW - 1)))))
    kept = F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), covered), lambda k: F.get(all_lines, k)), "\n"))
    return kept[0]
