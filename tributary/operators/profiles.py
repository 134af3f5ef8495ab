"""Column profiles that are kept up to date as data is added.

Each load leaves one small summary per column: its rows, its nulls, a sketch of
its distinct values and one of its distribution. Summaries add up, so a table's
profile comes from those of its loads, and rows are never read twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, NumericType, StructType, VariantType

SUMMARY_SCHEMA = "dataset string, column string, row_count bigint, null_count bigint, values binary, distribution binary"
#: Sketch sizes: distinct counts are then some 0.8 % off, and a quartile's share of the values some 0.5 %.
_DISTINCT_BITS = 14
_QUANTILE_K = 800


def summarize(table: DataFrame, name: str) -> DataFrame:
    """One row per top-level column of a load of the table ``name``, from one pass over it.

    NaN takes no part in the distribution, and lists, maps and structures have no distinct values.
    """
    columns = []
    for field in table.schema.fields:
        column = F.col(f"`{field.name}`")
        number = F.when(~F.isnan(column.cast("double")), column.cast("double"))
        columns.append(F.struct(
            F.lit(name).alias("dataset"), F.lit(field.name).alias("column"), F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            # Sketches pass over empty text, so they take hashes; equal values have equal ones.
            _sketch(F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), _DISTINCT_BITS), _is_plain(field.dataType)).alias("values"),
            _sketch(F.kll_sketch_agg_double(number, _QUANTILE_K), isinstance(field.dataType, NumericType)).alias("distribution")))
    return table.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def _sketch(sketch: F.Column, wanted: bool) -> F.Column:
    return sketch if wanted else F.lit(None).cast("binary")


def _is_plain(kind: DataType) -> bool:
    return not isinstance(kind, (ArrayType, MapType, StructType, VariantType))


def add_loads(loads: dict[str, DataFrame], root: str) -> None:
    """Summarise newly added rows of some tables and keep the summaries beside the earlier ones."""
    reduce(DataFrame.unionAll, [summarize(rows, name) for name, rows in loads.items()]).coalesce(1).write.mode("append").parquet(root)


def column_profiles(summaries: DataFrame) -> DataFrame:
    """Rows, nulls, distinct values and quartiles of each column, from the summaries of all loads."""
    merged = summaries.groupBy("dataset", "column").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.hll_union_agg("values").alias("values"), F.count("values").alias("sketches"),
        F.kll_merge_agg_double("distribution").alias("distribution"), F.count("distribution").alias("distributions"))
    known = (F.col("distributions") > 0) & (F.when(F.col("distributions") > 0, F.kll_sketch_get_n_double("distribution")) > 0)
    quartile = lambda share: F.when(known, F.kll_sketch_get_quantile_double("distribution", F.lit(share)))
    return merged.select("dataset", "column", "row_count", "null_count",
                         F.when(F.col("sketches") > 0, F.hll_sketch_estimate("values")).alias("distinct_count"),
                         quartile(0.25).alias("lower_quartile"), quartile(0.5).alias("median"), quartile(0.75).alias("upper_quartile"))
