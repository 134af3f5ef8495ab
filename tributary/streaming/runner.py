"""Running a streaming query until it has consumed everything available, and reading what its batches stored."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Start with ``availableNow`` (all input present at start, in bounded batches) and wait."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def batches_before(spark: SparkSession, root: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """Rows that a ``foreachBatch`` function stored under ``root/batch=<id>`` before a batch, or all of them.

    A batch that is replayed after a stop thus doesn't meet its own rows.
    """
    try:
        rows = spark.read.schema(f"{schema}, batch long").parquet(root)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return (rows if batch_id is None else rows.where(F.col("batch") < batch_id)).drop("batch")
