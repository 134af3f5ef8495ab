"""Rebuilding texts while their sentences arrive.

Each text waits in Spark's keyed state until its last piece is there or its
time is up. A timer then reports it as incomplete and removes it, so that the
state holds only texts of the last hours.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor

from tributary.streaming.runner import batches_before

TEXT_SCHEMA = "text_id string, pieces bigint, received bigint, complete boolean, text string"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class TextBuilder(StatefulProcessor):
    """Collects the pieces of one text. Times are microseconds since 1970."""

    def __init__(self, limit_seconds: int):
        self.limit = limit_seconds * 1_000_000

    def init(self, handle) -> None:
        self.handle = handle
        self.progress = handle.getValueState("progress", "first long, received long, complete boolean")
        self.held = handle.getMapState("held", "piece long", "received_at long, sentence string")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        rows = sorted(rows, key=lambda row: (row.at, row.sentence))
        first, received, complete = self.progress.get() or (None, 0, False)
        if first is None:
            first = rows[0].at
            self.handle.registerTimer((first + self.limit) // 1000 + 1)
        for row in rows:
            if complete or row.at > first + self.limit:
                break
            known = self.held.getValue((row.piece_no,)) if self.held.containsKey((row.piece_no,)) else None
            if known is None or (row.at, row.sentence) < tuple(known):
                self.held.updateValue((row.piece_no,), (row.at, row.sentence))
            received += known is None
        if received == key[1] and not complete:
            complete = True
            pieces = sorted((piece[0], value[1]) for piece, value in self.held.iterator())
            self.held.clear()
            yield Row(text_id=key[0], pieces=key[1], received=received, complete=True, text=".".join(sentence for _, sentence in pieces))
        self.progress.update((first, received, complete))

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        _, received, complete = self.progress.get()
        self.held.clear()
        self.progress.clear()
        if not complete:
            yield Row(text_id=key[0], pieces=key[1], received=received, complete=False, text=None)

    def close(self) -> None:
        pass


def rebuilt_texts(messages: DataFrame, limit_seconds: int = 6 * 3600, delay: str = "10 minutes") -> DataFrame:
    """Each text once: when its last piece has come, or as incomplete when ``limit_seconds`` have passed since its first.

    ``messages`` is a stream of ``text_id``, ``piece_no``, ``pieces``, ``sentence``
    and ``received_at``, at most ``delay`` out of order. Pieces received after
    the limit don't count; of a piece that comes twice, the first one does.
    """
    usable = messages.where(F.col("piece_no").between(1, F.col("pieces"))).withWatermark("received_at", delay)
    pieces = usable.select("text_id", "pieces", "piece_no", F.coalesce("sentence", F.lit("")).alias("sentence"),
                           "received_at", F.unix_micros("received_at").alias("at"))
    return pieces.groupBy("text_id", "pieces").transformWithState(TextBuilder(limit_seconds), TEXT_SCHEMA, "Append", "EventTime")


def publish_texts(texts: DataFrame, root: str, checkpoint: str) -> DataStreamWriter:
    """Publish rebuilt texts, each once.

    A piece that is redelivered when its text has left the state looks like a
    new text, so texts that were published before are left out.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        published = batches_before(batch.sparkSession, root, TEXT_SCHEMA, batch_id).select("text_id", "pieces")
        batch.join(published, ["text_id", "pieces"], "left_anti").write.mode("overwrite").parquet(f"{root}/batch={batch_id}")
    return texts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def waiting_texts(spark: SparkSession, checkpoint: str, root: str) -> DataFrame:
    """The texts that still wait for pieces, read from the stream's own state."""
    state = spark.read.format("statestore").option("stateVarName", "progress").load(checkpoint)
    waiting = state.where(~F.col("value.complete")).select("key.text_id", "key.pieces", "value.received", F.lit(False).alias("complete"),
                                                           F.lit(None).cast("string").alias("text"))
    published = batches_before(spark, root, TEXT_SCHEMA).select("text_id", "pieces")
    return waiting.join(published, ["text_id", "pieces"], "left_anti")


@contextmanager
def keyed_state_store(spark: SparkSession):
    """Start streams with timers in here: they need a state store that keeps several variables per key."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)
