"""Streaming jobs over the topic log, the text corpus and the change log.

Each job starts its stream(s) with ``availableNow``, which drains the input
present at start in bounded micro-batches, then reads the sink back. Jobs
whose output must survive a stop run a second time on the same checkpoint:
the restart finds nothing new and the output stays exactly as it was.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import session
from tributary.functions import envelope as env
from tributary.operators import archive, telemetry
from tributary.operators import text as text_ops
from tributary.sinks.lake import Lake
from tributary.sources.tables import read_table, table_glob
from tributary.sources.topics import TOPIC_SCHEMA, topic_stream
from tributary.streaming import aggregates, deliveries, experiments
from tributary.streaming import telemetry as stream_telemetry
from tributary.streaming import text as stream_text
from tributary.streaming import texts as stream_texts
from tributary.streaming.runner import batches_before, run_available


def _sensor_stream(spark: SparkSession, folder: str) -> DataFrame:
    return topic_stream(spark, folder, "topic_log.parquet", env.SENSOR_TOPIC)


def _twice(make_writer) -> None:
    """Run a stream to the end, then restart it on the same checkpoint."""
    run_available(make_writer())
    run_available(make_writer())


def sensor_topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Land the sensor topic as JSON lines per topic partition, with dead letters;
    restarted once to show nothing is lost or landed twice."""
    session.prepare(spark)
    run = session.run_folder(spark, "topic_archive")
    _twice(lambda: stream_telemetry.topic_archive(_sensor_stream(spark, folder), f"{run}/archive",
                                                  f"{run}/checkpoint"))
    return archive.read_archive(spark, f"{run}/archive", value_as_text=True)


def land_lake(spark: SparkSession, folder: str, run: str) -> str:
    """Land the sensor topic in the Avro lake (and its quarantine); returns the lake folder."""
    _twice(lambda: stream_telemetry.lake_archive(_sensor_stream(spark, folder), f"{run}/lake", f"{run}/checkpoint"))
    return f"{run}/lake"


def sensor_lake_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Land sensor records in the Avro lake; unplaceable records go to a quarantine."""
    session.prepare(spark)
    lake = land_lake(spark, folder, session.run_folder(spark, "sensor_lake"))
    return stream_telemetry.read_lake(spark, lake).select(
        "partition", "offset", "sensor_id", "temporal_aspect", "year", "month", "day", "payload",
        "correlation_id", "created_at", "schema_version")


def lake_slice(spark: SparkSession, lake: str, aspect: str = "real_time",
               first_day: str = "2024-03-05", last_day: str = "2024-03-06") -> DataFrame:
    """Mean reading per sensor for one aspect and day range, scanning only matching folders."""
    day = F.concat_ws("-", "year", "month", "day")
    rows = stream_telemetry.read_lake(spark, lake, (F.col("temporal_aspect") == F.lit(aspect))
                                      & day.between(F.lit(first_day), F.lit(last_day)))
    readings = _lake_readings(rows)
    return (readings.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("modality").alias("avg_modality")))


def lake_slice_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reading per sensor for one aspect and day range, read from the lake."""
    session.prepare(spark)
    lake = land_lake(spark, folder, session.run_folder(spark, "sensor_lake"))
    return lake_slice(spark, lake)


def sensor_lake_averages(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship averages read from the Avro lake instead of the JSON archive."""
    session.prepare(spark)
    lake = land_lake(spark, folder, session.run_folder(spark, "sensor_lake"))
    return telemetry.sensor_averages(_lake_readings(stream_telemetry.read_lake(spark, lake)))


def lake_compaction(spark: SparkSession, folder: str, runs: int = 4) -> DataFrame:
    """Records and files of each lake folder after the small files of several landing runs are merged."""
    session.prepare(spark)
    session.checkpoint_root(spark)
    placed = stream_telemetry.lake_rows(telemetry.sensor_records(read_table(spark, folder, "topic_log"))).where("kind = 'reading'").drop("kind", "value")
    keys = stream_telemetry.LAKE_KEYS
    lake = Lake(spark, session.run_folder(spark, "merged_lake"), stream_telemetry.READING_SCHEMA, keys)
    for run in range(runs):
        lake.add(placed.where(F.pmod(F.floor(F.col("offset") / 1000), F.lit(runs)) == run))
    lake.merge_small_files()
    return lake.folders().groupBy(*keys).agg(F.sum("records").alias("records"), F.sum("files").alias("files"))


def _lake_readings(rows: DataFrame) -> DataFrame:
    """Lake rows with their payload decoded; the folder key stays the sensor id."""
    envelope = F.struct("payload", "correlation_id", "created_at", "schema_version").alias("_env")
    decoded = telemetry.decode_envelope_fields(
        rows.select(F.col("sensor_id").alias("_lake_sensor"), envelope), "_env")
    return decoded.drop("sensor_id").withColumnRenamed("_lake_sensor", "sensor_id")


def sensor_stream_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The typed stream, declared once as the view ``sensor_readings`` and appended to a table."""
    session.prepare(spark)
    run = session.run_folder(spark, "typed_stream")
    stream_telemetry.typed_stream(_sensor_stream(spark, folder), "sensor_readings")
    run_available(spark.table("sensor_readings").writeStream.outputMode("append").format("parquet")
                  .option("path", f"{run}/out").option("checkpointLocation", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def _documents(spark: SparkSession, folder: str, run: str) -> DataFrame:
    _twice(lambda: stream_telemetry.documents_sink(_sensor_stream(spark, folder), f"{run}/collection",
                                                   f"{run}/dead_letters", f"{run}/checkpoint"))
    return spark.read.schema(stream_telemetry.DOCUMENT_SCHEMA).parquet(f"{run}/collection")


def sensor_documents_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor record as a document with a stable id; a rerun adds nothing."""
    session.prepare(spark)
    docs = _documents(spark, folder, session.run_folder(spark, "documents"))
    return docs.select("_id", "partition", "offset", "payload", "correlation_id",
                       "created_at", "schema_version")


def sink_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in the collection against JSON-object records in the topic, as one row."""
    session.prepare(spark)
    docs = _documents(spark, folder, session.run_folder(spark, "documents"))
    log = read_table(spark, folder, "topic_log").where(F.col("topic") == env.SENSOR_TOPIC)
    return telemetry.reconcile_counts(
        log.where(env.is_json_object(F.col("value").cast("string"))), docs)


def sensor_windowed_means(spark: SparkSession, folder: str, size: str = "10 seconds") -> DataFrame:
    """Mean reading per sensor in tumbling event-time windows; late records still count."""
    session.prepare(spark)
    run = session.run_folder(spark, "windowed_means")
    _twice(lambda: aggregates.complete_table(
        aggregates.windowed_means(telemetry.decode_sensor_records(_sensor_stream(spark, folder)), size),
        f"{run}/result", f"{run}/checkpoint"))
    return aggregates.latest_result(spark, f"{run}/result")


def sensor_windowed_means_watermarked(spark: SparkSession, folder: str, size: str = "10 seconds",
                                      watermark: str = "1 hour") -> DataFrame:
    """Windowed means with bounded state: records later than ``watermark`` are dropped.

    Update mode emits each changed window; the latest emission per window is
    its current mean.
    """
    session.prepare(spark)
    run = session.run_folder(spark, "windowed_means_watermarked")
    means = aggregates.windowed_means(telemetry.decode_sensor_records(_sensor_stream(spark, folder)),
                                      size, watermark)
    _twice(lambda: aggregates.update_table(means, f"{run}/updates", f"{run}/checkpoint"))
    return aggregates.latest_updates(spark, f"{run}/updates", ["window_start", "window_end", "sensor_id"])


def sensor_running_means(spark: SparkSession, folder: str) -> DataFrame:
    """All-time mean per sensor maintained over the stream."""
    session.prepare(spark)
    run = session.run_folder(spark, "running_means")
    _twice(lambda: aggregates.complete_table(
        aggregates.running_means(telemetry.decode_sensor_records(_sensor_stream(spark, folder))),
        f"{run}/result", f"{run}/checkpoint"))
    return aggregates.latest_result(spark, f"{run}/result")


def sensor_stream_routing(spark: SparkSession, folder: str) -> DataFrame:
    """One output per sensor (``SENSOR_ID_1`` to ``SENSOR_ID_6``) in one pass."""
    session.prepare(spark)
    run = session.run_folder(spark, "routes")
    run_available(stream_telemetry.route_stream(_sensor_stream(spark, folder), f"{run}/routes",
                                                f"{run}/checkpoint"))
    return (spark.read.schema("partition int, offset bigint, message_key string, value string, route string")
            .json(f"{run}/routes")
            .select("route", "partition", "offset", "message_key", "value"))


def preview_first_batch(spark: SparkSession, folder: str, size: str = "10 seconds") -> DataFrame:
    """Show each micro-batch of the windowed means; stop after the first non-empty one."""
    session.prepare(spark)
    run = session.run_folder(spark, "preview")
    seen = threading.Event()

    def show(batch: DataFrame, batch_id: int) -> None:
        if seen.is_set():
            return
        batch.show(20, truncate=False)
        if not batch.isEmpty():
            batch.write.mode("overwrite").parquet(f"{run}/first")
            seen.set()

    means = aggregates.windowed_means(telemetry.decode_sensor_records(_sensor_stream(spark, folder)),
                                      size)
    query = (means.writeStream.outputMode("complete").foreachBatch(show)
             .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True)
             .start())
    while query.isActive and not seen.wait(0.5):
        pass  # however long the first batch takes; the query ends with its input
    if not seen.is_set() and query.exception() is not None:
        raise query.exception()
    query.stop()
    if not seen.is_set():
        return spark.createDataFrame([], means.schema)
    return spark.read.parquet(f"{run}/first")


def _publish_sentences(spark: SparkSession, folder: str, topic_root: str) -> None:
    pieces = text_ops.sentence_pieces(read_table(spark, folder, "book_lines"))
    stream_text.publish_sentences(pieces, topic_root)


def sentence_split(spark: SparkSession, folder: str) -> DataFrame:
    """Cut texts into sentences and publish them to a sentences topic (append)."""
    session.prepare(spark)
    topic = f"{session.run_folder(spark, 'sentences')}/topic"
    _publish_sentences(spark, folder, topic)
    return spark.read.parquet(topic)


def streaming_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over the sentence stream, republished whole each batch."""
    session.prepare(spark)
    run = session.run_folder(spark, "streaming_word_counts")
    _publish_sentences(spark, folder, f"{run}/sentences")
    _twice(lambda: stream_text.word_count_stream(stream_text.sentence_stream(spark, f"{run}/sentences"),
                                                 f"{run}/messages", f"{run}/checkpoint"))
    return aggregates.latest_result(spark, f"{run}/messages").select("word", "count", "message")


def sentence_sentiment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each streamed sentence published with its lexicon score."""
    session.prepare(spark)
    run = session.run_folder(spark, "sentence_sentiment")
    _publish_sentences(spark, folder, f"{run}/sentences")
    lexicon = read_table(spark, folder, "lexicon")
    run_available(stream_text.sentiment_stream(stream_text.sentence_stream(spark, f"{run}/sentences"),
                                               lexicon, f"{run}/scored", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/scored").select("source", "piece_no", "sentiment", "message")


def text_event_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Batched text events unpacked one row per event; bodies landed as rolled text files."""
    session.prepare(spark)
    run = session.run_folder(spark, "text_events")
    for _ in range(2):
        stream = topic_stream(spark, folder, "topic_log.parquet", stream_text.TEXT_TOPIC)
        for writer in stream_text.event_landing(stream, f"{run}/landed", f"{run}/bodies",
                                                f"{run}/checkpoints"):
            run_available(writer)
    landed = (spark.read.schema("partition int, offset bigint, event_no int, "
                                "headers map<string,string>, body string, kind string")
              .json(f"{run}/landed"))
    return landed.where(F.col("kind") == "event").drop("kind")


def latest_by_key_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value per key maintained as the change log streams in."""
    session.prepare(spark)
    run = session.run_folder(spark, "keyed_state")
    changes = read_table(spark, folder, "kv_changes")

    def writer():
        stream = spark.readStream.schema(changes.schema).parquet(table_glob(folder, "kv_changes.parquet"))
        return aggregates.keyed_state(stream, f"{run}/table", f"{run}/checkpoint")
    _twice(writer)
    return aggregates.current_values(spark, f"{run}/checkpoint")




def table_stream(spark: SparkSession, folder: str, name: str, files: int | None = None) -> DataFrame:
    """A table's files as a stream, at most ``files`` of them per batch."""
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    return (reader.option("maxFilesPerTrigger", files) if files else reader).parquet(table_glob(folder, f"{name}.parquet"))


def sensor_stream_deduplicated(spark: SparkSession, folder: str, memory_seconds: int = 24 * 3600) -> DataFrame:
    """Each message of the sensor topic once; deliveries are remembered for a day."""
    session.prepare(spark)
    run = session.run_folder(spark, "deliveries")
    _twice(lambda: deliveries.first_deliveries(_sensor_stream(spark, folder), memory_seconds).writeStream.format("parquet")
           .option("path", f"{run}/published").option("checkpointLocation", f"{run}/checkpoint"))
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{run}/published").select("partition", "offset", "key", "value", "timestamp")


def texts_from_stream(spark: SparkSession, folder: str, limit_seconds: int = 6 * 3600, files: int | None = None) -> DataFrame:
    """Texts rebuilt while their sentences arrive: each once, complete or, after the limit or the end, incomplete."""
    session.prepare(spark)
    run = session.run_folder(spark, "texts")
    with stream_texts.keyed_state_store(spark):
        _twice(lambda: stream_texts.publish_texts(
            stream_texts.rebuilt_texts(table_stream(spark, folder, "sentence_messages", files), limit_seconds), f"{run}/texts", f"{run}/checkpoint"))
    published = batches_before(spark, f"{run}/texts", stream_texts.TEXT_SCHEMA)
    return published.unionByName(stream_texts.waiting_texts(spark, f"{run}/checkpoint", f"{run}/texts"))


def live_experiment_results(spark: SparkSession, folder: str, limit: str = "24 hours", files: int | None = None) -> DataFrame:
    """Measurements joined with their experiments while both arrive; those without an experiment have no creation time."""
    session.prepare(spark)
    run = session.run_folder(spark, "live_results")
    _twice(lambda: experiments.live_results(table_stream(spark, folder, "measurements", files), table_stream(spark, folder, "experiments", files), limit)
           .writeStream.format("parquet").option("path", f"{run}/results").option("checkpointLocation", f"{run}/checkpoint"))
    published = spark.read.schema(experiments.RESULT_SCHEMA).parquet(f"{run}/results")
    return published.unionByName(experiments.unmatched(read_table(spark, folder, "measurements"), published))
