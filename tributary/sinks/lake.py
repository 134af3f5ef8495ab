"""A lake of many runs' files whose small files can be merged while others read it.

Each run writes its files into a batch folder of its own. Afterwards it publishes
the list of folders that count, as a single file: readers see a run or a merge
whole or not at all, and a stop at any moment loses and doubles nothing. One run
writes at a time. Files that no longer count stay for those who still read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.formats import avro_format

MB = 1 << 20
#: Merged files get about this size. A folder is merged when it has several files below LEAST on average.
TARGET = 160 * MB
LEAST = 64 * MB


class Lake:
    """Avro files below ``root`` in one folder for each value of the text columns ``keys``. ``schema`` names all columns."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, list(keys)

    def add(self, rows: DataFrame) -> None:
        """Add one run's rows. Empty keys are kept; null ones become empty."""
        self._publish(self.folders().unionByName(self._write(rows)))

    def read(self) -> DataFrame:
        """The rows of all runs, each as often as it was added."""
        return self._rows().join(self.folders().select("batch", *self.keys), ["batch", *self.keys], "left_semi").drop("batch")

    def folders(self) -> DataFrame:
        """The folders that count, with the files, bytes and records of each batch, and a digest of its rows."""
        schema = f"batch string, {', '.join(f'`{key}` string' for key in self.keys)}, files long, bytes long, records long, digest decimal(38,0), version long"
        try:
            lists = self.spark.read.schema(schema).parquet(f"{self.root}/published")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema).drop("version")
        return lists.where(F.col("version") == self._version(lists)).drop("version")

    def merge_small_files(self) -> bool:
        """Merge the files of each folder that has too many small ones; false if there are none.

        The merged rows are compared with those they replace before they count.
        """
        folders = self.folders()
        allowed = F.when(F.col("bytes") < 2 * LEAST, 1).otherwise(F.floor(F.col("bytes") / LEAST))
        crowded = (folders.groupBy(*self.keys).agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
                   .where(F.col("files") > allowed).select(*self.keys, F.ceil(F.col("bytes") / TARGET).alias("_parts")))
        if crowded.isEmpty():
            return False
        replaced = folders.join(crowded, self.keys, "left_semi")
        # A large folder is spread over tasks by its rows' hashes, which come out alike when a task is repeated.
        rows = self._rows().join(folders.join(crowded, self.keys).select("batch", *self.keys, "_parts"), ["batch", *self.keys]).drop("batch")
        part = F.pmod(F.xxhash64(*(name for name in rows.columns if name != "_parts")), "_parts")
        merged = self._write(rows.repartition(*self.keys, part).drop("_parts"))
        before, after = (side.groupBy(*self.keys).agg(F.sum("records").alias("records"), F.sum("digest").alias("digest")) for side in (replaced, merged))
        if not before.exceptAll(after).isEmpty() or not after.exceptAll(before).isEmpty():
            raise RuntimeError(f"merged files of {self.root} differ from those they should replace; the lake stays as it was")
        self._publish(folders.join(crowded, self.keys, "left_anti").unionByName(merged))
        return True

    def _rows(self, batch: str | None = None) -> DataFrame:
        """Rows of all batches or one, whether they count or not, with the files they are in as ``_metadata``."""
        data = f"{self.root}/data"
        rows = (self.spark.read.schema(f"{self.schema}, batch string").format(avro_format(self.spark))
                .option("basePath", data).load(data if batch is None else f"{data}/batch={batch}"))
        # An empty key's folder reads as null.
        return rows.withColumns({key: F.coalesce(key, F.lit("")) for key in self.keys})

    def _write(self, rows: DataFrame) -> DataFrame:
        """Write rows as a new batch and list its folders."""
        batch = uuid.uuid4().hex
        rows.write.partitionBy(*self.keys).format(avro_format(self.spark)).save(f"{self.root}/data/batch={batch}")
        written = self._rows(batch)
        content = F.xxhash64(F.to_json(F.struct(*(name for name in written.columns if name != "batch"))))
        per_file = (written.select("batch", *self.keys, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"), content.alias("content"))
                    .groupBy("batch", *self.keys, "file").agg(F.first("size").alias("size"), F.count("*").alias("records"), F.sum(F.col("content").cast("decimal(20,0)")).alias("digest")))
        return per_file.groupBy("batch", *self.keys).agg(F.count("*").alias("files"), F.sum("size").alias("bytes"), F.sum("records").alias("records"),
                                                         F.sum("digest").cast("decimal(38,0)").alias("digest")).checkpoint()

    def _publish(self, folders: DataFrame) -> None:
        try:
            version = self._version(self.spark.read.schema("version long").parquet(f"{self.root}/published")) + 1
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            version = 0
        # The folder may be there without a list, from a run that stopped while it published.
        folders.coalesce(1).write.mode("append").parquet(f"{self.root}/published/version={version}")

    @staticmethod
    def _version(lists: DataFrame) -> int:
        """The last published list; a list without folders has a file too."""
        last = lists.agg(F.max("version")).first()[0]
        return -1 if last is None else last
