"""End-to-end jobs over a folder of tables.

Each job takes ``(spark, folder)``, where ``folder`` holds the input tables as
``<name>.parquet``, and returns its result as a DataFrame. Jobs that land
files, run streams or keep state write under a fresh folder below the
session's ``spark.checkpoint.dir``.
"""
