"""tributary: sensor telemetry, text analytics and table reports on Spark.

Every job is a plain function over DataFrames, so the same code serves batch
reads and Structured Streaming. Readers live in ``sources``, writers in
``sinks``, column expressions in ``functions``, DataFrame-to-DataFrame
operators in ``operators``, streaming pipelines in ``streaming`` and the
end-to-end jobs over a folder of tables in ``plans``.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
