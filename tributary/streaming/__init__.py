"""Structured Streaming pipelines: archives, lakes, routed streams and running aggregates.

Each pipeline takes a streaming DataFrame (a Kafka subscription in
production, a file stream in tests) and the folders for its output and
checkpoint, and returns the started query. File sinks are exactly-once
through their commit log; ``foreachBatch`` sinks overwrite a folder named by
the batch id, so replaying a batch after a failure rewrites the same result.
"""
