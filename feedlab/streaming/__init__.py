"""Structured Streaming jobs: clean ingestion, bucket maintenance and alerting.

Both logs are read as file streams with declared schemas.  Sinks are
exactly once: the file sink commits through its own log, and the
``foreachBatch`` sinks overwrite partitions keyed by the batch id, so a
retried or replayed batch rewrites the same rows instead of adding them.
"""
