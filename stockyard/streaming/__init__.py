"""Structured Streaming and incremental versions of the ingestion and statistics jobs.

Landed price files are read with Spark's file stream source, which records the
files it has taken in the query checkpoint; sinks are either Spark's
exactly-once file sink or ``foreachBatch`` writers keyed by the batch id, so a
restart replays an unfinished batch into the same place instead of adding it
twice.
"""
