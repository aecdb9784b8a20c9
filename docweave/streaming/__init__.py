"""Structured Streaming jobs: incremental ingest, index sync, traces, serving.

Every stream uses a checkpoint and ``foreachBatch`` sinks whose writes are
keyed by the batch id, so a replayed batch rewrites the same output and a
restart after a stop neither duplicates nor loses rows.
"""
