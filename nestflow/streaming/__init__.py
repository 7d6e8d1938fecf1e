"""Structured Streaming jobs.

Each job reads a folder of landing files as a stream (oldest files first)
and writes with ``foreachBatch`` into tables whose writes are keyed by the
micro-batch id: a batch replayed after a failure rewrites exactly its own
output, and the stream checkpoint records which files were consumed, so
every file is applied exactly once across stops and restarts.
"""
