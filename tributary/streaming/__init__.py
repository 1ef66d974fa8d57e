"""Structured Streaming jobs.

Every job reads a landing folder (or a folder of files) as a stream, keeps its
progress and state under a checkpoint folder, and writes through
``foreachBatch`` sinks that are idempotent per batch id, so a restart after a
failure neither loses nor doubles output.
"""
