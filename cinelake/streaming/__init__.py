"""Structured Streaming jobs over landed API responses.

Each job reads response files as they land, keeps its progress and state in a
checkpoint folder, and writes through a sink that is exactly-once across stops
and restarts (the file sink's commit log, or batch-id keyed idempotent writes).
"""
