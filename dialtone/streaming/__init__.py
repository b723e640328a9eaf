"""Structured Streaming versions of the incremental jobs.

Every job reads files as they land (the file source remembers which files it
has processed in its checkpoint) and writes with a sink that is idempotent
per micro-batch, so a job may be stopped after any batch and restarted from
its checkpoint without losing or repeating input.
"""
