"""Structured Streaming jobs over the collector log read in arrival order.

Every job reads the raw log as a file stream, applies the valid-row rule and
an explicit per-row lateness rule on ``ingested_at`` (so the result never
depends on how the stream is cut into micro-batches), keeps its running state
in Spark's checkpointed state store, and writes through an exactly-once sink.
Stopping and starting a job with the same output folder resumes it.
"""
