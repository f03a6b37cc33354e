"""Incremental file ingestion into tables with Structured Streaming.

These jobs keep their state in the target table rather than in Spark's state store. They need no
watermark, so late-arriving rows are never dropped, and replaying a micro-batch is idempotent.
"""
