"""Streaming jobs that incrementally update a warehouse as log files arrive.

Rows can be days late, and duplicates can arrive at any time. These jobs use no watermark, since it
would drop late rows and evict the state needed for deduplication. Each micro-batch is merged
idempotently into stored tables before the checkpoint is committed. Keyed state identifies the
affected partitions when they cannot be derived from the batch.
"""
