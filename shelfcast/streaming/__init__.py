"""Structured Streaming jobs that incrementally update tables as files arrive.

Corrections can arrive arbitrarily late, so no watermark could safely evict state. History is
therefore stored in tables partitioned by week rather than in the state store, and each micro-batch
reads and rewrites only the affected partitions.
"""
