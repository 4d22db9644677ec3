"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows may arrive months late and must still be processed, so no job sets a watermark. Unbounded state is
stored in the partitioned result tables, and each micro-batch reads and rewrites only the affected partitions.
"""
