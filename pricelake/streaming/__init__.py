"""Structured Streaming jobs that incrementally update the lake's tables.

Price corrections arrive days later, so no job sets a watermark or drops late data. All batch
writes are idempotent, so restarting from a checkpoint is safe.
"""
