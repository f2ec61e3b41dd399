"""Structured Streaming jobs that update tables incrementally as files and rows arrive.

Flights and bookings can arrive months late and must still be counted, so no job sets a watermark.
State therefore never expires, and is kept in RocksDB (or, for small aggregates, the result tables)
rather than in executor memory. All writes are idempotent, so micro-batches can be safely replayed.
"""
