"""Structured Streaming jobs that incrementally update the lake tables.

Quotes can arrive days late and must still be processed, so no job drops late data with a watermark. State that would
grow with the feed is therefore kept in date-partitioned tables rather than in the state store. Each micro-batch
recomputes only the keys it contains and rewrites only the files with removed rows. Batches are idempotent, so replaying
one after a failure neither loses nor duplicates rows.
"""
