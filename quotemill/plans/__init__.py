"""Batch jobs that move data through the lake. Every job is idempotent."""
