"""Persisted tables that are updated incrementally, from either scheduled batches or streaming micro-batches.

A batch only touches the days it has rows for. Every store is idempotent: it can be interrupted at any point and
retried with the same batch, and the result is the same as if it had run once.
"""
