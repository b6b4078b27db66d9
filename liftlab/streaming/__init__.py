"""Structured Streaming jobs. Each takes a streaming DataFrame from any source and maintains tables in an output folder.

State that every batch updates in place (per user, per post, per open hour) is kept in Spark's state store. State that
must handle arbitrarily late data is kept in the day-partitioned tables of :mod:`liftlab.stores`, where partitions that
a batch does not touch add no processing cost.
"""
