"""Product metrics from the event log: per user, per day, per post and per period.

Every operator first reduces the log with a map-side partial aggregation, so a heavily skewed user or post
contributes only a few rows to the shuffle.
"""
