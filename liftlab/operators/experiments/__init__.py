"""Experiment analysis operators: balance checks, A/A tests and comparisons between arms.

Most operators take a ``values`` DataFrame with one row per user and group, containing ``user_id``, ``exp_group`` and
a metric column. Pass grouping keys as ``by`` to analyse many experiments or segments in one job.
"""
