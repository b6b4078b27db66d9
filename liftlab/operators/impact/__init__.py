"""Causal impact of a launch or campaign on a metric, measured against a counterfactual forecast.

Work is parallelised by series. :mod:`~liftlab.operators.impact.studies` collects each series into one row, bounded in
size by the number of days, and slices it to the study periods. The other modules fit a model to each row.
"""
