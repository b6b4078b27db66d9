"""Like and view predicates and counts. Matching is exact: ``LIKE`` or a whitespace-padded ``view`` does not match."""

from liftlab.functions.ratios import ratio

# IS_LIKE and IS_VIEW are null-safe: both are false for a null action.
IS_LIKE = "(action <=> 'like')"
IS_VIEW = "(action <=> 'view')"
IS_LIKE_OR_VIEW = "(action IN ('like', 'view'))"

# Aggregates over events. Duplicate rows are included in the counts.
LIKE_VIEW_COUNTS = {"likes": f"count_if({IS_LIKE})", "views": f"count_if({IS_VIEW})"}

# Unrounded click-through rate from those two counts. It can exceed 1 if view events are missing.
CTR = ratio("likes", "views")


def like_view_counts_where(condition: str) -> dict[str, str]:
    """Return the ``LIKE_VIEW_COUNTS`` aggregates, filtered to events that match ``condition``."""
    return {
        name: f"{count_expr} FILTER (WHERE {condition})"
        for name, count_expr in LIKE_VIEW_COUNTS.items()
    }
