"""Statistics over the elements of an array, such as the daily values of a time series."""


def array_sum(array: str, term: str = "x") -> str:
    """Sum ``term`` over the array, with each element bound to ``x``. An empty array sums to 0."""
    return f"aggregate({array}, 0D, (so_far, x) -> so_far + {term})"


def array_prefix_sums(array: str, term: str = "x") -> str:
    """Return an array of prefix sums: the :func:`array_sum` of the first 0, 1, 2, ... elements."""
    return f"aggregate({array}, array(0D), (so_far, x) -> array_append(so_far, element_at(so_far, -1) + {term}))"


def array_mean(array: str, term: str = "x") -> str:
    """Return the mean of ``term`` over the array, or null if the array is empty."""
    return f"try_divide({array_sum(array, term)}, size({array}))"


def array_stddev(array: str, mean: str) -> str:
    """Return the array's sample standard deviation, given its precomputed ``mean`` column."""
    return f"sqrt(try_divide({array_sum(array, f'pow(x - {mean}, 2)')}, size({array}) - 1))"


def array_has_variation(array: str) -> str:
    """Check whether the array contains at least two distinct values."""
    return f"(array_min({array}) < array_max({array}))"
