"""DataFrame operators: profiling, cleaning, ordered totals, splits, metrics."""
