"""DataFrame transformations for profiling, splitting, metrics and selection."""
