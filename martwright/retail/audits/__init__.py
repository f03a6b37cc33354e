"""Data quality tests, reconciliations, comparisons and profiling."""
