"""Data quality validation, diagnostics and profiling jobs for the meter data."""
