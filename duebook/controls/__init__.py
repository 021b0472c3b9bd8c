"""Data profiling and quality controls for source data, loads and reports."""
