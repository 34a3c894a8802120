"""Generic ``DataFrame -> DataFrame`` operators for time series from moving sensors.

Unless an argument specifies otherwise, the time column is ``ts`` and must be non-null. Per-key
operators assume that keys may be heavily skewed, and never process an entire key in a single task.
Columns prefixed with an underscore are reserved for intermediate results.
"""
