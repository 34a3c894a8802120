"""Readers for raw inputs and writers for results, on any file system that Spark supports."""
