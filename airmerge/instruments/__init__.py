"""Instrument-specific ``DataFrame -> DataFrame`` transformations of raw readings.

These transformations are shared by batch and streaming jobs.
"""
