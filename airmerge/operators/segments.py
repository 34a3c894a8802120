"""User-defined, named time segments: flight periods or daily time ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.clock import (
    BUCKET_SECONDS,
    time_bucket_id,
    to_micros,
    seconds_between,
    to_day_seconds,
)
from airmerge.operators.intervals import (
    DaySegment,
    assign_intervals,
    build_pushdown_predicate,
    extract_segments,
)

PERIODS_SCHEMA = (
    "flight_id STRING, segment STRING, start_ts TIMESTAMP, end_ts TIMESTAMP"
)

# Either a DataFrame with ``PERIODS_SCHEMA`` or daily time ranges. A period fully covers every
# bucket that starts within it.
Segments = DataFrame | Sequence[DaySegment]


def _align_to_buckets(periods: DataFrame) -> DataFrame:
    def add_bucket_offset(column: str) -> str:
        return (
            f"timestamp_micros(unix_micros({column}) + {to_micros(BUCKET_SECONDS) - 1})"
        )

    bucket_starts = {
        "start_ts": time_bucket_id(add_bucket_offset("start_ts")),
        "end_ts": time_bucket_id("end_ts"),
    }
    intervals = periods.select("flight_id", "segment", "start_ts", "end_ts")
    return intervals.withColumns(bucket_starts).withColumn(
        "end_ts", F.expr(add_bucket_offset("end_ts"))
    )


def assign_segments(df: DataFrame, segments: Segments) -> DataFrame:
    """Return each row once per matching ``segment``, with seconds since its start in ``offset_s``."""
    if not isinstance(segments, DataFrame):
        return extract_segments(df, segments)
    matched = assign_intervals(df, _align_to_buckets(segments), keys=["flight_id"])
    return matched.withColumn("offset_s", seconds_between("start_ts", "ts")).drop(
        "start_ts", "end_ts"
    )


def prefilter_by_segments(readings: DataFrame, segments: Segments) -> DataFrame:
    """Apply a coarse scan filter that keeps at least all readings in buckets overlapping a segment."""
    if isinstance(segments, DataFrame):
        return readings.filter(
            build_pushdown_predicate(_align_to_buckets(segments), "flight_id")
        )
    day_seconds = to_day_seconds("ts")
    predicate = F.lit(False)
    for segment in segments:
        predicate |= day_seconds.between(
            segment.start - BUCKET_SECONDS, segment.end + BUCKET_SECONDS
        )
    return readings.filter(predicate)
