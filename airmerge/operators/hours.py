"""Flight hours, the unit of incremental merge updates.

No tick or bucket crosses an hour boundary, so each hour can be merged independently. This keeps
reprocessing for a late-arriving file cheap, even if its flight has months of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airmerge.functions.clock import HOUR, to_micros, overlapping_time_buckets
from airmerge.functions.sql import aliased_columns
from airmerge.operators.intervals import build_pushdown_predicate
from airmerge.operators.joins import fits_broadcast, lookup_join

FLIGHT_HOUR = ["flight_id", "hour"]

HOUR_START = f"timestamp_seconds(hour * {HOUR})"
_HOUR_END = f"timestamp_micros((hour + 1) * {to_micros(HOUR)}L - 1)"


def distinct_flight_hours(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct combinations of ``extra_cols``, ``flight_id`` and epoch ``hour``."""
    timestamped = df.filter("ts IS NOT NULL")
    return timestamped.select(
        *extra_cols, "flight_id", overlapping_time_buckets("ts", HOUR).alias("hour")
    ).distinct()


def flight_hours_in_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the flight hours that have a row within a ``[start_ts, end_ts]`` span of that flight.

    Hours are derived from the rows, so a span that covers centuries because of a typo adds no cost.
    ``spans`` is read several times and should have few rows per flight.
    """
    candidates = df.select("flight_id", "ts").filter(
        build_pushdown_predicate(spans, "flight_id")
    )
    joined = lookup_join(
        candidates, spans, ["flight_id"], "inner", broadcast=fits_broadcast(spans)
    )
    return distinct_flight_hours(joined.filter("ts >= start_ts AND ts <= end_ts"))


class FlightHours:
    """A set of ``hours``, as returned by :func:`distinct_flight_hours`, for filtering other tables."""

    def __init__(self, hours: DataFrame):
        self.hours = hours
        spans = hours.select(
            "flight_id", *aliased_columns(start_ts=HOUR_START, end_ts=_HOUR_END)
        )
        self._is_near = build_pushdown_predicate(spans, "flight_id")
        self._is_small = fits_broadcast(hours)

    def starts(self) -> DataFrame:
        """Return the ``flight_id`` and start timestamp ``ts`` of each hour."""
        return self.hours.select("flight_id", *aliased_columns(ts=HOUR_START))

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these hours, using Parquet predicate pushdown to skip most other rows."""
        candidates = df.filter(self._is_near).withColumn(
            "hour", overlapping_time_buckets("ts", HOUR)
        )
        matched = lookup_join(
            candidates, self.hours, FLIGHT_HOUR, "semi", broadcast=self._is_small
        )
        return matched.drop("hour")
