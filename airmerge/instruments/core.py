"""Core aircraft channels: position, pressure, temperature, ozone and humidity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from airmerge.functions.clock import BUCKET_SECONDS
from airmerge.functions.sql import literals, index_of
from airmerge.operators.resample import resample
from airmerge.operators.reshape import to_wide

# Data logger names for the two sample-rate groups and the position channels.
FAST_GROUP = "sps32"
SLOW_GROUP = "Time"
POSITION_CHANNELS = {"LAT_GIN": "lat", "LON_GIN": "lon", "ALT_GIN": "alt"}


@dataclass(frozen=True)
class Channels:
    """A selection of data logger channel names, with at least one from each rate group."""

    fast: tuple[str, ...]
    slow: tuple[str, ...]

    def select(self, readings_df: DataFrame) -> DataFrame:
        """Filter readings to these channels, returning ``(flight_id, ts, channel, value)``.

        ``channel`` is an integer index, so names are compared once per row, not once per aggregate.
        """
        predicate = (
            f"rate_group = '{FAST_GROUP}' AND name IN ({literals(self.fast)})"
            f" OR rate_group = '{SLOW_GROUP}' AND name IN ({literals(self.slow)})"
        )
        channel_index = index_of("name", self.fast + self.slow)
        return readings_df.filter(predicate).selectExpr(
            "flight_id",
            "ts",
            f"{channel_index} AS channel",
            "nanvl(value, NULL) AS value",
        )

    def average(
        self, df: DataFrame, seconds: float = BUCKET_SECONDS, **extra_aggs: str
    ) -> DataFrame:
        """Compute each channel's mean and any ``extra_aggs`` per flight and time bucket.

        Buckets without a fast-group reading are dropped. A single aggregation both pivots the
        channels and aligns the rate groups.
        """
        means = {
            name.lower(): f"avg(value) FILTER (WHERE channel = {index})"
            for index, name in enumerate(self.fast + self.slow)
        }
        resampled_df = resample(
            df, ["flight_id"], seconds, _first="min(channel)", **means, **extra_aggs
        )
        return resampled_df.filter(f"_first < {len(self.fast)}").drop("_first")


# Channels included in the merge.
MERGED_CHANNELS = Channels(
    fast=(
        "LAT_GIN",
        "LON_GIN",
        "ALT_GIN",
        "PS_RVSM",
        "PS_RVSM_FLAG",
        "TAT_ND_R",
        "TAT_ND_R_FLAG",
    ),
    slow=("O3_TECO", "RH_LIQ"),
)


def resample_core(
    readings_df: DataFrame,
    seconds: float = BUCKET_SECONDS,
    channels: Channels = MERGED_CHANNELS,
) -> DataFrame:
    """Average core readings per flight and time bucket, with one column per channel."""
    return channels.average(channels.select(readings_df), seconds)


def filter_position_readings(readings_df: DataFrame) -> DataFrame:
    """Filter to latitude, longitude and altitude readings that are neither null nor NaN."""
    return readings_df.filter(
        f"rate_group = '{FAST_GROUP}' AND name IN ({literals(POSITION_CHANNELS)})"
        " AND value IS NOT NULL AND NOT isnan(value)"
    )


def select_complete_positions(wide_df: DataFrame) -> DataFrame:
    """Rename the position columns to ``lat, lon, alt`` and drop rows where any is null."""
    positions_df = wide_df.withColumnsRenamed(POSITION_CHANNELS)
    return positions_df.filter(
        "lat IS NOT NULL AND lon IS NOT NULL AND alt IS NOT NULL"
    )


def get_full_rate_positions(readings_df: DataFrame) -> DataFrame:
    """Return one position per flight and timestamp, taking the maximum of duplicate readings."""
    wide_df = to_wide(
        filter_position_readings(readings_df),
        ["flight_id", "ts"],
        list(POSITION_CHANNELS),
    )
    return select_complete_positions(wide_df)
