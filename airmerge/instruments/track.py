"""Prepare the 10 s flight track for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.atmosphere import classify_altitude
from airmerge.functions.numeric import floor_bin, round_to_multiple
from airmerge.operators.joins import lookup_join
from airmerge.operators.ordered import with_lag_lead

ALTITUDE_BIN_M = 200
ALTITUDE_BAND_M = 1000
CRUISE_MIN_ALTITUDE_M = 8000

# Flight is level when altitude changes by less than LEVEL_TOLERANCE_M over LEVEL_ROWS rows.
LEVEL_TOLERANCE_M = 20
LEVEL_ROWS = 2


def drop_test_flights(
    df: DataFrame, flight_list: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Drop rows from flights marked as tests. Unlisted and unmarked flights are kept."""
    test_flights = flight_list.filter("test_flight")
    return lookup_join(df, test_flights, ["flight_id"], "anti", broadcast=broadcast)


def with_altitude_features(track: DataFrame) -> DataFrame:
    """Add ``alt_class, alt_bin, alt_band, below_10km`` from ``alt_gin``."""
    return track.withColumns(
        {
            "alt_class": classify_altitude("alt_gin"),
            "alt_bin": floor_bin("alt_gin", ALTITUDE_BIN_M),
            "alt_band": round_to_multiple("alt_gin", ALTITUDE_BAND_M),
            "below_10km": F.expr("alt_gin < 10000"),
        }
    )


def flag_level_flight(track: DataFrame) -> DataFrame:
    """Add ``is_level`` from ``alt_gin``. Triggers a shuffle and needs all rows of each flight."""
    lagged = with_lag_lead(track, ["flight_id"], {"_earlier": ("alt_gin", -LEVEL_ROWS)})
    is_level = F.expr(f"abs(alt_gin - _earlier) < {LEVEL_TOLERANCE_M}")
    return lagged.withColumn("is_level", is_level).drop("_earlier")


def with_flight_features(track: DataFrame) -> DataFrame:
    """Add ``alt_class, is_level, alt_bin, alt_band, below_10km`` from ``alt_gin``."""
    features = ("alt_class", "is_level", "alt_bin", "alt_band", "below_10km")
    return with_altitude_features(flag_level_flight(track)).select(
        *track.columns, *features
    )
