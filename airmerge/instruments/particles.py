"""Assign timestamps and flights to particle readings.

The exports record seconds since midnight, and their flight labels are unreliable: a file often
covers both flights of a day under the first flight's ID. The label is therefore used only to look
up the date, and the resulting timestamp determines the flight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airmerge.functions.clock import BUCKET_SECONDS, from_day_seconds
from airmerge.instruments.manifest import Manifest
from airmerge.operators.intervals import assign_intervals
from airmerge.operators.joins import lookup_join
from airmerge.operators.resample import resample_mean


def assign_flights(
    readings: DataFrame, manifest: Manifest, how: str = "inner"
) -> DataFrame:
    """Add ``ts`` and ``flight_id`` to rows with a ``label`` and ``seconds``.

    A row appears once for every flight that was airborne at its timestamp. With ``how="left"``,
    unmatched rows are kept, and ``take_off`` is null where the label matches no flown flight.
    """
    takeoffs = manifest.flights.selectExpr("flight_id AS label", "start_ts AS take_off")
    with_takeoff = lookup_join(
        readings,
        takeoffs,
        ["label"],
        how,
        broadcast=manifest.files.is_small,
        spread_by="seconds",
    )
    timestamped = with_takeoff.withColumn("ts", from_day_seconds("take_off", "seconds"))
    return assign_intervals(timestamped, manifest.flights, how=how).drop(
        "start_ts", "end_ts"
    )


def resample_particles(
    readings: DataFrame,
    manifest: Manifest,
    columns: Sequence[str],
    seconds: float = BUCKET_SECONDS,
) -> DataFrame:
    """Average the airborne readings of an export per assigned flight and time bucket."""
    return resample_mean(
        assign_flights(readings, manifest), ["flight_id"], columns, seconds
    )
