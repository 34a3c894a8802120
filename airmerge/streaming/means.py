"""Streaming 10 s means that reuse the batch transformations to produce matching results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airmerge.functions.atmosphere import flag_below_lod, flag_stratospheric
from airmerge.functions.clock import BUCKET_SECONDS, HOUR
from airmerge.functions.sql import literals
from airmerge.instruments import nox
from airmerge.instruments.core import MERGED_CHANNELS, resample_core
from airmerge.instruments.gas import GASES, calibrate_readings
from airmerge.instruments.particles import assign_flights
from airmerge.operators.joins import CLOCK_KEYS
from airmerge.operators.resample import resample, resample_with_uncertainty
from airmerge.operators.reshape import split_name, to_long, union_by_name
from airmerge.plans.campaign import Campaign
from airmerge.sources.output import OutputFolder
from airmerge.sources.particle_exports import (
    AEROSOL_SPECIES,
    BLACK_CARBON_CHANNELS,
    read_aerosol_exports,
    read_black_carbon_exports,
)
from airmerge.sources.tables import REMOVED_COLUMN
from airmerge.streaming.live_table import Inbox, LiveTable
from airmerge.streaming.widen import pivot_stream


def live_core_means(
    campaign: Campaign, inbox: Inbox, output: OutputFolder
) -> LiveTable:
    """Build a live table of the aircraft's core channels resampled to 10 s."""
    readings = campaign.manifest.airborne(inbox.stream("core_readings"))
    return LiveTable(output, "live_core_means", resample_core(readings), CLOCK_KEYS)


def live_core_with_gas(
    campaign: Campaign, inbox: Inbox, output: OutputFolder
) -> LiveTable:
    """Build a live table of aircraft and greenhouse gas means, flagging stratospheric air.

    A stream-stream outer join would require a watermark. Aggregating the union of both streams
    avoids that and updates a bucket whenever either input changes.
    """
    calibrations = campaign.archive.table("gas_calibrations")
    streams = [
        MERGED_CHANNELS.select(
            campaign.manifest.airborne(inbox.stream("core_readings"))
        ),
        calibrate_readings(inbox.stream("gas_readings"), calibrations, campaign.files),
    ]
    gas_aggregations = {f"{gas}_drymole": f"avg({gas}_drymole)" for gas in GASES}
    buckets = MERGED_CHANNELS.average(union_by_name(streams), **gas_aggregations)
    is_confirmed = flag_stratospheric("o3_teco", "rh_liq", "ch4_drymole").alias(
        "is_confirmed"
    )
    flagged = buckets.select(
        *CLOCK_KEYS, "alt_gin", "o3_teco", "rh_liq", *gas_aggregations, is_confirmed
    )
    return LiveTable(output, "live_core_with_gas", flagged, CLOCK_KEYS)


def live_particle_means(
    campaign: Campaign, inbox: Inbox, output: OutputFolder
) -> LiveTable:
    """Build a live table of aerosol and black carbon means and counts from incoming exports."""
    files = inbox.stream("particle_files")
    readings = union_by_name(
        [read_aerosol_exports(files), read_black_carbon_exports(files)]
    )
    flight_readings = assign_flights(readings, campaign.manifest)
    unpivoted = to_long(
        flight_readings, CLOCK_KEYS, AEROSOL_SPECIES + BLACK_CARBON_CHANNELS
    )
    means = resample(
        unpivoted.filter("value IS NOT NULL"),
        ["flight_id", "name"],
        n_values="count(*)",
        value="avg(value)",
    )
    keys = [*CLOCK_KEYS, "name"]
    return LiveTable(
        output, "live_particle_means", means.select(*keys, "n_values", "value"), keys
    )


def _detection_changes(ticks: DataFrame, table: LiveTable) -> DataFrame:
    """Recompute whole buckets and mark those with no remaining valid ticks for deletion."""
    buckets = resample_with_uncertainty(
        nox.mask_spikes(ticks), nox.SERIES_KEYS, where=nox.quality_predicate()
    )
    return buckets.withColumn("below_lod", flag_below_lod()).selectExpr(
        *table.keys,
        "n_ticks",
        *nox.MEASURES,
        "below_lod",
        f"n_ticks = 0 AS {REMOVED_COLUMN}",
    )


def live_nox_detection(
    campaign: Campaign, inbox: Inbox, output: OutputFolder
) -> LiveTable:
    """Build a live table of 10 s NO and NO2 means with a below-detection-limit flag.

    A late-arriving invalid flag retracts the corresponding tick.
    """
    readings = campaign.manifest.airborne(inbox.stream("nox_readings"))
    channel_readings = readings.filter(f"name IN ({literals(nox.channel_names())})")
    ticks = pivot_stream(
        split_name(channel_readings, "name", ["species", "name"]),
        nox.SERIES_KEYS,
        means=nox.MEASURES,
        maxima=["flag"],
        instant_seconds=nox.TICK_SECONDS,
        emit_seconds=BUCKET_SECONDS,
        chunk_seconds=HOUR,
    )
    return LiveTable(
        output,
        "live_nox_detection",
        ticks,
        [*CLOCK_KEYS, "species"],
        _detection_changes,
        "flight_id STRING, ts TIMESTAMP, species STRING, n_ticks BIGINT, mr DOUBLE, u DOUBLE,"
        " lod DOUBLE, below_lod BOOLEAN",
    )
