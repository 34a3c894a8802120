"""Time series and profiles, labelled and ready to plot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.atmosphere import STRATOSPHERE_MIN_ALTITUDE_M, label_variables
from airmerge.functions.numeric import pseudo_log
from airmerge.instruments.nox import (
    MEASURES,
    unpivot_species,
    resample_nox,
    with_detection_columns,
)
from airmerge.instruments.track import with_flight_features
from airmerge.operators.execution import materialize
from airmerge.operators.intervals import DaySegment
from airmerge.operators.joins import CLOCK_KEYS, has_any_value
from airmerge.operators.ordered import with_elapsed_time
from airmerge.operators.quantiles import summarise_with_quantiles
from airmerge.operators.reshape import to_long, union_by_name
from airmerge.operators.segments import Segments, assign_segments
from airmerge.plans.campaign import Campaign

OVERVIEW_CHANNELS = (
    "alt_gin",
    "no_mr",
    "no2_mr",
    "co2_drymole",
    "o3_teco",
    "ch4_drymole",
)
STRATOSPHERE_CHANNELS = ("alt_gin", "o3_teco", "rh_liq", "ch4_drymole", "nox_mr")
PARTICLE_CHANNELS = {
    "AMS": ("nh4", "no3", "org", "so4"),
    "SP2": ("mass_bc_ugm3", "n_bc"),
}
PROFILE_CHANNELS = (
    "o3_teco",
    "rh_liq",
    "no_mr",
    "no2_mr",
    "co2_drymole",
    "ch4_drymole",
    "org",
    "so4",
    "mass_bc_ugm3",
)

# The two time ranges, in seconds since midnight, used to compare resolutions.
COMPARED_SEGMENTS = (
    DaySegment("A", 35500, 36000),
    DaySegment("B", 40500, 41000, include_end=True),
)


def report_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 10 s track with altitude classes and level-flight flags, excluding test flights."""
    campaign = Campaign(spark, data_dir)
    channels = ["lat_gin", "lon_gin", "alt_gin", "o3_teco", "rh_liq"]
    return with_flight_features(
        campaign.reported(campaign.core.select(*CLOCK_KEYS, *channels))
    )


def _unpivot_with_labels(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    long_df = to_long(df, [*CLOCK_KEYS, "elapsed_s"], channels)
    label_expr = label_variables("name").alias("label")
    return long_df.select(*CLOCK_KEYS, "name", "elapsed_s", label_expr, "value")


def labelled_series(
    track: DataFrame, channels: Sequence[str] = OVERVIEW_CHANNELS
) -> DataFrame:
    """Unpivot channels, adding labels and the elapsed time since each flight's first row."""
    return _unpivot_with_labels(
        with_elapsed_time(track.select(*CLOCK_KEYS, *channels), ["flight_id"]), channels
    )


def flight_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's six overview channels by elapsed flight time."""
    campaign = Campaign(spark, data_dir)
    return labelled_series(campaign.track(campaign.core, campaign.nox, campaign.gas))


def high_altitude_series(track: DataFrame) -> DataFrame:
    """Return stratospheric tracers by elapsed time since each flight's first high-altitude row."""
    high_altitude_df = track.filter(f"alt_gin > {STRATOSPHERE_MIN_ALTITUDE_M}")
    return labelled_series(
        high_altitude_df.selectExpr("*", "no_mr + no2_mr AS nox_mr"),
        STRATOSPHERE_CHANNELS,
    )


def stratosphere_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels that indicate stratospheric intrusions, for altitudes above 6000 m."""
    campaign = Campaign(spark, data_dir)
    return high_altitude_series(
        campaign.track(campaign.core, campaign.nox, campaign.gas)
    )


def particle_instrument_series(track: DataFrame) -> DataFrame:
    """Unpivot altitude and each particle instrument's channels for flights where it has data."""
    all_channels = [
        name for channels in PARTICLE_CHANNELS.values() for name in channels
    ]
    has_data_exprs = {
        f"_has_{name}": has_any_value(channels)
        for name, channels in PARTICLE_CHANNELS.items()
    }
    elapsed_df = with_elapsed_time(
        track.select(*CLOCK_KEYS, "alt_gin", *all_channels),
        ["flight_id"],
        has_data_exprs,
    )
    return union_by_name(
        _unpivot_with_labels(
            elapsed_df.filter(f"_has_{name}"), ["alt_gin", *channels]
        ).selectExpr(f"'{name}' AS instrument", "*")
        for name, channels in PARTICLE_CHANNELS.items()
    )


def particle_series(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Return aerosol composition, black carbon and altitude time series for each flight."""
    campaign = Campaign(spark, data_dir, particle_dir)
    track = campaign.track(campaign.core, campaign.aerosol, campaign.black_carbon)
    return particle_instrument_series(track)


def detection_series(track: DataFrame) -> DataFrame:
    """Return NO and NO2 per bucket with error bounds, a detection flag and a pseudo-log value."""
    flagged_df = with_detection_columns(unpivot_species(track, CLOCK_KEYS))
    return flagged_df.withColumn("mr_pseudo_log", pseudo_log("mr"))


def nox_detection_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 s NO and NO2 with detection flags for all reported flights."""
    campaign = Campaign(spark, data_dir)
    return detection_series(campaign.track(campaign.core, campaign.nox))


def compare_resolutions(
    ticks: DataFrame, track: DataFrame, segments: Segments = COMPARED_SEGMENTS
) -> DataFrame:
    """Return full-rate and 10 s measurements within ``segments``, dropping incomplete rows."""
    id_cols = [*CLOCK_KEYS, "species"]
    full_rate_df = ticks.selectExpr(
        "'10hz' AS resolution", *id_cols, "mr_raw AS mr", "u", "lod"
    )
    resampled_df = unpivot_species(track, CLOCK_KEYS).selectExpr(
        "'10s' AS resolution", "*"
    )
    complete_df = assign_segments(
        full_rate_df.unionByName(resampled_df), segments
    ).dropna(subset=list(MEASURES))
    return with_detection_columns(
        complete_df.select("resolution", *id_cols, "segment", "offset_s", *MEASURES)
    )


def lod_comparison(
    spark: SparkSession, data_dir: str, segments: Segments = COMPARED_SEGMENTS
) -> DataFrame:
    """Compare NO and NO2 at 10 Hz and 10 s to show how averaging lowers the limit of detection."""
    campaign = Campaign(spark, data_dir)
    ticks = materialize(campaign.reported(campaign.ticks_near(segments)))
    return compare_resolutions(
        ticks, campaign.track(campaign.core, resample_nox(ticks)), segments
    )


def profile_by_altitude(
    track: DataFrame, channels: Sequence[str] = PROFILE_CHANNELS
) -> DataFrame:
    """Compute the mean and exact quartiles of each channel per altitude bin."""
    id_cols = ["flight_id", "alt_bin"]
    binned_df = materialize(
        track.filter("alt_bin IS NOT NULL").select(*id_cols, *channels)
    )
    return summarise_with_quantiles(
        to_long(binned_df, id_cols, channels),
        ["name", "alt_bin"],
        "value",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
        {
            "n_values": "count(*)",
            "n_flights": "count(DISTINCT flight_id)",
            "mean_value": "avg(value)",
        },
    )


def vertical_profiles(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Compute campaign-wide vertical profiles of gases and particles as quartiles per 200 m bin."""
    campaign = Campaign(spark, data_dir, particle_dir)
    return profile_by_altitude(campaign.track(campaign.merged))
