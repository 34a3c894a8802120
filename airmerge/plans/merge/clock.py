"""Per-instrument resampling, gap filling and coverage on the 10 s time grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.sql import aliased_columns
from airmerge.operators.execution import materialize
from airmerge.operators.joins import CLOCK_KEYS
from airmerge.operators.nearby import interpolate_at
from airmerge.operators.resample import build_time_spine
from airmerge.operators.reshape import to_long, unpivot_compound
from airmerge.plans.campaign import Campaign
from airmerge.sources.particle_exports import AEROSOL_SPECIES, BLACK_CARBON_CHANNELS

FILLED_CHANNELS = ("lat_gin", "lon_gin", "alt_gin", "o3_teco")
MAX_FILLED_GAP_SECONDS = 60

# An instrument covers a time bucket if any of its merged columns is non-null.
INSTRUMENT_CHANNELS = {
    "position": ("lat_gin", "lon_gin", "alt_gin"),
    "ozone": ("o3_teco",),
    "nox": ("no_mr", "no2_mr"),
    "gas": ("co2_drymole", "ch4_drymole"),
    "ams": AEROSOL_SPECIES,
    "sp2": BLACK_CARBON_CHANNELS,
}


def core_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the airborne core channels to 10 s. These rows define the merge's time grid."""
    return Campaign(spark, data_dir).core


def nox_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average NO and NO2 to 10 s, which lowers their limit of detection up to tenfold."""
    return Campaign(spark, data_dir).nox


def gas_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average bias-corrected CO2 and CH4 to 10 s, with their uncertainty and ground time."""
    return Campaign(spark, data_dir).gas


def fill_gaps(
    buckets: DataFrame, channels: Sequence[str], max_gap_seconds: float
) -> DataFrame:
    """Interpolate short gaps, returning one row per flight, time step and channel.

    Each row's status is ``measured``, ``filled`` or ``missing``.
    """
    buckets = materialize(buckets.select(*CLOCK_KEYS, *channels))
    spine = build_time_spine(buckets, ["flight_id"])
    channel_spine = unpivot_compound(spine, CLOCK_KEYS, "name", channels, {})
    measured = to_long(buckets, CLOCK_KEYS, channels).filter("value IS NOT NULL")
    interpolated = interpolate_at(
        channel_spine, measured, ["flight_id", "name"], ["value"], max_gap_seconds
    )
    status_expr = "IF(is_exact, 'measured', IF(value IS NULL, 'missing', 'filled'))"
    return interpolated.selectExpr(
        *CLOCK_KEYS, "name", "value", f"{status_expr} AS status"
    )


def core_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill position and ozone gaps of up to a minute on a regular time grid per flight."""
    return fill_gaps(
        Campaign(spark, data_dir).core, FILLED_CHANNELS, MAX_FILLED_GAP_SECONDS
    )


def measure_coverage(merged: DataFrame) -> DataFrame:
    """Return the count, fraction and time range of non-null buckets per flight and instrument."""
    aggregates = {"n_buckets": "count(*)"}
    for instrument, channels in INSTRUMENT_CHANNELS.items():
        filter_clause = f"FILTER (WHERE coalesce({', '.join(channels)}) IS NOT NULL)"
        for agg_func in ("count", "min", "max"):
            aggregates[f"{instrument}_{agg_func}"] = f"{agg_func}(ts) {filter_clause}"
    metrics = {
        "n_buckets": "n_buckets",
        "n_covered": "{0}_count",
        "coverage": "{0}_count / n_buckets",
        "first_ts": "{0}_min",
        "last_ts": "{0}_max",
    }
    flight_stats = merged.groupBy("flight_id").agg(*aliased_columns(**aggregates))
    return unpivot_compound(
        flight_stats, ["flight_id"], "instrument", INSTRUMENT_CHANNELS, metrics
    )


def instrument_coverage(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Report the fraction of each flight for which each instrument has data."""
    return measure_coverage(Campaign(spark, data_dir, particle_dir).merged)
