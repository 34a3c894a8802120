"""Full-rate NO and NO2 signal analysis: noise, spikes, background, inlet lag and geolocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.clock import to_micros
from airmerge.functions.numeric import correlation
from airmerge.functions.sql import literal, aliased_columns
from airmerge.instruments.gas import GASES
from airmerge.instruments.nox import SERIES_KEYS, TICK_SECONDS, get_valid_mixing_ratios
from airmerge.operators.clipping import sigma_clip
from airmerge.operators.execution import materialize
from airmerge.operators.joins import lookup_join, with_group_aggregates
from airmerge.operators.nearby import (
    interpolate_at,
    lagged_pairs,
    moving_median,
    two_sample_deviation,
)
from airmerge.operators.resample import resample, resample_mean
from airmerge.plans.campaign import Campaign

DEVIATION_PERIODS_MS = (100, 200, 500, 1000, 2000, 5000, 10000, 30000, 60000)

# A spike is more than SPIKE_DEVIATIONS median absolute deviations (MADs) from the moving median,
# in a window with at least SPIKE_MIN_TICKS ticks.
SPIKE_WINDOW_SECONDS = 10
SPIKE_MIN_TICKS = 5
SPIKE_DEVIATIONS = 10

MAX_LAG_SECONDS = 15
MIN_LAG_PAIRS = 30
MIN_LAG_CORRELATION = 0.3

MAX_FIX_GAP_SECONDS = 10
PLOT_SLOTS = 200

_TICK_COLUMNS = ("flight_id", "ts", "species", "mr")


def nox_two_sample_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-sample (Allan) deviation per flight to check that averaging reduces noise.

    The 10 s limit of detection assumes that the deviation scales as 1 / sqrt(averaging period).
    """
    ticks = Campaign(spark, data_dir).mixing_ratios
    return two_sample_deviation(ticks, SERIES_KEYS, "mr", DEVIATION_PERIODS_MS)


def nox_despike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spikes that pass the fixed threshold but are outliers from the moving median."""
    ticks = Campaign(spark, data_dir).mixing_ratios
    return moving_median(ticks, SERIES_KEYS, "mr", SPIKE_WINDOW_SECONDS).filter(
        f"n_near >= {SPIKE_MIN_TICKS} AND abs(mr - local_median) > {SPIKE_DEVIATIONS} * local_mad"
    )


def nox_clipped_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each flight's background NO and NO2, removing plumes by 3-sigma clipping."""
    return sigma_clip(
        Campaign(spark, data_dir).mixing_ratios, SERIES_KEYS, "mr"
    ).withColumnsRenamed(
        {"n_values": "n_ticks", "mean": "background", "sd": "background_sd"}
    )


def estimate_inlet_lag(ticks: DataFrame, gas_readings: DataFrame) -> DataFrame:
    """Estimate each flight's lag of CO2 behind NO, in whole seconds, by cross-correlation.

    Exhaust plumes raise both at once, so the lag with the highest correlation is the inlet delay.
    """

    def resample_to_1hz(df: DataFrame, value_col: str) -> DataFrame:
        return resample_mean(df, ["flight_id"], [value_col], 1).filter(
            f"{value_col} IS NOT NULL"
        )

    no_df = resample_to_1hz(ticks.filter("species = 'no'"), "mr")
    co2_df = resample_to_1hz(gas_readings.filter("ts IS NOT NULL"), "co2_drymole")
    sort_key = "struct(-round(correlation, 9), abs(lag_s), lag_s)"
    return (
        lagged_pairs(no_df, co2_df, ["flight_id"], MAX_LAG_SECONDS)
        .groupBy("flight_id", "lag_s")
        .agg(
            correlation("mr", "co2_drymole").alias("correlation"),
            *aliased_columns(n_pairs="count(*)"),
        )
        .filter(f"n_pairs >= {MIN_LAG_PAIRS} AND correlation IS NOT NULL")
        .groupBy("flight_id")
        .agg(
            *aliased_columns(
                _best=f"min_by(struct(lag_s, correlation, n_pairs), {sort_key})"
            )
        )
        .select("flight_id", "_best.*")
    )


def inlet_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each flight's NO-to-CO2 inlet delay, which the merge does not correct."""
    campaign = Campaign(spark, data_dir)
    gas_readings = campaign.files.keep(campaign.archive.table("gas_readings"))
    ticks = get_valid_mixing_ratios(campaign.airborne("nox_readings"), ["no"])
    return estimate_inlet_lag(ticks, gas_readings)


def remove_inlet_lag(campaign: Campaign, lags: DataFrame) -> DataFrame:
    """Shift calibrated gas readings back by their flight's lag if its correlation is sufficient."""
    reliable_lags = materialize(
        lags.filter(f"correlation >= {literal(MIN_LAG_CORRELATION)}")
    )
    return lookup_join(
        campaign.gas_readings,
        reliable_lags,
        ["flight_id"],
        broadcast=campaign.files.is_small,
    ).selectExpr(
        "* EXCEPT (ts)",
        f"timestamp_micros(unix_micros(ts) - coalesce(lag_s, 0) * {to_micros(1)}L) ts",
    )


def lag_corrected_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample CO2 and CH4 to 10 s means after correcting for each flight's inlet lag.

    This aligns narrow plumes with their NOx bucket. A flight whose lag is unknown or weakly
    correlated keeps its original timestamps and has a null ``lag_s``.
    """
    corrected_df = remove_inlet_lag(
        Campaign(spark, data_dir), inlet_lag(spark, data_dir)
    )
    mean_exprs = {f"{gas}_drymole": f"avg({gas}_drymole)" for gas in GASES}
    return resample(corrected_df, ["flight_id"], lag_s="max(lag_s)", **mean_exprs)


def nox_geolocate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each tick's position between fixes that are at most 10 s apart."""
    campaign = Campaign(spark, data_dir)
    ticks = campaign.ticks.select(*_TICK_COLUMNS)
    position_cols = ["lat", "lon", "alt"]
    geolocated_df = interpolate_at(
        ticks, campaign.fixes, ["flight_id"], position_cols, MAX_FIX_GAP_SECONDS
    )
    return geolocated_df.drop("is_exact")


def plot_envelope(ticks: DataFrame, num_slots: int = PLOT_SLOTS) -> DataFrame:
    """Downsample each series to its first, last, min and max value per equal time slot (M4).

    At one pixel per slot, a line plot of these values matches the full series (Jugel et al., 2014).
    """
    non_null_df = ticks.filter("mr IS NOT NULL").select(*_TICK_COLUMNS)
    tick_expr = f"unix_micros(ts) DIV {to_micros(TICK_SECONDS)}"
    slot_expr = f"int({num_slots} * ({tick_expr} - _first) DIV (_last - _first + 1))"
    return (
        with_group_aggregates(
            non_null_df,
            SERIES_KEYS,
            {"_first": f"min({tick_expr})", "_last": f"max({tick_expr})"},
        )
        .groupBy(*SERIES_KEYS, *aliased_columns(slot=slot_expr))
        .agg(
            *aliased_columns(
                n_ticks="count(*)",
                first_ts="min(ts)",
                last_ts="max(ts)",
                first_mr="min_by(mr, ts)",
                last_mr="max_by(mr, ts)",
                min_mr="min(mr)",
                max_mr="max(mr)",
                max_ts="min_by(ts, struct(-mr, ts))",
            )
        )
    )


def nox_plot_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each full-rate series to at most 200 slots for plotting, preserving peaks."""
    return plot_envelope(Campaign(spark, data_dir).mixing_ratios)
