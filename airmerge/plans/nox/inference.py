"""Estimate how NO and NO2 vary with altitude, controlling for common sources of bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmerge.functions.atmosphere import flag_below_lod, flag_stratospheric
from airmerge.functions.clock import time_bucket_id
from airmerge.functions.sql import aliased_columns
from airmerge.instruments.nox import MEASURES
from airmerge.operators.censored import censored_quantiles
from airmerge.operators.execution import materialize
from airmerge.operators.intervals import assign_intervals
from airmerge.operators.joins import CLOCK_KEYS, with_group_aggregates
from airmerge.plans.campaign import Campaign
from airmerge.plans.nox.geography import valid_level_samples
from airmerge.plans.particles.smoke import find_plumes

UPPER_LEVEL_M = 10_000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

_PLUME_CELL_SECONDS = 600


def screen_samples(samples: DataFrame, plumes: DataFrame) -> DataFrame:
    """Add a ``screened`` flag for samples taken in stratospheric air or inside a plume."""
    spans = plumes.select("flight_id", "start_ts", "end_ts")
    joined = assign_intervals(
        samples, spans, keys=["flight_id"], how="left", cell_seconds=_PLUME_CELL_SECONDS
    )
    is_excluded = flag_stratospheric("o3_teco", "rh_liq") | F.expr(
        "start_ts IS NOT NULL"
    )
    return joined.select(
        *samples.columns, is_excluded.eqNullSafe(True).alias("screened")
    )


def contrast_levels(
    samples: DataFrame, upper_level_m: float = UPPER_LEVEL_M
) -> DataFrame:
    """Compare unscreened samples above and below an altitude threshold, per region and species.

    Samples within a flight are not independent, so the standard error is a jackknife over flights.
    Each leave-one-out difference is computed by subtracting a flight's sums from the group totals.
    """
    keys, sums = ["region", "species"], {}
    for side, operator in {"low": "<", "high": ">="}.items():
        predicate = f"NOT screened AND alt_gin {operator} {upper_level_m}"
        sums |= {
            f"n_{side}": f"count_if({predicate})",
            f"sum_{side}": f"sum(IF({predicate}, mr, 0))",
        }
    flight_sums = samples.groupBy(*keys, "flight_id").agg(
        *aliased_columns(n_screened="count_if(screened)", **sums)
    )
    totals = {f"all_{name}": f"sum({name})" for name in sums}
    mean = "try_divide(sum(sum_{0}), sum(n_{0}))".format
    leave_one_out_mean = "try_divide(all_sum_{0} - sum_{0}, all_n_{0} - n_{0})".format
    replicate = f"IF(n_low + n_high > 0, {leave_one_out_mean('high')} - {leave_one_out_mean('low')}, NULL)"
    has_enough_flights = "least(count_if(n_low > 0), count_if(n_high > 0)) >= 2"
    aggregates = aliased_columns(
        n_screened="sum(n_screened)",
        n_low="sum(n_low)",
        n_high="sum(n_high)",
        n_flights="count_if(n_low + n_high > 0)",
        mean_low=mean("low"),
        mean_high=mean("high"),
        difference=f"{mean('high')} - {mean('low')}",
        standard_error=f"IF({has_enough_flights}, sqrt((count({replicate}) - 1) * var_pop({replicate})), NULL)",
    )
    return (
        with_group_aggregates(flight_sums, keys, totals, "flight_id")
        .groupBy(*keys)
        .agg(*aggregates)
    )


def clean_air_nox_contrast(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Compare NO and NO2 above and below 10 km by region, excluding smoke and stratospheric air."""
    campaign = Campaign(spark, data_dir, particle_dir)
    samples = valid_level_samples(
        campaign.track(campaign.core), campaign.regions, campaign.nox
    )
    return contrast_levels(
        screen_samples(samples, materialize(find_plumes(campaign.black_carbon)))
    )


def quantiles_by_band(ticks: DataFrame, track: DataFrame) -> DataFrame:
    """Estimate quantiles per species and altitude band, censoring non-detects at ``lod + u``."""
    bands = track.filter("alt_band IS NOT NULL").select(*CLOCK_KEYS, "alt_band")
    observations = (
        ticks.dropna(subset=list(MEASURES))
        .withColumns({"ts": time_bucket_id("ts"), "detected": ~flag_below_lod()})
        .selectExpr(
            *CLOCK_KEYS, "species", "detected", "IF(detected, mr, lod + u) AS level"
        )
        .join(bands, list(CLOCK_KEYS))
    )
    summary = censored_quantiles(observations, ["species", "alt_band"], QUANTILES)
    return summary.withColumnRenamed("n_rows", "n_ticks")


def nox_censored_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate full-rate quantiles per altitude band, treating undetected ticks as left-censored.

    Dropping those ticks would bias every quantile upwards, especially in the cleanest air.
    """
    campaign = Campaign(spark, data_dir)
    return quantiles_by_band(campaign.ticks, campaign.track(campaign.core))
