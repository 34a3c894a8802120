"""Analyse NO and NO2 by study region, altitude and grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.atmosphere import flag_below_lod
from airmerge.functions.clock import DAY, overlapping_time_buckets
from airmerge.functions.sql import aliased_columns
from airmerge.instruments.nox import unpivot_species
from airmerge.instruments.track import CRUISE_MIN_ALTITUDE_M, flag_level_flight
from airmerge.models.regression import fit_linear_regression
from airmerge.operators.components import grid_clusters
from airmerge.operators.density import grouped_density
from airmerge.operators.execution import materialize
from airmerge.operators.joins import (
    CLOCK_KEYS,
    merge_instruments,
    with_group_aggregates,
)
from airmerge.operators.ordered import with_elapsed_time
from airmerge.operators.quantiles import summarise_with_quantiles
from airmerge.operators.regions import join_regions
from airmerge.plans.campaign import Campaign

# Minimum altitude difference between two flights required to compute a vertical gradient.
MIN_LEVEL_DIFFERENCE_M = 500

CELLS_PER_DEGREE = 16
HOTSPOT_PPTV = 200


def valid_level_samples(
    track: DataFrame, regions: DataFrame, *instruments: DataFrame
) -> DataFrame:
    """Return detected NO and NO2 samples from level cruise, with one row per matching region.

    Regions are joined once per bucket, after the cheap filters and before species are unpivoted.
    If ``track`` lacks NO and NO2, they are joined from ``instruments`` after filtering.
    """
    cruise_buckets = flag_level_flight(track).filter(
        f"is_level AND alt_gin > {CRUISE_MIN_ALTITUDE_M}"
    )
    region_buckets = join_regions(
        cruise_buckets, regions, "lon_gin", "lat_gin", "inner"
    )
    merged = merge_instruments(region_buckets, *instruments)
    id_cols = [*CLOCK_KEYS, "region", "alt_gin", "alt_band", "o3_teco", "rh_liq"]
    return unpivot_species(merged, id_cols).filter(~flag_below_lod()).drop("u", "lod")


def level_samples_with_elapsed_time(
    track: DataFrame, regions: DataFrame, *instruments: DataFrame
) -> DataFrame:
    """Return :func:`valid_level_samples` with the time elapsed since each flight's first sample."""
    samples = valid_level_samples(track, regions, *instruments).select(
        *CLOCK_KEYS, "species", "region", "alt_gin", "alt_band", "mr"
    )
    return with_elapsed_time(samples, ["flight_id"])


def _level_samples(campaign: Campaign) -> DataFrame:
    return valid_level_samples(
        campaign.track(campaign.core), campaign.regions, campaign.nox
    )


def region_level_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the samples used in the campaign's main analyses.

    Samples must be detected, taken in level flight above 8000 m, and inside a study region.
    """
    campaign = Campaign(spark, data_dir)
    return level_samples_with_elapsed_time(
        campaign.track(campaign.core), campaign.regions, campaign.nox
    )


def mixing_ratio_density(samples: DataFrame) -> DataFrame:
    """Estimate the density of log10 mixing ratio per species, region and altitude band."""
    return grouped_density(
        samples.filter("mr > 0"), ["species", "region", "alt_band"], "log10(mr)"
    )


def region_altitude_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of NO and NO2 by region and altitude band."""
    return mixing_ratio_density(_level_samples(Campaign(spark, data_dir)))


def summarise_by_region_and_band(samples: DataFrame) -> DataFrame:
    """Summarise level-flight samples by region and altitude band, with subtotals.

    Regions overlap, so this is not a plain rollup: cross-region totals use deduplicated samples.
    """
    samples = materialize(
        samples.select(*CLOCK_KEYS, "species", "region", "alt_band", "mr")
    )

    def expand_grains(
        df: DataFrame, region_expr: str, band_grain: str, total_grain: str
    ) -> DataFrame:
        grains = f"stack(2, '{band_grain}', alt_band, '{total_grain}', NULL) AS (grain, alt_band)"
        return df.selectExpr(
            "species", f"{region_expr} AS region", "flight_id", "mr", grains
        )

    per_region = expand_grains(samples, "region", "region_band", "region")
    overall = expand_grains(
        samples.drop("region").distinct(), "string(NULL)", "band", "all"
    )
    keys = ["species", "grain", "region", "alt_band"]
    summary = summarise_with_quantiles(
        per_region.unionByName(overall),
        keys,
        "mr",
        {"median_mr": 0.5},
        {
            "n_samples": "count(*)",
            "n_flights": "count(DISTINCT flight_id)",
            "mean_mr": "avg(mr)",
            "max_mr": "max(mr)",
        },
    )
    return summary.select(
        *keys, "n_samples", "n_flights", "mean_mr", "median_mr", "max_mr"
    )


def region_altitude_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise detected NO and NO2 by region and altitude band, with subtotals."""
    return summarise_by_region_and_band(_level_samples(Campaign(spark, data_dir)))


def compare_same_day_flights(samples: DataFrame, flights: DataFrame) -> DataFrame:
    """Compare each sampled flight with the next one on the same day, per region and species."""
    means = materialize(
        samples.groupBy("flight_id", "region", "species").agg(
            *aliased_columns(n="count(*)", mr="avg(mr)", alt="avg(alt_gin)")
        )
    )
    next_flight = (
        "lead(flight_id) OVER (PARTITION BY _day ORDER BY start_ts, flight_id)"
    )
    pairs = (
        flights.join(means, "flight_id", "semi")
        .withColumn("_day", overlapping_time_buckets("start_ts", DAY))
        .selectExpr("flight_id AS first_flight", f"{next_flight} AS second_flight")
    )

    def alias_means(side: str) -> DataFrame:
        return means.toDF(
            f"{side}_flight",
            "region",
            "species",
            f"n_{side}",
            f"{side}_mr",
            f"{side}_alt",
        )

    alt_diff = "(second_alt - first_alt)"
    gradient = f"(second_mr - first_mr) / ({alt_diff} / 1000)"
    return (
        pairs.join(alias_means("first"), "first_flight")
        .join(alias_means("second"), ["second_flight", "region", "species"])
        .selectExpr(
            "first_flight",
            "region",
            "species",
            "second_flight",
            "n_first",
            "n_second",
            "first_mr",
            "second_mr",
            "first_alt",
            "second_alt",
            f"IF(abs({alt_diff}) >= {MIN_LEVEL_DIFFERENCE_M}, {gradient}, NULL) AS mr_per_km",
        )
    )


def double_flight_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive vertical gradients from routes flown twice in one day at different altitudes."""
    campaign = Campaign(spark, data_dir)
    return compare_same_day_flights(_level_samples(campaign), campaign.manifest.flights)


def nox_altitude_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log10 NO and NO2 on altitude (km above 9000 m) and ozone (per 100 ppbv) by region.

    Ozone is a proxy for stratospheric influence, which also increases with altitude.
    """
    samples = _level_samples(Campaign(spark, data_dir)).filter(
        "mr > 0 AND o3_teco IS NOT NULL"
    )
    predictors = {"alt_slope": "(alt_gin - 9000) / 1000", "o3_slope": "o3_teco / 100"}
    return fit_linear_regression(
        samples, ["region", "species"], "log10(mr)", predictors
    )


def grid_nox(track: DataFrame) -> DataFrame:
    """Aggregate NOx and ozone by latitude/longitude grid cell and altitude band."""
    keys = ["lat_cell", "lon_cell", "alt_band"]
    samples = track.selectExpr(
        f"floor(lat_gin * {CELLS_PER_DEGREE}) AS lat_cell",
        f"floor(lon_gin * {CELLS_PER_DEGREE}) AS lon_cell",
        "alt_band",
        "flight_id",
        "no_mr + no2_mr AS nox",
        "o3_teco",
    ).dropna(subset=[*keys, "nox"])
    cells = summarise_with_quantiles(
        materialize(samples),
        keys,
        "nox",
        {"median_nox": 0.5},
        {
            "n_buckets": "count(*)",
            "n_flights": "count(DISTINCT flight_id)",
            "mean_nox": "avg(nox)",
            "mean_o3": "avg(o3_teco)",
        },
    )
    return cells.select(
        *keys, "n_buckets", "n_flights", "mean_nox", "median_nox", "mean_o3"
    )


def nox_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid NOx and ozone for comparison with chemistry models.

    Values below the detection limit are kept because dropping them would bias the means upwards.
    """
    campaign = Campaign(spark, data_dir)
    return grid_nox(campaign.track(campaign.core, campaign.nox))


def find_hotspots(cells: DataFrame, threshold_pptv: float = HOTSPOT_PPTV) -> DataFrame:
    """Cluster adjacent high-NOx cells per altitude band and add cluster statistics to each cell."""
    keys = ["lat_cell", "lon_cell", "alt_band"]
    root_cols = ["root_lat_cell", "root_lon_cell"]
    hotspot_cells = cells.filter(f"median_nox > {threshold_pptv}").select(
        *keys, "n_buckets", "median_nox"
    )
    aggregates = {
        "cluster_cells": "count(*)",
        "cluster_buckets": "sum(n_buckets)",
        "cluster_peak": "max(median_nox)",
    }
    clustered = grid_clusters(hotspot_cells, ["alt_band"], "lat_cell", "lon_cell")
    with_stats = with_group_aggregates(
        clustered, ["alt_band", *root_cols], aggregates, "lat_cell, lon_cell"
    )
    return with_stats.select(*keys, *root_cols, *aggregates)


def nox_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells with median NOx above 200 pptv into hotspots, e.g. along flight corridors."""
    return find_hotspots(nox_grid_map(spark, data_dir))
