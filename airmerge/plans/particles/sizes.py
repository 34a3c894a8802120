"""Particle size distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.numeric import round_to_multiple
from airmerge.functions.size_bins import SizeGrid
from airmerge.functions.sql import aliased_columns
from airmerge.instruments.manifest import Manifest
from airmerge.instruments.particles import assign_flights
from airmerge.instruments.sizes import (
    SCAN_KEYS,
    interpolate_counts,
    regrid_scans,
    with_bin_means,
    with_moments,
)
from airmerge.instruments.track import ALTITUDE_BAND_M
from airmerge.models.lognormal import fit_modes
from airmerge.operators.execution import materialize
from airmerge.operators.joins import CLOCK_KEYS
from airmerge.operators.nearby import asof_join
from airmerge.operators.quantiles import summarise_with_quantiles
from airmerge.plans.campaign import Campaign

COMMON_GRID = SizeGrid((10, 15, 22, 33, 47, 68, 100, 150, 220, 330, 470, 680, 1000))
TRACKED_DIAMETERS_NM = (10, 20, 50, 100, 200, 500, 1000)

# As-of join tolerance: how long a scan remains representative of the air around the aircraft.
SCAN_LIFETIME_SECONDS = 60


def size_distributions(
    spark: SparkSession,
    data_dir: str,
    particle_dir: str | None = None,
    bounds_nm: Sequence[float] | None = None,
) -> DataFrame:
    """Regrid every usable scan onto its file's own bins, since diameters drift between scans.

    If ``bounds_nm`` is given, those diameters are used as the bin edges for all scans instead.
    """
    bins = None if bounds_nm is None else SizeGrid(bounds_nm).bins()
    return regrid_scans(Campaign(spark, data_dir, particle_dir).scans, bins)


def size_common_grid(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Regrid all scans onto twelve bins from 10 to 1000 nm, so that flights can be compared."""
    return regrid_scans(
        Campaign(spark, data_dir, particle_dir).scans, COMMON_GRID.bins()
    ).drop("width")


def size_curve_points(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Interpolate each scan's particle count at seven fixed diameters."""
    points = interpolate_counts(
        Campaign(spark, data_dir, particle_dir).scans, TRACKED_DIAMETERS_NM
    )
    return points.select(*SCAN_KEYS, "diameter_nm", "seconds", "n_at")


def size_moments(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Compute each scan's total number, surface and volume, and its mean and peak diameters.

    ``total_ratio`` is the computed total number divided by the total reported by the instrument.
    """
    return with_moments(Campaign(spark, data_dir, particle_dir).scans).selectExpr(
        *SCAN_KEYS,
        "total_number",
        "surface",
        "volume",
        "mean_diameter",
        "peak_diameter",
        "try_divide(total_number, tn) AS total_ratio",
    )


def size_mode_fit(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Fit up to three log-normal modes to each scan, the representation used by aerosol models."""
    return fit_modes(Campaign(spark, data_dir, particle_dir).scans, SCAN_KEYS)


def join_latest_scan(
    buckets: DataFrame, scans: DataFrame, manifest: Manifest, columns: Sequence[str]
) -> DataFrame:
    """As-of join each bucket to its flight's latest scan within ``SCAN_LIFETIME_SECONDS``.

    Adds the scan keys, ``scan_ts`` and ``columns``. Scans are deduplicated by flight and timestamp
    before the join, keeping the first by path and scan number.
    """
    scan_cols = [*SCAN_KEYS, *columns]
    deduped_scans = (
        assign_flights(scans.select("label", "seconds", *scan_cols), manifest)
        .groupBy(*CLOCK_KEYS)
        .agg(*aliased_columns(_scan=f"min(struct({', '.join(scan_cols)}))"))
    )
    return asof_join(
        buckets, deduped_scans, ["flight_id"], SCAN_LIFETIME_SECONDS
    ).selectExpr(
        *buckets.columns,
        *(f"earlier._scan.{name}" for name in SCAN_KEYS),
        "earlier.ts AS scan_ts",
        *(f"earlier._scan.{name}" for name in columns),
    )


def size_scan_merge(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Align the low-rate size scans to 10 s buckets, forward-filling each for up to a minute."""
    campaign = Campaign(spark, data_dir, particle_dir)
    return join_latest_scan(
        campaign.core.select(*CLOCK_KEYS, "alt_gin"),
        with_moments(campaign.scans),
        campaign.manifest,
        ["total_number", "volume", "mean_diameter"],
    )


def size_altitude_profile(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Compute the time-weighted mean and median size distribution for each altitude band."""
    campaign = Campaign(spark, data_dir, particle_dir)
    altitude_bands = campaign.core.filter("alt_gin IS NOT NULL").select(
        *CLOCK_KEYS, round_to_multiple("alt_gin", ALTITUDE_BAND_M).alias("alt_band")
    )
    regridded_scans = with_bin_means(campaign.scans, COMMON_GRID.bins())
    joined_df = join_latest_scan(
        altitude_bands, regridded_scans, campaign.manifest, ["means"]
    )
    bin_values = materialize(joined_df.filter("path IS NOT NULL")).selectExpr(
        "alt_band", *SCAN_KEYS, "posexplode(means) AS (_index, n_out)"
    )
    return summarise_with_quantiles(
        bin_values.selectExpr("*", "_index + 1 AS bin_no"),
        ["alt_band", "bin_no"],
        "n_out",
        {"median_n": 0.5},
        {
            "n_buckets": "count(*)",
            "n_scans": "count(DISTINCT path, scan)",
            "mean_n": "avg(n_out)",
        },
    )
