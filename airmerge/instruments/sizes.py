"""Particle size scans: rows with a ``path``, a ``scan`` number, ``diameters`` and ``counts``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from airmerge.functions.size_bins import (
    bins_from_centres,
    interpolate_distribution,
    particles_per_bin,
    regrid_distribution,
)
from airmerge.functions.sql import literals
from airmerge.sources.particle_exports import classify_files

SCAN_KEYS = ("path", "scan")


def filter_valid_scans(scans: DataFrame) -> DataFrame:
    """Drop incomplete and malformed scans, and add ``label`` and ``seconds``."""
    return classify_files(scans.filter("usable")).selectExpr(
        *SCAN_KEYS, "label", "t AS seconds", "tn", "diameters", "counts"
    )


def with_bin_means(scans: DataFrame, bins: Column | None = None) -> DataFrame:
    """Add the arrays ``bins`` (the size grid) and ``means`` (the scan's mean count per bin).

    If ``bins`` is omitted, each file gets a grid centred on the diameters of its first scan. This
    needs a window partitioned by file. Each file was read as a single value, so it fits in a task.
    """
    if bins is None:
        first_diameters = (
            "first(diameters) OVER (PARTITION BY path ORDER BY scan) AS _first"
        )
        scans = scans.selectExpr("*", first_diameters)
        bins = bins_from_centres("_first")
    means = regrid_distribution("diameters", "counts", "bins")
    return scans.withColumn("bins", bins).withColumn("means", means).drop("_first")


def regrid_scans(scans: DataFrame, bins: Column | None = None) -> DataFrame:
    """Explode :func:`with_bin_means` to one row per scan and bin, with bin edges in log10 nm."""
    return (
        with_bin_means(scans, bins)
        .selectExpr(
            *SCAN_KEYS,
            "seconds",
            "posexplode(arrays_zip(bins, means)) AS (_index, _bin)",
        )
        .selectExpr(
            *SCAN_KEYS,
            "_index + 1 AS bin_no",
            "seconds",
            "_bin.bins.*",
            "_bin.bins.diameter_end - _bin.bins.diameter_start AS width",
            "_bin.means AS n_out",
        )
    )


def interpolate_counts(scans: DataFrame, diameters_nm: Sequence[int]) -> DataFrame:
    """Return one row per scan and target diameter, with the interpolated count as ``n_at``."""
    targets = f"array({literals(diameters_nm)})"
    interpolated = interpolate_distribution("diameters", "counts", targets)
    return scans.withColumn("_heights", interpolated).selectExpr(
        *SCAN_KEYS,
        f"inline(arrays_zip({targets}, _heights)) AS (diameter_nm, n_at)",
        "seconds",
    )


def with_moments(scans: DataFrame) -> DataFrame:
    """Add number, surface (um^2) and volume (um^3) per cm^3, and peak and mean diameter (nm)."""

    def weighted_sum(weight: str) -> str:
        return f"aggregate(_bins, 0D, (_sum, _bin) -> _sum + _bin.number * {weight})"

    peak_index = "int(array_position(_bins.count, array_max(_bins.count))) - 1"
    return (
        scans.withColumn("_bins", particles_per_bin("diameters", "counts"))
        .selectExpr(
            "* EXCEPT (_bins)",
            f"{weighted_sum('1')} AS total_number",
            f"{weighted_sum('pow(_bin.diameter, 2)')} * pi() / 1e6 AS surface",
            f"{weighted_sum('pow(_bin.diameter, 3)')} * pi() / 6e9 AS volume",
            f"{weighted_sum('ln(_bin.diameter)')} AS _logs",
            f"_bins[{peak_index}].diameter AS peak_diameter",
        )
        .selectExpr(
            "* EXCEPT (_logs)",
            "IF(total_number > 0, exp(_logs / total_number), NULL) AS mean_diameter",
        )
    )
