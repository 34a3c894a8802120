"""Evaluate a chemistry model against NOx measured along the flight tracks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmerge.functions.numeric import correlation
from airmerge.functions.sql import aliased_columns
from airmerge.instruments.track import ALTITUDE_BAND_M
from airmerge.operators.execution import materialize
from airmerge.operators.gridded import Axis, sample_field
from airmerge.operators.joins import CLOCK_KEYS
from airmerge.plans.campaign import Campaign
from airmerge.plans.nox.geography import CELLS_PER_DEGREE, grid_nox
from airmerge.sources.output import OutputFolder

# Maps model grid coordinate columns to aircraft position columns.
COORDINATES = {"lat": "lat_gin", "lon": "lon_gin", "alt": "alt_gin"}
MAP_STEPS = (1 / CELLS_PER_DEGREE, 1 / CELLS_PER_DEGREE, ALTITUDE_BAND_M)

# Differences below this tolerance are rounding noise and should not yield an RMSE or correlation.
NEGLIGIBLE_PPTV = 1e-6


def build_proxy_field(track: DataFrame) -> DataFrame:
    """Build a proxy model field with each grid cell's median measured NOx at the cell centre."""
    return grid_nox(track).selectExpr(
        f"(lat_cell + 0.5D) / {CELLS_PER_DEGREE} AS lat",
        f"(lon_cell + 0.5D) / {CELLS_PER_DEGREE} AS lon",
        "double(alt_band) AS alt",
        "median_nox AS value",
    )


def sample_along_track(
    track: DataFrame, field: DataFrame, steps: Sequence[float]
) -> DataFrame:
    """Return ``observed`` and ``modelled`` NOx for every bucket with non-null NOx and position."""
    field = materialize(field.select(*COORDINATES, "value").dropna())
    origins = field.selectExpr(
        *(f"coalesce(min({name}), 0)" for name in COORDINATES)
    ).head()
    axes = [
        Axis(*args)
        for args in zip(COORDINATES, COORDINATES.values(), origins, steps, strict=True)
    ]
    samples = track.selectExpr(
        *CLOCK_KEYS, *COORDINATES.values(), "no_mr + no2_mr AS observed"
    )
    return sample_field(samples.dropna(), field, axes, "modelled")


def score_flights(samples: DataFrame) -> DataFrame:
    """Compute evaluation metrics per flight over the samples that have a modelled value."""
    rmse = "sqrt(avg(pow(modelled - observed, 2)))"
    ranges = (f"max({column}) - min({column})" for column in ("observed", "modelled"))
    both_vary = F.expr(f"least({', '.join(ranges)}) >= {NEGLIGIBLE_PPTV}")
    metrics = aliased_columns(
        n_samples="count(*)",
        mean_observed="avg(observed)",
        mean_modelled="avg(modelled)",
        rmse=f"IF({rmse} < {NEGLIGIBLE_PPTV}, 0D, {rmse})",
    )
    return (
        samples.filter("modelled IS NOT NULL")
        .groupBy("flight_id")
        .agg(
            *metrics,
            F.when(both_vary, correlation("observed", "modelled")).alias("correlation"),
        )
    )


def model_track_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    field: DataFrame | str | None = None,
    steps: Sequence[float] = MAP_STEPS,
) -> DataFrame:
    """Sample a gridded NOx field along every flight track and evaluate it against measurements.

    ``field`` is a DataFrame or Parquet path with ``lat, lon, alt, value`` on a regular grid, and
    ``steps`` is the grid spacing in degrees and metres. The default field is the campaign's own
    gridded NOx, which gives a best-case baseline for any model at that resolution. The samples are
    written to the ``model_samples`` table.
    """
    campaign = Campaign(spark, data_dir)
    track = campaign.track(campaign.core, campaign.nox)
    if field is None:
        required_cols = [
            *CLOCK_KEYS,
            *COORDINATES.values(),
            "alt_band",
            "no_mr",
            "no2_mr",
            "o3_teco",
        ]
        track = materialize(track.select(*required_cols))
        field = build_proxy_field(track)
    elif isinstance(field, str):
        field = spark.read.parquet(field)
    table = OutputFolder(spark, output_dir).table("model_samples")
    return score_flights(
        table.replace_by_flight(sample_along_track(track, field, steps))
    )
