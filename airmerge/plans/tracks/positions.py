"""Full-rate position fixes, with flight statistics, simplified tracks and airspace coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmerge.functions.clock import seconds_between, utc_date
from airmerge.functions.geo import great_circle_m
from airmerge.functions.sql import aliased_columns
from airmerge.operators.ordered import with_lag_lead
from airmerge.operators.simplify import MAX_FIXES_PER_PART, simplify_tracks
from airmerge.plans.campaign import Campaign

MAP_TOLERANCE_M = 100.0

# A 3D grid cell: 1/128 degree of latitude and longitude by 200 m of altitude.
AIRSPACE_CELL = "floor(lat * 128), floor(lon * 128), floor(alt / 200)"

# HyperLogLog sketches use 2 ** SKETCH_BITS registers, for a standard error of 0.4 %.
SKETCH_BITS = 16


def position_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft's position at every airborne timestamp with all three coordinates."""
    return Campaign(spark, data_dir).fixes


def summarise_flights(fixes: DataFrame, flights: DataFrame) -> DataFrame:
    """Sum each flight's fix-to-fix distance and climb, even across gaps, and compute its extent."""
    lags = {f"_{name}": (name, -1) for name in ("lat", "lon", "alt")}
    aggregations = {
        "distance_km": "coalesce(sum(_step_m), 0) / 1000",
        "climb_m": "sum(greatest(alt - _alt, 0D))",
        "max_alt": "max(alt)",
        "min_lat": "min(lat)",
        "max_lat": "max(lat)",
        "min_lon": "min(lon)",
        "max_lon": "max(lon)",
    }
    airborne_s = seconds_between("start_ts", "end_ts").alias("airborne_s")
    return (
        with_lag_lead(fixes, ["flight_id"], lags)
        .withColumn("_step_m", great_circle_m("_lon", "_lat", "lon", "lat"))
        .groupBy("flight_id")
        .agg(*aliased_columns(n_fixes="count(*)", **aggregations))
        .join(flights, "flight_id")
        .select("flight_id", "n_fixes", airborne_s, *aggregations)
    )


def flight_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each flight's duration, distance, climb and extent."""
    campaign = Campaign(spark, data_dir)
    return summarise_flights(campaign.fixes, campaign.manifest.flights)


def track_simplify(
    spark: SparkSession, data_dir: str, piece_fixes: int = MAX_FIXES_PER_PART
) -> DataFrame:
    """Simplify each track for mapping, with a tolerance of 100 m.

    Long flights are simplified in chunks of about ``piece_fixes``, each keeping both endpoints.
    """
    fixes = Campaign(spark, data_dir).fixes
    return simplify_tracks(fixes, ["flight_id"], MAP_TOLERANCE_M, piece_fixes)


def estimate_airspace_coverage(fixes: DataFrame) -> DataFrame:
    """Estimate the number of distinct airspace cells visited per UTC year and in ``all`` years.

    The total merges the yearly sketches, so the fixes are scanned only once.
    """
    sketch = f"hll_sketch_agg(xxhash64({AIRSPACE_CELL}), {SKETCH_BITS})"
    return (
        fixes.groupBy(F.year(utc_date("ts")).alias("_year"))
        .agg(*aliased_columns(n_fixes="count(*)", _sketch=sketch))
        .selectExpr("*", "explode(array(lpad(_year, 4, '0'), 'all')) AS period")
        .groupBy("period")
        .agg(
            *aliased_columns(
                n_fixes="sum(n_fixes)",
                n_cells="hll_sketch_estimate(hll_union_agg(_sketch))",
            )
        )
    )


def approx_airspace_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct airspace cells were sampled, per year and overall."""
    return estimate_airspace_coverage(Campaign(spark, data_dir).fixes)
