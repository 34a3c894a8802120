"""Flight sampling coverage: region visits, level legs, altitude bins and repeat passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.atmosphere import ALTITUDE_CLASSES
from airmerge.functions.clock import HOUR
from airmerge.functions.sql import aliased_columns
from airmerge.instruments.track import (
    ALTITUDE_BIN_M,
    CRUISE_MIN_ALTITUDE_M,
    flag_level_flight,
)
from airmerge.operators.execution import materialize
from airmerge.operators.joins import CLOCK_KEYS
from airmerge.operators.ordered import (
    summarise_runs,
    with_session_ids,
    aggregate_consecutive_buckets,
)
from airmerge.operators.proximity import proximity_join
from airmerge.operators.regions import join_regions
from airmerge.plans.campaign import Campaign

MAX_VISIT_GAP_SECONDS = 30
MIN_LEG_BUCKETS = 6

# Two flights sampled the same air column if they passed within this distance and time.
PASS_RADIUS_M = 2000.0
PASS_SECONDS = 6 * HOUR

_NOX_MEANS = {"mean_no": "avg(no_mr)", "mean_no2": "avg(no2_mr)"}


def find_visits(track: DataFrame, regions: DataFrame) -> DataFrame:
    """Sessionize each flight's positions in a region into visits, splitting on gaps over 30 s."""
    keys = ["flight_id", "region"]
    in_region = join_regions(track, regions, "lon_gin", "lat_gin", "inner")
    readings = in_region.select(*keys, "ts", "alt_gin", "no_mr", "no2_mr")
    sessionized = with_session_ids(readings, keys, MAX_VISIT_GAP_SECONDS, "visit_no")
    return summarise_runs(
        sessionized, [*keys, "visit_no"], mean_alt="avg(alt_gin)", **_NOX_MEANS
    )


def region_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each flight's separate visits to the study regions, with mean altitude and NOx."""
    campaign = Campaign(spark, data_dir)
    return find_visits(campaign.track(campaign.core, campaign.nox), campaign.regions)


def find_level_legs(track: DataFrame) -> DataFrame:
    """Find and number each flight's contiguous runs of level flight lasting at least a minute."""
    mean_channels = {
        "mean_alt": "alt_gin",
        "mean_o3": "o3_teco",
        "mean_no": "no_mr",
        "mean_no2": "no2_mr",
    }
    class_counts = {
        f"_class_{alt_class}": f"count_if(alt_class = {alt_class})"
        for alt_class in ALTITUDE_CLASSES
    }
    partial_aggs = {
        f"_{agg}_{name}": f"{agg}({channel})"
        for name, channel in mean_channels.items()
        for agg in ("sum", "count")
    }
    level_buckets = flag_level_flight(track).filter("is_level")
    count_columns = ", ".join(class_counts)
    return aggregate_consecutive_buckets(
        level_buckets,
        ["flight_id"],
        class_counts | partial_aggs,
        MIN_LEG_BUCKETS,
        "leg_no",
    ).selectExpr(
        "flight_id",
        "leg_no",
        "start_ts",
        "end_ts",
        "n_buckets",
        f"int(array_position(array({count_columns}), greatest({count_columns})) - 1) AS alt_class",
        *(
            f"try_divide(_sum_{name}, _count_{name}) AS {name}"
            for name in mean_channels
        ),
    )


def level_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment flights into level legs, with the mean altitude, ozone and NOx of each."""
    campaign = Campaign(spark, data_dir)
    return find_level_legs(campaign.track(campaign.core, campaign.nox))


def generate_bins(df: DataFrame, column: str, width: int) -> DataFrame:
    """Generate every multiple of ``width`` from 0 to the column's maximum, with its ``bin_no``."""
    return (
        df.agg(*aliased_columns(_top=f"max({column})"))
        .filter("_top >= 0")
        .selectExpr(f"explode(sequence(0L, _top, {width}L)) AS {column}")
        .selectExpr(column, f"{column} DIV {width} + 1 AS bin_no")
    )


def count_by_altitude(track: DataFrame) -> DataFrame:
    """Count the buckets and flights in every altitude bin from 0 m up, including empty bins."""
    counts = materialize(
        flag_level_flight(track)
        .filter("alt_bin >= 0")
        .groupBy("alt_bin")
        .agg(
            *aliased_columns(
                n_buckets="count(*)",
                n_level="count_if(is_level)",
                n_flights="count(DISTINCT flight_id)",
            )
        )
    )
    return (
        generate_bins(counts, "alt_bin", ALTITUDE_BIN_M)
        .join(counts, "alt_bin", "left")
        .fillna(0)
    )


def altitude_bin_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts per altitude bin, showing which were well sampled, only transited or missed."""
    campaign = Campaign(spark, data_dir)
    return count_by_altitude(campaign.track(campaign.core))


def find_nearest_passes(track: DataFrame) -> DataFrame:
    """Match each cruise position to the nearest one from another flight, and count candidates."""
    cruise_positions = track.filter(f"alt_gin > {CRUISE_MIN_ALTITUDE_M}").select(
        *CLOCK_KEYS, "lon_gin", "lat_gin", "alt_gin", "o3_teco"
    )
    sort_key = "struct(floor(distance_m * 1000 + 0.5D), other.ts, other.flight_id)"
    return (
        proximity_join(
            cruise_positions,
            "flight_id",
            "lon_gin",
            "lat_gin",
            PASS_RADIUS_M,
            PASS_SECONDS,
        )
        .groupBy(*CLOCK_KEYS)
        .agg(
            *aliased_columns(
                n_candidates="count(*)",
                _pass=f"min_by(struct(alt_gin, o3_teco, other, distance_m), {sort_key})",
            )
        )
        .selectExpr(
            *CLOCK_KEYS,
            "n_candidates",
            "_pass.other.flight_id AS other_flight",
            "_pass.other.ts AS other_ts",
            "_pass.distance_m",
            "_pass.alt_gin",
            "_pass.other.alt_gin AS other_alt",
            "_pass.o3_teco",
            "_pass.other.o3_teco AS other_o3",
        )
    )


def repeat_pass_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair positions where two flights passed within 2 km and six hours of each other."""
    campaign = Campaign(spark, data_dir)
    return find_nearest_passes(campaign.reported(campaign.core))
