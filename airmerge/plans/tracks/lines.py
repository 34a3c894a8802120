"""Flight tracks and study regions as geometry for maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from airmerge.functions.clock import utc_date
from airmerge.functions.geo import line_wkt, make_point, polygon_wkt
from airmerge.functions.sql import literal, aliased_columns
from airmerge.instruments.lab import merge_canisters
from airmerge.operators.execution import materialize
from airmerge.operators.joins import CLOCK_KEYS
from airmerge.operators.ordered import summarise_runs, with_run_ids
from airmerge.operators.regions import join_regions
from airmerge.operators.reshape import union_by_name
from airmerge.plans.campaign import Campaign

# Each line is collected into one value that grows with its duration: a point per 10 s, about 200 kB
# per day. To bound its size, split the lines by another column, as ``map_layers`` does by day.
_POINTS = (
    "sort_array(collect_list(struct(ts, lon_gin, lat_gin))"
    " FILTER (WHERE lon_gin IS NOT NULL AND lat_gin IS NOT NULL))"
)
_COORDINATES = ("_points.lon_gin AS lons", "_points.lat_gin AS lats")


def region_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each reported 10 s position with every study region that contains it, or null if none."""
    campaign = Campaign(spark, data_dir)
    tagged = join_regions(
        campaign.reported(campaign.core), campaign.regions, "lon_gin", "lat_gin"
    )
    return tagged.select(*CLOCK_KEYS, "region", "lon_gin", "lat_gin", "alt_gin")


def build_altitude_lines(track: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Build one line per consecutive run of a flight in an altitude bin. Lines share no points."""
    points = track.select(*CLOCK_KEYS, "alt_bin", "lon_gin", "lat_gin", *split_by)
    runs = with_run_ids(points, ["flight_id"], "alt_bin")
    lines = summarise_runs(
        runs, ["flight_id", "run_id", "alt_bin", *split_by], _points=_POINTS
    )
    return lines.selectExpr("* EXCEPT (_points)", *_COORDINATES)


def tracks_by_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each track into lines by 200 m altitude bin, so that a map can colour them."""
    campaign = Campaign(spark, data_dir)
    return build_altitude_lines(campaign.track(campaign.core))


def build_region_lines(
    track: DataFrame, regions: DataFrame, split_by: Sequence[str] = ()
) -> DataFrame:
    """Build one line per flight and region, concatenating separate visits."""
    keys = ["flight_id", "region", *split_by]
    in_region = join_regions(track, regions, "lon_gin", "lat_gin", "inner")
    lines = summarise_runs(in_region, keys, _points=_POINTS)
    return lines.selectExpr(
        *keys, "n_buckets AS n_points", "start_ts", "end_ts", *_COORDINATES
    )


def tracks_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the part of each track inside each study region, at any altitude."""
    campaign = Campaign(spark, data_dir)
    return build_region_lines(campaign.reported(campaign.core), campaign.regions)


def map_layers(
    spark: SparkSession, data_dir: str, lab_dir: str | None = None
) -> DataFrame:
    """Return all of the campaign's map features as well-known text (WKT), for use in a GIS.

    The layers are ``region`` outlines, ``altitude_track`` and ``region_track`` lines, and
    ``canister`` points. Lines are split at UTC ``day`` boundaries. ``feature`` identifies a
    geometry within its layer, flight and day, and ``style`` is the value to colour it by.
    """
    campaign = Campaign(spark, data_dir, lab_dir=lab_dir)
    core = materialize(
        campaign.core.select(*CLOCK_KEYS, "lon_gin", "lat_gin", "alt_gin")
    )
    track = campaign.track(core).withColumn("day", utc_date("ts"))
    by_altitude = build_altitude_lines(track, ["day"]).filter("size(lons) > 0")
    by_region = build_region_lines(track, campaign.regions, ["day"])
    canisters = merge_canisters(campaign.lab, core)
    canister_points = canisters.withColumn(
        "at", make_point("lon_gin", "lat_gin")
    ).filter("at IS NOT NULL")
    line = line_wkt("lons", "lats")
    point = line_wkt("array(at.lon)", "array(at.lat)")
    outline = polygon_wkt("ring.lon", "ring.lat")

    def build_layer(
        name: str, df: DataFrame, feature: str, style: str, geometry: Column
    ) -> DataFrame:
        key_columns = [
            column for column in ("flight_id", "day") if column in df.columns
        ]
        attributes = aliased_columns(
            feature=f"string({feature})", style=f"string({style})"
        )
        return df.select(
            *aliased_columns(layer=literal(name)),
            *key_columns,
            *attributes,
            geometry.alias("wkt"),
        )

    return union_by_name(
        [
            build_layer("altitude_track", by_altitude, "run_id", "alt_bin", line),
            build_layer("region_track", by_region, "region", "region", line),
            build_layer("canister", canister_points, "sample_id", "swas_case", point),
            build_layer("region", campaign.regions, "region", "region", outline),
        ]
    )
