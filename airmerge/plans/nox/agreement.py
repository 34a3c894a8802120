"""Compare NO and NO2 detection at 10 Hz and 10 s resolution within selected flight segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.atmosphere import flag_below_lod
from airmerge.functions.sql import literals, aliased_columns
from airmerge.instruments.nox import SERIES_KEYS, SPECIES, resample_nox
from airmerge.instruments.track import flag_level_flight
from airmerge.operators.execution import materialize
from airmerge.operators.joins import CLOCK_KEYS
from airmerge.operators.ordered import aggregate_consecutive_buckets
from airmerge.operators.resample import resample, uncertainty_aggregates
from airmerge.operators.segments import Segments, assign_segments
from airmerge.plans.campaign import Campaign
from airmerge.plans.report.series import compare_resolutions
from airmerge.plans.tracks.sampling import MIN_LEG_BUCKETS

_COUNT_AGGREGATES = {
    "n_ticks": "sum(n_ticks)",
    "n_both": "sum(n_detected) FILTER (WHERE NOT below_lod)",
    "n_recovered": "sum(n_undetected) FILTER (WHERE NOT below_lod)",
    "n_lost": "sum(n_detected) FILTER (WHERE below_lod)",
    "n_neither": "sum(n_undetected) FILTER (WHERE below_lod)",
}


def count_agreement(
    ticks: DataFrame, time_grid: DataFrame, segments: Segments
) -> DataFrame:
    """Count ticks per flight, segment and species by tick-level and bucket-level detection status.

    A tick belongs to the segments that contain its ``time_grid`` bucket. Ticks are counted in the
    same aggregation that averages each bucket, which avoids a tick-level join. Every per-flight
    period appears in the result; a time-of-day segment appears only for flights with ticks in it.
    """
    detection_counts = {
        "n_detected": "count_if(NOT below_lod)",
        "n_undetected": "count_if(below_lod)",
    }
    flagged_ticks = ticks.withColumn("below_lod", flag_below_lod(mr="mr_raw"))
    buckets = (
        resample(
            flagged_ticks, SERIES_KEYS, **uncertainty_aggregates(), **detection_counts
        )
        .withColumn("below_lod", flag_below_lod())
        .join(time_grid, list(CLOCK_KEYS), "semi")
    )
    keys = ["flight_id", "segment", "species"]
    counts = (
        assign_segments(buckets, segments)
        .groupBy(*keys)
        .agg(*aliased_columns(**_COUNT_AGGREGATES))
    )
    if isinstance(segments, DataFrame):
        species = f"explode(array({literals(SPECIES)})) AS species"
        counts = (
            segments.selectExpr(*keys[:2], species)
            .distinct()
            .join(counts, keys, "left")
        )
    recovered_share = (
        "try_divide(n_recovered, n_recovered + n_neither) AS recovered_share"
    )
    return counts.fillna(0, list(_COUNT_AGGREGATES)).selectExpr("*", recovered_share)


def lod_segment_agreement(
    spark: SparkSession,
    data_dir: str,
    segments: Segments | None = None,
    series: bool = False,
) -> DataFrame:
    """Count the ticks per level leg that 10 s averaging moves above or below the detection limit.

    If given, ``segments`` are used instead of the level legs. If ``series`` is true, return the
    flagged measurements at both resolutions instead of the counts.
    """
    campaign = Campaign(spark, data_dir)
    time_grid = materialize(
        campaign.track(campaign.core).select(*CLOCK_KEYS, "alt_gin")
    )
    if segments is None:
        level_buckets = flag_level_flight(time_grid).filter("is_level")
        segments = materialize(
            aggregate_consecutive_buckets(
                level_buckets, ["flight_id"], {}, MIN_LEG_BUCKETS, "segment"
            )
        )
        ticks, segment_col = campaign.ticks, "leg_no"
    else:
        ticks = campaign.ticks_near(segments)
        segment_col = "segment"
    if series:
        ticks = materialize(campaign.reported(ticks))
        result = compare_resolutions(
            ticks, campaign.track(time_grid, resample_nox(ticks)), segments
        )
    else:
        result = count_agreement(ticks, time_grid, segments)
    return result.withColumnRenamed("segment", segment_col)
