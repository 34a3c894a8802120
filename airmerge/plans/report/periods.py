"""Compare air composition in requested periods with the background, using only the saved merge."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.clock import to_micros
from airmerge.functions.sql import aliased_columns
from airmerge.operators.intervals import assign_intervals, build_pushdown_predicate
from airmerge.operators.reshape import unpivot_compound
from airmerge.plans.campaign import Campaign
from airmerge.plans.merge.stages import MERGE, CampaignRun, stages_up_to
from airmerge.plans.nox.excerpts import requested_periods
from airmerge.sources.output import OutputFolder

AIR_CHANNELS = (
    "o3_teco",
    "rh_liq",
    "no_mr",
    "no2_mr",
    "co2_drymole",
    "ch4_drymole",
    "org",
    "mass_bc_ugm3",
)
AROUND_SECONDS = 120

_MEASURES = {
    "n_inside": "count(`{0}`) FILTER (WHERE is_inside)",
    "n_around": "count(`{0}`) FILTER (WHERE NOT is_inside)",
    "mean_inside": "avg(`{0}`) FILTER (WHERE is_inside)",
    "background": "median(IF(is_inside, NULL, `{0}`))",
}


def compare_periods(
    output: OutputFolder,
    requests: DataFrame,
    channels: Sequence[str] = AIR_CHANNELS,
    margin_seconds: float = AROUND_SECONDS,
) -> DataFrame:
    """Compute the in-period mean and surrounding background median per request and channel.

    ``requests`` must have a unique ``label_id``, plus ``flight_id``, ``start_ts`` and ``end_ts``;
    other columns are passed through. Only those flights' partitions of the saved merge are read.
    Requests with null or reversed bounds or an unknown flight match no rows. Regardless of period
    length, the medians buffer only the buckets within ``margin_seconds`` on either side.
    """
    margin_micros = to_micros(margin_seconds)
    padded_periods = requests.filter("start_ts <= end_ts").selectExpr(
        "label_id",
        "flight_id",
        "start_ts AS _start",
        "end_ts AS _end",
        f"timestamp_micros(unix_micros(start_ts) - {margin_micros}L) AS start_ts",
        f"timestamp_micros(unix_micros(end_ts) + {margin_micros}L) AS end_ts",
    )
    merged_df = output.table(MERGE.name).read_groups(padded_periods)
    filtered_df = merged_df.filter(
        build_pushdown_predicate(padded_periods, "flight_id")
    )
    agg_exprs = {
        f"{channel}_{name}": sql.format(channel)
        for channel in channels
        for name, sql in _MEASURES.items()
    }
    stats_df = (
        assign_intervals(filtered_df, padded_periods, keys=["flight_id"])
        .selectExpr("*", "ts >= _start AND ts <= _end AS is_inside")
        .groupBy("label_id")
        .agg(*aliased_columns(**agg_exprs))
    )
    passthrough_cols = requests.drop("label_id", "start_ts", "end_ts").columns
    measure_templates = {name: f"`{{0}}_{name}`" for name in _MEASURES}
    joined_df = requests.join(stats_df, "label_id", "left")
    return (
        unpivot_compound(
            joined_df,
            ["label_id", *passthrough_cols],
            "name",
            channels,
            measure_templates,
        )
        .fillna(0, ["n_inside", "n_around"])
        .select("label_id", "name", *passthrough_cols, *_MEASURES)
    )


def period_composition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    particle_dir: str | None = None,
    flight: str | None = None,
    period: Sequence[datetime] | None = None,
    channels: Sequence[str] = AIR_CHANNELS,
) -> DataFrame:
    """Build the merge if missing or stale, then compare each labelled period with its background.

    Passing only ``flight`` selects that flight's labelled periods. If ``period`` is also given,
    only that period is compared.
    """
    campaign = Campaign(spark, data_dir, particle_dir)
    output = OutputFolder(spark, output_dir)
    requests = requested_periods(campaign, flight, period)
    CampaignRun(campaign, output).build_stages(stages_up_to(MERGE.name))
    return compare_periods(output, requests, channels)
