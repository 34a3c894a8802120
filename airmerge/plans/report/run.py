"""Build the per-flight tables for the campaign report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.sql import aliased_columns
from airmerge.operators.reshape import union_by_name
from airmerge.plans.campaign import Campaign
from airmerge.plans.canisters.compounds import locate_bottles, stack_compounds
from airmerge.plans.merge.stages import CANISTERS, MANIFEST, MERGE, CampaignRun
from airmerge.plans.nox.geography import (
    mixing_ratio_density,
    summarise_by_region_and_band,
    level_samples_with_elapsed_time,
    valid_level_samples,
)
from airmerge.plans.report.series import (
    COMPARED_SEGMENTS,
    compare_resolutions,
    detection_series,
    high_altitude_series,
    labelled_series,
    particle_instrument_series,
    profile_by_altitude,
)
from airmerge.plans.tracks.lines import build_altitude_lines, build_region_lines
from airmerge.plans.tracks.sampling import find_level_legs, find_visits
from airmerge.session import run_concurrently
from airmerge.sources.output import OutputFolder

REPORT_FOLDER = "report"

# Maps each report name to a builder that takes the campaign and the track of its reported flights.
FLIGHT_REPORTS = {
    "region_level_samples": lambda campaign, track: level_samples_with_elapsed_time(
        track, campaign.regions
    ),
    "canister_locations": lambda campaign, _: locate_bottles(
        campaign.canisters, campaign.regions
    ),
    "canister_composition": lambda campaign, _: stack_compounds(
        campaign.canisters, campaign.regions
    ),
    "lod_comparison": lambda campaign, track: compare_resolutions(
        campaign.reported(campaign.ticks_near(COMPARED_SEGMENTS)), track
    ),
    "flight_overview": lambda _, track: labelled_series(track),
    "stratosphere_series": lambda _, track: high_altitude_series(track),
    "particle_series": lambda _, track: particle_instrument_series(track),
    "tracks_by_altitude": lambda _, track: build_altitude_lines(track),
    "tracks_by_region": lambda campaign, track: build_region_lines(
        track, campaign.regions
    ),
    "nox_detection_series": lambda _, track: detection_series(track),
}
REPORTS = {
    **FLIGHT_REPORTS,
    "region_altitude_density": lambda campaign, track: mixing_ratio_density(
        valid_level_samples(track, campaign.regions)
    ),
    "region_altitude_summary": lambda campaign, track: summarise_by_region_and_band(
        valid_level_samples(track, campaign.regions)
    ),
    "region_visits": lambda campaign, track: find_visits(track, campaign.regions),
    "level_legs": lambda _, track: find_level_legs(track),
    "vertical_profiles": lambda _, track: profile_by_altitude(track),
}

# Saved stages a report depends on besides the merge. The manifest is used to access raw readings.
EXTRA_REPORT_STAGES = {
    "canister_locations": (CANISTERS,),
    "canister_composition": (CANISTERS,),
    "lod_comparison": (MANIFEST,),
}


def build_report_from_saved(run: CampaignRun, name: str) -> DataFrame:
    """Build one of ``REPORTS`` from the saved merges without rebuilding any stage."""
    campaign = run.saved(MERGE, *EXTRA_REPORT_STAGES.get(name, ()))
    return REPORTS[name](campaign, campaign.track(campaign.merged))


def save_reports(campaign: Campaign, output: OutputFolder) -> dict[str, DataFrame]:
    """Write the reports under ``report/``, partitioned by flight, and return the saved tables.

    Every report reads the campaign's merges, so they should be saved first to avoid recomputation.
    """
    track = campaign.track(campaign.merged)

    def save_report(name: str) -> DataFrame:
        df = FLIGHT_REPORTS[name](campaign, track)
        return output.table(f"{REPORT_FOLDER}/{name}").replace_by_flight(df)

    saved_reports = run_concurrently(
        campaign.spark, (partial(save_report, name) for name in FLIGHT_REPORTS)
    )
    return dict(zip(FLIGHT_REPORTS, saved_reports))


def report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    particle_dir: str | None = None,
    lab_dir: str | None = None,
) -> DataFrame:
    """Rebuild the report tables from the saved merges and return their row counts per flight.

    Missing or stale merges are built first.
    """
    campaign = Campaign(spark, data_dir, particle_dir, lab_dir)
    run = CampaignRun(campaign, OutputFolder(spark, output_dir))
    run.build_stages()
    saved_reports = save_reports(run.saved(MANIFEST, MERGE, CANISTERS), run.output)
    report_dfs = (
        df.selectExpr(f"'{name}' AS report", "flight_id")
        for name, df in saved_reports.items()
    )
    return (
        union_by_name(report_dfs)
        .groupBy("report", "flight_id")
        .agg(*aliased_columns(n_rows="count(*)"))
    )
