"""Detect the stale hours of a saved merge and the reason each one is stale."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.sql import literal, aliased_columns
from airmerge.instruments.manifest import Manifest
from airmerge.operators.changes import changed_rows
from airmerge.operators.execution import materialize
from airmerge.operators.hours import (
    FLIGHT_HOUR,
    HOUR_START,
    flight_hours_in_spans,
    distinct_flight_hours,
)
from airmerge.operators.joins import build_key_filter
from airmerge.operators.reshape import union_by_name
from airmerge.plans.campaign import Campaign
from airmerge.plans.merge.stages import (
    AEROSOL,
    BLACK_CARBON,
    MANIFEST,
    MERGE,
    CampaignRun,
    Stage,
)
from airmerge.sources.archive import Archive, table_fingerprint
from airmerge.sources.output import OutputFolder

# Gas readings include time on the ground, so take-off and landing changes do not affect them.
_AIRBORNE_READINGS = ("core_readings", "nox_readings")
_READINGS = (*_AIRBORNE_READINGS, "gas_readings")


def is_append_only(archive: Archive, saved_lineage: Mapping) -> bool:
    """Return whether every raw file recorded in ``saved_lineage`` still exists unchanged."""
    return all(
        table_fingerprint(archive.location(name), fingerprint["newest"]) == fingerprint
        for name, fingerprint in saved_lineage["inputs"].items()
    )


def changed_spans(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference of each flight's ``old`` and ``new`` intervals."""
    bounds = aliased_columns(
        is_alone="count(*) = 1",
        first_start="min(start_ts)",
        last_start="max(start_ts)",
        first_end="min(end_ts)",
        last_end="max(end_ts)",
    )
    spans = """stack(3,
        IF(is_alone, first_start, NULL), last_end,
        first_start, least(last_start - INTERVAL 1 MICROSECOND, first_end),
        greatest(first_end + INTERVAL 1 MICROSECOND, last_start), last_end
    ) AS (start_ts, end_ts)"""
    flights = old.unionByName(new).groupBy("flight_id").agg(*bounds)
    return flights.selectExpr("flight_id", spans).filter("start_ts <= end_ts")


def find_stale_hours(run: CampaignRun, saved_lineage: Mapping) -> DataFrame:
    """Return each ``flight_id``, ``hour`` and ``reason`` for which merged rows may have changed.

    ``saved_lineage`` is the lineage recorded with the saved merge. Its upstream stages must be up
    to date, and the raw tables must be append-only. ``reason`` states what the hour contains:

    - ``file``: readings from a file that became current or is no longer current;
    - ``calibration``: gas readings from a file with a newly arrived calibration;
    - ``late_rows``: readings that arrived after the merge was built;
    - ``interval``: aircraft or NOx readings included or excluded by a revised take-off or landing;
    - ``particles``: changed particle means, e.g. if a new take-off day shifts mislabelled readings.
    """
    archive = run.campaign.archive
    inputs = saved_lineage["inputs"]

    def read_previous_and_current(stage: Stage) -> tuple[DataFrame, DataFrame]:
        table = run.output.table(stage.name)
        return table.read(saved_lineage["stages"][stage.name]), table.read()

    def read_late_rows(name: str) -> DataFrame:
        return archive.landed_after(name, inputs[name]["newest"])

    def get_hours_in_files(files: DataFrame, *table_names: str) -> DataFrame:
        file_hours = union_by_name(
            distinct_flight_hours(archive.table(name), "file_id")
            for name in table_names
        )
        return build_key_filter(files, "file_id")(file_hours)

    manifests = read_previous_and_current(MANIFEST)
    changed_files = (
        union_by_name(manifests).groupBy("file_id").count().filter("count = 1")
    )
    interval_changes = materialize(
        changed_spans(*(Manifest.from_table(df).flights for df in manifests))
    )
    particle_changes = (
        changed_rows(*read_previous_and_current(stage), stage.keys)
        for stage in (AEROSOL, BLACK_CARBON)
    )
    hours_by_reason = {
        "file": get_hours_in_files(changed_files, *_READINGS),
        "calibration": get_hours_in_files(
            read_late_rows("gas_calibrations"), "gas_readings"
        ),
        "late_rows": distinct_flight_hours(
            union_by_name(map(read_late_rows, _READINGS))
        ),
        "interval": flight_hours_in_spans(
            union_by_name(map(archive.table, _AIRBORNE_READINGS)), interval_changes
        ),
        "particles": distinct_flight_hours(union_by_name(particle_changes)),
    }
    return union_by_name(
        hours.select(*FLIGHT_HOUR, *aliased_columns(reason=literal(reason)))
        for reason, hours in hours_by_reason.items()
    ).distinct()


def get_earliest_files(listing: DataFrame) -> DataFrame:
    """Return the earliest-arriving file for each flight and file type."""
    earliest_file = aliased_columns(
        _file="min_by(struct(*), struct(landed_at, file_id))"
    )
    return (
        listing.groupBy("flight_id", "file_type").agg(*earliest_file).select("_file.*")
    )


def merge_stale_hours(
    spark: SparkSession, data_dir: str, particle_dir: str | None = None
) -> DataFrame:
    """Return the hours that later files make stale in a merge of each flight's earliest files.

    The result has one row per flight, hour and reason (see :func:`find_stale_hours`). An update
    recomputes these hours, and users of the first release should not rely on them. The merge
    itself is not run.
    """
    campaign = Campaign(spark, data_dir, particle_dir)
    output = OutputFolder(spark)
    initial_run = CampaignRun(
        campaign.using(listing=get_earliest_files(campaign.listing)), output
    )
    initial_run.build_stages(MERGE.after)
    initial_lineage = initial_run.origin(MERGE)
    run = CampaignRun(campaign, output)
    run.build_stages(MERGE.after)
    return find_stale_hours(run, initial_lineage).select(
        "flight_id", *aliased_columns(hour_ts=HOUR_START), "reason"
    )
