"""Streaming jobs for current file revisions, airborne sessions and study region coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airmerge.functions.sql import aliased_columns
from airmerge.instruments.core import (
    POSITION_CHANNELS,
    select_complete_positions,
    filter_position_readings,
)
from airmerge.instruments.manifest import FILE_COLUMNS, with_revision
from airmerge.operators.execution import materialize
from airmerge.operators.intervals import merge_spans
from airmerge.operators.joins import CLOCK_KEYS, build_key_filter
from airmerge.operators.regions import join_regions
from airmerge.operators.resample import resample
from airmerge.operators.reshape import nest, unnest
from airmerge.plans.campaign import Campaign
from airmerge.sources.output import OutputFolder
from airmerge.sources.tables import (
    REMOVED_COLUMN,
    SavedTable,
    build_replacement_changes,
)
from airmerge.streaming.live_table import Inbox, LiveTable
from airmerge.streaming.widen import pivot_stream

MAX_AIRBORNE_GAP_SECONDS = 15

_TIMESTAMP_RESOLUTION_SECONDS = 1e-6
_QUARTER_HOUR = 900


def _revision_changes(notices: DataFrame, table: LiveTable) -> DataFrame:
    """Build changes that keep only the highest revision for each flight and file type."""
    group_keys = ["flight_id", "file_type"]
    new_files = with_revision(notices).selectExpr(*FILE_COLUMNS, "0L AS n_superseded")
    candidates = new_files.unionByName(table.read().join(new_files, group_keys, "semi"))
    revision_stats = (
        candidates.groupBy(*group_keys, "revision")
        .agg(*aliased_columns(n="count(*)", before="max(n_superseded)"))
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                _top="max(revision)",
                _beaten="max(before) + sum(n) - max_by(n, revision)",
            )
        )
    )
    return candidates.join(revision_stats, group_keys).selectExpr(
        *FILE_COLUMNS, "_beaten AS n_superseded", f"revision < _top AS {REMOVED_COLUMN}"
    )


def live_current_files(
    campaign: Campaign, inbox: Inbox, output: OutputFolder
) -> LiveTable:
    """Build a live table of the highest-revision files and how many files they supersede."""
    return LiveTable(
        output,
        "live_current_files",
        inbox.stream("archive_files"),
        ["file_id"],
        _revision_changes,
        "file_id BIGINT, path STRING, flight_id STRING, file_type STRING, revision INT,"
        " n_superseded BIGINT",
    )


def _update_parts(
    bucket_table: SavedTable, changed_buckets: DataFrame, table: LiveTable
) -> tuple[DataFrame, DataFrame]:
    """Upsert changed time buckets and return the affected flights' rows from both tables."""
    changed_buckets = materialize(changed_buckets)
    bucket_table.upsert(changed_buckets, CLOCK_KEYS, defer=True)
    filter_affected_flights = build_key_filter(changed_buckets, "flight_id")
    return filter_affected_flights(bucket_table.read()), filter_affected_flights(
        table.read()
    )


def live_airborne_sessions(
    campaign: Campaign, inbox: Inbox, output: OutputFolder
) -> LiveTable:
    """Build a live table of airborne sessions per flight. Late rows can extend or merge sessions.

    A session-ending gap cannot fit inside a 15 s bucket, so the stream tracks only each bucket's
    time range and distinct timestamps. Each batch rebuilds the affected flights' sessions from
    their buckets.
    """
    airborne_states = campaign.files.keep(inbox.stream("wheel_states")).filter(
        "airborne"
    )
    aggregations = {
        "start_ts": "min(ts)",
        "end_ts": "max(ts)",
        "n_times": "size(collect_set(ts))",
    }
    bucket_table = output.table("live_airborne_sessions_parts")

    def build_changes(changed_buckets: DataFrame, table: LiveTable) -> DataFrame:
        flight_buckets, stale_rows = _update_parts(bucket_table, changed_buckets, table)
        sessions = merge_spans(
            flight_buckets, ["flight_id"], MAX_AIRBORNE_GAP_SECONDS, "n_times"
        )
        return build_replacement_changes(stale_rows, sessions, table.keys)

    return LiveTable(
        output,
        "live_airborne_sessions",
        resample(
            airborne_states, ["flight_id"], MAX_AIRBORNE_GAP_SECONDS, **aggregations
        ),
        ["flight_id", "start_ts"],
        build_changes,
        "flight_id STRING, start_ts TIMESTAMP, end_ts TIMESTAMP, n_times BIGINT",
    )


def live_region_coverage(
    campaign: Campaign, inbox: Inbox, output: OutputFolder
) -> LiveTable:
    """Build a live table of position count, time range and mean altitude per flight and region.

    A late reading can move a position fix out of a region, and min/max timestamps cannot be
    retracted from an aggregate. Partial aggregates are therefore stored per 15-minute bucket. Each
    batch recomputes the affected buckets and rolls up the totals for those flights.
    """
    readings = campaign.manifest.airborne(inbox.stream("core_readings"))
    regions = materialize(campaign.regions)
    bucket_table = output.table("live_region_coverage_parts")
    aggregations = {
        "n": "count(*)",
        "first_ts": "min(ts)",
        "last_ts": "max(ts)",
        "alt": "sum(alt)",
    }

    def build_changes(positions: DataFrame, table: LiveTable) -> DataFrame:
        with_regions = join_regions(
            select_complete_positions(positions), regions, "lon", "lat"
        )
        partial_aggregates = resample(
            with_regions, table.keys, _QUARTER_HOUR, **aggregations
        )
        changed_buckets = nest(
            partial_aggregates, CLOCK_KEYS, ["region", *aggregations], into="regions"
        )
        flight_buckets, stale_rows = _update_parts(bucket_table, changed_buckets, table)
        coverage = (
            unnest(flight_buckets, "regions")
            .filter("region IS NOT NULL")
            .groupBy(*table.keys)
            .agg(
                *aliased_columns(
                    n_fixes="sum(n)",
                    first_ts="min(first_ts)",
                    last_ts="max(last_ts)",
                    mean_alt="sum(alt) / sum(n)",
                )
            )
        )
        return build_replacement_changes(stale_rows, coverage, table.keys)

    positions = pivot_stream(
        filter_position_readings(readings),
        ["flight_id"],
        means=[],
        maxima=list(POSITION_CHANNELS),
        instant_seconds=_TIMESTAMP_RESOLUTION_SECONDS,
        emit_seconds=_QUARTER_HOUR,
        chunk_seconds=_QUARTER_HOUR,
    )
    return LiveTable(
        output,
        "live_region_coverage",
        positions,
        ["flight_id", "region"],
        build_changes,
        "flight_id STRING, region STRING, n_fixes BIGINT, first_ts TIMESTAMP, last_ts TIMESTAMP,"
        " mean_alt DOUBLE",
    )
