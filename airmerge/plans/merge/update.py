"""Incrementally update the saved merges as files arrive, without rebuilding every flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.clock import time_bucket_id
from airmerge.functions.sql import aliased_columns
from airmerge.instruments.lab import FILL_TIME_COLUMNS, merge_canisters
from airmerge.operators.changes import changed_flights, changed_rows
from airmerge.operators.execution import materialize
from airmerge.operators.hours import FLIGHT_HOUR, FlightHours
from airmerge.operators.intervals import overlapping_intervals
from airmerge.operators.joins import CLOCK_KEYS, KeySet
from airmerge.operators.reshape import union_by_name
from airmerge.plans.campaign import Campaign
from airmerge.plans.merge.stages import CANISTERS, MANIFEST, MERGE, STAGES, CampaignRun
from airmerge.plans.merge.stale import (
    get_earliest_files,
    is_append_only,
    find_stale_hours,
)
from airmerge.sources.output import OutputFolder

_SPAN_COLUMNS = ("start_ts", "end_ts")


def update_merge(run: CampaignRun) -> DataFrame:
    """Upsert changes from newly arrived files into a saved merge and return the affected flights.

    Only stale hours are recomputed. If part of a raw table was rewritten or removed, its previous
    contents are unknown, so all hours are recomputed. A group, or a week of a long flight, is
    rewritten only if one of its rows changed. The merge and its lineage are committed atomically
    at the end, so an interrupted update is safe to retry. The result is identical to a full
    rebuild.
    """
    table = run.output.table(MERGE.name)
    saved_lineage = table.versions.require().details["note"]
    run.check_inputs([MERGE])
    run.build_stages(MERGE.after)
    lineage = run.origin(MERGE)
    campaign = run.saved(*MERGE.after)

    with campaign.archive.naming_failed_reads():
        if is_append_only(campaign.archive, saved_lineage):
            affected = materialize(
                find_stale_hours(run, saved_lineage).select(FLIGHT_HOUR).distinct()
            )
            stale_hours = FlightHours(affected)
            existing_rows, campaign = table.read_hours(stale_hours), campaign.during(
                stale_hours
            )
        else:
            existing_rows = table.read()
            affected = union_by_name([existing_rows, campaign.files.rows])
        table.upsert(
            changed_rows(existing_rows, campaign.merged, CLOCK_KEYS),
            CLOCK_KEYS,
            lineage,
        )
    return affected.select("flight_id").distinct()


def update_canisters(run: CampaignRun) -> None:
    """Recompute the saved canisters filled during flights whose merged rows were replaced.

    Fills are joined to buckets by time, so the merge is read for every flight that overlaps them.
    If the lab records themselves changed, the update is skipped and the stage needs a full rebuild.
    """
    merge_table = run.output.table(MERGE.name)
    canister_table = run.output.table(CANISTERS.name)
    saved_lineage = canister_table.note()
    lineage = run.origin(CANISTERS)
    if saved_lineage in (None, lineage) or saved_lineage["inputs"] != lineage["inputs"]:
        return
    version = saved_lineage["stages"][MERGE.name]
    changed_partitions = merge_table.versions.parts_changed_since(version)
    rewritten = merge_table.read(version, changed_partitions).unionByName(
        merge_table.read(folders=changed_partitions)
    )
    spans = rewritten.groupBy("flight_id").agg(
        *aliased_columns(start_ts="min(ts)", end_ts="max(ts)")
    )

    campaign = run.saved(MANIFEST)
    lab_records = campaign.lab.selectExpr("*", "lower(flight) AS flight_id")
    overlaps = overlapping_intervals(
        lab_records,
        FILL_TIME_COLUMNS,
        materialize(spans.select(*_SPAN_COLUMNS)),
        _SPAN_COLUMNS,
    )
    affected_flights = KeySet(overlaps, "flight_id")
    lab_records = affected_flights.keep(lab_records).drop("flight_id")
    flight_spans = campaign.manifest.flights.withColumn(
        "start_ts", time_bucket_id("start_ts")
    )
    buckets = merge_table.read_groups(
        overlapping_intervals(
            lab_records, FILL_TIME_COLUMNS, flight_spans, _SPAN_COLUMNS
        )
    )
    new_rows = materialize(merge_canisters(lab_records, buckets))
    existing_rows = affected_flights.keep(
        canister_table.read_groups(affected_flights.keys)
    )
    canister_table.replace_flights(
        changed_flights(existing_rows, new_rows, CANISTERS.keys), new_rows, lineage
    )


def update_stages(run: CampaignRun) -> None:
    """Refresh every stage and CSV export, updating saved merges incrementally where possible."""
    run.check_inputs(STAGES)
    if run.output.table(MERGE.name).note() is not None:
        run.build_stages(MERGE.after)
        if not run.is_finished(MERGE):
            update_merge(run)
        update_canisters(run)
    run.run()


def merge_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    particle_dir: str | None = None,
) -> DataFrame:
    """Merge each flight's earliest files, then upsert the changes from all later files.

    The result is identical to a full rebuild. ``in_first_load`` flags the buckets that were
    already present in the first release.
    """
    campaign = Campaign(spark, data_dir, particle_dir)
    output = OutputFolder(spark, output_dir)
    initial_campaign = campaign.using(listing=get_earliest_files(campaign.listing))
    stages = [*MERGE.after, MERGE]
    CampaignRun(initial_campaign, output).build_stages(stages, redo=stages)
    table = output.table(MERGE.name)
    first_load = table.read().selectExpr(*CLOCK_KEYS, "true AS _loaded")

    update_merge(CampaignRun(campaign, output))
    return (
        table.read()
        .join(first_load, list(CLOCK_KEYS), "left")
        .selectExpr(
            *CLOCK_KEYS,
            "_loaded IS NOT NULL AS in_first_load",
            "* EXCEPT (flight_id, ts, _loaded)",
        )
    )
